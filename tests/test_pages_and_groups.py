"""Search terms against a plain decoder, and groups of linked nodes with long chains and a busy centre."""

from __future__ import annotations

import re
from collections import Counter
from urllib.parse import unquote_to_bytes

import pandas as pd
import pytest

from clickloom.operators import graph
from clickloom.operators.graph import linked_groups
from clickloom.plans import visits
from clickloom.session import checkpointed


def decode(coded):
    if re.search("%(?![0-9A-Fa-f]{2})", coded):
        return coded
    try:
        return unquote_to_bytes(coded.replace("+", " ")).decode()
    except UnicodeDecodeError:
        return coded


def test_search_terms_are_decoded_or_left_as_written(spark):
    coded = ["Red+Shoes", "%20caf%C3%A9+", "100%", "%zz", "%+1", "a%C3", "%EF%BF%BD", "%E2%EF%BF%BD", "�%C3", "", "é%41", "%25+%2B", "%C0%80"]
    urls = spark.createDataFrame([(i, f"./search?q={c}&page=%") for i, c in enumerate(coded)], "i int, url string")
    got = {r.i: r.term for r in urls.select("i", visits.search_term("url").alias("term")).collect()}
    assert got == {i: decode(c).strip(" ").lower() for i, c in enumerate(coded)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_search_report_equals_a_walk_over_each_user(spark, data_root, folder):
    views = pd.read_parquet(f"{data_root}/{folder}/page_views.parquet").dropna(subset=["user", "url", "ts_ms"]).drop_duplicates("seq")
    term = lambda url: decode(url[11:].split("&")[0]).strip(" ").lower() if url.startswith("./search?q=") else None
    searches, found, refined, users = Counter(), Counter(), Counter(), {}
    for user, rows in views[views.user != "anonymous"].sort_values(["ts_ms", "seq"]).groupby("user"):
        clicks = list(zip(rows.ts_ms, rows.url))
        for (ts, url), (after, following) in zip(clicks, clicks[1:] + [(float("inf"), "")]):
            if (t := term(url)) is not None:
                searches[t] += 1
                users.setdefault(t, set()).add(user)
                if after - ts <= 1_800_000:
                    found[t] += following.startswith("./prod")
                    refined[t] += term(following) not in (None, t)
    want = {(t, n, len(users[t]), found[t], refined[t]) for t, n in searches.items()}
    assert {tuple(r) for r in visits.search_term_report(spark, f"{data_root}/{folder}").collect()} == want


def test_groups_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(50)] + [(300, 301), (301, 300)]
    groups = linked_groups(spark.createDataFrame(links, "x bigint, y bigint"), "x", "y").collect()
    members = {}
    for node, root in groups:
        members.setdefault(root, set()).add(node)
    assert sorted(members.values(), key=min) == [set(range(61)), set(range(100, 151)), {300, 301}]
    assert linked_groups(spark.createDataFrame([], "x bigint, y bigint"), "x", "y").count() == 0


def test_finished_groups_are_not_written_again(spark, monkeypatch):
    written = []

    def counted(df):
        df = checkpointed(df)
        written.append(df.count())
        return df

    monkeypatch.setattr(graph, "checkpointed", counted)
    links = [(i, i + 1) for i in range(40)] + [(1000 + 2 * i, 1001 + 2 * i) for i in range(500)]
    groups = linked_groups(spark.createDataFrame(links, "x bigint, y bigint"), "x", "y")
    assert groups.count() == 1041 and groups.select("root").distinct().count() == 501
    # The links, one row per node, and little for the rounds that only the chain needs.
    assert sum(written) < 540 + 1041 + 300
