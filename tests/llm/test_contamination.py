"""Benchmark items in documents, against a search for every window, on small made-up rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from clickloom.llm import contamination

ITEM = "item_id bigint, text string"
DOC = "doc_id bigint, text string, leak string, words string"


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        w = plain_words(item_text)
        n = min(window, len(w))
        runs = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in runs:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(words), len(hit), found


@pytest.fixture(scope="module")
def rows():
    """Made-up items and documents over few words, so that many windows nearly match."""
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice(["a", "B", "b", "é", "7"]) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 4, 6, 12, 30]))) for i in range(25)]
    items += [(25, None), (26, ""), (27, "?!"), (28, items[3][1]), (28, items[4][1]), (None, "b b b b b")]
    docs = [(i, text(rng.randint(0, 60)), "clash", None) for i in range(60)]
    docs += [(60, None, None, None), (61, "", None, None), (62, text(5000), None, None), docs[0]]
    docs += [(63 + i, f"zz {items[i][1]} zz", None, None) for i in range(6)]
    return items, docs


@pytest.mark.parametrize("window, block_words", [(4, 1000), (4, 17), (10, 1000), (6, 40)])
def test_equal_to_a_search_for_every_window(spark, rows, window, block_words):
    items, docs = rows
    got = contamination.find_items(
        spark.createDataFrame(docs, DOC), spark.createDataFrame(items, ITEM), window, block_words
    ).select("doc_id", "leak", contamination.hit_words(F.col("leak")).alias("hit")).collect()
    assert len(got) == len(docs)
    texts = {d[0]: d[1] for d in docs}
    for row in got:
        n, hit, found = expected(texts[row.doc_id], items, window)
        assert (row.leak.n_words, row.hit, set(row.leak["items"])) == (n, hit, found - {None}), row.doc_id


def test_report_equals_the_same_search_over_whole_tables(spark, odd):
    got = contamination.contamination_report(spark, odd).toPandas().set_index("doc_id")
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    windows = {}
    for item, text in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect():
        w = plain_words(text)
        for i in range(max(1, len(w) - 9)):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    assert all(len(w) == 10 for w in windows)
    for doc, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for i in range(len(words) - 9):
            if items := windows.get(tuple(words[i : i + 10])):
                hit |= set(range(i, i + 10))
                found |= items
        row = got.loc[doc] if not hasattr(got.loc[doc], "iloc") or got.loc[doc].ndim == 1 else got.loc[doc].iloc[0]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(found), bool(hit))
    assert got.contaminated.any() and not got.contaminated.all()


def test_leaked_text_is_removed(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], ITEM)
    leaked = "One, two three four five six seven eight nine ten eleven"
    docs = [(0, f"before. {leaked}! " + "after " * 20, "x", None), (1, f"only {leaked}", None, None),
            (2, "clean text", None, "y"), (3, None, None, None), (4, "", None, None)]
    kept = contamination.remove_items(spark.createDataFrame(docs, DOC), items)
    assert kept.columns == ["doc_id", "text", "leak", "words"]
    assert {r.doc_id: r.text for r in kept.collect()} == {0: "before. " + "after " * 20, 2: "clean text", 3: None, 4: ""}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([], ITEM)
    assert contamination.find_items(docs.limit(0), spark.createDataFrame([(1, "a")], ITEM)).count() == 0
    assert [(r.doc_id, r.text) for r in contamination.remove_items(docs, items).collect()] == [(1, "a b")]
