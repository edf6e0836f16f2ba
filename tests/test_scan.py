"""The split running scan and rank-based neighbours equal a brute-force walk."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickloom.operators.neighbors import with_neighbors
from clickloom.operators.scan import Agg, running


def _rows(n=300, seed=7):
    rnd = random.Random(seed)
    out = []
    for seq in range(n):
        # One hot key holding about half of the rows, a null key and a tail.
        key = rnd.choice(["hot"] * 6 + ["a", "b", None, "c", "d", "e"])
        out.append((key, seq * 3 + rnd.randint(0, 2), rnd.randint(-50, 50)))
    return out


def _brute(rows, exclusive, descending):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    out = {}
    for key, rs in by_key.items():
        rs = sorted(rs, key=lambda r: r[1], reverse=descending)
        for i, r in enumerate(rs):
            frame = rs[: i] if exclusive else rs[: i + 1]
            vals = [f[2] for f in frame]
            out[r[1]] = (
                sum(vals) if vals else None,
                max(vals) if vals else None,
                min(((f[2], f[1]) for f in frame), default=None),
                len(frame),
            )
    return out


@pytest.mark.parametrize("rpb", [5, 10_000])
@pytest.mark.parametrize("exclusive,descending", [(False, False), (True, False), (True, True)])
def test_running_matches_brute_force(spark, rpb, exclusive, descending):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, seq bigint, v int")
    got = running(
        df,
        ["k"],
        ["seq"],
        [
            Agg("s", "sum", F.col("v").cast("bigint")),
            Agg("mx", "max", F.col("v")),
            Agg("arg", "min", F.struct("v", "seq")),
            Agg("n", "sum", F.lit(1).cast("bigint")),
        ],
        exclusive=exclusive,
        descending=descending,
        rows_per_bucket_override=rpb,
    ).collect()
    want = _brute(rows, exclusive, descending)
    assert len(got) == len(rows)
    for r in got:
        arg = None if r["arg"] is None else (r["arg"]["v"], r["arg"]["seq"])
        assert (r["s"], r["mx"], arg, r["n"] or 0) == want[r["seq"]], r


@pytest.mark.parametrize("rpb", [4, 10_000])
def test_running_without_keys(spark, rpb):
    rows = _rows(120)
    df = spark.createDataFrame(rows, "k string, seq bigint, v int")
    got = running(df, [], ["seq"], [Agg("mx", "max", F.col("v"))], exclusive=True,
                  rows_per_bucket_override=rpb).collect()
    ordered = sorted(rows, key=lambda r: r[1])
    want, best = {}, None
    for r in ordered:
        want[r[1]] = best
        best = r[2] if best is None else max(best, r[2])
    assert {r["seq"]: r["mx"] for r in got} == want


@pytest.mark.parametrize("rpb", [6, 10_000])
def test_neighbors(spark, rpb):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "k string, seq bigint, v int")
    got = with_neighbors(df, ["k"], ["seq"], [-1, 1, 2], ["seq", "v"],
                         rows_per_bucket_override=rpb).collect()
    by_key = {}
    for r in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(r[0], []).append(r)
    want = {}
    for rs in by_key.values():
        for i, r in enumerate(rs):
            def at(j):
                return (rs[j][1], rs[j][2]) if 0 <= j < len(rs) else None
            want[r[1]] = (i + 1, at(i - 1), at(i + 1), at(i + 2))
    assert len(got) == len(rows)
    for r in got:
        def t(s):
            return None if s is None else (s["seq"], s["v"])
        assert (r["rank_no"], t(r["prev1"]), t(r["next1"]), t(r["next2"])) == want[r["seq"]]


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_buckets_stay_balanced_with_outliers(spark, keys):
    # Event times spread over a day, plus two bogus ones far away (time 0 and years later).
    rnd = random.Random(3)
    base = 1_717_000_000_000
    rows = [("hot", base + rnd.randint(0, 86_400_000)) for _ in range(2000)]
    rows += [("hot", 0), ("hot", base * 2)]
    df = spark.createDataFrame(rows, "k string, ts bigint")
    from clickloom.operators.scan import with_buckets

    out, split = with_buckets(df, keys, ["ts"], 100)
    assert split
    sizes = [r["count"] for r in out.groupBy("_b").count().collect()]
    assert len(sizes) >= 12 and max(sizes) <= 2 * 100


def test_buckets_split_bursts_and_equal_times(spark):
    # A fifth of the rows in one second, another fifth at one and the same time, and many hot keys.
    rnd = random.Random(4)
    times = [rnd.randint(0, 86_400_000) for _ in range(6000)]
    times += [40_000_000 + rnd.randint(0, 1000) for _ in range(2000)] + [50_000_000] * 2000
    rows = [(i % 5, ts, i) for i, ts in enumerate(times)]
    from clickloom.operators.scan import with_buckets

    out, split = with_buckets(spark.createDataFrame(rows, "k int, ts bigint, seq bigint"), ["k"], ["ts", "seq"], 500)
    assert split
    sizes = [r["count"] for r in out.groupBy("_b").count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) <= 2 * 500


@pytest.mark.parametrize("rpb", [5, 10_000])
def test_running_distinct_counts_copies_once(spark, rpb):
    rows = _rows(200, seed=11)
    copies = rows + rows[::3] + rows[::7]  # re-delivered copies, identical rows
    df = spark.createDataFrame(copies, "k string, seq bigint, v int")
    got = running(
        df, ["k"], ["seq"],
        [Agg("s", "sum", F.col("v").cast("bigint")), Agg("mx", "max", F.col("v")),
         Agg("arg", "min", F.struct("v", "seq")), Agg("n", "sum", F.lit(1).cast("bigint"))],
        distinct=True, rows_per_bucket_override=rpb,
    ).collect()
    want = _brute(rows, False, False)
    assert len(got) == len(rows)
    for r in got:
        arg = None if r["arg"] is None else (r["arg"]["v"], r["arg"]["seq"])
        assert (r["s"], r["mx"], arg, r["n"] or 0) == want[r["seq"]], r


@pytest.mark.parametrize("rpb", [4, 10_000])
def test_global_running_distinct(spark, rpb):
    rows = _rows(120, seed=5)
    df = spark.createDataFrame(rows + rows[::2], "k string, seq bigint, v int")
    got = running(df, [], ["seq"], [Agg("n", "sum", F.lit(1).cast("bigint"))], distinct=True,
                  rows_per_bucket_override=rpb).collect()
    assert sorted((r["seq"], r["n"]) for r in got) == [(r[1], i + 1) for i, r in enumerate(sorted(rows, key=lambda r: r[1]))]


@pytest.mark.parametrize("rpb", [6, 10_000])
def test_neighbors_distinct_ignores_copies(spark, rpb):
    rows = _rows(150, seed=21)
    df = spark.createDataFrame(rows + rows[::4], "k string, seq bigint, v int")
    got = {r["seq"]: (r["rank_no"], None if r["next1"] is None else r["next1"]["seq"])
           for r in with_neighbors(df, ["k"], ["seq"], [1], ["seq"], distinct=True,
                                   rows_per_bucket_override=rpb).collect()}
    by_key = {}
    for r in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(r[0], []).append(r[1])
    want = {}
    for seqs in by_key.values():
        for i, s in enumerate(seqs):
            want[s] = (i + 1, seqs[i + 1] if i + 1 < len(seqs) else None)
    assert got == want


def test_only_large_keys_are_dealt_to_ranges(spark):
    from clickloom.operators.scan import with_buckets

    rows = [(None, i) for i in range(300)] + [("hot", i) for i in range(300)] + [(f"k{i % 50}", i) for i in range(1000)]
    out, split = with_buckets(spark.createDataFrame(rows, "k string, ts bigint"), ["k"], ["ts"], 100)
    got = {(r["k"] in (None, "hot"), r["_b"] >= 0): r["count"] for r in
           out.groupBy("k", "_b").count().groupBy("k", "_b").agg(F.sum("count").alias("count")).collect()}
    assert split and set(got) == {(True, True), (False, False)}
    assert sorted(map(tuple, out.select("k", "ts").collect()), key=str) == sorted(rows, key=str)


def test_periodic_reports_work_out_their_input_once(spark):
    from clickloom.operators.timers import rearmed_report

    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [("busy", i, 1000 * i) for i in range(200)] + [("calm", 200 + i, 1000 * i) for i in range(20)]
    clicks = spark.createDataFrame(rows, "user string, seq bigint, ts_ms bigint")
    report = rearmed_report(clicks.mapInPandas(counted, clicks.schema), rows_per_bucket_override=50)
    assert {r["user"]: r["count"] for r in report.groupBy("user").count().collect()} == {"busy": 19, "calm": 2}
    assert read.value == len(rows)
