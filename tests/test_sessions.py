"""Products that share visits, against counts of every pair, with visits far longer than the limit for pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickloom.operators import sessions
from clickloom.operators.sessions import top_partners, with_session


@pytest.mark.parametrize("large", [2, 6, 300])
def test_top_partners_equal_counts_of_every_pair(spark, large):
    rng = random.Random(4)
    groups = [rng.sample(range(40), rng.choice([1, 2, 3, 5, 12, 30])) for _ in range(40)] + [list(range(30, 90))]
    rows = [("u", g, f"p{i}") for g, items in enumerate(groups) for i in items * 2]
    shared = defaultdict(Counter)
    for items in groups:
        for a in items:
            shared[f"p{a}"].update(f"p{b}" for b in items if a != b)
    want = {
        (a, rank, b, n) for a, others in shared.items()
        for rank, (b, n) in enumerate(sorted(others.items(), key=lambda o: (-o[1], o[0]))[:3], 1)}
    views = spark.createDataFrame(rows, "user string, visit bigint, product string")
    assert {tuple(r) for r in top_partners(views, ["user", "visit"], "product", 3, large).collect()} == want


def test_sessions_of_busy_users_go_on_from_bucket_to_bucket(spark):
    rng = random.Random(9)
    rows, want = [], {}
    for user, n, pause in [("busy", 900, 3), ("one long visit", 500, 1), ("rare", 5, 20), ("often", 300, 9)]:
        at = start = 0
        for k in range(n):
            step = rng.randint(0, pause)
            at, start = at + step, at + step if step > 2 or k == 0 else start
            rows.append((user, at, len(rows)))
            want[len(rows) - 1] = start
    clicks = spark.createDataFrame(rng.sample(rows, len(rows)), "user string, ts_ms bigint, seq bigint")
    for size in (40, 250, 10_000):
        found = with_session(clicks, 2, rows_per_bucket_override=size)
        assert {r["seq"]: r["session_ms"] for r in found.collect()} == want
        # All clicks are sorted by user once, and not again to find where sessions start.
        assert found._jdf.queryExecution().optimizedPlan().toString().count("Window [") <= 2


@pytest.mark.parametrize("rows_per_bucket", [None, 500])
def test_more_clicks_are_dealt_to_more_tasks(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(sessions, "ROWS_PER_TASK", 250)
    user = F.when(F.col("id") % 4 == 0, "busy").otherwise(F.concat(F.lit("u"), (F.col("id") % 997).cast("string")))
    clicks = spark.range(4000).select(user.alias("user"), (F.col("id") * 1000).alias("ts_ms"), F.col("id").alias("seq"))
    seen = sessions.with_session(clicks, 60_000, rows_per_bucket).where("user != 'busy'")
    sizes = [r["count"] for r in seen.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) < 500
