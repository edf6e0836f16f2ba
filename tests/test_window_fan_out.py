"""Counts in overlapping windows and at ticks: right at day borders, and without a shuffled row per user and output row."""

from __future__ import annotations

from clickloom.functions.time import DAY
from clickloom.operators.windows import early_firing_count, window_pv_uv


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_visitors_in_sliding_windows_are_not_copied_to_each_window(spark):
    rows = [("a", DAY - 3000), ("a", DAY - 100), ("a", DAY + 1000), ("b", DAY + 1000), ("a", DAY + 9000), (None, -1), ("b", DAY + 30_000)]
    clicks = spark.createDataFrame(rows, "user string, ts_ms bigint")
    out = window_pv_uv(clicks, "user", "ts_ms", 10_000, 2_000)
    expected = {}
    for user, ts in rows:
        for start in range(ts - ts % 2000 - 8000, ts + 1, 2000):
            expected.setdefault(start, []).append(user)
    got = {int(r["window_start"].timestamp() * 1000): (r["pv"], r["uv"]) for r in out.collect()}
    assert got == {start: (len(users), len(set(users))) for start, users in expected.items()}
    assert "hashpartitioning(_ws" in _plan(out) and "user" not in _plan(out).split("hashpartitioning(_ws", 1)[1].split(")")[0]


def test_early_counts_are_not_shuffled_per_tick(spark):
    clicks = spark.createDataFrame([("a", 0), ("a", 2500), ("a", 2600), ("a", 9999), ("b", 9500)], "user string, ts_ms bigint")
    out = early_firing_count(clicks, "user", "ts_ms", 10_000, 1_000)
    got = {(r["user"], r["tick_ms"]): r["cnt"] for r in out.collect()}
    ticks = [*range(0, 10_000, 1000), 9999]
    assert got == {("a", t): 1 if t < 2600 else 4 if t == 9999 else 3 for t in ticks} | {("b", 9999): 1}
    assert "_k" not in "".join(part.split(")")[0] for part in _plan(out).split("hashpartitioning(")[1:])
