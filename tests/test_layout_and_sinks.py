"""Shard layouts, approximate counts and sink payloads checked against their promises."""

from __future__ import annotations

import json
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from clickloom.operators import sketches
from clickloom.plans import layout, sinks, windows


@pytest.fixture(scope="module")
def pv_count(data_root):
    return duckdb.connect().execute(
        f"SELECT count(*) FROM '{data_root}/sf0.01/page_views.parquet'"
    ).fetchall()[0][0]


def _shards(df):
    return df.select("seq", "user", "shard", F.spark_partition_id().alias("pid")).collect()


def test_partition_by_key(spark, sf01, pv_count):
    rows = _shards(layout.partition_by_key(spark, sf01, 8))
    assert len(rows) == pv_count
    by_user = {}
    for r in rows:
        assert 0 <= r["shard"] < 8 and r["pid"] == r["shard"]
        by_user.setdefault(r["user"], set()).add(r["shard"])
    assert all(len(s) == 1 for s in by_user.values())


def test_partition_random_is_reproducible(spark, sf01, pv_count):
    a = {(r["seq"], r["shard"]) for r in _shards(layout.partition_random(spark, sf01, 8, seed=5))}
    b = {(r["seq"], r["shard"]) for r in _shards(layout.partition_random(spark, sf01, 8, seed=5))}
    assert a == b
    sizes = Counter(s for _, s in a)
    assert len(sizes) == 8 and max(sizes.values()) < 1.2 * len(a) / 8


def test_partition_even(spark, sf01, pv_count):
    rows = _shards(layout.partition_even(spark, sf01, 8))
    assert len(rows) == pv_count
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) <= 1.05 * pv_count / 8 + 1


def test_partition_by_parity_keeps_shards_together(spark, sf01):
    rows = _shards(layout.partition_by_parity(spark, sf01, 2))
    assert all(r["shard"] == r["seq"] % 2 == r["pid"] for r in rows)


def test_replicate(spark, sf01, pv_count):
    df = layout.replicate_to_shards(spark, sf01, 4)
    assert df.count() == 4 * pv_count
    assert sorted(r[0] for r in df.select("shard").distinct().collect()) == [0, 1, 2, 3]


def _exact(data_dir, group_sql):
    return {
        tuple(r[:-1]): r[-1]
        for r in duckdb.connect().execute(f"""
        WITH c AS (SELECT DISTINCT seq, "user", url, ts_ms FROM '{data_dir}/page_views.parquet'
                   WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL)
        SELECT {group_sql}, count(DISTINCT "user") FROM c GROUP BY ALL""").fetchall()
    }


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hourly_uv_approx_within_bound(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    exact = _exact(data_dir, "(ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000) * 1000")
    got = {r[0]: r[1] for r in windows.hourly_uv_approx(spark, data_dir).select(
        F.unix_micros("window_start"), "uv_est").collect()}
    assert set(got) == {k[0] for k in exact}
    for (k,), uv in exact.items():
        assert abs(got[k] - uv) <= 0.05 * uv + 1


def test_daily_url_uv_approx_within_bound(spark, sf01):
    exact = _exact(sf01, "url, CAST(to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC' AS DATE)")
    got = {(r[0], r[1]): r[2] for r in windows.daily_url_uv_approx(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, uv in exact.items():
        assert abs(got[k] - uv) <= 0.05 * uv + 1


def test_hourly_heavy_urls(spark, sf01):
    rows = duckdb.connect().execute(f"""
        WITH c AS (SELECT DISTINCT seq, "user", url, ts_ms FROM '{sf01}/page_views.parquet'
                   WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
        h AS (SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws, url FROM c)
        SELECT ws * 1000, url, count(*), sum(count(*)) OVER (PARTITION BY ws * 1000) FROM h GROUP BY ws, url""").fetchall()
    got = Counter((r[0], r[1]) for r in windows.hourly_heavy_urls_approx(spark, sf01).select(
        F.unix_micros("window_start"), "url").collect())
    assert all(v == 1 for v in got.values())
    for ws, url, cnt, pv in rows:
        if cnt >= 0.01 * pv:
            assert (ws, url) in got
        if cnt < 0.005 * pv:
            assert (ws, url) not in got


def test_index_click_documents(spark, odd):
    docs = sinks.index_click_documents(spark, odd).collect()
    want = duckdb.connect().execute(
        f"""SELECT "user", url FROM '{odd}/page_views.parquet' WHERE "user" IS NOT NULL""").fetchall()
    assert {d["index"] for d in docs} == {"clicks"}
    parsed = Counter()
    for d in docs:
        obj = json.loads(d["doc"])
        assert len(obj) == 1
        parsed.update(obj.items())
    assert parsed == Counter(want)


def test_write_custom_sink_writes_every_row(spark, odd, tmp_path):
    out = sinks.write_custom_sink(spark, odd, str(tmp_path / "custom"))
    n = duckdb.connect().execute(f"SELECT count(*) FROM '{odd}/page_views.parquet'").fetchall()[0][0]
    assert out.count() == n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hourly_uv_rollup_within_bound(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    hour = "(ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000)"
    day = "(ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000)"
    exact = {("hour", k[0] * 1000, (k[0] + 3600000) * 1000): uv for k, uv in _exact(data_dir, hour).items()}
    exact.update({("day", k[0] * 1000, (k[0] + 86400000) * 1000): uv for k, uv in _exact(data_dir, day).items()})
    span = duckdb.connect().execute(f"""
        WITH c AS (SELECT DISTINCT seq, "user", url, ts_ms FROM '{data_dir}/page_views.parquet'
                   WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL)
        SELECT min({hour}) * 1000, (max({hour}) + 3600000) * 1000, count(DISTINCT "user") FROM c""").fetchone()
    exact[("all", span[0], span[1])] = span[2]
    got = {(r[0], r[1], r[2]): r[3] for r in windows.hourly_uv_rollup(spark, data_dir).select(
        "level", F.unix_micros("period_start"), F.unix_micros("period_end"), "uv_est").collect()}
    assert set(got) == set(exact)
    for k, uv in exact.items():
        assert abs(got[k] - uv) <= 0.05 * uv + 1


def test_hourly_uv_rollup_from_stored_sketches(spark, odd, tmp_path):
    path = str(tmp_path / "hourly_sketches")
    windows.write_hourly_uv_sketches(windows.hourly_uv_sketches(spark, odd), path)
    stored = windows.uv_rollup(spark.read.parquet(path))
    direct = windows.hourly_uv_rollup(spark, odd)
    assert sorted(stored.collect()) == sorted(direct.collect())
    hours = {r["period_start"]: r["uv_est"] for r in direct.where(F.col("level") == "hour").collect()}
    assert hours == {r["window_start"]: r["uv_est"] for r in windows.hourly_uv_approx(spark, odd).collect()}


def test_roll_up_hours_counts_a_visitor_once_per_period(spark):
    h = 3_600_000
    day2 = 24 * h
    rows = [(0, "a"), (10, "b"), (h, "b"), (h + 5, "c"), (h + 6, None), (day2, "d"), (day2 + 1, "a")]
    clicks = spark.createDataFrame(rows, "ts_ms bigint, user string")
    hourly = sketches.sketch_distinct(clicks, [(F.col("ts_ms") - F.col("ts_ms") % h).alias("_h")], "user")
    got = {(r["level"], r["_start_ms"], r["_end_ms"]): r["uv_est"] for r in sketches.roll_up_hours(hourly).collect()}
    assert got == {
        ("hour", 0, h): 2, ("hour", h, 2 * h): 2, ("hour", day2, day2 + h): 2,
        ("day", 0, day2): 3, ("day", day2, 2 * day2): 2, ("all", 0, day2 + h): 4,
    }
