"""The table writers behind the jobs: routes, quarantine, de-duplicated log, statuses, bulk files, sketches."""

from __future__ import annotations

import json
import os

import duckdb
from pyspark.sql import functions as F

from clickloom.functions.time import HOUR, utc_date, window_start_ms
from clickloom.operators import sketches, transforms
from clickloom.plans import feeds, orders
from clickloom.sinks import writers
from clickloom.sources.tables import read_clicks, read_table


def test_routes_written_one_folder_each(spark, odd, tmp_path):
    routed = feeds.route_by_user(spark, odd)
    transforms.write_routes(routed, str(tmp_path / "routes"))
    folders = sorted(f for f in os.listdir(tmp_path / "routes") if f.startswith("route="))
    assert folders == ["route=first", "route=main", "route=second"]
    back = spark.read.parquet(str(tmp_path / "routes"))
    assert back.count() == routed.count()
    assert back.where((F.col("route") == "first") & (F.col("user") != "anonymous")).count() == 0


def test_parsed_lines_and_quarantine(spark, odd, tmp_path):
    parsed = feeds.parse_click_lines_job(spark, odd).join(
        read_table(spark, odd, "click_lines").select("seq", "line"), "seq"
    )
    feeds.write_parsed_lines(parsed, str(tmp_path / "clicks"), str(tmp_path / "bad"))
    good = spark.read.parquet(str(tmp_path / "clicks"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert good.columns == ["seq", "user", "url", "ts_ms"] and bad.columns == ["seq", "line", "error"]
    assert good.count() + bad.count() == read_table(spark, odd, "click_lines").count()
    assert bad.where(F.col("error").isNull()).count() == 0


def test_dedup_table_rerun_is_identical(spark, odd, tmp_path):
    path = str(tmp_path / "dedup")
    feeds.write_dedup_page_views(spark, odd, path)
    first = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    feeds.write_dedup_page_views(spark, odd, path)
    second = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert first == second
    n = duckdb.connect().execute(f"SELECT count(DISTINCT seq) FROM '{odd}/page_views.parquet'").fetchall()[0][0]
    assert len(first) == n


def test_reconciliation_written_by_status(spark, odd, tmp_path):
    result = orders.payment_reconciliation(spark, odd)
    orders.write_reconciliation(result, str(tmp_path / "recon"))
    back = spark.read.parquet(str(tmp_path / "recon"))
    assert back.count() == result.count()
    assert {r[0] for r in back.select("status").distinct().collect()} <= {
        "matched", "superseded", "app_only", "gateway_only"}


def test_bulk_files_pair_actions_with_documents(spark, odd, tmp_path):
    docs = writers.click_documents(read_table(spark, odd, "page_views"))
    writers.write_bulk(docs, str(tmp_path / "bulk"))
    lines = [json.loads(r[0]) for r in spark.read.text(str(tmp_path / "bulk")).collect()]
    actions = [x for x in lines if "index" in x and isinstance(x["index"], dict)]
    assert len(actions) == docs.count() and all(a["index"]["_index"] == "clicks" for a in actions)
    assert len(lines) == 2 * docs.count()


def test_hourly_sketches_roll_up_to_days(spark, sf01):
    clicks = read_clicks(spark, sf01)
    hourly = sketches.sketch_distinct(clicks, [window_start_ms("ts_ms", HOUR).alias("_h")], "user")
    daily = sketches.merge_sketches(
        hourly.withColumn("day", utc_date("_h")), [F.col("day")]
    ).collect()
    exact = dict(duckdb.connect().execute(f"""
        SELECT CAST(to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC' AS DATE), count(DISTINCT "user")
        FROM '{sf01}/page_views.parquet'
        WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["day"]: r["uv_est"] for r in daily}
    assert set(got) == set(exact)
    for day, uv in exact.items():
        assert abs(got[day] - uv) <= 0.05 * uv + 1


def test_strict_parse_fails_on_a_bad_line(spark, odd):
    import pytest as _pytest

    lines = read_table(spark, odd, "click_lines")
    from clickloom.sources.lines import parse_click_lines

    assert parse_click_lines(lines.where(F.col("line") == "u1, ./home, 5"), strict=True).count() == 0
    with _pytest.raises(Exception, match="bad click line"):
        parse_click_lines(lines, strict=True).collect()


def test_text_lines_read_as_a_stream(spark, tmp_path):
    from clickloom.sources.lines import read_lines
    from clickloom.streaming.common import append_batches, read_batches

    src = tmp_path / "in"
    src.mkdir()
    # Made-up raw click lines in two files.
    (src / "a.txt").write_text("u1, ./home, 1000\nu2, ./cart, 2000\n", encoding="utf-8")
    (src / "b.txt").write_text("bad line\n", encoding="utf-8")
    stream = read_lines(spark, str(src), stream=True)
    q = append_batches(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    got = sorted(r["value"] for r in read_batches(spark, str(tmp_path / "out")).collect())
    assert got == ["bad line", "u1, ./home, 1000", "u2, ./cart, 2000"]
