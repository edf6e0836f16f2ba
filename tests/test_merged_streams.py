"""Streams that correct their results in place: however clicks arrive, they end equal to the batch jobs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickloom.plans import running, sql, watermarks, windows
from clickloom.sinks.merged import MergedTable, add_up, key_bucket
from clickloom.sources.tables import read_table
from clickloom.sources.topics import append_records, read_recorded_topic
from clickloom.streaming import merged
from clickloom.streaming.common import read_batches


def arrive(table, cuts, again=0.0):
    """``table`` in ranges of seq between the given shares; each range repeats the last ``again`` of the one before."""
    first, last = table.agg(F.min("seq"), F.max("seq")).first()
    edges = [first + int((last + 1 - first) * c) for c in (0, *cuts, 1)]
    for a, b in zip(edges, edges[1:]):
        yield table.where((F.col("seq") >= a - int(again * (last - first))) & (F.col("seq") < b))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


JOBS = {
    "user counts": (
        lambda s, src, d: merged.upsert_user_click_counts(s, src, f"{d}/table", f"{d}/ck"),
        lambda s, d: merged.user_counts(s, f"{d}/table").read(),
        lambda s, data: sql.sql_user_click_count(s, data).where("user IS NOT NULL")),
    "count changelog": (
        lambda s, src, d: merged.user_count_changelog_stream(s, src, f"{d}/out", f"{d}/table", f"{d}/ck"),
        lambda s, d: read_batches(s, f"{d}/out"),
        running.user_count_changelog),
    "early counts": (
        lambda s, src, d: merged.early_firing_stream(s, src, f"{d}/table", f"{d}/ck"),
        lambda s, d: merged.early_counts(s, f"{d}/table").read(),
        windows.early_firing_count),
    "periodic reports": (
        lambda s, src, d: merged.periodic_pv_stream(s, src, f"{d}/table", f"{d}/ck"),
        lambda s, d: merged.reports(s, f"{d}/table").read().select("user", "fire_ts_ms", "cnt"),
        watermarks.periodic_pv_rearmed),
    "follow-ups": (
        lambda s, src, d: merged.event_time_followups_stream(s, src, f"{d}/out", f"{d}/table", f"{d}/ck"),
        lambda s, d: (merged.append_waiting_timers(s, f"{d}/out", f"{d}/table"), read_batches(s, f"{d}/out"))[1],
        watermarks.event_time_followups),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_equals_batch(spark, odd, tmp_path, name, cuts=(0.1, 0.6), again=0.1):
    start, result, batch = JOBS[name]
    stopped = False
    for part in arrive(read_table(spark, odd, "page_views"), cuts, again):
        part.write.mode("append").parquet(f"{tmp_path}/source")
        if not stopped and cuts[1:]:
            # The first try of this batch fails after its rows are written, before they count.
            publish, stopped = MergedTable.publish, True
            MergedTable.publish = lambda table, version: 1 / 0
            try:
                with pytest.raises(Exception):
                    start(spark, f"{tmp_path}/source", tmp_path).awaitTermination()
            finally:
                MergedTable.publish = publish
        start(spark, f"{tmp_path}/source", tmp_path).awaitTermination()
        result(spark, tmp_path)  # the end of the input may be near at any time
    assert rows(result(spark, tmp_path)) == rows(batch(spark, odd))


def test_busy_user_is_counted_in_several_tasks(spark, odd, tmp_path):
    spark.conf.set("clickloom.scan.rowsPerBucket", "50")
    try:
        test_stream_equals_batch(spark, odd, tmp_path / "a", "count changelog", (0.5,))
        test_stream_equals_batch(spark, odd, tmp_path / "b", "periodic reports", (0.5,))
    finally:
        spark.conf.unset("clickloom.scan.rowsPerBucket")


def test_steps_change_the_table_as_a_whole(spark, tmp_path):
    counts = lambda *r: spark.createDataFrame(r, "user string, cnt bigint")
    table = MergedTable(spark, str(tmp_path), "user string, cnt bigint", key_bucket("user", 2))
    assert table.read().count() == 0
    table.stage(0, counts(("a", 1), ("b", 1), (None, 5)), add_up(["user"])).commit(seq=7)
    staged = table.stage(1, counts(("a", 2), ("c", 1)), add_up(["user"]))
    assert rows(table.read()) == {("a", 1): 1, ("b", 1): 1, (None, 5): 1}
    staged.commit()
    assert rows(table.read()) == {("a", 3): 1, ("b", 1): 1, ("c", 1): 1, (None, 5): 1}
    assert rows(table.read(table.version(1))) == {("a", 1): 1, ("b", 1): 1, (None, 5): 1}
    assert table.version().marks == {"seq": 7} and table.has_step(1) and not table.has_step(2)
    table.stage(2, counts(), add_up(["user"])).commit()
    assert table.read().count() == 4


def test_topic_reader_without_progress_starts_at_the_end(spark, tmp_path):
    record = lambda p, o: (p, o, f"{p}/{o}")
    schema = "partition bigint, offset bigint, value string"
    values = lambda: read_recorded_topic(spark, f"{tmp_path}/topic").select("value")
    append_records(spark.createDataFrame([record(0, 0), record(1, 5)], schema), f"{tmp_path}/topic")
    for new in ([], [record(0, 1), record(2, 0)], [record(1, 9)]):
        append_records(spark.createDataFrame(new, schema), f"{tmp_path}/topic")
        values().writeStream.option("checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).format(
            "parquet").start(f"{tmp_path}/values").awaitTermination()
    assert rows(spark.read.schema("value string").parquet(f"{tmp_path}/values")) == {("0/1",): 1, ("2/0",): 1, ("1/9",): 1}


def test_early_counts_store_no_row_per_tick(spark, tmp_path):
    clicks = [(i, f"u{i}", "/", 10_000 * i, None) for i in range(20)]
    spark.createDataFrame(clicks, "seq bigint, user string, url string, ts_ms bigint, arrival_ts timestamp").write.parquet(f"{tmp_path}/source")
    merged.early_firing_stream(spark, f"{tmp_path}/source", f"{tmp_path}/table", f"{tmp_path}/ck").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/table/data/*").count() == 20
    assert merged.early_counts(spark, f"{tmp_path}/table").read().count() == 20 * 11


def test_reports_are_merged_without_walking_users_again(spark):
    old = spark.createDataFrame([("a", 10, 1, 1)], merged.REPORTS)
    clicks = spark.createDataFrame([(2, "a", 5), (3, "a", 11), (4, "b", 7)], "seq bigint, user string, ts_ms bigint")
    found = merged.merge_reports(10)(old, clicks)
    assert rows(found.select("user", "fire_ts_ms", "cnt")) == Counter([("a", 10, 2), ("a", 21, 3), ("b", 17, 1)])
    assert "MapInPandas" not in found._jdf.queryExecution().optimizedPlan().toString()
