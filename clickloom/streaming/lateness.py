"""Streaming allowed-lateness counts with a per-row watermark.

The batch job ``allowed_lateness_url_count`` gives every row the watermark
of the rows before it in arrival order. Spark's own watermark moves only
between micro-batches, so here each micro-batch is processed with
``foreachBatch`` and carries two small tables from the batch before it:

* progress: the greatest event time seen so far (one row);
* windows: per ``(url, window)`` still open to late rows, the on-time and
  late counts and whether the watermark has closed it (its on-time firing
  is emitted then, if it has on-time rows).

Inside a batch the watermark of each row is the running maximum of the
earlier rows (a split scan), started from the carried maximum, so the
result does not depend on how the input was cut into arrivals. Windows are
dropped from the carried table once the watermark is past their allowed
lateness, which bounds it by the windows of the last minute or so.

Every output and state table is written to a folder named after the batch
id with overwrite; a replayed batch reads the same previous state and
rewrites the same rows. ``flush_open_windows`` emits the on-time counts of
windows the end of input left open (with no firing row), as the batch job
does.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.time import SECOND, ms_to_ts, window_start_ms
from clickloom.operators.aggregates import running_count
from clickloom.operators.scan import Agg, running
from clickloom.operators.watermarks import first_reaching, lateness
from clickloom.sources.lines import good_lines, parse_click_lines
from clickloom.sources.tables import read_table_stream
from clickloom.streaming.common import batch_folder, start_batches, write_batch

WINDOW_STATE = "url string, _ws bigint, on_cnt bigint, late_cnt bigint, fired boolean"
PROGRESS = "batch_id bigint, max_ts bigint"
OUTPUT = "url string, window_start timestamp, window_end timestamp, kind string, fire_seq bigint, cnt bigint"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _output(df: DataFrame, size_ms: int) -> DataFrame:
    return df.select(
        "url",
        ms_to_ts("_ws").alias("window_start"),
        ms_to_ts(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
        "kind",
        F.col("fire_seq").cast("bigint"),
        F.col("cnt").cast("bigint"),
    )


def late_url_count_stream(
    spark: SparkSession,
    source: str,
    out_path: str,
    late_path: str,
    state_path: str,
    checkpoint: str,
    size_ms: int = 10 * SECOND,
    delay_ms: int = 2000,
    allowed_ms: int = 60_000,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-url window counts that fire on time and re-fire for each late row, over raw feed lines."""
    lines = read_table_stream(spark, source, "click_lines", max_files_per_trigger)
    progress_path = os.path.join(state_path, "progress")
    windows_path = os.path.join(state_path, "windows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        prev = _read_or_empty(s, batch_folder(progress_path, batch_id - 1), PROGRESS).first()
        prev_max = prev["max_ts"] if prev else None
        state = _read_or_empty(s, batch_folder(windows_path, batch_id - 1), WINDOW_STATE)

        rows = good_lines(parse_click_lines(batch)).select("seq", "user", "url", "ts_ms").persist()
        r = None
        try:
            scanned = running(rows, [], ["seq"], [Agg("_in", "max", F.col("ts_ms"))], exclusive=True)
            prior = F.greatest(F.col("_in"), F.lit(prev_max).cast("bigint"))
            r = (
                scanned.withColumn("_prior", prior)
                .withColumn("wm_ms", F.col("_prior") - F.lit(delay_ms + 1))
                .withColumn("_ws", window_start_ms("ts_ms", size_ms))
                .withColumn("status", lateness(F.col("wm_ms"), F.col("_ws") + F.lit(size_ms), allowed_ms))
            ).persist()
            batch_max = r.agg(F.max("ts_ms")).first()[0]
            seen = [v for v in (prev_max, batch_max) if v is not None]
            new_max = max(seen) if seen else None

            on_now = r.where(F.col("status") == "on_time").groupBy("url", "_ws").agg(
                F.count(F.lit(1)).cast("bigint").alias("_on")
            )
            merged = state.join(on_now, ["url", "_ws"], "full").select(
                "url",
                "_ws",
                (F.coalesce(F.col("on_cnt"), F.lit(0)) + F.coalesce(F.col("_on"), F.lit(0))).cast("bigint").alias("on_cnt"),
                F.coalesce(F.col("late_cnt"), F.lit(0)).cast("bigint").alias("late_cnt"),
                F.coalesce(F.col("fired"), F.lit(False)).alias("fired"),
            )
            late = running_count(r.where(F.col("status") == "late"), ["url", "_ws"], ["seq"], "_n")
            late_rows = late.join(merged, ["url", "_ws"], "left").select(
                "url", "_ws", F.lit("late").alias("kind"), F.col("seq").alias("fire_seq"),
                (F.coalesce(F.col("on_cnt"), F.lit(0)) + F.coalesce(F.col("late_cnt"), F.lit(0)) + F.col("_n")).alias("cnt"),
            )
            late_totals = late.groupBy("url", "_ws").agg(F.max("_n").alias("_late_now"))
            threshold = F.col("_ws") + F.lit(size_ms + delay_ms)
            closes = F.lit(new_max is not None) & (threshold <= F.lit(new_max).cast("bigint"))
            due = merged.where(~F.col("fired") & closes & (F.col("on_cnt") > 0)).withColumn("_t", threshold)
            highs = r.where(F.col("_prior").isNull() | (F.col("ts_ms") > F.col("_prior"))).select(
                F.col("ts_ms").alias("value"), F.col("seq").alias("at")
            )
            fired_rows = due.join(first_reaching(highs, due.select("_t"), "_t"), "_t", "left").select(
                "url", "_ws", F.lit("on_time").alias("kind"), F.col("reach_at").alias("fire_seq"), F.col("on_cnt").alias("cnt")
            )
            write_batch(_output(fired_rows.unionByName(late_rows), size_ms), out_path, batch_id)
            write_batch(
                r.where(F.col("status") == "too_late").select(
                    "seq", "user", "url", "ts_ms", ms_to_ts("_ws").alias("window_start"), "wm_ms"
                ),
                late_path,
                batch_id,
            )
            new_wm = None if new_max is None else new_max - delay_ms - 1
            next_state = (
                # A window may have late rows only, so both sides count.
                merged.join(late_totals, ["url", "_ws"], "full")
                .select(
                    "url",
                    "_ws",
                    F.coalesce(F.col("on_cnt"), F.lit(0)).cast("bigint").alias("on_cnt"),
                    (F.coalesce(F.col("late_cnt"), F.lit(0)) + F.coalesce(F.col("_late_now"), F.lit(0))).cast("bigint").alias("late_cnt"),
                    (F.coalesce(F.col("fired"), F.lit(False)) | closes).alias("fired"),
                )
                .where(
                    F.lit(new_wm is None)
                    | (F.lit(new_wm).cast("bigint") < F.col("_ws") + F.lit(size_ms - 1 + allowed_ms))
                    | ~F.col("fired")
                )
            )
            write_batch(next_state, windows_path, batch_id)
            write_batch(s.createDataFrame([(batch_id, new_max)], PROGRESS), progress_path, batch_id)
        finally:
            rows.unpersist()
            if r is not None:
                r.unpersist()

    return start_batches(lines, checkpoint, handle, trigger)


def flush_open_windows(spark: SparkSession, out_path: str, state_path: str, size_ms: int = 10 * SECOND) -> None:
    """At the end of input, emit the on-time rows of windows that never fired (no firing row)."""
    progress = _read_or_empty(spark, os.path.join(state_path, "progress"), PROGRESS + ", batch bigint")
    last = progress.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    state = _read_or_empty(spark, batch_folder(os.path.join(state_path, "windows"), last), WINDOW_STATE)
    open_rows = state.where(~F.col("fired") & (F.col("on_cnt") > 0)).select(
        "url", "_ws", F.lit("on_time").alias("kind"), F.lit(None).cast("bigint").alias("fire_seq"),
        F.col("on_cnt").alias("cnt"),
    )
    open_rows = _output(open_rows, size_ms)
    open_rows.write.mode("overwrite").parquet(os.path.join(out_path, "batch=end"))
