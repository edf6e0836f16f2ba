"""Streaming jobs whose results are corrected in place as clicks arrive, late ones too.

Each micro-batch merges what it changes into a ``MergedTable`` and commits the
rows together with the last ingest offset (``seq``) taken in. Clicks arrive in
the order of ``seq``, so a row at or below that offset is a re-delivered copy.
No click is ever dropped for being late, and no time limit is needed: state
grows with the number of keys, not with the length of the stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.time import HOUR, SECOND
from clickloom.operators.aggregates import as_changelog
from clickloom.operators.scan import Agg, running
from clickloom.operators.timers import rearmed_report
from clickloom.operators.windows import clicks_per_tick, counts_at_ticks
from clickloom.session import stored
from clickloom.sinks.merged import MergedTable, Staged, add_up, key_bucket
from clickloom.sources.tables import one_per_seq, read_table_stream
from clickloom.streaming.common import start_batches, write_batch

USER_COUNTS = "user string, cnt bigint"
EARLY_COUNTS = "user string, _ws bigint, _t int, _c bigint"
REPORTS = "user string, fire_ts_ms bigint, since_last bigint, cnt bigint"
TIMERS = "user string, ts_ms bigint, fired_in bigint"


def user_counts(spark: SparkSession, path: str) -> MergedTable:
    """Clicks per user."""
    return MergedTable(spark, path, USER_COUNTS, key_bucket("user"))


def early_counts(spark: SparkSession, path: str, size_ms: int = 10 * SECOND, tick_ms: int = SECOND) -> MergedTable:
    """Clicks so far per user, window and tick, of windows as the stream was given; late clicks rewrite the hour they belong to.

    Only the clicks that each tick adds are stored and merged. Readers get the sums at all ticks.
    """
    return MergedTable(spark, path, EARLY_COUNTS, F.floor(F.col("_ws") / HOUR),
                       lambda rows: counts_at_ticks(rows, "user", size_ms, tick_ms))


def reports(spark: SparkSession, path: str) -> MergedTable:
    """Periodic reports per user: ``cnt`` views so far, ``since_last`` of them after the report before."""
    return MergedTable(spark, path, REPORTS, key_bucket("user"))


def timers(spark: SparkSession, path: str) -> MergedTable:
    """Follow-ups by user and firing time, with the batch that fired them (null while they wait)."""
    return MergedTable(spark, path, TIMERS, F.floor(F.col("ts_ms") / HOUR))


def _merge_batches(
    rows: DataFrame, table: MergedTable, checkpoint: str, trigger: dict | None,
    stage: Callable[[DataFrame, int, dict], tuple[Staged, dict]],
) -> StreamingQuery:
    """Run ``stage(new rows, batch id, marks)`` for every micro-batch and commit what it returns."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.has_step(batch_id):
            return
        marks = table.version(batch_id).marks
        last = marks.get("seq")
        new = batch if last is None else batch.where(F.col("seq") > last)
        new = one_per_seq(new).persist()
        try:
            newest = new.agg(F.max("seq")).first()[0]
            if newest is not None:
                staged, more = stage(new, batch_id, marks)
                staged.commit(seq=newest, **more)
        finally:
            new.unpersist()

    return start_batches(rows, checkpoint, handle, trigger)


def _clicks(rows: DataFrame) -> DataFrame:
    """Usable clicks, without the columns that no job here needs to shuffle or keep."""
    usable = F.col("user").isNotNull() & F.col("url").isNotNull() & F.col("ts_ms").isNotNull()
    return rows.where(usable).select("seq", "user", "ts_ms")


def upsert_user_click_counts(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a table of clicks per user. ``user_counts(spark, table_path).read()`` gives its rows."""
    table = user_counts(spark, table_path)

    def stage(new: DataFrame, batch_id: int, marks: dict) -> tuple[Staged, dict]:
        counts = new.where("user IS NOT NULL").groupBy("user").agg(F.count("*").alias("cnt"))
        return table.stage(batch_id, counts, add_up(["user"])), {}

    rows = read_table_stream(spark, source, "page_views", max_files_per_trigger)
    return _merge_batches(rows, table, checkpoint, trigger, stage)


def user_count_changelog_stream(
    spark: SparkSession, source: str, out_path: str, state_path: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every change of each user's click count to ``out_path``: +I, or -U of the old and +U of the new count.

    Counts carry on from a table of clicks per user under ``state_path``. The
    clicks of a busy user are counted in several tasks.
    """
    table = user_counts(spark, state_path)

    def stage(new: DataFrame, batch_id: int, marks: dict) -> tuple[Staged, dict]:
        clicks = new.where("user IS NOT NULL").select("seq", "user")
        counts = clicks.groupBy("user").agg(F.count("*").alias("cnt"))
        staged = table.stage(batch_id, counts, add_up(["user"]))
        in_batch = running(clicks, ["user"], ["seq"], [Agg("_n", "sum", F.lit(1).cast("bigint"))])
        before = table.read(table.version(batch_id)).withColumnRenamed("cnt", "_before")
        counted = in_batch.join(before, "user", "left").withColumn("cnt", F.col("_n") + F.coalesce("_before", F.lit(0)))
        write_batch(as_changelog(counted, "user", "seq"), out_path, batch_id)
        return staged, {}

    rows = read_table_stream(spark, source, "page_views", max_files_per_trigger)
    return _merge_batches(rows, table, checkpoint, trigger, stage)


def early_firing_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    size_ms: int = 10 * SECOND, tick_ms: int = SECOND,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Publish each user's growing count in the open window at every tick; late clicks raise counts already published."""
    table = early_counts(spark, table_path, size_ms, tick_ms)

    def stage(new: DataFrame, batch_id: int, marks: dict) -> tuple[Staged, dict]:
        return table.stage(batch_id, clicks_per_tick(new, "user", "ts_ms", size_ms, tick_ms), add_up(["user", "_ws", "_t"], "_c")), {}

    rows = _clicks(read_table_stream(spark, source, "page_views", max_files_per_trigger))
    return _merge_batches(rows, table, checkpoint, trigger, stage)


def merge_reports(period_ms: int) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """How new clicks change each user's periodic reports.

    A user's latest report stands for all clicks so far: it acts as a click
    ``period_ms`` before it, from which the next reports follow. Every click
    falls to the first report at or after it, old or new, and raises the counts
    from there on.
    """
    def merge(old: DataFrame, clicks: DataFrame) -> DataFrame:
        latest = old.groupBy("user").agg(F.max("fire_ts_ms").alias("_fire")).join(
            clicks.select("user").distinct(), "user", "left_semi")
        so_far = latest.select("user", F.lit(-1).cast("bigint").alias("seq"), (F.col("_fire") - period_ms).alias("ts_ms"))
        # Running sums read their input more than once, so each is stored after the costly steps before it.
        fires = stored(rearmed_report(clicks.select("user", "seq", "ts_ms").unionByName(so_far), period_ms).select(
            "user", "fire_ts_ms", F.lit(0).cast("bigint").alias("n")), "fires")
        known = old.select("user", "fire_ts_ms", F.col("since_last").alias("n")).unionByName(fires)
        # In descending order a report comes before the clicks of its own time.
        in_time = known.select("user", F.col("fire_ts_ms").alias("at"), F.lit(1).alias("kind"), "n").unionByName(
            clicks.select("user", F.col("ts_ms").alias("at"), F.lit(0).alias("kind"), F.lit(1).cast("bigint").alias("n")))
        dealt = running(in_time, ["user"], ["at", "kind"], [
            Agg("fire_ts_ms", "min", F.when(F.col("kind") == 1, F.col("at")))], descending=True)
        since = stored(dealt.groupBy("user", "fire_ts_ms").agg(F.sum("n").alias("since_last")), "since")
        return running(since, ["user"], ["fire_ts_ms"], [Agg("cnt", "sum", F.col("since_last"))])

    return merge


def periodic_pv_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, period_ms: int = 10 * SECOND,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Report each user's views so far every ``period_ms`` of activity; late clicks correct reports already published."""
    table = reports(spark, table_path)

    def stage(new: DataFrame, batch_id: int, marks: dict) -> tuple[Staged, dict]:
        return table.stage(batch_id, new, merge_reports(period_ms)), {}

    rows = _clicks(read_table_stream(spark, source, "page_views", max_files_per_trigger))
    return _merge_batches(rows, table, checkpoint, trigger, stage)


def _fire(step: int, until: int) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Add timers that are new and fire those that wait for a time up to ``until``."""
    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        every = old.unionByName(new).groupBy("user", "ts_ms").agg(F.max("fired_in").alias("fired_in"))
        now = F.when(F.col("ts_ms") <= until, F.lit(step).cast("bigint"))
        return every.withColumn("fired_in", F.coalesce("fired_in", now))

    return merge


def _as_followups(fired: DataFrame) -> DataFrame:
    none = F.lit(None).cast("bigint")
    return fired.select(F.lit("timer").alias("kind"), none.alias("seq"), "user", "ts_ms", none.alias("wm_ms"))


def event_time_followups_stream(
    spark: SparkSession, source: str, out_path: str, timers_path: str, checkpoint: str, delay_ms: int = 10 * SECOND,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each click with the watermark it sees, and one follow-up per user and time ``delay_ms`` later.

    A follow-up is appended once the watermark has passed its time; one for a
    click behind the watermark, at once. Timers that have fired are kept, by
    hour, so that a late click can't fire one again.
    """
    table = timers(spark, timers_path)

    def stage(new: DataFrame, batch_id: int, marks: dict) -> tuple[Staged, dict]:
        clicks = _clicks(new).select("seq", "user", "ts_ms")
        before = marks.get("ts_ms")
        seen = running(clicks, [], ["seq"], [Agg("_max", "max", F.col("ts_ms"))], exclusive=True)
        arrivals = seen.select(
            F.lit("arrival").alias("kind"), "seq", "user", "ts_ms",
            (F.greatest("_max", F.lit(before).cast("bigint")) - 1).alias("wm_ms"))
        latest = max((t for t in (before, clicks.agg(F.max("ts_ms")).first()[0]) if t is not None), default=None)
        asked = clicks.select("user", (F.col("ts_ms") + delay_ms).alias("ts_ms"), F.lit(None).cast("bigint").alias("fired_in"))
        until = -(2**63) if latest is None else latest - 1
        # Timers waiting since earlier batches lie between the old and the new watermark.
        from_hour = None if before is None else (before - 1) // HOUR
        staged = table.stage(batch_id, asked.distinct(), _fire(batch_id, until),
                             also=lambda hour: from_hour is not None and from_hour <= hour <= until // HOUR)
        fired = staged.rows().where(F.col("fired_in") == batch_id)
        write_batch(arrivals.unionByName(_as_followups(fired)), out_path, batch_id)
        return staged, {"ts_ms": latest}

    rows = read_table_stream(spark, source, "page_views", max_files_per_trigger)
    return _merge_batches(rows, table, checkpoint, trigger, stage)


def append_waiting_timers(spark: SparkSession, out_path: str, timers_path: str) -> None:
    """At the end of the input, append the follow-ups that still wait for the watermark.

    They keep waiting in the table. If the stream goes on and ends again, the next call replaces them.
    """
    waiting = timers(spark, timers_path).read().where("fired_in IS NULL")
    _as_followups(waiting).write.mode("overwrite").parquet(os.path.join(out_path, "batch=end"))
