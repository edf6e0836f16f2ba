"""Shared pieces of the streaming jobs: replay-safe sinks and stream cleaning.

Sinks write every micro-batch into its own ``batch=<id>`` folder with
overwrite. Spark logs a batch's offsets before running it and replays the
same batch id with the same rows after a failure, so a replay replaces the
folder instead of adding rows twice: exactly-once output on top of an
idempotent write, with no transactional store needed. Readers take the
union of the batch folders (``read_batches``).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.time import DAY, MINUTE, ms_to_ts, ts_to_ms

DEFAULT_TRIGGER = {"availableNow": True}
EVENT_TIME_ALLOWANCE = "4 hours"


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite the folder of one micro-batch (idempotent under replay)."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def start_batches(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch_df, batch_id)`` run for every micro-batch."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.foreachBatch(handle).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def append_batches(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append every micro-batch's rows to a folder table, replay-safe."""
    return start_batches(stream, checkpoint, lambda df, bid: write_batch(df, path, bid), trigger, output_mode)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by ``append_batches`` (the ``batch`` column is dropped)."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, batch bigint")
    return reader.parquet(path).drop("batch")


def plausible_event_time(arrival_col: str = "arrival_ts", ts_col: str = "ts_ms") -> F.Column:
    """Event time present and no more than a day before or a minute after arrival."""
    arrival_ms = ts_to_ms(arrival_col)
    return (
        F.col(ts_col).isNotNull()
        & (F.col(ts_col) >= arrival_ms - F.lit(DAY))
        & (F.col(ts_col) <= arrival_ms + F.lit(MINUTE))
    )


def with_event_time(df: DataFrame, ts_col: str = "ts_ms", name: str = "event_time") -> DataFrame:
    return df.withColumn(name, ms_to_ts(ts_col))


def dedup_stream(df: DataFrame, time_col: str, allowance: str = EVENT_TIME_ALLOWANCE, key: str = "seq") -> DataFrame:
    """Drop re-delivered copies on a stream with bounded state.

    Copies are exact, so they carry the same ``time_col``; state for a key
    is dropped once the watermark passes its time plus ``allowance``.
    """
    return df.withWatermark(time_col, allowance).dropDuplicatesWithinWatermark([key])
