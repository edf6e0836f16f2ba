"""Row-wise maps, filters, expansions and routing of click records.

All of these are narrow (no shuffle) and stay in whole-stage codegen,
except ``map_with_setup`` which hands Arrow batches to Python because its
purpose is to run user code with a per-task resource.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extract(df: DataFrame, *cols: str) -> DataFrame:
    """One output row per input row holding the chosen columns."""
    return df.select(*cols)


def keep_user(df: DataFrame, name: str, user_col: str = "user") -> DataFrame:
    """Rows whose user equals ``name`` exactly; null users never match."""
    return df.where(F.col(user_col) == F.lit(name))


def flat_map_clicks(df: DataFrame, name: str) -> DataFrame:
    """The named user's click gives ``[url]``; any other click gives ``[user, url]``.

    Output ``seq, pos, value`` with ``pos`` counted from 1.
    """
    values = F.when(F.col("user") == F.lit(name), F.array(F.col("url"))).otherwise(
        F.array(F.col("user"), F.col("url"))
    )
    return df.select("seq", F.posexplode(values).alias("pos", "value")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("pos"), "value"
    )


def relabel(df: DataFrame, name: str) -> DataFrame:
    """``label`` is the user when it equals ``name``, otherwise the literal ``error``."""
    return df.select(
        "seq",
        F.when(F.col("user") == F.lit(name), F.col("user")).otherwise(F.lit("error")).alias("label"),
    )


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str = "main") -> DataFrame:
    """Add ``route``: the name of the first rule whose condition holds, else ``default``.

    Each row gets exactly one route, so a single write partitioned by
    ``route`` produces every side output in one pass.
    """
    expr: Any = F
    for name, cond in rules:
        expr = expr.when(cond, F.lit(name))
    routed = expr.otherwise(F.lit(default)) if rules else F.lit(default)
    return df.withColumn("route", routed)


def write_routes(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write every route to its own ``route=<name>`` folder in one pass."""
    df.write.mode(mode).partitionBy("route").parquet(path)


class _Resource:
    """Default per-task resource: records which task opened it and counts rows."""

    def __init__(self, partition_id: int) -> None:
        self.partition_id = partition_id
        self.rows = 0
        self.closed = False

    def close(self) -> None:
        self.closed = True


def map_with_setup(
    df: DataFrame,
    fn: Callable[[Any, pa.RecordBatch], pa.RecordBatch],
    schema: str,
    open_resource: Callable[[int], Any] | None = None,
) -> DataFrame:
    """Apply ``fn(resource, batch)`` to Arrow batches with one resource per task.

    ``open_resource(partition_id)`` runs once per task before the first
    batch and the resource's ``close()`` runs after the last, also when
    ``fn`` raises. Arrow keeps 64-bit integers exact; nothing is converted
    through pandas.
    """
    opener = open_resource or _Resource

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        resource = opener(ctx.partitionId() if ctx else 0)
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            resource.close()

    return df.mapInArrow(run, schema)


def event_time_batch(resource: Any, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Map a click batch to ``seq, ts_ms`` (the per-task resource only counts rows)."""
    if hasattr(resource, "rows"):
        resource.rows += batch.num_rows
    return pa.RecordBatch.from_arrays(
        [batch.column("seq"), batch.column("ts_ms")], names=["seq", "ts_ms"]
    )


def tag_union(frames: Sequence[tuple[str, DataFrame]], cols: Sequence[str], tag: str = "source") -> DataFrame:
    """Union several inputs of one record type, keeping duplicates, with a source tag."""
    parts = [df.select(F.lit(name).alias(tag), *cols) for name, df in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
