"""Watermark traces and lateness audits over an event log in arrival order.

A bounded-disorder watermark is the greatest event time seen so far minus
an allowance (and minus 1 ms, so a row exactly ``delay`` behind the maximum
is still on time). Spark's streaming watermark advances only between
micro-batches; for audits and for exact per-row lateness rules, the batch
form here computes the watermark every row sees, as a running maximum along
the arrival order (``seq``). The running maximum is a split scan
(``scan.running``), so no global order lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.scan import Agg, running


def running_max_time(
    df: DataFrame,
    ts_col: str,
    order: Sequence[str] = ("seq",),
    name: str = "_max_ts",
    exclusive: bool = True,
    keys: Sequence[str] = (),
    **kw,
) -> DataFrame:
    """Greatest ``ts_col`` among the rows before (or up to) each row in ``order``."""
    return running(df, list(keys), list(order), [Agg(name, "max", F.col(ts_col))], exclusive=exclusive, **kw)


def bounded_disorder(
    df: DataFrame,
    ts_col: str = "ts_ms",
    delay_ms: int = 0,
    order: Sequence[str] = ("seq",),
    name: str = "wm_ms",
    **kw,
) -> DataFrame:
    """Add the watermark each row sees: max earlier event time - delay - 1 (null first)."""
    out = running_max_time(df, ts_col, order, "_max_ts", exclusive=True, **kw)
    return out.withColumn(name, F.col("_max_ts") - F.lit(delay_ms + 1)).drop("_max_ts")


def lateness(
    wm: Column, window_end_ms: Column, allowed_ms: int = 0
) -> Column:
    """``on_time`` if the window is still open for the watermark, ``late`` within the
    allowed lateness, otherwise ``too_late``. A null watermark is on time."""
    last = window_end_ms - F.lit(1)
    return (
        F.when(wm.isNull() | (wm < last), F.lit("on_time"))
        .when(wm >= last + F.lit(allowed_ms), F.lit("too_late"))
        .otherwise(F.lit("late"))
    )


def record_highs(df: DataFrame, ts_col: str, order_col: str = "seq", **kw) -> DataFrame:
    """Rows that raise the running maximum of ``ts_col``: ``value`` and their ``order_col``.

    The watermark trace only changes at these rows, so "the first row whose
    watermark reaches x" is the first record high at or above ``x + delay + 1``.
    """
    prior = running_max_time(df, ts_col, [order_col], "_prior", exclusive=True, **kw)
    return prior.where(F.col("_prior").isNull() | (F.col(ts_col) > F.col("_prior"))).select(
        F.col(ts_col).alias("value"), F.col(order_col).alias("at")
    )


def first_reaching(
    highs: DataFrame, thresholds: DataFrame, threshold_col: str, keys: Sequence[str] = (), **kw
) -> DataFrame:
    """For each distinct threshold (per key), the first record high with ``value >= threshold``.

    ``highs`` holds ``keys, value, at`` with ``value`` increasing along ``at``;
    returns ``keys, threshold_col, reach_value, reach_at`` (nulls when no
    record reaches it). This is an as-of lookup: both sides are merged into
    one value order per key and a running minimum is taken from the top
    down, so it is a split scan rather than a range join. Callers join the
    result back on the keys and threshold.
    """
    keys = list(keys)
    points = highs.select(
        *keys,
        F.col("value").alias("_v"),
        F.lit(1).alias("_kind"),
        F.struct(F.col("value").cast("bigint").alias("value"), F.col("at").cast("bigint").alias("at")).alias("_p"),
    )
    asks = thresholds.select(*keys, F.col(threshold_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    asks = asks.select(
        *keys, "_v", F.lit(0).alias("_kind"), F.lit(None).cast("struct<value:bigint,at:bigint>").alias("_p")
    )
    found = running(
        points.unionByName(asks),
        keys,
        ["_v", "_kind"],
        [Agg("_hit", "min", F.col("_p"))],
        descending=True,
        **kw,
    ).where(F.col("_kind") == 0)
    return found.select(
        *keys,
        F.col("_v").alias(threshold_col),
        F.col("_hit.value").alias("reach_value"),
        F.col("_hit.at").alias("reach_at"),
    )
