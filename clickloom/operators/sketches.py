"""Approximate distinct counts and heavy hitters with bounded state.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): the
aggregation buffer is a sketch of at most ``2^lg_k`` registers, partial
sketches merge before the shuffle, and the sketch can be stored and merged
later (``hll_union_agg``) to roll hours up into days. With ``lg_k = 14`` the
relative standard error is about 0.8%, so a 5% error bound is about six
standard errors; small groups stay in the sketch's exact list mode.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.time import DAY, HOUR, window_start_ms

DEFAULT_LG_K = 14


def approx_distinct(
    df: DataFrame, group: Sequence[Column], value: str, lg_k: int = DEFAULT_LG_K, name: str = "uv_est"
) -> DataFrame:
    """Estimated distinct ``value`` per group, from mergeable HLL sketches."""
    return df.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("bigint").alias(name)
    )


def sketch_distinct(df: DataFrame, group: Sequence[Column], value: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """The HLL sketch per group (``sketch`` binary), for storing and later union."""
    return df.groupBy(*group).agg(F.hll_sketch_agg(F.col(value), lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, group: Sequence[Column], name: str = "uv_est") -> DataFrame:
    """Roll stored sketches up to coarser groups and estimate."""
    return sketches.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias(name)
    )


def heavy_hitters(df: DataFrame, group: Column, item: str, share: float, tracked: int = 10_000) -> DataFrame:
    """Items holding at least ``share`` of their group's rows: ``_group, item, cnt_est``.

    Each group keeps a frequent-items sketch of ``tracked`` items, however
    many items it has, in the same pass that counts its rows. A count is
    never too low, and too high by at most ``3.5 / tracked`` of the group's
    rows, so no heavy item is missed.
    """
    top = F.expr(f"approx_top_k(`{item}`, {min(tracked, math.ceil(2 / share))}, {tracked})")
    sketched = df.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_pv"), top.alias("_top"))
    return (
        sketched.select("_group", "_pv", F.inline("_top").alias(item, "cnt_est"))
        .where(F.col("cnt_est") >= F.lit(share) * F.col("_pv"))
        .select("_group", item, "cnt_est")
    )


def roll_up_hours(hourly: DataFrame, hour_ms: str = "_h", name: str = "uv_est") -> DataFrame:
    """Estimates per hour, per UTC day and over the whole span from one sketch per hour.

    ``hourly`` holds ``hour_ms`` (epoch ms of the hour start) and ``sketch``.
    Hours nest in days, so one ``rollup(day, hour)`` produces all three
    levels in a single aggregation whose input is one row per hour, however
    many clicks lie behind it. Returns ``level`` (``hour``, ``day``, ``all``),
    ``_start_ms``, ``_end_ms`` (half-open) and the estimate.
    """
    g = hourly.withColumn("_d", window_start_ms(hour_ms, DAY))
    r = g.rollup("_d", hour_ms).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias(name),
        F.min(hour_ms).alias("_lo"),
        F.max(hour_ms).alias("_hi"),
        F.grouping_id().alias("_gid"),
    )
    gid = F.col("_gid")
    return r.select(
        F.when(gid == 0, "hour").when(gid == 1, "day").otherwise("all").alias("level"),
        F.when(gid == 0, F.col(hour_ms)).when(gid == 1, F.col("_d")).otherwise(F.col("_lo")).alias("_start_ms"),
        F.when(gid == 0, F.col(hour_ms) + HOUR)
        .when(gid == 1, F.col("_d") + DAY)
        .otherwise(F.col("_hi") + HOUR)
        .alias("_end_ms"),
        name,
    )
