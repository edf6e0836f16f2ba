"""Event-time window aggregates: counts, distinct users, early firings, top-n.

Windows are half-open, epoch-aligned ``[start, end)`` ranges of epoch
milliseconds. Every aggregate is a ``groupBy`` with partial aggregation
before the shuffle, so a hot user or url costs one pre-aggregated row per
task rather than all of its rows in one task. Outputs carry
``window_start``/``window_end`` as timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.time import DAY, ms_to_ts, sliding_starts_ms, window_start_ms


def with_window(
    df: DataFrame, ts_col: str, size_ms: int, slide_ms: int | None = None, name: str = "_ws"
) -> DataFrame:
    """Add the start (epoch ms) of each window holding the row; sliding windows fan out."""
    if slide_ms is None or slide_ms == size_ms:
        return df.withColumn(name, window_start_ms(ts_col, size_ms))
    return df.withColumn(name, F.explode(sliding_starts_ms(ts_col, size_ms, slide_ms)))


def bounds(start_ms: Column | str, size_ms: int) -> list[Column]:
    s = F.col(start_ms) if isinstance(start_ms, str) else start_ms
    return [ms_to_ts(s).alias("window_start"), ms_to_ts(s + F.lit(size_ms)).alias("window_end")]


def window_count(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    size_ms: int,
    slide_ms: int | None = None,
    count_col: Column | None = None,
) -> DataFrame:
    """Rows (or non-null ``count_col`` values) per key and window: ``keys, window_start, window_end, cnt``.

    For sliding windows the rows are first counted per ``slide``-sized pane
    and only the pane counts fan out to the ``size / slide`` windows, so the
    fan-out works on pre-aggregated rows rather than raw clicks.
    """
    counted = F.count(count_col) if count_col is not None else F.count(F.lit(1))
    if slide_ms is None or slide_ms == size_ms:
        agg = with_window(df, ts_col, size_ms).groupBy(*keys, "_ws").agg(counted.alias("cnt"))
    else:
        panes = (
            with_window(df, ts_col, slide_ms, None, "_pane")
            .groupBy(*keys, "_pane")
            .agg(counted.alias("_c"))
        )
        agg = (
            with_window(panes, "_pane", size_ms, slide_ms)
            .groupBy(*keys, "_ws")
            .agg(F.sum("_c").alias("cnt"))
        )
    return agg.select(*keys, *bounds("_ws", size_ms), F.col("cnt").cast("bigint"))


def window_pv_uv(
    df: DataFrame, user_col: str, ts_col: str, size_ms: int, slide_ms: int | None = None
) -> DataFrame:
    """Per window: ``pv`` rows, ``uv`` distinct users (exact) and ``pv_per_uv``.

    Clicks are first counted per pane (as long as the slide) and user. A window
    counts a user in the first of its panes that has the user. So each pane
    only needs to know how many of its windows meet a user there first, which
    the user's pane before tells, and no row per user fans out to the windows.
    To find the pane before, a user's panes are looked at day by day, those near
    the end of a day on the next one too.
    """
    pane_ms = slide_ms or size_ms
    per_user = (
        with_window(df, ts_col, pane_ms, None, "_pane")
        .groupBy("_pane", user_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    if pane_ms == size_ms:
        out = per_user.groupBy(F.col("_pane").alias("_ws")).agg(
            F.sum("_c").cast("bigint").alias("pv"), F.count(F.lit(1)).cast("bigint").alias("uv")
        )
    else:
        day, last_day = F.floor(F.col("_pane") / DAY), F.floor((F.col("_pane") + size_ms - 1) / DAY)
        by_day = per_user.withColumn("_day", F.explode(F.sequence(day, last_day)))
        before = F.lag("_pane").over(Window.partitionBy(user_col, "_day").orderBy("_pane"))
        panes = (
            by_day.withColumn("_new_ms", F.least(F.col("_pane") - before, F.lit(size_ms)))
            .where(F.col("_day") == day)
            .groupBy("_pane", F.coalesce("_new_ms", F.lit(size_ms)).alias("_new_ms"))
            .agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_users"))
        )
        is_first = F.col("_pane") - F.col("_ws") < F.col("_new_ms")
        out = with_window(panes, "_pane", size_ms, slide_ms).groupBy("_ws").agg(
            F.sum("_c").cast("bigint").alias("pv"), F.sum(F.when(is_first, F.col("_users"))).cast("bigint").alias("uv")
        )
    return out.select(
        *bounds("_ws", size_ms),
        "pv",
        "uv",
        (F.col("pv").cast("double") / F.col("uv").cast("double")).alias("pv_per_uv"),
    )


def window_distinct(
    df: DataFrame,
    keys: Sequence[str],
    distinct_col: str,
    ts_col: str,
    size_ms: int,
    name: str = "uv",
) -> DataFrame:
    """Exact distinct ``distinct_col`` per key and tumbling window, in two aggregation steps."""
    pairs = with_window(df, ts_col, size_ms).select(*keys, "_ws", distinct_col).distinct()
    out = pairs.groupBy(*keys, "_ws").agg(F.count(F.lit(1)).cast("bigint").alias(name))
    return out.select(*keys, *bounds("_ws", size_ms), name)


def _tick_offsets(size_ms: int, tick_ms: int) -> list[int]:
    """Ticks of a window, from its start: every ``tick_ms`` below its end, and its last millisecond."""
    return [*range(0, size_ms - 1, tick_ms), size_ms - 1]


def clicks_per_tick(df: DataFrame, key: str, ts_col: str, size_ms: int, tick_ms: int) -> DataFrame:
    """``(key, _ws, _t, _c)``: rows per key and window, at the index of the first tick at or after them.

    Counts of the same key, window and tick may be added up, also over parts of the input.
    """
    offsets = _tick_offsets(size_ms, tick_ms)
    last = len(offsets) - 1
    d = F.col(ts_col) - F.col("_ws")
    # Index of the first tick offset >= d; offsets are sorted ascending.
    first_tick = F.lit(last)
    for i in range(last - 1, -1, -1):
        first_tick = F.when(d <= F.lit(offsets[i]), F.lit(i)).otherwise(first_tick)
    return (
        with_window(df, ts_col, size_ms)
        .withColumn("_t", first_tick)
        .groupBy(key, "_ws", "_t")
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def counts_at_ticks(per_tick: DataFrame, key: str, size_ms: int, tick_ms: int) -> DataFrame:
    """The cumulative count of each window of ``clicks_per_tick`` at each of its ticks.

    A window has at most ``size/tick + 1`` counts. They are added up along the
    window, and each sum is repeated up to the next tick that adds to it, so
    nothing is shuffled or summed per output row.
    """
    offsets = _tick_offsets(size_ms, tick_ms)
    in_window = Window.partitionBy(key, "_ws").orderBy("_t")
    totals = per_tick.select(
        key, "_ws", "_t",
        F.sum("_c").over(in_window).cast("bigint").alias("cnt"),
        F.lead("_t", 1, len(offsets)).over(in_window).alias("_next"),
    ).withColumn("_k", F.explode(F.sequence("_t", F.col("_next") - 1)))
    offs = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    return totals.select(
        key,
        *bounds("_ws", size_ms),
        (F.col("_ws") + F.element_at(offs, F.col("_k") + 1)).alias("tick_ms"),
        "cnt",
    )


def early_firing_count(
    df: DataFrame, key: str, ts_col: str, size_ms: int, tick_ms: int
) -> DataFrame:
    """Cumulative count of each key's open window at every tick, without purging.

    Ticks of a window are ``start + k * tick_ms`` below ``end`` plus
    ``end - 1``. Each row is counted once, at the first tick at or after it.
    """
    return counts_at_ticks(clicks_per_tick(df, key, ts_col, size_ms, tick_ms), key, size_ms, tick_ms)


def top_n(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_name: str = "rank_no",
) -> DataFrame:
    """The first ``n`` rows per partition in ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark insert a per-task group limit before the
    shuffle, so only ``n`` rows per group and task cross the network.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return (
        df.withColumn(rank_name, F.row_number().over(w))
        .where(F.col(rank_name) <= F.lit(n))
    )
