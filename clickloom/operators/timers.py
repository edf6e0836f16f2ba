"""Timer-driven reports written as batch plans.

A keyed timer fires once per key and time, so the follow-ups of a log are
the distinct ``(key, time + delay)`` pairs; a periodic report counts the
key's rows up to its firing time. On streams the same logic runs in
``transformWithStateInPandas`` timers; in batch the end of input fires
every timer.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.watermarks import bounded_disorder
from clickloom.session import checkpointed, ensure_checkpoint_dir, stored


def followups(
    df: DataFrame,
    key: str,
    at: Column,
    delay: Column,
    arrival_cols: list[Column],
    timer_cols: list[Column],
) -> DataFrame:
    """Arrival rows plus one ``timer`` row per distinct ``(key, at + delay)``.

    ``arrival_cols`` and ``timer_cols`` are the output columns of each kind,
    in the same order and with the same names.
    """
    arrivals = df.select(F.lit("arrival").alias("kind"), *arrival_cols)
    timers = (
        df.select(F.col(key).alias("_key"), (at + delay).alias("_fire"))
        .distinct()
        .select(F.lit("timer").alias("kind"), *timer_cols)
    )
    return arrivals.unionByName(timers)


def event_time_followups(clicks: DataFrame, delay_ms: int = 10_000, **kw) -> DataFrame:
    """Each click with the watermark it sees (ordered input: max earlier time - 1),
    plus one timer per user and ``ts_ms + delay_ms``."""
    traced = bounded_disorder(clicks, "ts_ms", 0, name="wm_ms", **kw)
    return followups(
        traced,
        "user",
        F.col("ts_ms"),
        F.lit(delay_ms),
        [F.col("seq"), F.col("user"), F.col("ts_ms"), F.col("wm_ms")],
        [
            F.lit(None).cast("bigint").alias("seq"),
            F.col("_key").alias("user"),
            F.col("_fire").cast("bigint").alias("ts_ms"),
            F.lit(None).cast("bigint").alias("wm_ms"),
        ],
    )


def processing_time_followups(rows: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Each row on arrival plus one timer per user and ``arrival_ts + delay``."""
    return followups(
        rows,
        "user",
        F.col("arrival_ts"),
        F.make_dt_interval(secs=F.lit(delay_seconds)),
        [F.col("seq"), F.col("user"), F.col("arrival_ts").alias("at_ts")],
        [
            F.lit(None).cast("bigint").alias("seq"),
            F.col("_key").alias("user"),
            F.col("_fire").alias("at_ts"),
        ],
    )


def periodic_report(clicks: DataFrame, period_ms: int = 10_000) -> DataFrame:
    """Per user, the cumulative count ``period_ms`` after the user's first click.

    ``first_ts`` is the event time of the user's smallest ``seq``; the count
    covers all the user's clicks with ``ts_ms <= first_ts + period_ms``,
    whatever their arrival order. Clicks are first counted per user and slot
    of ``period_ms``. Whole slots before the report are added up from those
    counts; single clicks are compared only in the slot of the report, found
    by user and slot. So no task holds all clicks of a busy user.
    """
    def slot(at: str) -> Column:
        return F.col(at) - F.pmod(F.col(at), F.lit(period_ms))

    timed = clicks.select("user", "seq", "ts_ms", slot("ts_ms").alias("slot"))
    slots = timed.groupBy("user", "slot").agg(
        F.count(F.lit(1)).alias("cnt"), F.min_by("ts_ms", "seq").alias("ts_ms"), F.min("seq").alias("seq")
    )
    fires = (
        slots.where(F.col("user").isNotNull())
        .groupBy("user")
        .agg((F.min_by("ts_ms", "seq") + F.lit(period_ms)).alias("fire_ts_ms"))
        .withColumn("fire_slot", slot("fire_ts_ms"))
    )
    before = slots.select("user", "slot", "cnt").join(fires, "user").select(
        "user", "fire_ts_ms", F.when(F.col("slot") < F.col("fire_slot"), F.col("cnt")).otherwise(0).alias("cnt")
    )
    within = (
        timed.join(fires.withColumnRenamed("fire_slot", "slot"), ["user", "slot"])
        .where(F.col("ts_ms") <= F.col("fire_ts_ms"))
        .select("user", "fire_ts_ms", F.lit(1).alias("cnt"))
    )
    return before.unionByName(within).groupBy("user", "fire_ts_ms").agg(F.sum("cnt").alias("cnt"))


def _rearm_fires(ts_in_seq_order: np.ndarray, period_ms: int) -> tuple[np.ndarray, np.ndarray]:
    """Firing times and counts of one user's re-armed report (vectorised walk)."""
    if len(ts_in_seq_order) == 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    prior = np.maximum.accumulate(ts_in_seq_order)
    is_high = np.ones(len(ts_in_seq_order), dtype=bool)
    is_high[1:] = ts_in_seq_order[1:] > prior[:-1]
    highs = ts_in_seq_order[is_high]  # strictly increasing
    fires = []
    i = 0
    while i < len(highs):
        fire = int(highs[i]) + period_ms
        fires.append(fire)
        i = int(np.searchsorted(highs, fire, side="right"))
    fires_arr = np.asarray(fires, dtype=np.int64)
    counts = np.searchsorted(np.sort(ts_in_seq_order), fires_arr, side="right").astype(np.int64)
    return fires_arr, counts


def rearmed_report(clicks: DataFrame, period_ms: int = 10_000, **kw) -> DataFrame:
    """Per user, a report every period, re-armed by the first click after each report.

    The user's first click (smallest ``seq``) arms a timer at ``ts + period``;
    walking on in ``seq`` order, the first click with a later event time
    than the armed timer re-arms it at its own ``ts + period``. Each firing
    reports the user's clicks with ``ts_ms`` at or below it.

    Only clicks that raise the user's running maximum event time can re-arm
    (the armed time is never below that maximum), and those record highs
    increase along ``seq``; over them the next re-arm after one at ``v`` is
    the first record above ``v + period``. Users with at most
    ``rows_per_bucket`` clicks are walked that way, vectorised with numpy. Users above it are never put
    in one group: their next-re-arm links come from an as-of lookup (a split
    scan) and the chain from the first click from pointer doubling, about
    ``log2(chain length)`` rounds of joins on ``(user, record)``. The
    bounded users are hash-partitioned and sorted by ``(user, seq)`` so one
    pass over each partition walks all of its users.
    """
    from clickloom.operators.scan import rows_per_bucket

    rpb = rows_per_bucket(clicks, kw.get("rows_per_bucket_override"))
    # Read to find busy users, and for each way to walk.
    rows = stored(clicks.select("user", "seq", "ts_ms"), "clicks")
    hot = checkpointed(rows.groupBy("user").count().where(F.col("count") > rpb).select("user"))
    schema = "user string, fire_ts_ms bigint, cnt bigint"

    def walk_users(batches):
        """Rows arrive sorted by (user, seq); a user may span batches, so the
        last user of a batch is carried into the next one."""
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf["user"].iloc[-1]
            done = pdf["user"] != last
            carry = pdf[~done]
            out = _walk_frame(pdf[done], period_ms)
            if len(out):
                yield out
        if carry is not None and len(carry):
            yield _walk_frame(carry, period_ms)

    def by_user(df: DataFrame) -> DataFrame:
        n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        laid = df.repartition(int(n), "user").sortWithinPartitions("user", "seq")
        return laid.mapInPandas(walk_users, schema)

    if hot.isEmpty():
        return by_user(rows)
    small = by_user(rows.join(hot, "user", "left_anti"))
    big = _rearm_by_doubling(rows.join(hot, "user", "left_semi"), period_ms, **kw)
    return small.unionByName(big)


def _walk_frame(pdf: pd.DataFrame, period_ms: int) -> pd.DataFrame:
    """Walk every user of a frame sorted by (user, seq)."""
    users, fires, counts = [], [], []
    values = pdf["ts_ms"].to_numpy(dtype=np.int64)
    names = pdf["user"].to_numpy()
    if len(names) == 0:
        return pd.DataFrame({"user": [], "fire_ts_ms": [], "cnt": []}).astype({"fire_ts_ms": "int64", "cnt": "int64"})
    starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
    ends = np.r_[starts[1:], len(names)]
    for a, b in zip(starts, ends):
        f, c = _rearm_fires(values[a:b], period_ms)
        users.extend([names[a]] * len(f))
        fires.append(f)
        counts.append(c)
    return pd.DataFrame(
        {"user": users, "fire_ts_ms": np.concatenate(fires), "cnt": np.concatenate(counts)}
    )


def _rearm_by_doubling(clicks: DataFrame, period_ms: int, **kw) -> DataFrame:
    from clickloom.operators.scan import Agg, running
    from clickloom.operators.watermarks import first_reaching

    ensure_checkpoint_dir(clicks.sparkSession)
    prior = running(clicks, ["user"], ["seq"], [Agg("_prior", "max", F.col("ts_ms"))], exclusive=True, **kw)
    highs = prior.where(F.col("_prior").isNull() | (F.col("ts_ms") > F.col("_prior"))).select(
        "user", F.col("ts_ms").alias("value"), F.col("seq").alias("at")
    ).checkpoint()
    asks = highs.select("user", (F.col("value") + F.lit(period_ms + 1)).alias("_t"))
    nxt = first_reaching(highs, asks, "_t", ["user"], **kw)
    jumps = (
        highs.withColumn("_t", F.col("value") + F.lit(period_ms + 1))
        .join(nxt, ["user", "_t"], "left")
        .select("user", "at", F.col("reach_at").alias("to"))
        .where(F.col("to").isNotNull())
        .checkpoint()
    )
    # steps[0..j] hold the re-arms at steps 0 .. 2^j - 1; jumps maps a record 2^j re-arms ahead.
    steps = [highs.groupBy("user").agg(F.min("at").alias("at")).checkpoint()]
    while True:
        chain = reduce(DataFrame.unionByName, steps)
        step = chain.join(jumps, ["user", "at"]).select("user", F.col("to").alias("at")).checkpoint()
        if step.isEmpty():
            break
        steps.append(step)
        a, b = jumps.alias("a"), jumps.alias("b")
        jumps = (
            a.join(b, (F.col("a.user") == F.col("b.user")) & (F.col("a.to") == F.col("b.at")))
            .select(F.col("a.user").alias("user"), F.col("a.at").alias("at"), F.col("b.to").alias("to"))
            .checkpoint()
        )
    chain = reduce(DataFrame.unionByName, steps)
    fires = chain.join(highs, ["user", "at"]).select("user", (F.col("value") + F.lit(period_ms)).alias("_v"))
    merged = clicks.select("user", F.col("ts_ms").alias("_v"), F.lit(0).alias("_kind")).unionByName(
        fires.withColumn("_kind", F.lit(1))
    )
    is_click = F.when(F.col("_kind") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    counted = running(merged, ["user"], ["_v", "_kind"], [Agg("cnt", "sum", is_click)], **kw)
    return counted.where(F.col("_kind") == 1).select("user", F.col("_v").alias("fire_ts_ms"), "cnt")
