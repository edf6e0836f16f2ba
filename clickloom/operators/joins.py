"""Stream-style joins expressed as batch joins Catalyst can plan.

All joins have an equality key. Time conditions are folded into the key
where possible (window start, time bucket), which both narrows the join and
spreads a hot user over many join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.time import window_start_ms
from clickloom.operators.neighbors import with_neighbors
from clickloom.operators.scan import Agg, running


def window_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    size_ms: int,
) -> DataFrame:
    """Inner join of rows with equal keys in the same tumbling window.

    Returns both inputs' columns (right columns must not clash) plus
    ``_ws``, the shared window start in epoch ms.
    """
    lw = left.withColumn("_ws", window_start_ms(left_ts, size_ms))
    rw = right.withColumn("_rws", window_start_ms(right_ts, size_ms))
    return lw.join(
        rw, (lw[left_key] == rw[right_key]) & (lw["_ws"] == rw["_rws"]), "inner"
    ).drop("_rws")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    lower_ms: int,
    upper_ms: int,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper``.

    The right side is put in time buckets of ``bucket_ms`` (default: the
    interval length); each left row is fanned out to the few buckets its
    interval touches, and the join key is ``(key, bucket)``. A right row
    lies in exactly one bucket, so each pair is found exactly once, and a
    user with many clicks is spread over many join keys instead of one.
    """
    if upper_ms < lower_ms:
        raise ValueError("upper bound below lower bound")
    bucket = bucket_ms or max(upper_ms - lower_ms, 1)
    lo = F.floor((F.col(left_ts) + F.lit(lower_ms)) / F.lit(bucket)).cast("bigint")
    hi = F.floor((F.col(left_ts) + F.lit(upper_ms)) / F.lit(bucket)).cast("bigint")
    lb = left.withColumn("_bk", F.explode(F.sequence(lo, hi)))
    rb = right.withColumn("_rbk", F.floor(F.col(right_ts) / F.lit(bucket)).cast("bigint"))
    cond = (
        (lb[left_key] == rb[right_key])
        & (lb["_bk"] == rb["_rbk"])
        & (rb[right_ts] >= lb[left_ts] + F.lit(lower_ms))
        & (rb[right_ts] <= lb[left_ts] + F.lit(upper_ms))
    )
    return lb.join(rb, cond, "inner").drop("_bk", "_rbk")


def history_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every pair of rows with equal keys, whatever their times (inner equi-join)."""
    return left.join(right, key, "inner")


def reconcile(
    events: DataFrame,
    key: str = "order_id",
    side_col: str = "side",
    left_side: str = "app",
    right_side: str = "gateway",
    tolerance_ms: int = 5000,
    **kw,
) -> DataFrame:
    """One-to-one matching of two sides per key, with at most one pending row.

    ``events`` holds ``key, side, seq, ts_ms`` for both sides. Per key, rows
    are walked by ``(ts_ms, side, seq)`` with the left side first on equal
    times. A pending row more than ``tolerance_ms`` older than the current
    row is reported alone; an opposite-side row within the tolerance makes a
    matched pair; a same-side row replaces it, which reports it as
    ``superseded``. Rows still pending at the end are reported alone.

    The walk needs no per-key loop. A row pairs with its predecessor exactly
    when the predecessor is pending, on the other side and within the
    tolerance. A row is pending after its step unless it paired, so inside a
    run of rows that each could pair with their predecessor, rows alternate
    pending / paired from the run's first row. Run starts come from a
    running maximum; neighbours come from ``with_neighbors``; both split hot
    keys across tasks.

    Output: ``key, status, <left>_seq, <right>_seq`` with status
    ``matched``, ``superseded``, ``<left>_only`` or ``<right>_only``.
    """
    side_rank = F.when(F.col(side_col) == F.lit(left_side), F.lit(0)).otherwise(F.lit(1))
    rows = events.select(key, side_col, "seq", "ts_ms").withColumn("_sr", side_rank)
    order = ["ts_ms", "_sr", "seq"]
    nb = with_neighbors(rows, [key], order, [-1, 1], ["seq", "ts_ms", "_sr"], **kw)

    def pairs(prev_ts, prev_sr, ts, sr):
        return (ts - prev_ts <= F.lit(tolerance_ms)) & (prev_sr != sr)

    can_pair = F.coalesce(
        pairs(F.col("prev1.ts_ms"), F.col("prev1._sr"), F.col("ts_ms"), F.col("_sr")), F.lit(False)
    )
    runs = running(
        nb.withColumn("_start", F.when(~can_pair, F.col("rank_no"))),
        [key],
        ["rank_no"],
        [Agg("_run_start", "max", F.col("_start"))],
        **kw,
    )
    pending = F.pmod(F.col("rank_no") - F.col("_run_start"), F.lit(2)) == 0
    nxt_close = F.col("next1.ts_ms") - F.col("ts_ms") <= F.lit(tolerance_ms)
    nxt_pairs = F.coalesce(
        nxt_close & (F.col("next1._sr") != F.col("_sr")), F.lit(False)
    )
    left_seq = f"{left_side}_seq"
    right_seq = f"{right_side}_seq"
    alone = F.when(F.col("_sr") == 0, F.lit(f"{left_side}_only")).otherwise(F.lit(f"{right_side}_only"))
    status = (
        F.when(~pending, F.lit("matched"))
        .when(nxt_pairs, F.lit(None))
        .when(F.col("next1").isNotNull() & nxt_close, F.lit("superseded"))
        .otherwise(alone)
    )
    mine = F.col("seq")
    theirs = F.col("prev1.seq")
    out = runs.withColumn("status", status).where(F.col("status").isNotNull())
    is_left = F.col("_sr") == 0
    return out.select(
        F.col(key),
        F.col("status"),
        F.when(F.col("status") == "matched", F.when(is_left, mine).otherwise(theirs))
        .when(is_left, mine)
        .alias(left_seq),
        F.when(F.col("status") == "matched", F.when(is_left, theirs).otherwise(mine))
        .when(~is_left, mine)
        .alias(right_seq),
    )
