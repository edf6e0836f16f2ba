"""Event patterns per key: n successive matches, n adjacent matches, followed-by.

Patterns are matched per key in ``(ts_ms, seq)`` order and matches may
overlap. Instead of an automaton walking each key in one task, every
pattern is reduced to ranks and neighbours (``with_neighbors``) or to a
running aggregate in reverse order (``scan.running``), both of which split
hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.neighbors import with_neighbors
from clickloom.operators.scan import Agg, running


def successive(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    payload: Sequence[str],
    **kw,
) -> DataFrame:
    """Every run of ``n`` successive rows per key (rows already filtered to the event).

    Returns the first row's columns and, for ``k = 1..n-1``, a struct
    ``next<k>`` with ``payload`` of the k-th following row. With other
    events filtered out first this is "times(n)" (others may come between);
    with all events kept and a condition checked on each step it is
    "next(...)" strictness.
    """
    offsets = list(range(1, n))
    nb = with_neighbors(df, keys, order, offsets, payload, **kw)
    complete = F.lit(True)
    for k in offsets:
        complete = complete & F.col(f"next{k}").isNotNull()
    return nb.where(complete)


def consecutive(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    condition: Column,
    n: int,
    payload: Sequence[str],
    **kw,
) -> DataFrame:
    """Every ``n`` adjacent rows per key (no other row between) that all satisfy ``condition``."""
    flagged = df.withColumn("_hit", condition)
    runs = successive(flagged, keys, order, n, [*payload, "_hit"], **kw)
    ok = F.col("_hit")
    for k in range(1, n):
        ok = ok & F.col(f"next{k}._hit")
    return runs.where(ok).drop("_hit")


def followed_by(
    df: DataFrame,
    key: str,
    is_start: Column,
    is_end: Column,
    within_ms: int,
    ts_col: str = "ts_ms",
    seq_col: str = "seq",
    **kw,
) -> DataFrame:
    """Each start row with the first end row after it in ``(ts, seq)`` order, and a status.

    ``end_seq``/``end_ts`` is the first later end row, if any, found as a
    running minimum of ``struct(ts, seq)`` over end rows taken in reverse
    order. ``status`` is ``matched`` when it exists and came less than
    ``within_ms`` after the start, else ``timeout`` (a gap equal to
    ``within_ms`` times out). One end row may complete several starts.
    """
    flagged = df.withColumn("_start", is_start).withColumn(
        "_endv", F.when(is_end, F.struct(F.col(ts_col).alias("ts"), F.col(seq_col).alias("seq")))
    )
    scanned = running(
        flagged,
        [key],
        [ts_col, seq_col],
        [Agg("_next", "min", F.col("_endv"))],
        exclusive=True,
        descending=True,
        **kw,
    )
    starts = scanned.where(F.col("_start"))
    matched = F.col("_next").isNotNull() & (F.col("_next.ts") - F.col(ts_col) < F.lit(within_ms))
    return starts.select(
        *[c for c in df.columns],
        F.when(matched, F.lit("matched")).otherwise(F.lit("timeout")).alias("status"),
        F.when(matched, F.col("_next.seq")).alias("end_seq"),
        F.when(matched, F.col("_next.ts")).alias("end_ts"),
    )
