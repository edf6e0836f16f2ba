"""Previous and next rows of a key without putting a hot key in one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` hold a whole key in one
task. That plain window is used only when no key has more than
``rows_per_bucket`` rows. Otherwise every row first gets its rank within its
key (a balanced ``running`` count), then each row is sent to the anchors it
is a neighbour of, ``(key, rank - offset)``, and one group per
``(key, rank)`` collects the row and its neighbours. Groups hold at most
``len(offsets) + 1`` rows and the shuffle key includes the rank, so a hot
key spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.scan import key_sizes, rows_per_bucket, running_rank


def _suffix(off: int) -> str:
    return f"prev{-off}" if off < 0 else f"next{off}"


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    offsets: Sequence[int],
    payload: Sequence[str],
    *,
    rank_col: str = "rank_no",
    distinct: bool = False,
    rows_per_bucket_override: int | None = None,
) -> DataFrame:
    """Add a struct column ``prev1``/``next2``/... per offset holding ``payload`` of that row.

    A missing neighbour gives a null struct. The result also carries
    ``rank_col``, the 1-based position of the row within its key. With
    ``distinct=True`` rows equal in the keys and ``order`` are copies of one
    row and only one is kept, inside the same window partition (for inputs
    whose copy groups are small; see ``scan.running``).
    """
    keys = list(keys)
    offsets = [o for o in offsets if o != 0]
    rpb = rows_per_bucket(df, rows_per_bucket_override)
    if key_sizes(df, keys)[0] <= rpb:
        # No key is large: one window gives the rank and the neighbours.
        w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
        if distinct:
            ident = F.struct(*[F.col(c) for c in order])
            first = F.coalesce(F.lag(ident).over(w) != ident, F.lit(True))
            df = df.withColumn("_first", first).where(F.col("_first")).drop("_first")
        pay = F.struct(*[F.col(c) for c in payload])
        return df.select(
            *df.columns,
            F.row_number().over(w).cast("bigint").alias(rank_col),
            *[
                (F.lag(pay, -off) if off < 0 else F.lead(pay, off)).over(w).alias(_suffix(off))
                for off in offsets
            ],
        )
    ranked = running_rank(
        df, keys, order, rank_col, distinct=distinct, rows_per_bucket_override=rows_per_bucket_override
    )
    cols = ranked.columns
    roles = [0, *offsets]
    # Row at rank r is neighbour `off` of the anchor at rank r - off.
    fanned = ranked.select(
        *[F.col(k) for k in keys],
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(off).alias("role"),
                        (F.col(rank_col) - F.lit(off)).alias("anchor"),
                    )
                    for off in roles
                ]
            )
        ).alias("_r"),
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
        F.struct(*[F.col(c) for c in payload]).alias("_pay"),
    ).select(*keys, F.col("_r.role").alias("_role"), F.col("_r.anchor").alias("_anchor"), "_row", "_pay")
    grouped = fanned.groupBy(*keys, "_anchor").agg(
        F.max(F.when(F.col("_role") == 0, F.col("_row"))).alias("_self"),
        *[F.max(F.when(F.col("_role") == off, F.col("_pay"))).alias(_suffix(off)) for off in offsets],
    )
    return grouped.where(F.col("_self").isNotNull()).select(
        *[F.col(f"_self.{c}").alias(c) for c in cols], *[_suffix(off) for off in offsets]
    )
