"""Per-key running aggregates that emit one updated result per input row.

Each is the "running" form of a keyed aggregate: after every row, the value
of the aggregate over the key's rows so far. They are built on
``scan.running`` so a hot key is split across tasks. The "final" form of
each is a plain ``groupBy`` (see ``latest_per_key``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.scan import Agg, running


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "cnt", **kw) -> DataFrame:
    """Number of the key's rows up to and including each row."""
    return running(df, keys, order, [Agg(name, "sum", F.lit(1).cast("bigint"))], **kw)


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str = "total", **kw
) -> DataFrame:
    return running(df, keys, order, [Agg(name, "sum", value.cast("bigint"))], **kw)


def running_min_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    field: str,
    keep: str,
    **kw,
) -> DataFrame:
    """Least and greatest ``field`` so far, plus ``keep`` from the key's first row.

    ``first_<keep>`` is the running minimum of ``struct(order, keep)``, which
    is constant after a key's first row and so equals that row's value even
    when it is null.
    """
    first = F.struct(*[F.col(c) for c in order], F.col(keep).alias("_keep"))
    out = running(
        df,
        keys,
        order,
        [
            Agg("_first", "min", first),
            Agg(f"min_{field}", "min", F.col(field)),
            Agg(f"max_{field}", "max", F.col(field)),
        ],
        **kw,
    )
    return out.withColumn(f"first_{keep}", F.col("_first._keep")).drop("_first")


def running_max_by(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    field: str,
    payload: Sequence[str],
    **kw,
) -> DataFrame:
    """The whole row with the greatest ``field`` so far; the earlier row wins ties.

    The running maximum of ``struct(field, -order)`` picks the greatest
    field and, among equal fields, the smallest order value.
    """
    best = F.struct(
        F.col(field).alias("_f"),
        (-F.col(order_col)).alias("_neg"),
        *[F.col(c).alias(f"_p_{c}") for c in payload if c not in (field, order_col)],
    )
    out = running(df, keys, [order_col], [Agg("_best", "max", best)], **kw)
    known = {order_col: -F.col("_best._neg"), field: F.col("_best._f")}
    return out.select(
        *df.columns, *[known.get(c, F.col(f"_best._p_{c}")).alias(f"best_{c}") for c in payload]
    )


def running_leader(
    df: DataFrame, key: str, order_col: str, **kw
) -> DataFrame:
    """After each row, the key with the most rows so far; the latest to reach it wins ties.

    First a per-key running count ``c(j)``; then a global running maximum of
    ``struct(c(j), order(j), key(j))`` ordered by ``order_col``, which picks
    the highest count and, among equal counts, the latest row.
    """
    counted = running(df, [key], [order_col], [Agg("_c", "sum", F.lit(1).cast("bigint"))], **kw)
    lead = running(
        counted,
        [],
        [order_col],
        [Agg("_lead", "max", F.struct(F.col("_c"), F.col(order_col), F.col(key).alias("_k")))],
        **kw,
    )
    return lead.select(
        F.col(order_col),
        F.col("_lead._k").alias("leader"),
        F.col("_lead._c").alias("cnt"),
    )


def count_changelog(df: DataFrame, key: str, order_col: str, **kw) -> DataFrame:
    """The running count per key as a changelog.

    A key's first row gives ``+I`` with count 1; every later row gives
    ``-U`` with the previous count and ``+U`` with the new one.
    """
    counted = running(df, [key], [order_col], [Agg("cnt", "sum", F.lit(1).cast("bigint"))], **kw)
    return as_changelog(counted, key, order_col)


def as_changelog(counted: DataFrame, key: str, order_col: str) -> DataFrame:
    """The changes that lead to each running count ``cnt``: ``+I`` of 1, or ``-U`` of the count before and ``+U``."""
    ops = F.when(
        F.col("cnt") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("cnt").alias("c")))
    ).otherwise(
        F.array(
            F.struct(F.lit("-U").alias("op"), (F.col("cnt") - 1).alias("c")),
            F.struct(F.lit("+U").alias("op"), F.col("cnt").alias("c")),
        )
    )
    return counted.select(order_col, key, F.explode(ops).alias("_o")).select(
        F.col(order_col), F.col("_o.op").alias("op"), F.col(key), F.col("_o.c").alias("cnt")
    )


def latest_per_key(df: DataFrame, key: str, order_col: str, values: Sequence[str]) -> DataFrame:
    """Final upsert state: per key, the values of the row with the greatest order value.

    ``max_by`` aggregates partially before the shuffle, so a hot key sends
    one row per task.
    """
    best = F.max_by(F.struct(*[F.col(v) for v in values], F.col(order_col)), F.col(order_col))
    return df.groupBy(key).agg(best.alias("_b")).select(
        key, *[F.col(f"_b.{v}").alias(v) for v in values], F.col(f"_b.{order_col}").alias(order_col)
    )
