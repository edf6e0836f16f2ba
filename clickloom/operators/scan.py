"""Running (prefix) aggregates over ordered rows that stay balanced on hot keys.

Most order-sensitive jobs reduce to "for each row, aggregate the rows of the
same key that come before it": running counts, the watermark (a running
maximum of event time), the first later payment (a running minimum in
reverse order). The direct form,
``Window.partitionBy(key).orderBy(seq).rowsBetween(unboundedPreceding, 0)``,
sends every row of a key to one task. With one user holding a third of all
clicks, or with a global order and no key at all, that task holds a third
of, or the whole, table.

``running`` keeps the same result but never needs a whole key in one task:

1. One aggregation finds the keys with more than ``rows_per_bucket`` rows.
   If there are none, the plan is the plain window.
2. Otherwise the rows of those keys are dealt into ranges of ``(keys, order)``
   that hold about ``rows_per_bucket`` rows each. The borders come from a
   sample of the rows, over every order column, so bursts, outliers and equal
   first order values are split as evenly as anything else. The number of a
   row's range is its bucket ``_b``. All other keys stay whole, in bucket -1.
3. Per ``(key, _b)`` the bucket totals are aggregated (partial aggregation
   before the shuffle) and turned into "carry" totals of all earlier
   buckets by a window over the small bucket table.
4. Carry rows are unioned with the data and a window partitioned by
   ``(key, _b)`` finishes the prefix inside each bucket; the carry row sorts
   first, so every frame includes it.

Only associative, commutative aggregates split this way: ``sum``, ``min``
and ``max`` (over any orderable type, structs included, which gives
arg-max and arg-min). Only rows equal in the keys and all order columns are
sure to share a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.session import checkpointed, stored

ROWS_PER_BUCKET_CONF = "clickloom.scan.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Spark samples about a million rows to find range borders: 100 a range for this many. Larger inputs get larger ranges.
MAX_RANGES = 10_000

_OPS = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output name, ``sum``/``min``/``max``, and its input."""

    name: str
    op: str
    value: Column

    def __post_init__(self) -> None:
        if self.op not in _OPS:
            raise ValueError(f"unsupported running aggregate {self.op!r}")


def rows_per_bucket(df: DataFrame, override: int | None = None) -> int:
    if override:
        return int(override)
    conf = df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, None)
    return int(conf) if conf else DEFAULT_ROWS_PER_BUCKET


def _order_cols(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def key_sizes(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Rows of the largest key and of all keys."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    largest, total = sizes.agg(F.max("_n"), F.sum("_n")).first()
    return largest or 0, total or 0


def with_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rpb: int, largest: int | None = None
) -> tuple[DataFrame, bool]:
    """Add the bucket ``_b`` of each row if a key has more than ``rpb`` rows; returns whether it was added.

    ``largest`` is the number of rows of the largest key, for callers that have counted them.

    Only the rows of such keys are dealt to ranges; the others get bucket -1.
    The ranges are stored as Parquet in the shared folder: a row's bucket is the
    number of the range it was dealt to, which must not change when a lost
    executor makes Spark repeat a task.
    """
    def dealt(rows: DataFrame, total: int) -> DataFrame:
        ranges = min(math.ceil(total / rpb), MAX_RANGES)
        return stored(rows.repartitionByRange(ranges, *keys, *order).withColumn("_b", F.spark_partition_id()), "buckets")

    if not keys:
        total = df.count()
        return (dealt(df, total), True) if total > rpb else (df, False)
    if (key_sizes(df, keys)[0] if largest is None else largest) <= rpb:
        return df, False
    # Read for the large keys, for the ranges and for the other keys, so that the steps before run once.
    rows = stored(df, "rows")
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rpb)
    large = checkpointed(sizes.toDF(*[f"_large{i}" for i in range(len(keys))], "_n"))
    total = large.agg(F.sum("_n")).first()[0]
    large = F.broadcast(large.drop("_n"))
    is_large = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_large{i}")) for i, k in enumerate(keys)])
    others = rows.join(large, is_large, "left_anti").withColumn("_b", F.lit(-1))
    return others.unionByName(dealt(rows.join(large, is_large, "left_semi"), total)), True


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[Agg],
    *,
    exclusive: bool = False,
    descending: bool = False,
    distinct: bool = False,
    rows_per_bucket_override: int | None = None,
) -> DataFrame:
    """Add one column per ``Agg``: its aggregate over the key's rows up to each row.

    Rows of each key are taken in ``order`` (all columns ascending, or all
    descending with ``descending=True``, which turns "before" into "after").
    With ``exclusive=True`` the row itself is left out of its frame, so the
    first row of a key sees null. ``order`` should be unique within a key
    for a deterministic result.

    With ``distinct=True`` rows equal in the keys and ``order`` are taken as
    copies of one row (re-deliveries): one is kept and counted once. Copies
    share a key and a bucket, so they meet in the same window partition,
    sorted next to each other; a ``lag`` over the same window marks them,
    which saves a separate de-duplication shuffle. All copies of a row go to
    one task, though, so use it only when copy groups are known to be small;
    otherwise remove copies first with ``dropDuplicates``, whose partial
    aggregation collapses them before the shuffle.

    When a key is split, the input is stored as Parquet in the shared
    checkpoint folder: the bucket totals and the final window both read it,
    so the upstream plan runs once and a lost executor does not replay it.
    """
    keys = list(keys)
    order = list(order)
    rpb = rows_per_bucket(df, rows_per_bucket_override)
    cols = df.columns
    x, split = with_buckets(df, keys, order, rpb)
    # The values repeat columns of the input, so they are added after it is stored.
    x = x.select("*", *[a.value.alias(f"_v{i}") for i, a in enumerate(aggs)])
    vnames = [f"_v{i}" for i in range(len(aggs))]
    data = x.withColumn("_k", F.lit(1))
    if split:
        bucket_order = F.col("_b").desc() if descending else F.col("_b").asc()
        wb = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        counted = x.where("_b >= 0")
        if distinct:
            counted = counted.groupBy(*keys, "_b", *order).agg(*[F.first(v).alias(v) for v in vnames])
        totals = counted.groupBy(*keys, "_b").agg(*[_OPS[a.op](v).alias(v) for a, v in zip(aggs, vnames)])
        carry = totals.select(
            *keys,
            "_b",
            *[_OPS[a.op](v).over(wb).alias(v) for a, v in zip(aggs, vnames)],
            F.lit(0).alias("_k"),
        ).where(reduce(Column.__or__, [F.col(v).isNotNull() for v in vnames]))
        data = data.unionByName(carry, allowMissingColumns=True)
        part = [*keys, "_b"]
    else:
        part = keys
    ordered = Window.partitionBy(*part).orderBy(F.col("_k").asc(), *_order_cols(order, descending))
    w = ordered.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    if distinct:
        ident = F.struct(*[F.col(c) for c in order])
        data = data.withColumn("_dup", F.coalesce(F.lag(ident).over(ordered) == ident, F.lit(False)))
        keep = ~F.col("_dup")
        values = [F.when(keep, F.col(v)) for v in vnames]
    else:
        keep = F.lit(True)
        values = [F.col(v) for v in vnames]
    out = data.select(
        *[F.col(c) for c in cols],
        (F.col("_k") == 1) & keep,
        *[_OPS[a.op](v).over(w).alias(a.name) for a, v in zip(aggs, values)],
    ).toDF(*cols, "_keep", *[a.name for a in aggs])
    return out.where(F.col("_keep")).drop("_keep")


def running_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "rank_no",
    *,
    distinct: bool = False,
    rows_per_bucket_override: int | None = None,
) -> DataFrame:
    """1-based position of each row within its key, in ``order`` (which must be unique)."""
    return running(
        df,
        keys,
        order,
        [Agg(name, "sum", F.lit(1).cast("bigint"))],
        distinct=distinct,
        rows_per_bucket_override=rows_per_bucket_override,
    )
