"""Visits: runs of a user's clicks without a long pause."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.time import MINUTE
from clickloom.operators.scan import key_sizes, rows_per_bucket, with_buckets
from clickloom.session import checkpointed

GAP_MS = 30 * MINUTE
#: About how many clicks one task may sort, so that its memory does not grow with the table.
ROWS_PER_TASK = 1_000_000


def _session_start(before: Column, gap_ms: int) -> Column:
    return F.when(before.isNull() | (F.col("ts_ms") - before > gap_ms), F.col("ts_ms"))


def _carried(rows: DataFrame, gap_ms: int) -> DataFrame:
    """``(user, _b, _last, _start)``: where a bucket goes on with a user, the time of the click before and its session.

    A border between buckets splits one user at most, so this is a small table.
    """
    by_user = Window.partitionBy("user").orderBy("_b")
    ends = rows.groupBy("user", "_b").agg(F.max("ts_ms").alias("_end")).select(
        "user", "_b", F.lag("_end").over(by_user).alias("_last"), F.lead("_b").over(by_user).alias("_next"))
    split = checkpointed(ends.where("_last IS NOT NULL OR _next IS NOT NULL").drop("_next"))
    before = F.coalesce(F.lag("ts_ms").over(Window.partitionBy("user", "_b").orderBy("ts_ms")), "_last")
    starts = rows.select("user", "_b", "ts_ms").join(F.broadcast(split), ["user", "_b"]).select(
        "user", "_b", _session_start(before, gap_ms).alias("_at")).groupBy("user", "_b").agg(F.max("_at").alias("_at"))
    earlier = by_user.rowsBetween(Window.unboundedPreceding, -1)
    return checkpointed(split.join(starts, ["user", "_b"]).select(
        "user", "_b", "_last", F.max("_at").over(earlier).alias("_start")).where("_last IS NOT NULL"))


def with_session(clicks: DataFrame, gap_ms: int = GAP_MS, rows_per_bucket_override: int | None = None) -> DataFrame:
    """``clicks`` plus ``session_ms``, the time of the first click of the click's session.

    A session ends where the user's next click comes more than ``gap_ms`` later.
    A user with very many clicks is dealt to several buckets, each of which is
    told how the one before it ended, so all clicks are shuffled by user once.
    More clicks are dealt to more tasks.
    """
    order = ["ts_ms", "seq"]
    largest, total = key_sizes(clicks, ["user"])
    rows, split = with_buckets(clicks, ["user"], order, rows_per_bucket(clicks, rows_per_bucket_override), largest)
    if split:
        keys = ["user", "_b"]
        carried = F.broadcast(_carried(rows, gap_ms))
    else:
        keys = ["user"]
    tasks = math.ceil(total / ROWS_PER_TASK)
    if tasks > int(clicks.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(tasks, *keys)
    if split:
        rows = rows.join(carried, keys, "left")
    else:
        rows = rows.withColumns({"_last": F.lit(None).cast("bigint"), "_start": F.lit(None).cast("bigint")})
    in_order = Window.partitionBy(*keys).orderBy(*order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = rows.withColumn("_before", F.coalesce(F.lag("ts_ms").over(in_order), "_last"))
    start = F.max(_session_start(F.col("_before"), gap_ms)).over(so_far)
    return timed.select(*clicks.columns, F.coalesce(start, "_start").alias("session_ms"))


def top_partners(views: DataFrame, group: list[str], item: str, n: int, large: int = 300) -> DataFrame:
    """Per item, the ``n`` others that share most groups with it: ``item, rank_no, other, shared``.

    ``views`` holds items by group, repeated or not. Ties go to the smaller item.

    Groups of up to ``large`` items count pair by pair. The pairs of a larger
    group would grow with the square of its size, so only those are looked at
    that can matter: pairs that a small group has, and, of the items that lie in
    the same large groups, the ``n + 1`` smallest. Any other item shares no more
    groups with its partner than those do and comes after them. How many large
    groups two items share is then read off their lists of large groups.
    """
    # Read several times below, and the sessions behind it take two scans.
    members = checkpointed(views.select(*group, F.col(item).alias("item")).distinct())
    sizes = members.groupBy(*group).agg(F.count("*").alias("_size"))
    small = members.join(sizes.where(F.col("_size").between(2, large)), group, "left_semi")
    rows = small.groupBy(*group).agg(F.array_sort(F.collect_set("item")).alias("items"))
    pairs = rows.select(F.posexplode("items").alias("at", "item"), "items").select(
        "item", F.explode(F.slice("items", F.col("at") + 2, F.greatest(F.size("items") - F.col("at") - 1, F.lit(0)))).alias("other"))
    counts = pairs.groupBy("item", "other").agg(F.count("*").alias("shared"))
    counts = counts.union(counts.select("other", "item", "shared"))

    key = F.xxhash64(*group).alias("_group")
    in_large = members.join(sizes.where(F.col("_size") > large), group, "left_semi").select("item", key)
    lists = in_large.groupBy("item").agg(F.array_sort(F.collect_set("_group")).alias("groups"))
    alike = Window.partitionBy("groups").orderBy("item")
    first = lists.withColumn("_n", F.row_number().over(alike)).where(F.col("_n") <= n + 1)
    by_group = first.select(F.explode("groups").alias("_group"), F.col("item").alias("other"))
    candidates = in_large.join(by_group, "_group").select("item", "other").where("item != other").distinct()
    every = counts.unionByName(candidates.withColumn("shared", F.lit(0).cast("bigint"))).groupBy("item", "other").agg(
        F.sum("shared").alias("shared"))
    mine, theirs = lists.withColumnRenamed("groups", "_mine"), lists.select(F.col("item").alias("other"), F.col("groups").alias("_theirs"))
    both = F.coalesce(F.size(F.array_intersect("_mine", "_theirs")), F.lit(0))
    total = every.join(mine, "item", "left").join(theirs, "other", "left").withColumn(
        "shared", F.col("shared") + F.when(F.col("_mine").isNull() | F.col("_theirs").isNull(), 0).otherwise(both))
    best = Window.partitionBy("item").orderBy(F.desc("shared"), "other")
    return total.withColumn("rank_no", F.row_number().over(best)).where(F.col("rank_no") <= n).select(
        F.col("item").alias(item), "rank_no", "other", "shared")
