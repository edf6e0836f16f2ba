"""Mix the sources of a corpus to target weights by repeating or dropping documents.

Words are summed per source, a repetition rate is derived for each source, and
a document is emitted ``floor(rate)`` times plus once more with probability
equal to the fraction of the rate. That last draw depends on a hash of the
document's id and a seed alone, so reruns and retried tasks agree. Chance can take a source
of few or uneven documents far from its target, so ``SEEDS`` seeds are summed up
per source in one pass, and the one that comes nearest is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.storage import broadcast_if_small, stored
from clickloom.llm.words import words_column
from clickloom.sources.tables import read_table


#: Seeds tried per source.
SEEDS = 16


def source_rates(
    sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3
) -> DataFrame:
    """Target size and repetition rate of every source.

    ``sizes`` has one row per document: ``source`` and ``size``. Sources take
    ``weights`` in turn, by code point with null last, and share the total
    size by weight. A target stops at ``max_copies`` times the source's size;
    what it leaves is shared among the others, again by weight. The result has
    one row per source: ``source``, ``source_size``, ``target``, ``rate``. A
    source without words gets target and rate 0.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cap = max_copies * F.col("source_size")
    # Sources fill up in order of size per weight. With those before a source full, the others could
    # each take `level` per unit of weight; the highest such level is the one that holds for all.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "turn")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    return (
        per_source.withColumn("turn", F.row_number().over(by_name))
        .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
        .withColumn("left", F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        .withColumn("target", F.least(cap.cast("double"), F.max("level").over(every) * F.col("weight")))
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .select("source", "source_size", "target", F.least("rate", F.lit(float(max_copies))).alias("rate"))
    )


def copies(rate: Column, doc_id: Column, seed: Column | int = 0) -> Column:
    """How often a document is taken: ``floor(rate)``, plus one if its own draw is below the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("int"), doc_id), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def nearest_seeds(sizes: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """``rates`` plus the ``seed``, of ``SEEDS`` from ``seed`` on, whose draws bring each source nearest to its target.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` of every document.
    """
    drawn = sizes.withColumnRenamed("source", "_source").join(rates, F.col("_source").eqNullSafe(F.col("source")))
    seeds = range(seed, seed + SEEDS)
    taken = drawn.groupBy("source", "source_size", "target", "rate").agg(*[
        F.sum(F.col("size") * copies(F.col("rate"), F.col("doc_id"), k)).alias(f"taken{k}") for k in seeds])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{k}") - F.col("target")), F.lit(k).alias("seed")) for k in seeds]))
    return taken.select("source", "source_size", "target", "rate", best["seed"].alias("seed"))


def plan_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``, ``source``) with how often the mix takes it.

    Adds ``size`` (words in the text; null text: 0), ``source_size``,
    ``target`` and ``copies``, replacing columns of those names. Rows with
    equal ids share one draw. An empty table stays empty.
    """
    size = F.size(words_column(F.col("text"))).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    rates = broadcast_if_small(stored(source_rates(sizes), "source-rates"))
    rates = broadcast_if_small(stored(nearest_seeds(sizes, rates, seed), "source-seeds"))
    rates = rates.select(F.struct("*").alias("_mix"))
    joined = docs.join(rates, docs["source"].eqNullSafe(F.col("_mix.source")))
    return joined.withColumns({
        "size": size, "source_size": F.col("_mix.source_size"), "target": F.col("_mix.target"),
        "copies": copies(F.col("_mix.rate"), F.col("doc_id"), F.col("_mix.seed")),
    }).drop("_mix")


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with each document repeated as often as the mix takes it; same columns."""
    planned = plan_mix(docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source"), seed)
    return planned.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: its size, its source's size and target, and the words the mix takes."""
    planned = plan_mix(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return planned.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
