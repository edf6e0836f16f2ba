"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for links ``(a, b)``: the smallest node reachable from each linked node.

    Each round ties every node to the smallest neighbour around it, first from
    the larger neighbours' side and then from the smaller ones'. Links turn into
    stars in about as many rounds as the logarithm of the graph's width. Only
    minima are gathered per node, so a node may have any number of links.
    """
    def canonical(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(canonical(links), "links")
    before = mark(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        large = both.where("b > a").join(smallest, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = canonical(large.union(links.groupBy("a").agg(F.min("b").alias("b"))))
        least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(canonical(small.union(least)), "links")
        after = mark(links)
        if after == before:
            break
        before = after
    ends = links.groupBy("b").agg(F.min("b").alias("component")).select(F.col("b").alias("node"), "component")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(ends)
