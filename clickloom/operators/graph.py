"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.session import checkpointed


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)``: every node of the links ``a``-``b``, and the node that stands for its group.

    Each round, every node joins the neighbour (or itself) that comes first in
    a random order, new in each round; links inside a merged node vanish. That
    about halves the nodes, so even a long chain takes few rounds. A round only
    looks at nodes that still have links; who joined whom is put together at the
    end, from the last and smallest round back to the first. No node's links are
    gathered in one row.
    """
    edges = checkpointed(links.select(F.col(a).alias("a"), F.col(b).alias("b")).distinct())
    rounds = []
    while not edges.isEmpty():
        place = lambda node: F.struct(F.xxhash64(node, F.lit(len(rounds))).alias("at"), F.col(node).alias("node"))
        near = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(place("b")).alias("first"))
        joined = checkpointed(near.select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("root")))
        rounds.append(joined)
        for end in ("a", "b"):
            edges = edges.withColumnRenamed(end, "node").join(joined, "node").drop("node").withColumnRenamed("root", end)
        edges = checkpointed(edges.select("a", "b").where("a != b").distinct())
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    groups = rounds.pop()
    while rounds:
        later = groups.select(F.col("node").alias("root"), F.col("root").alias("_last"))
        groups = rounds.pop().join(later, "root", "left").select("node", F.coalesce("_last", "root").alias("root"))
    return groups
