"""Frequent items from sketches stay within their error of exact counts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from clickloom.operators.sketches import heavy_hitters


def test_heavy_items_among_many_rare_ones(spark):
    # Group 0: three heavy items among 60,000 that occur once, far more than the sketch holds. Group 1: one item.
    rows = spark.range(70_000).select(
        F.lit(0).alias("g"),
        F.when(F.col("id") < 5000, "a").when(F.col("id") < 8000, "b").when(F.col("id") < 10_000, "c")
        .otherwise(F.concat(F.lit("rare"), "id")).alias("item"),
    ).unionByName(spark.createDataFrame([(1, "only")], "g int, item string"))
    got = heavy_hitters(rows.repartition(5), F.col("g"), "item", 0.02).collect()
    exact = Counter({(0, "a"): 5000, (0, "b"): 3000, (0, "c"): 2000, (1, "only"): 1})
    assert {(r["_group"], r["item"]) for r in got} == set(exact)
    for r in got:
        assert 0 <= r["cnt_est"] - exact[r["_group"], r["item"]] <= 0.001 * 70_000
    assert heavy_hitters(rows.where("false"), F.col("g"), "item", 0.02).collect() == []
