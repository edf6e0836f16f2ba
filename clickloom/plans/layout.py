"""Jobs that lay the click log out over shards for parallel consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import layout
from clickloom.sources.tables import read_table

_COLS = ["seq", "user", "url", "ts_ms", "arrival_ts"]


def partition_by_key(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Clicks with a ``shard`` such that all clicks of one user share it."""
    return layout.partition_by_key(read_table(spark, data_dir, "page_views").select(*_COLS), "user", n)


def partition_random(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 17) -> DataFrame:
    """Clicks spread over shards at random, reproducibly (a seeded hash of ``seq``)."""
    return layout.partition_random(read_table(spark, data_dir, "page_views").select(*_COLS), n, seed)


def partition_even(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Clicks spread round-robin over shards, whatever their content."""
    return layout.partition_even(read_table(spark, data_dir, "page_views").select(*_COLS), n)


def partition_by_parity(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Clicks placed by a caller's rule: ``seq`` modulo ``n`` (non-negative)."""
    return layout.partition_custom(read_table(spark, data_dir, "page_views").select(*_COLS), F.col("seq"), n)


PARTITION_BY_PARITY_SQL = """
SELECT seq, "user", url, ts_ms, CAST(arrival_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrival_ts, CAST(((seq % 2) + 2) % 2 AS INTEGER) AS shard FROM page_views
"""


def replicate_to_shards(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every click copied to each of ``n`` consumers, tagged with the consumer's shard."""
    return layout.replicate(read_table(spark, data_dir, "page_views").select(*_COLS), n)


REPLICATE_TO_SHARDS_SQL = """
SELECT seq, "user", url, ts_ms, CAST(arrival_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrival_ts, CAST(s.shard AS INTEGER) AS shard
FROM page_views, range(4) AS s(shard)
"""
