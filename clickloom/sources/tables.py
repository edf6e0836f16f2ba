"""Readers for the shop's Parquet logs and the standard cleaning steps.

Tables live as ``<data_dir>/<name>.parquet``. Readers return lazy
DataFrames, so filters and column choices made later still reach the
Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout of the shop's logs, used when a table is read as a stream.
SCHEMAS: dict[str, str] = {
    "page_views": "seq bigint, user string, url string, ts_ms bigint, arrival_ts timestamp",
    "click_lines": "seq bigint, arrival_ts timestamp, line string",
    "login_events": "seq bigint, user_id string, ip_address string, event_type string, ts_ms bigint",
    "order_events": "seq bigint, user_id string, order_id string, event_type string, ts_ms bigint",
    "app_payments": "seq bigint, order_id string, channel string, ts_ms bigint",
    "gateway_payments": "seq bigint, order_id string, channel string, result string, ts_ms bigint",
    "text_lines": "line_id bigint, source_file string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a folder of Parquet files holding rows of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def one_per_seq(df: DataFrame, key: str = "seq") -> DataFrame:
    """Drop re-delivered copies: rows equal in ``seq`` are identical, keep one.

    One hash shuffle on ``seq``; the key is unique per logical row, so the
    shuffle is balanced whatever the skew of other columns.
    """
    return df.dropDuplicates([key])


def clicks(page_views: DataFrame) -> DataFrame:
    """Usable clicks: non-null user, url and event time, one row per ``seq``."""
    return one_per_seq(
        page_views.where(
            F.col("user").isNotNull() & F.col("url").isNotNull() & F.col("ts_ms").isNotNull()
        )
    )


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks(read_table(spark, data_dir, "page_views"))


def read_clicks_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable clicks with re-delivered copies left in.

    For results that only depend on the set of distinct values per group
    (distinct users, sketches), exact copies change nothing, so these jobs
    skip the ``seq`` shuffle that ``clicks`` needs.
    """
    pv = read_table(spark, data_dir, "page_views")
    return pv.where(F.col("user").isNotNull() & F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
