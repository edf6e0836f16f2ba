"""Tables parked in the session's shared checkpoint folder, and joins with small tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.session import shared_folder, stored

__all__ = ["broadcast_if_small", "parked", "shared_folder", "shuffles_freed", "stored"]

#: A table of at most this many short rows may be broadcast.
SMALL_ROWS = 200_000
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes the shuffle files of each action once it is done.

    It else keeps them until the driver collects its garbage, and a job of
    several large steps fills the disk with the shuffles of all of them.
    """
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


@contextmanager
def parked(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as ``stored`` gives it, for the time of a ``with`` block; then its files are removed."""
    spark, path = df.sparkSession, shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_if_small(df: DataFrame, size_of: DataFrame | None = None) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``SMALL_ROWS`` rows; else Spark shuffles it.

    For rows that hold lists, ``size_of`` is the table of the lists' entries.
    """
    counted = df if size_of is None else size_of
    return F.broadcast(df) if counted.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else df
