"""A table that micro-batches merge changes into, one row per key.

The rows lie in buckets, which are folders of Parquet files. A step rewrites the
buckets that its changes fall into and leaves the others alone; choose the
bucket so that one batch touches few of them (the hour of a window) or so that
they stay small (a hash of the user). The new files are not part of the table
until the step's list of folders is renamed into place. So readers see the
table before a step or after it, a step that fails half-way changes nothing, and
a batch that runs again finds its step done and adds nothing.

Steps also keep ``marks``, small numbers such as the last ingest offset taken
in, which therefore always fit the rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Version:
    """What a step left: the folder of each bucket, and the marks."""

    step: int = -1
    folders: dict[str, str] = field(default_factory=dict)
    marks: dict[str, int | None] = field(default_factory=dict)


class MergedTable:
    """The table under ``path`` with the columns of ``schema`` (null: as stored, to read only), dealt to buckets by ``bucket``, a whole number.

    ``shown`` turns the stored rows into what ``read`` gives, for tables that store less than they show.

    Files that a later step replaced stay for one more step, for readers that
    still use them. Then they are removed if this object wrote them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None, bucket: Column,
        shown: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spark, self.path, self.schema, self.bucket, self.shown = spark, path.rstrip("/"), schema, bucket, shown
        self._made: set[str] = set()
        self._replaced: set[str] = set()
        self._jvm = spark._jvm
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]).rstrip("/"))

    def version(self, before: int | None = None) -> Version:
        """The latest version, or the latest of a step below ``before``."""
        folder = self._path("steps")
        names = [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
        steps = sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("."))
        steps = [s for s in steps if before is None or s < before]
        if not steps:
            return Version()
        stream = self._files.open(self._path("steps", f"{steps[-1]:012d}.json"))
        try:
            return Version(steps[-1], **json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def has_step(self, step: int) -> bool:
        return self._files.exists(self._path("steps", f"{step:012d}.json"))

    def read(self, version: Version | None = None, buckets: set[str] | None = None) -> DataFrame:
        """The rows of a version (by default the latest), or of some of its buckets."""
        return self.shown(self.stored(version, buckets))

    def stored(self, version: Version | None = None, buckets: set[str] | None = None) -> DataFrame:
        """The same rows as the files hold them, which is how steps merge them."""
        folders = (version or self.version()).folders
        paths = [f"{self.path}/{folder}" for b, folder in sorted(folders.items()) if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema or "empty int")
        return (self.spark.read.schema(self.schema) if self.schema else self.spark.read).parquet(*paths)

    def stage(
        self, step: int, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
        also: Callable[[int], bool] = lambda bucket: False,
    ) -> Staged:
        """Write the buckets of ``changes`` anew as ``merge(rows, changes)``; ``commit`` of the result makes them count.

        ``changes`` must have the columns that ``bucket`` needs. Buckets for
        which ``also`` holds are merged too, without changes of their own.
        """
        before = self.version(step)
        touched = {str(r[0]) for r in changes.select(self.bucket).distinct().collect()}
        touched |= {b for b in before.folders if also(int(b))}
        return self._write(before, step, merge(self.stored(before, touched), changes), touched)

    def replace(self, step: int, rows: DataFrame, buckets: set[str]) -> Staged:
        """Write ``rows`` as the whole content of ``buckets``, in which they all must lie; ``commit`` makes it count."""
        return self._write(self.version(step), step, rows, buckets)

    def _write(self, before: Version, step: int, rows: DataFrame, touched: set[str]) -> Staged:
        folder = f"data/{step:012d}-{uuid.uuid4().hex}"
        merged = rows.select(*self.spark.createDataFrame([], self.schema).columns)
        merged = merged.withColumn("bucket", self.bucket.cast("bigint"))
        # Spark splits large buckets and joins small ones, so that files get a good size.
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        written = {f.getPath().getName().removeprefix("bucket=") for f in self._files.listStatus(self._path(folder))}
        new = {b: f"{folder}/bucket={b}" for b in touched & written}
        self._made |= set(new.values())
        kept = {b: f for b, f in before.folders.items() if b not in touched}
        return Staged(self, Version(step, kept | new, dict(before.marks)), new)

    def publish(self, version: Version) -> None:
        name = f"{version.step:012d}.json"
        draft = self._path("steps", f".{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps({"folders": version.folders, "marks": version.marks}).encode()))
        finally:
            stream.close()
        if not self._files.rename(draft, self._path("steps", name)) and not self.has_step(version.step):
            raise OSError(f"cannot publish step {version.step} of {self.path}")
        for folder in self._replaced:
            self._files.delete(self._path(folder), True)
        self._made -= self._replaced
        self._replaced = self._made - set(version.folders.values())


@dataclass
class Staged:
    """A step whose rows are written but don't count yet."""

    table: MergedTable
    version: Version
    new: dict[str, str]

    def rows(self) -> DataFrame:
        """The rows of the buckets that the step wrote."""
        return self.table.read(self.version, set(self.new))

    def commit(self, **marks: int | None) -> None:
        self.version.marks |= marks
        self.table.publish(self.version)


def key_bucket(key: str, buckets: int = 16) -> Column:
    """Buckets of about equal numbers of keys."""
    return F.pmod(F.hash(key), F.lit(buckets))


def add_up(keys: list[str], count: str = "cnt") -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge by adding the counts of equal keys."""
    def merge(rows: DataFrame, changes: DataFrame) -> DataFrame:
        return rows.unionByName(changes).groupBy(*keys).agg(F.sum(count).alias(count))

    return merge
