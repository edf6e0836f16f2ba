"""A message topic kept in files, read as a stream with progress per partition.

A recorded topic stands in for a broker: jobs can be replayed from any offset,
run on recordings of real traffic and be tested whole. Records have the columns
of Spark's Kafka source. Each topic partition is a folder of Parquet files whose
offsets don't overlap; ``append_records`` writes them.

The stream's progress is the next offset of every topic partition. Spark stores
it in the query's checkpoint and asks for the records between two such points,
so a restarted query goes on exactly where the last finished batch ended.
Without stored progress it starts where the topic ends, unless told otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

RECORDS = "seq bigint, partition bigint, offset bigint, key string, value string, timestamp timestamp"
_ARROW = pa.schema([
    ("seq", pa.int64()), ("partition", pa.int64()), ("offset", pa.int64()), ("key", pa.string()), ("value", pa.string()),
    ("timestamp", pa.timestamp("us", "UTC"))])


def append_records(records: DataFrame, topic: str) -> None:
    """Append records to the recorded topic in the folder ``topic``; copies of a record are stored once.

    ``records`` needs ``partition`` and ``offset``, higher than what the topic
    holds, and may have the other columns of ``RECORDS``.
    """
    spark = records.sparkSession
    columns = [(f.name, f.dataType) for f in spark.createDataFrame([], RECORDS).schema]
    whole = records.select(*[
        (F.col(name) if name in records.columns else F.lit(None)).cast(kind).alias(name) for name, kind in columns])
    once = whole.dropDuplicates(["partition", "offset"])
    in_order = once.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    in_order.withColumn("p", F.col("partition")).write.mode("append").partitionBy("p").parquet(topic)


class OffsetRange(InputPartition):
    """Records of one file, from an offset to before another."""

    def __init__(self, path: str, start: int, end: int) -> None:
        self.path, self.start, self.end = path, start, end


class TopicReader(DataSourceStreamReader):
    def __init__(self, topic: str, start_at: str) -> None:
        self.files, self.root = pyarrow.fs.FileSystem.from_uri(topic)
        self.topic, self.start_at = topic, start_at
        self.known: dict[str, tuple[str, int, int]] = {}

    def _segments(self) -> list[tuple[str, str, int, int]]:
        """File, topic partition, first and last offset; offsets come from the files' own statistics."""
        for info in self.files.get_file_info(pyarrow.fs.FileSelector(self.root, recursive=True, allow_not_found=True)):
            if info.path.endswith(".parquet") and info.path not in self.known and "/_temporary/" not in info.path:
                with self.files.open_input_file(info.path) as file:
                    meta = pq.ParquetFile(file).metadata
                column = meta.schema.names.index("offset")
                stats = [meta.row_group(i).column(column).statistics for i in range(meta.num_row_groups)]
                if stats:
                    partition = info.path.rsplit("/p=", 1)[1].split("/")[0]
                    self.known[info.path] = partition, min(s.min for s in stats), max(s.max for s in stats)
        return [(path, *known) for path, known in sorted(self.known.items())]

    def initialOffset(self) -> dict:
        return {} if self.start_at == "earliest" else self.latestOffset()

    def latestOffset(self) -> dict:
        ends: dict[str, int] = {}
        for _, partition, _, last in self._segments():
            ends[partition] = max(ends.get(partition, 0), last + 1)
        return ends

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        # A topic partition that the start doesn't name is new since then and read from its beginning.
        ranges = [(path, max(first, start.get(p, 0)), min(last + 1, end.get(p, 0))) for path, p, first, last in self._segments()]
        return [OffsetRange(*r) for r in ranges if r[1] < r[2]]

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        files, _ = pyarrow.fs.FileSystem.from_uri(self.topic)
        with files.open_input_file(partition.path) as file:
            for batch in pq.ParquetFile(file, coerce_int96_timestamp_unit="us").iter_batches(columns=_ARROW.names):
                offset = batch.column("offset").to_numpy()
                wanted = batch.filter(pa.array((offset >= partition.start) & (offset < partition.end)))
                yield wanted.select(_ARROW.names).cast(_ARROW)

    def __getstate__(self) -> dict:
        return {"topic": self.topic, "start_at": self.start_at}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)


class RecordedTopic(DataSource):
    """``format("recorded_topic")`` with the options ``path`` and ``startingOffsets`` (``latest`` or ``earliest``)."""

    @classmethod
    def name(cls) -> str:
        return "recorded_topic"

    def schema(self) -> str:
        return RECORDS

    def streamReader(self, schema) -> TopicReader:
        return TopicReader(self.options["path"], self.options.get("startingOffsets", "latest"))


def read_recorded_topic(spark: SparkSession, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Stream of the records in the folder ``topic``."""
    spark.dataSource.register(RecordedTopic)
    return spark.readStream.format("recorded_topic").option("startingOffsets", starting_offsets).load(topic)
