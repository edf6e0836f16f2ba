"""Token ids of documents, and Parquet files of them that can be read in part.

Ids are stored as list columns: dictionary encoded for the ids, delta encoded
for the document numbers, in row groups of a set size and with page indexes, so
a reader fetches only the pages and columns it asks for.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.storage import broadcast_if_small, shared_folder, stored
from clickloom.sources.tables import read_table

_SLICE_BYTES = 2_000_000
_KNOWN_PIECES = 1_000_000
_SPACE = r"[\s\v\x{85}\p{Z}]"
_WORD_END = r"(\p{L})([\n!-/:-@\[-`{-~])"
#: Stands before a piece that has no space before it in the text.
_JOINED = "\x01"


class Encoder:
    """Encodes batches of texts with a ``tokenizers`` file, each distinct piece of them only once.

    Byte-level and word BPE tokenizers cut text before a space, after a line
    break, and between a letter and punctuation anyway, unless three white-space
    characters stand in a row or two end the text; such texts are encoded whole. The ids equal those of ``Tokenizer.encode``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor share its cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)  # row r holds the ids from ends[r] to ends[r + 1]

    def _learn(self, texts: list[str]) -> int:
        """Encode texts into new rows; gives the first."""
        first, ids, sizes = len(self.ends) - 1, [self.ids], []
        for at in range(0, len(texts), 5000):
            codes = [c.ids for c in self.tokenizer.encode_batch_fast(texts[at : at + 5000], add_special_tokens=False)]
            sizes += map(len, codes)
            ids.append(np.fromiter(itertools.chain.from_iterable(codes), np.uint32))
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.array(sizes, np.int64))])
        return first

    def _rows(self, pieces: list[str]) -> np.ndarray:
        """Row of each piece, new pieces being encoded first."""
        new = [p for p in pieces if p not in self.known]
        self.known.update(zip(new, itertools.count(self._learn(new))))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and the index where each text's ids start (one more at the end)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if len(self.known) > _KNOWN_PIECES:
            self._forget()
        whole = pc.match_substring_regex(texts, f"{_SPACE}{{3}}|{_SPACE}{{2}}$|{_JOINED}")
        marked = pc.replace_substring_regex(pc.if_else(whole, "", texts), _WORD_END, rf"\1 {_JOINED}\2")
        marked = pc.binary_join_element_wise(
            *(pa.scalar(c, pa.large_string()) if isinstance(c, str) else c
              for c in (_JOINED, pc.replace_substring(marked, "\n", f"\n {_JOINED}"), "")))
        cut = pc.split_pattern(marked, " ")
        bounds = np.asarray(cut.offsets, dtype=np.int64)
        coded = cut.flatten().dictionary_encode()
        pieces = [p[1:] if p[:1] == _JOINED else f" {p}" for p in coded.dictionary.to_pylist()]
        first, rows = bounds[:-1], self._rows(pieces)[np.asarray(coded.indices)]
        uncut = np.flatnonzero(np.asarray(whole))
        rows[first[uncut]] = np.arange(len(uncut)) + self._learn([texts[i].as_py() for i in uncut.tolist()])
        starts, sizes = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])], before[bounds]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """The encoder of this Python worker, whose tasks share the pieces that it knows."""
    return Encoder(path)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts hold about ``_SLICE_BYTES`` (a longer text is a part of its own)."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
    at = 0
    while at < len(batch):
        full = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, full + _SLICE_BYTES, "right")))
        yield batch.slice(at, end - at)
        at = end


def crc32(ids: np.ndarray) -> int:
    """Checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids``: the tokens of each ``text`` and ``end_id``. A null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = shared_encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch):
                ids, bounds = code.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype(np.int32)
                offsets = pa.array(bounds + np.arange(len(bounds)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, row_group_bytes: int = 16 << 20
) -> None:
    """Write the tokens of ``docs`` to new Parquet files under ``path``, in order of ``doc_id``.

    The text is dealt and sorted before it is encoded, since it shuffles
    smaller than ids do. Rows with equal ids stand in any order; null comes
    first.
    """
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        encode_documents(in_order, tokenizer_path, end_id).write
        .option("compression", "zstd").option("parquet.block.size", row_group_bytes)
        .option("parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary#doc_id", "false")
        .parquet(path)
    )


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: ``doc_id``, ``start`` (ids in all rows before), ``n_tokens``, ``ids_crc32``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, bounds = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            sums = [crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), batch.column("row"),
                 pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "file", "row", "n_tokens", "ids_crc32"])

    rows = spark.read.schema("doc_id bigint, ids array<int>").parquet(path).select(
        "doc_id", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "ids")
    read = stored(rows.mapInArrow(
        run, "doc_id bigint, file string, row bigint, n_tokens bigint, ids_crc32 bigint"), "token-positions")
    # Each file holds a range of ids. A running sum inside each file and one over the files give the position without
    # one task seeing every row.
    in_files = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = read.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first")).select(
        "file", F.coalesce(F.sum("n").over(in_files), F.lit(0)).alias("before"))
    in_file = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        read.withColumn("start", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
        .join(broadcast_if_small(files), "file")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )


def token_file_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode ``documents`` into token files and report what stands in them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = shared_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=1)
    return token_positions(spark, path)
