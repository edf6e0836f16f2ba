"""Pack documents into training sequences of a fixed length, best fit first.

Documents are cut into pieces of at most one sequence. The packing goes in
rounds, from the longest pieces to the shortest: each round sweeps for the
smallest gap that still holds the length, hands the gaps out by rank, and
updates what is left of them. Pieces of one length are alike, and so are
sequences with the same gap. A round therefore works on runs of them, of which
there are at most as many kinds as a sequence has tokens, whatever the size of
the corpus; only the ranks and the final placement touch every piece.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.storage import broadcast_if_small, stored
from clickloom.llm.tokens import Encoder, crc32, slices
from clickloom.sources.tables import read_table

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, longest: int = 2048) -> DataFrame:
    """The pieces of every document: its tokens and ``end_id``, cut only if longer than ``longest``.

    All pieces of a cut document are ``longest`` tokens, but for the first,
    which may be shorter. A null text counts as empty and gives one piece.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch):
                ids, bounds = code.encode(part.column("text"))
                ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
                out = []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    ends = range(a + ((b - a - 1) % longest) + 1, b + 1, longest)
                    for piece, (s, e) in enumerate(zip([a, *ends], ends)):
                        out.append((doc, piece, s - a, e - s, crc32(ids[s:e])))
                columns = list(zip(*out))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def match_runs(counts: dict[int, int], longest: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit for ``counts[length]`` pieces of each length, as runs.

    A run ``(length, first_rank, last_rank, first_sequence, per_sequence,
    offset)`` puts the pieces with these ranks among their length into
    neighbouring sequences, ``per_sequence`` into each, from ``offset`` on.
    """
    runs, sequences = [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences that have it: (first, how many)
    sizes: list[int] = []  # the gaps that occur, ascending

    def put(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                bisect.insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            gap = sizes[at] if at < len(sizes) else longest
            each = gap // length
            needed = -(-left // each)
            if at < len(sizes):
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                first, many = sequences, needed
                sequences += needed
            used = min(needed, many)
            placed = min(left, used * each)
            runs.append((length, rank, rank + placed - 1, first, each, longest - gap))
            full, rest = divmod(placed, each)
            put(gap - each * length, first, full)
            put(gap - rest * length, first + full, 1 if rest else 0)
            put(gap, first + used, many - used)
            rank, left = rank + placed, left - placed
    return runs


def pack(pieces: DataFrame, longest: int = 2048) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length`` up to ``longest``) with ``sequence_id`` and ``offset``.

    Columns of those two names are replaced; all others stay. A sequence holds
    its pieces without gaps from offset 0. Repeated rows are packed each.
    """
    spark = pieces.sparkSession
    # Rank among the pieces of one length. A length may hold most pieces, so each is ranked in parts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.drop("sequence_id", "offset").withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = dealt.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.createDataFrame(
        match_runs(counts, longest),
        "_length bigint, _first bigint, _last bigint, _sequence bigint, _each bigint, _offset bigint")
    in_part = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("_rank", F.row_number().over(in_part) - 1).join(
        broadcast_if_small(sizes.drop("_n")), ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    nth = F.col("_rank") - F.col("_first")
    return ranked.join(
        F.broadcast(runs), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.col("_last"))
    ).select(
        *pieces.drop("sequence_id", "offset").columns,
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = 2048) -> DataFrame:
    """Where every piece of every document of ``docs`` goes, with the checksum of its tokens."""
    return pack(stored(cut_documents(docs, tokenizer_path, 0, longest), "pieces"), longest)


def packing_plan(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``documents`` packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
