"""Near-duplicate documents: an inverted join on the coordinates of MinHash signatures.

Documents are posted under each coordinate-value pair of their signature. Two
sets with a Jaccard similarity of 0.85 agree in about 54 of 64 coordinates, and
in fewer than ``least_matches`` a few times in a million pairs. So

* a document that shares fewer pairs than that with anyone is out at once,
* the others are posted only under their rarest pairs, just as many as any
  partner must hit at least once (the prefix), and
* within a posting list, a document already tied to the current group is
  skipped, so groups of copies cost about as much as their size.

What these matches connect forms families. Inside a family, links are confirmed
on the full shingle sets. Long posting lists and families are compared in
blocks, every pair of blocks in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.graph import components
from clickloom.llm.storage import broadcast_if_small, stored
from clickloom.llm.tokens import slices
from clickloom.llm.words import hash_ngrams, hash_words, mix, split_words
from clickloom.sources.tables import read_table

SHINGLE_WORDS = 5
COORDINATES = 64
SIMILARITY_PERCENT = 85
#: Share of the pairs just similar enough that may be missed.
MISSED = 3e-6
BLOCK = 1000
SIGNED = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature array<int>"
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(percent: int) -> int:
    """In how many coordinates sets of that similarity agree, but for a share of ``MISSED``."""
    p, missed = percent / 100, 0.0
    for n in range(COORDINATES):
        missed += math.comb(COORDINATES, n) * p**n * (1 - p) ** (COORDINATES - n)
        if missed > MISSED:
            return max(1, n)
    return COORDINATES


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles, A-Z in lower case.

    A text with fewer words than a shingle has one, of all its words; a text
    without words has none.
    """
    words, bounds = split_words(texts)
    hashes = hash_words(pc.ascii_lower(words))
    shingles = hash_ngrams(hashes, SHINGLE_WORDS)
    return [
        np.unique(shingles[a : b - SHINGLE_WORDS + 1]) if b - a >= SHINGLE_WORDS
        else hash_ngrams(hashes[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())
    ]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signature of each set, none of them empty."""
    values = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    values = values ^ (values >> np.uint64(29))
    return np.stack(
        [(np.minimum.reduceat(values * f, starts) >> np.uint64(32)).astype(np.uint32) for f in _FACTORS], 1
    ).view(np.int32)


def sign_documents(docs: DataFrame) -> DataFrame:
    """Per document with words: its number of shingles, two hashes of the whole set, and the signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            sets = shingle_sets(part.column("text"))
            sizes = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), COORDINATES), np.int32)
            if len(some):
                signature[some] = signatures([sets[i] for i in some])
            whole = [np.array([np.sum(mix(s ^ np.uint64(salt)), dtype=np.uint64) for s in sets]).view(np.int64)
                     for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(sizes), *map(pa.array, whole),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES),
                                         pa.array(signature.ravel())),
            ], [c.split()[0] for c in SIGNED.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, SIGNED)


def in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``block``: rows of one key meet in a task per pair of blocks if there are over ``BLOCK``."""
    long = rows.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).alias("_blocks")).where("_blocks > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda b: b != own)
    pairs = F.transform(others, lambda b: F.least(b, own) * F.col("_blocks") + F.greatest(b, own))
    return rows.join(broadcast_if_small(long), key, "left").withColumn(
        "block", F.explode(F.when(F.col("_blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs))
    ).drop("_blocks")


def tie(n: int, related: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Ties ``(member, first member)`` that connect ``n`` items as ``related(item, others)`` does.

    An item that is tied already is not compared again.
    """
    left = np.arange(n)
    while len(left):
        first, left = int(left[0]), left[1:]
        queue = [first]
        while queue and len(left):
            hit = related(queue.pop(), left)
            found, left = left[hit].tolist(), left[~hit]
            queue += found
            yield from ((i, first) for i in found)


def link_groups(rows: DataFrame, key: str, exact: bool, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the documents of each key as their similarity does.

    Signatures must agree in ``least_matches(percent)`` coordinates. With ``exact``, the
    shingle sets of the column ``text`` are compared as well.
    """
    least = least_matches(percent)

    def links(group: pa.Table) -> Iterator[tuple[int, int]]:
        ids = group.column("doc_id").to_pylist()
        sizes = group.column("n_shingles").to_numpy()
        table = group.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        sets = shingle_sets(group.column("text").combine_chunks()) if exact else []

        def related(i: int, others: np.ndarray) -> np.ndarray:
            near = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
            near[near] = (table[others[near]] == table[i]).sum(1) >= least
            if exact and near.any():
                picked = others[near]
                values = np.concatenate([sets[j] for j in picked])
                at = np.minimum(np.searchsorted(sets[i], values), len(sets[i]) - 1)
                both = np.add.reduceat((sets[i][at] == values).astype(np.int64),
                                       np.concatenate([[0], np.cumsum(sizes[picked])[:-1]]))
                near[near] = 100 * both >= percent * (sizes[picked] + sizes[i] - both)
            return near

        return ((ids[i], ids[j]) for i, j in tie(len(ids), related))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current, out = None, []

        def close() -> None:
            if sum(map(len, held)) > 1:
                out.extend(links(pa.Table.from_batches(held)))
            held.clear()

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in (key, "block")], 1)
            borders = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(batch)]
            for a, b in zip(borders[:-1], borders[1:]):
                if b > a:
                    if tuple(keys[a]) != current:
                        close()
                        current = tuple(keys[a])
                    held.append(batch.slice(a, b - a))
            yield pa.RecordBatch.from_pylist([{"a": x, "b": y} for x, y in out], schema)
            out.clear()
        close()
        yield pa.RecordBatch.from_pylist([{"a": x, "b": y} for x, y in out], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    grouped = in_blocks(rows, key).repartition(key, "block").sortWithinPartitions(key, "block")
    return grouped.mapInArrow(run, "a bigint, b bigint")


def posting_lists(signed: DataFrame, least: int) -> DataFrame:
    """``(posting, doc_id)``: documents under their rarest shared coordinate-value pairs; partners share ``least``."""
    posted = signed.select("doc_id", F.posexplode("signature").alias("coordinate", "value")).select(
        "doc_id", (F.col("value").cast("long") * COORDINATES + F.col("coordinate")).alias("posting"))
    shared = posted.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    each = posted.join(shared, "posting").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "posting"))).alias("p"))
    prefix = F.slice("p", F.lit(1), F.size("p") - (least - 1))
    return each.where(F.size("p") >= least).select("doc_id", F.explode(prefix).alias("p")).select("doc_id", "p.posting")


def group_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if at least ``percent`` % of the shingles that either has are in
    both. ``component_id`` is the smallest id that links lead to, and ``kept``
    marks the document of that id. Documents without words link to nothing. An
    id stands for one document: rows that repeat it share its group. Rows
    without an id are kept and represent nobody.
    """
    signed = stored(sign_documents(docs), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(
        F.min(F.struct("doc_id", "signature")).alias("first")).select(*same_set, "first.*"), "distinct-sets")
    posts = stored(posting_lists(classes, least_matches(percent)), "postings")
    sizes = classes.select("doc_id", "n_shingles", "signature")
    families = components(link_groups(posts.join(sizes, "doc_id"), "posting", exact=False, percent=percent))
    families = broadcast_if_small(stored(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "families"))
    texts = docs.select("doc_id", "text").join(families, "doc_id").dropDuplicates(["doc_id"])
    groups = components(link_groups(texts.join(sizes, "doc_id"), "family", exact=True, percent=percent))
    groups = broadcast_if_small(stored(groups, "groups"))
    classes = classes.select(*same_set, F.col("doc_id").alias("first")).join(
        groups, F.col("first") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "first").alias("component_id"))
    return signed.select("doc_id", *same_set).join(classes, same_set, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` without the documents that nearly repeat one with a smaller id; same columns."""
    others = stored(group_near_duplicates(docs, percent).where("not kept").select("doc_id"), "near-duplicates")
    return docs.join(broadcast_if_small(others), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of ``documents``."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
