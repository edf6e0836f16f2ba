"""Passages that repeat across a corpus, found with suffix automata of reference shards.

Every window of ``MIN_WORDS`` words has an anchor: its run of ``ANCHOR_WORDS``
words with the smallest hash. Equal windows have equal anchors, so passages
only need comparing with those that share an anchor, and text whose anchors
occur once is out at the start. The passages around one anchor are a reference
shard: a suffix automaton takes in what it doesn't know yet, and each further
passage is streamed through it for its matching statistics. Shards go to the
tasks by anchor instead of all shards to every task, since a corpus compared
with itself has as many shards as it has text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.automaton import SuffixAutomaton
from clickloom.llm.storage import stored
from clickloom.llm.tokens import slices
from clickloom.llm.words import hash_ngrams, hash_spans, hash_words, split_words, words_column
from clickloom.sources.tables import read_table

MIN_WORDS = 35
ANCHOR_WORDS = 8
#: Passages around an anchor that occurs more often are split up by window.
FREQUENT = 2000
#: Size of the filter of repeated anchors. A corpus with more of them only sends more passages than it must.
FILTER_BITS = 1 << 28
PASSAGES = "anchor bigint, content bigint, document bigint, start int, words string"


def anchored_runs(texts: pa.Array, n: int = MIN_WORDS) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor.

    Gives all words, their hashes, and per run: its anchor, the first word of
    its first and of its last window. Runs lie within one text.
    """
    words, bounds = split_words(texts)
    hashes = hash_words(words)
    ranks, places = hash_ngrams(hashes, ANCHOR_WORDS), np.arange(max(0, len(hashes) - ANCHOR_WORDS + 1))
    span = 1
    while span < n - ANCHOR_WORDS + 1 and len(ranks):
        step = min(span, n - ANCHOR_WORDS + 1 - span)
        right = ranks[step:] <= ranks[:-step]
        ranks, places = np.where(right, ranks[step:], ranks[:-step]), np.where(right, places[step:], places[:-step])
        span += step
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    windows = np.arange(max(0, len(hashes) - n + 1))
    windows = windows[text[windows] == text[windows + n - 1]]
    if not len(windows):
        return words, hashes, *(np.zeros(0, np.int64) for _ in range(3))
    ranks, places = ranks[windows], places[windows]
    new = np.concatenate([[True], (places[1:] != places[:-1]) | (windows[1:] != windows[:-1] + 1)])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(windows)) - 1
    return words, hashes, ranks[first].view(np.int64), windows[first], windows[last]


def _bit(anchors: np.ndarray) -> np.ndarray:
    return anchors.view(np.uint64) % np.uint64(FILTER_BITS)


def anchor_filter(counts: DataFrame, least: int) -> np.ndarray:
    """Bitmap of the anchors in ``counts`` that occur ``least`` times or more, of a fixed size."""
    bit = F.col("anchor").bitwiseAND(FILTER_BITS - 1) + 1  # Spark numbers bits from 1
    parts = counts.where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts:
        at = (row["part"] - 1) * len(row["bits"])
        bits[at : at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _in_filter(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bit = _bit(anchors)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def document_key() -> F.Column:
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def shared_passages(docs: DataFrame) -> DataFrame:
    """The passages of all documents whose anchor occurs elsewhere too (and a few more)."""
    keyed = docs.select(document_key().alias("document"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            anchors, n = np.unique(anchored_runs(part.column("text"))[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array(n, pa.int64())], ["anchor", "n"])

    counts = stored(keyed.select("text").mapInArrow(count, "anchor bigint, n bigint").groupBy("anchor").agg(
        F.sum("n").alias("n")).where("n > 1"), "repeated-anchors")
    context = docs.sparkSession.sparkContext
    repeated = context.broadcast(anchor_filter(counts, 2))
    frequent = context.broadcast(anchor_filter(counts, FREQUENT))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            words, hashes, anchors, first, last = anchored_runs(part.column("text"))
            keep = _in_filter(repeated.value, anchors)
            anchors, first, last = anchors[keep], first[keep], last[keep]
            # A window of a frequent anchor is its own anchor.
            single = _in_filter(frequent.value, anchors)
            sizes = (last - first + 1)[single]
            windows = np.repeat(first[single] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            first = np.concatenate([first[~single], windows])
            end = np.concatenate([last[~single], windows]) + MIN_WORDS
            content = hash_spans(hashes, first, end).view(np.int64)
            anchors = np.concatenate([anchors[~single], content[len(content) - len(windows):]])
            starts = split_starts(part.column("text"))
            text = np.searchsorted(starts, first, "right") - 1
            plain = words.to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array(anchors), pa.array(content), part.column("document").take(pa.array(text)),
                pa.array((first - starts[text]).astype(np.int32)),
                pa.array([" ".join(plain[a:b]) for a, b in zip(first.tolist(), end.tolist())], pa.string()),
            ], [c.split()[0] for c in PASSAGES.split(", ")])

    return keyed.mapInArrow(emit, PASSAGES)


def repeated_spans(passages: DataFrame) -> DataFrame:
    """``(document, start, end)``: words in windows that occur more than once. Spans may overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, anchor, content = Shard(), None, None
        found: list[tuple[int, int, int]] = []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("anchor", "content", "document", "start", "words"))
            for next_anchor, next_content, document, start, words in zip(*columns):
                if next_anchor != anchor:
                    found += shard.close()
                    shard, anchor, content = Shard(), next_anchor, None
                if next_content == content:
                    found += shard.again(document, start)
                else:
                    shard.take(document, start, words)
                    content = next_content
            yield spans(found)
            found = []
        yield spans(list(shard.close()))

    def spans(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0]), pa.array(columns[1].astype(np.int32)), pa.array(columns[2].astype(np.int32))],
            ["document", "start", "end"])

    in_order = passages.repartition("anchor").sortWithinPartitions("anchor", "content")
    return in_order.mapInArrow(run, "document bigint, start int, end int")


class Shard:
    """The passages around one anchor, equal ones in a row."""

    def __init__(self) -> None:
        self.automaton: SuffixAutomaton | None = None
        self.sources: list[tuple[int, int]] = []  # per word in the automaton: its passage, and the window it ends
        self.open: list[tuple[int, int, set[int]]] = []  # passages seen once: document, start, windows seen elsewhere
        self.waiting: str | None = None
        self.current = (0, 0, 0)
        self.repeats = False

    def _learn(self, passage: int, words: list[str], known: set[int]) -> None:
        """Add the windows that the automaton doesn't know, neighbouring ones as one text."""
        at, windows = 0, len(words) - MIN_WORDS + 1
        while at < windows:
            if at in known:
                at += 1
                continue
            end = at
            while end < windows and end not in known:
                end += 1
            self.automaton.add(words[at : end + MIN_WORDS - 1])
            self.sources += [(passage, i - MIN_WORDS + 1) for i in range(at, end + MIN_WORDS - 1)]
            at = end

    def take(self, document: int, start: int, text: str) -> None:
        passage, seen = len(self.open), set()
        if passage:
            if self.automaton is None:
                self.automaton = SuffixAutomaton()
                self._learn(0, self.waiting.split(" "), set())
            words = text.split(" ")
            for end, first in self.automaton.match(words, MIN_WORDS):
                seen.add(end - MIN_WORDS + 1)
                source, window = self.sources[first]
                self.open[source][2].add(window)
            self._learn(passage, words, seen)
        else:
            self.waiting = text
        self.open.append((document, start, seen))
        self.current, self.repeats = (document, start, text.count(" ") + 1), False

    def again(self, document: int, start: int) -> Iterator[tuple[int, int, int]]:
        """The current passage once more: all of it is repeated."""
        size = self.current[2]
        if not self.repeats:
            yield self.current[0], self.current[1], self.current[1] + size
            self.repeats = True
        yield document, start, start + size

    def close(self) -> Iterator[tuple[int, int, int]]:
        for document, start, windows in self.open:
            span: list[int] = []
            for window in sorted(windows):
                if span and window > span[1]:
                    yield document, start + span[0], start + span[1] + MIN_WORDS - 1
                    span = []
                span = [span[0] if span else window, window + 1]
            if span:
                yield document, start + span[0], start + span[1] + MIN_WORDS - 1


def split_starts(texts: pa.Array) -> np.ndarray:
    """Index of each text's first word among the words of the batch."""
    return split_words(texts)[1][:-1]


def cut_words(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Each text without the words in its spans (and the white space after them), and how many those are."""
    out = []
    for text, cuts in zip(texts, spans):
        if cuts is None or not len(cuts):
            out.append((text, 0))
            continue
        starts = [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)] + [len(text)]
        kept, at, removed = [], 0, 0
        for start, end in sorted((c["start"], c["end"]) for c in cuts):
            start = max(start, at)
            if end > start:
                kept.append(text[starts[at] if at else 0 : starts[start]])
                removed, at = removed + end - start, end
        out.append(("".join(kept) + text[starts[at] :], removed))
    return pd.DataFrame(out, columns=["text", "removed"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) plus ``clean_text`` and ``n_removed``, replacing columns of those names.

    A word goes if it lies in a window of ``MIN_WORDS`` words that also starts
    anywhere else in the corpus, its own document included. Every copy goes. A
    null text stays null. Repeated rows are copies of each other.
    """
    spans = repeated_spans(shared_passages(docs)).groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias("_spans"))
    cut = F.pandas_udf(cut_words, "text string, removed bigint")
    joined = docs.withColumn("_key", document_key()).join(
        stored(spans, "repeated-spans").withColumnRenamed("document", "_key"), "_key", "left")
    return joined.withColumn("_cut", cut("text", "_spans")).withColumns({
        "clean_text": F.col("_cut.text"), "n_removed": F.col("_cut.removed")}).drop("_key", "_spans", "_cut")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; same columns (``n_chars`` follows the text)."""
    cut = without_repeats(docs.select(F.struct("*").alias("_row"), "doc_id", "text"))
    new = {"text": F.col("clean_text"), "n_chars": F.when(
        F.col("n_removed") > 0, F.length("clean_text")).otherwise(F.col("_row.n_chars"))
        if "n_chars" in docs.columns else None}
    return cut.select(*[
        new[c].cast(t).alias(c) if new.get(c) is not None else F.col(f"_row.`{c}`").alias(c) for c, t in docs.dtypes
    ])


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, how many lie in repeated passages, and a digest of the rest."""
    cut = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", words_column(F.col("clean_text")).alias("kept"), "n_removed").select(
        "doc_id", (F.size("kept") + F.col("n_removed")).alias("n_words"), "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"))
