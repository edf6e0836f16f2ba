"""Phrases whose words stand together far more often than each part does alone.

Frequent phrases are mined by partitions. A phrase that occurs ``SUPPORT``
times in the corpus occurs, in at least one shard, as often as the shard's share
of all words asks for. So each task mines its shards whole at that lowered
support, the union of what they find holds every frequent phrase, and one more
pass counts the union exactly. Shards are mined by length: a phrase can only be
frequent if its words are, and a longer one only if its pairs are, which a
filter of fixed size tells every task.

Words are runs without spaces and tabs, ASCII letters in lower case. Phrases lie
within pieces of text that end at ``.,;:!?`` and line breaks. Everything is
counted per language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.passages import _in_filter, anchor_filter
from clickloom.llm.storage import stored
from clickloom.llm.tokens import slices
from clickloom.llm.words import hash_ngrams, hash_words, mix
from clickloom.sources.tables import read_table

SUPPORT = 30
LONGEST = 4
#: A phrase goes if a longer one makes up this share of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000
SCALE = 2_000_000
NO_LANGUAGE = "und"

_SPACE, _BREAK = 0x20, 0x0A
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[0x41:0x5B] += 0x20
_BYTES[0x09] = _SPACE
_BYTES[list(b".,;:!?\x0A\x0B\x0C\x0D")] = _BREAK
_CLASSES = _BYTES.tobytes()


class Shard:
    """The words of some texts as numbers, in order, with the piece and the language of each."""

    def __init__(self, texts: pa.Array, languages: pa.Array) -> None:
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = bytes(data[bounds[0] : bounds[-1]]) if data is not None else b""
        chars = np.frombuffer(raw.translate(_CLASSES), np.uint8)
        bounds = bounds - bounds[0]
        # The first character of a text starts a word, whatever comes before it.
        inside = (chars != _SPACE) & (chars != _BREAK)
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        firsts = bounds[:-1][np.diff(bounds) > 0]
        starts[firsts] = inside[firsts]
        starts = np.flatnonzero(starts)
        letters = np.concatenate([[0], np.cumsum(inside)])
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts),
            [None, pa.py_buffer(np.append(letters[starts], letters[-1])), pa.py_buffer(chars[inside])])
        coded = words.dictionary_encode()
        self.words = coded.dictionary.cast(pa.large_string())
        self.ids = np.asarray(coded.indices).astype(np.int32)
        text = np.searchsorted(bounds, starts, "right") - 1
        self.piece = np.cumsum(chars == _BREAK)[starts] + text
        languages = pc.fill_null(languages, NO_LANGUAGE).dictionary_encode()
        self.languages = languages.dictionary
        self.language = np.asarray(languages.indices).astype(np.int32)[text]
        self.word_hashes, self.language_hashes = hash_words(self.words), hash_words(self.languages)
        self.hashes = self._mixed(self.ids, self.language)

    def _mixed(self, ids: np.ndarray, language: np.ndarray) -> np.ndarray:
        return mix(self.word_hashes[ids] + self.language_hashes[language])

    def phrases(self, n: int, part: int, known: np.ndarray) -> np.ndarray:
        """Where ``n`` words of one piece start whose runs of ``part`` words are all in the filter ``known``."""
        size = max(0, len(self.ids) - n + 1)
        good = _in_filter(known, hash_ngrams(self.hashes, part).view(np.int64))
        ok = self.piece[n - 1 :][:size] == self.piece[:size]
        for i in range(n - part + 1):
            ok = ok & good[i : i + size]
        return np.flatnonzero(ok)

    def count(self, places: dict[int, np.ndarray]) -> pa.RecordBatch:
        """How often each phrase occurs at ``places`` (by its number of words); phrases are compared by their words."""
        longest = max(places)
        columns = {"language": np.concatenate([self.language[at] for at in places.values()])}
        for i in range(longest):
            columns[f"w{i}"] = np.concatenate([
                self.ids[at + i] if i < n else np.full(len(at), -1, np.int32) for n, at in places.items()])
        keys = list(columns)
        found = pa.table(columns).group_by(keys, use_threads=False).aggregate([([], "count_all")]).combine_chunks()
        ids = [found.column(k).to_numpy() for k in keys]
        texts = [self.words.take(pa.array(w, mask=w < 0)) for w in ids[1:]]
        phrase = pc.binary_join_element_wise(*texts, pa.scalar(" ", pa.large_string()), null_handling="skip")
        return pa.RecordBatch.from_arrays([
            self.languages.take(pa.array(ids[0])).cast(pa.string()), phrase.cast(pa.string()),
            pa.array(sum((w >= 0).astype(np.int32) for w in ids[1:])),
            pa.array(hash_ngrams(self._mixed(ids[1], ids[0]), 1).view(np.int64)), found.column("count_all").combine_chunks(),
        ], ["lang", "phrase", "words", "anchor", "n"])


_COUNTS = "lang string, phrase string, words int, anchor bigint, n bigint"


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for part in slices(batch):
            shard = Shard(part.column("text"), part.column("lang"))
            if len(shard.ids):
                yield shard


def count_words(texts: DataFrame) -> DataFrame:
    """``(lang, phrase, anchor, n)`` of every word; ``anchor`` is its hash as a phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            yield shard.count({1: np.arange(len(shard.ids))})

    return texts.mapInArrow(run, _COUNTS).groupBy("lang", "phrase", "anchor").agg(F.sum("n").alias("n"))


def mine(texts: DataFrame, lengths: range, part: int, known: np.ndarray, support: int, total: int) -> DataFrame:
    """``(anchor, n)``: hashes of the phrases that may occur ``support`` times, among them all that do.

    ``known`` is the filter of frequent runs of ``part`` words and ``total`` the number of all words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            least = math.ceil(support * len(shard.ids) / total)
            found = np.concatenate([
                hash_ngrams(shard.hashes, n)[shard.phrases(n, part, shared.value)] for n in lengths])
            phrases, counts = np.unique(found.view(np.int64), return_counts=True)
            frequent = counts >= least
            # A shard that doesn't name a phrase may still hold it up to `least - 1` times. That much is taken off
            # the counts here, and added for all shards at once in the row without a phrase.
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(phrases[frequent], 0), mask=np.append(np.zeros(frequent.sum(), bool), True)),
                pa.array(np.append(counts[frequent] - (least - 1), least - 1).astype(np.int64)),
            ], ["anchor", "n"])

    sums = stored(texts.mapInArrow(run, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n")), "mined")
    unnamed = (sums.where("anchor IS NULL").first() or {"n": 0})["n"]
    return sums.where(F.col("anchor").isNotNull() & (F.col("n") + unnamed >= support))


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Exact counts ``(lang, phrase, words, n)``: of all words, and of the phrases that occur ``support`` times."""
    texts = docs.select("text", "lang")
    words = stored(count_words(texts), "words")
    total = words.agg(F.sum("n")).first()[0] or 1
    pairs = mine(texts, range(2, 3), 1, anchor_filter(words, support), support, total)
    longer = mine(texts, range(3, longest + 1), 2, anchor_filter(pairs, 0), support, total) if longest > 2 else pairs
    candidates = texts.sparkSession.sparkContext.broadcast(anchor_filter(pairs.union(longer), 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            yield shard.count({n: shard.phrases(n, n, candidates.value) for n in range(2, longest + 1)})

    counted = texts.mapInArrow(run, _COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return (words.select("lang", "phrase", F.lit(1).alias("words"), "n"),
            stored(counted.where(F.col("n") >= support), "frequent-phrases"))


def _wide(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def collocations(
    docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, absorbed_percent: int = ABSORBED_PERCENT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language by ``score``, with ``rank`` from 1.

    ``docs`` has ``text`` and ``lang``; a null text has no words, a null
    language is ``und``. Repeated rows count as often as they occur. A phrase of
    2 to ``longest`` words that occurs ``a`` times is cut in two where
    ``2000000 * a / (l + r)``, rounded down, is least, with ``l`` and ``r`` the
    occurrences of both parts. Phrases that mostly occur within a longer one are
    left out. ``n`` is the number of the language's words. No documents give no
    phrases.
    """
    words, phrases = frequent_phrases(docs, support, longest)
    counts = words.where(F.col("n") >= support).unionByName(phrases)
    size = F.col("words")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr(f"CAST(n AS DECIMAL(20,0)) * {SCALE} DIV (CAST(l AS DECIMAL(20,0)) + CAST(r AS DECIMAL(20,0)))")
    scored = cut.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(
        score.cast("bigint").alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where(size > 2).select("lang", "n", F.split("phrase", " ").alias("in_order"), size).select(
        "lang", "n", "in_order", size, F.explode(F.sequence(F.lit(2), size - 1)).alias("m")).select(
        "lang", "n", "in_order", "m", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)).alias("at")).groupBy(
        "lang", F.array_join(F.slice("in_order", F.col("at"), F.col("m")), " ").alias("phrase")).agg(
        F.max("n").alias("within"))
    alone = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (_wide(F.col("within")) * 100 < _wide(F.col("a")) * absorbed_percent))
    in_language = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(in_language)).where(F.col("rank") <= top)
    return best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
