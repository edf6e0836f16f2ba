"""Benchmark items that leaked into a corpus, found with a suffix automaton of all items.

An item occurs in a document where ``WINDOW`` of its words in a row do; an
item of fewer words must occur whole. The words of each document are streamed
through the automaton, which tracks the longest run that ends at each word and
stands in some item. Words are runs of ASCII letters and digits and of any
other characters, without regard to ASCII case.

The automaton goes to every task, so it holds ``BLOCK_WORDS`` words of items at
most. A larger benchmark is taken in blocks, one automaton after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickloom.llm.automaton import SuffixAutomaton
from clickloom.sources.tables import read_table

WINDOW = 10
BLOCK_WORDS = 200_000
#: A document goes if more than this share of its words stands in benchmark items.
MOST_LEAKED = 0.5
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOUND = "n_words bigint, spans array<struct<start: int, end: int>>, items array<bigint>"
_NEVER = 1 << 60


def lower(text: str) -> str:
    """``text`` with A to Z in lower case; no character moves."""
    return pc.ascii_lower(text).as_py()


class ItemIndex:
    """The windows of benchmark items, each known by the automaton state of its words."""

    def __init__(self, items: list[tuple[int, list[str]]], window: int = WINDOW) -> None:
        self.window = window
        runs = SuffixAutomaton()
        for _, words in items:
            runs.add(words)
        self.follow, self.link, self.length = runs.follow, runs.link, runs.length
        # Per state: the state of its last `window` words, and the next one up that ends a short item.
        self.home = [-1] * len(self.link)
        self.short_above = [-1] * len(self.link)
        self.full: dict[int, set[int]] = {}
        self.short: dict[int, tuple[int, set[int]]] = {}
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in by_length:
            if self.length[state] >= window:
                above = self.link[state]
                self.home[state] = state if self.length[above] < window else self.home[above]
        for item, words in items:
            at = size = 0
            for word in words:
                at, size = self._step(at, size, word)
                if size >= window:
                    self.full.setdefault(self.home[at], set()).add(item)
            if 0 < len(words) < window:
                self.short.setdefault(at, (len(words), set()))[1].add(item)
        # The shortest match that makes a state worth a look.
        self.least = [_NEVER] * len(self.link)
        for state in by_length:
            above = self.link[state]
            self.short_above[state] = above if above in self.short else self.short_above[above]
            if self.least[above] < _NEVER:
                self.least[state] = 0
            elif state in self.short:
                self.least[state] = self.short[state][0]
            elif self.length[state] >= window:
                self.least[state] = window

    def _step(self, at: int, size: int, word: str) -> tuple[int, int]:
        to = self.follow[at].get(word)
        while to is None and at:
            at = self.link[at]
            size = self.length[at]
            to = self.follow[at].get(word)
        return (0, 0) if to is None else (to, size + 1)

    def search(self, words: list[str]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of words that stand in items (in order, apart from each other), and those items."""
        follow, link, length, least = self.follow, self.link, self.length, self.least
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        at = size = 0
        for i, word in enumerate(words):
            to = follow[at].get(word)
            if to is None:
                while to is None and at:
                    at = link[at]
                    size = length[at]
                    to = follow[at].get(word)
                if to is None:
                    continue
            at = to
            size += 1
            if size >= least[at]:
                start = i + 1 - self._ending(at, size, items)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, items

    def _ending(self, at: int, size: int, items: set[int]) -> int:
        """Add the items with a window that ends here; the length of the longest such window."""
        longest, home = 0, self.home[at]
        if home >= 0 and size >= self.window:
            items |= self.full[home]
            longest = self.window
        state = at if at in self.short else self.short_above[at]
        while state >= 0:
            words, ids = self.short[state]
            if words <= size:
                items |= ids
                longest = max(longest, words)
            state = self.short_above[state]
        return longest


def item_blocks(items: DataFrame, window: int, block_words: int) -> Iterator[list[tuple[int, list[str]]]]:
    """The items in blocks of about ``block_words`` words; long items in pieces that overlap by a window."""
    split = F.udf(lambda text: [
        words[at : at + block_words + window - 1]
        for words in [WORD.findall(lower(text or ""))] for at in range(0, max(1, len(words)), block_words)
        if words and (not at or len(words) - at >= window)], "array<array<string>>")
    pieces = items.select("item_id", F.explode(split("text")).alias("words"))
    total = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    block = F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks))
    for k in range(blocks):
        yield [(r.item_id, r.words) for r in pieces.where(block == k).collect()]


def _searcher(spark: SparkSession, items: list[tuple[int, list[str]]], window: int):
    """SQL function of a text and what earlier blocks found in it."""
    shared = spark.sparkContext.broadcast(ItemIndex(items, window))

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = shared.value
        for texts, before in batches:
            out = []
            for text, known in zip(pc.ascii_lower(texts), before):
                words = WORD.findall(text.as_py() or "")
                spans, ids = index.search(words)
                known = known.as_py()
                if known:
                    spans = join_spans(spans + [(s["start"], s["end"]) for s in known["spans"]])
                    ids |= set(known["items"])
                out.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans],
                            "items": sorted(i for i in ids if i is not None)})
            yield pa.array(out, FOUND_ARROW)

    return F.arrow_udf(search, FOUND)


FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.int64())),
])


def join_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in spans that don't touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` plus ``leak`` (replacing a column of that name): ``n_words``, ``spans`` of words from items, ``items``.

    ``items`` has ``item_id`` and ``text``. Null and empty texts have no words
    and never match. Items without an id hit words but aren't named. All words
    of a text are searched, however long it is.
    """
    found = docs.withColumn("leak", F.lit(None).cast(f"struct<{FOUND}>"))
    for block in item_blocks(items, window, block_words):
        found = found.withColumn("leak", _searcher(docs.sparkSession, block, window)("text", "leak"))
    return found


def hit_words(leak: Column) -> Column:
    """Number of words in the spans of ``leak``."""
    return F.aggregate(leak["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: str | None, gone) -> str | None:
        if text is None:
            return None
        starts = [m.start() for m in WORD.finditer(lower(text))] + [len(text)]
        at, kept = 0, []
        for span in gone:
            kept.append(text[at : starts[span["start"]]])
            at = starts[span["end"]]
        return "".join(kept) + text[at:]

    return pd.Series([cut(*row) for row in zip(texts, spans)], dtype=object)


def remove_items(docs: DataFrame, items: DataFrame, most_leaked: float = MOST_LEAKED) -> DataFrame:
    """``docs`` without the words that stand in benchmark items, and without documents that mostly consist of them.

    Same columns; documents without a hit stay as they are, null texts too.
    """
    found = find_items(docs.select(F.struct("*").alias("_row"), "text"), items)
    leaked = F.size(F.col("leak.spans")) > 0
    rest = found.where(~leaked | (hit_words(F.col("leak")) <= most_leaked * F.col("leak.n_words")))
    text = F.coalesce(_cut(F.when(leaked, F.col("text")), "leak.spans"), "text")
    return rest.select(*[text.alias(c) if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, those from items of ``benchmark``, and a digest of the items' ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, data_dir, "benchmark").select("item_id", "text"))
    ids = F.array_sort(F.transform("leak.items", lambda i: i.cast("string")))
    return found.select("doc_id", "leak").select(
        "doc_id",
        F.col("leak.n_words").alias("n_words"),
        hit_words(F.col("leak")).alias("n_hit"),
        F.size("leak.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("leak.spans") > 0).alias("contaminated"),
    )
