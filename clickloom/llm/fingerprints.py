"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed, and of each ``WINDOW`` neighbouring
hashes the smallest is kept (the rightmost one on ties) with its position. Two
texts that share ``GRAM + WINDOW - 1`` consecutive words therefore always share
a hash, and the positions say where.

All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.words import let, ngram_hashes, words_column

GRAM = 5
WINDOW = 16
#: Longer words are cut into parts of this many characters, so text without spaces has parts too.
LONGEST_WORD = 16
_LAST = (1 << 31) - 1


def _parts(text: Column) -> Column:
    word = r"[^\x20\x09-\x0D]"
    cut = F.regexp_replace(text, f"({word}{{{LONGEST_WORD}}})(?={word})", "$1 ")
    return let(words_column(text), lambda words: F.when(
        F.exists(words, lambda w: F.length(w) > LONGEST_WORD), words_column(cut)).otherwise(words))


def _window_minima(ranks: Column, window: int) -> Column:
    """Smallest entry of every window, a window's width being doubled until it is reached."""
    def widened(by: int) -> Callable[[Column], Column]:
        return lambda r: F.zip_with(F.slice(r, F.lit(1), F.size(r) - by), F.slice(r, F.lit(1 + by), F.size(r)),
                                    lambda a, b: F.least(a, b))

    span = 1
    while span < window:
        step = min(span, window - span)
        ranks = let(ranks, widened(step))
        span += step
    return ranks


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """``struct<hashes: array<bigint>, positions: array<int>>`` of a text.

    Positions count words from 0. A text of fewer than ``gram`` words has one
    hash, of all of them; a null or empty text has none. A text with fewer
    grams than a window keeps its smallest.
    """
    def hashes(w: Column) -> Column:
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).when(
            F.size(w) < gram, F.array(F.xxhash64(w))).otherwise(ngram_hashes(w, gram))

    def positions(h: Column) -> Column:
        # Grams rank by the upper half of their hash, then from right to left: the lower half holds the position.
        ranks = F.transform(h, lambda x, i: x.bitwiseAND(-(1 << 31)).bitwiseOR(_LAST - i.cast("long")))
        smallest = let(ranks, lambda r: F.when(F.size(r) <= window, F.slice(F.sort_array(r), 1, 1)).otherwise(
            _window_minima(r, window)))
        return F.transform(F.array_distinct(smallest), lambda r: (_LAST - r.bitwiseAND(_LAST)).cast("int"))

    return let(let(_parts(text), hashes), lambda h: let(positions(h), lambda p: F.struct(
        F.transform(p, lambda i: F.get(h, i)).alias("hashes"), p.alias("positions"))))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that both have (0 to 1); 1 if neither has any."""
    union = F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a["hashes"], b["hashes"])) / union)


def as_text(print_: Column) -> Column:
    """A fingerprint as text: ``hash@position`` for each entry, the hash in hexadecimal."""
    return F.array_join(F.zip_with(
        print_["hashes"], print_["positions"], lambda h, i: F.concat(F.hex(h), F.lit("@"), i.cast("string"))), " ")


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as column ``name``."""
    return docs.withColumn(name, fingerprint(F.col(text)))
