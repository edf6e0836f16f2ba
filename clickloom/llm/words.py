"""Words of a text: runs without white space (space, tab, line breaks, form feeds).

``words_column`` is the SQL form. The Arrow helpers turn a batch of texts into
flat numpy arrays of 64-bit word hashes, so that n-grams of a whole batch are
hashed in a few vector operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def words_column(text: Column) -> Column:
    """Array of the words of ``text``; null counts as empty."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ngram_hashes(words: Column, n: int) -> Column:
    """Hash of the ``n`` words from each position on, as an array; empty if there are fewer words."""
    return let(words, lambda w: F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, n)])),
        F.lit(1), F.greatest(F.size(w) - (n - 1), F.lit(0))))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the batch in order, and the index where each text's words start (one more at the end)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    flat, bounds = lists.flatten(), np.asarray(lists.offsets, dtype=np.int64)
    bounds = bounds - bounds[0]
    keep = np.asarray(pc.greater(pc.binary_length(flat), 0))
    before = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])
    return flat.filter(pa.array(keep)), before[bounds]


def hash_words(words: pa.Array) -> np.ndarray:
    """64-bit hash of every word; the same in every process."""
    if not len(words):
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return known.astype(np.uint64)[np.asarray(coded.indices)]


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to before each end: a polynomial over the word hashes.

    Prefix sums give every span in one step, whatever its length.
    """
    up, down = np.full(len(hashes) + 1, _BASE), np.full(len(hashes) + 1, _BASE_INVERSE)
    up[0] = down[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(up)[:-1], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * np.cumprod(down)[starts])


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each position (``len(hashes) - n + 1`` values)."""
    starts = np.arange(max(0, len(hashes) - n + 1))
    return hash_spans(hashes, starts, starts + n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
