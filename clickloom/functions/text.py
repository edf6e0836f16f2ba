"""String expressions with the exact semantics of the click and word jobs.

Spark's own ``trim`` only strips spaces and ``split`` keeps trailing empty
tokens, so the two rules the jobs need are written out here as JVM-side
Column expressions (no Python on the hot path).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code point U+0020 or below, stripped at both ends of a field.
_CONTROL_OR_SPACE = r"[\x00-\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Trim every character up to U+0020 (tabs, spaces, control) at both ends."""
    pattern = rf"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\z"
    return F.regexp_replace(_col(c), pattern, "")


def split_words(c: Column | str) -> Column:
    """Split at every U+0020 space, dropping only trailing empty tokens.

    Inner and leading empty tokens are kept, tabs stay inside tokens, an
    empty line yields one empty token and a line of only spaces yields none.
    A null line yields a null array.
    """
    line = _col(c)
    return (
        F.when(line.isNull(), F.lit(None))
        .when(line == "", F.array(F.lit("")))
        .when(line.rlike(r"^ +\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(line, r" +\z", ""), " ", -1))
    )


def count_words(c: Column | str) -> Column:
    """Number of tokens ``split_words`` gives for a line (0 for null)."""
    return F.coalesce(F.size(split_words(c)).cast("bigint"), F.lit(0).cast("bigint"))


def normalized_type(c: Column | str) -> Column:
    """Event type trimmed of spaces and lower-cased, for case-insensitive tests."""
    return F.lower(F.trim(_col(c)))
