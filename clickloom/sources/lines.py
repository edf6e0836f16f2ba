"""Raw text feeds: reading lines and parsing ``user, url, ts_ms`` clicks.

Parsing is an ingest job rather than a crash: a malformed line gets a
non-null ``error`` and null fields, so one bad line never stops a stream.
``strict=True`` restores fail-fast behaviour with ``raise_error``, which
fails the task that meets the first bad line without any driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.text import strip_control

_INTEGER = r"^[+-]?[0-9]+$"


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One ``value`` row per line of the text files under ``path``."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path)


def parse_click_line(line: Column | str) -> Column:
    """Struct ``(user, url, ts_ms, error)`` parsed from one ``user, url, ts_ms`` line.

    The line is split at every comma and each field is trimmed of characters
    up to U+0020. Fields past the third are ignored. The time must be an
    optional sign and ASCII digits that fit a signed 64-bit integer.
    """
    raw = F.col(line) if isinstance(line, str) else line
    fields = F.split(raw, ",", -1)
    n = F.size(fields)
    user = strip_control(F.get(fields, 0))
    url = strip_control(F.get(fields, 1))
    ts_text = strip_control(F.get(fields, 2))
    ts = ts_text.try_cast("bigint")
    error = (
        F.when(raw.isNull(), F.lit("null line"))
        .when(n < 3, F.concat(F.lit("expected 3 fields, found "), n.cast("string")))
        .when(~ts_text.rlike(_INTEGER), F.lit("time is not an integer"))
        .when(ts.isNull(), F.lit("time outside the 64-bit range"))
    )
    good = error.isNull()
    return F.struct(
        F.when(good, user).alias("user"),
        F.when(good, url).alias("url"),
        F.when(good, ts).alias("ts_ms"),
        error.alias("error"),
    )


def parse_click_lines(lines: DataFrame, line_col: str = "line", strict: bool = False) -> DataFrame:
    """Add ``user, url, ts_ms, error`` to every line row; other columns are kept."""
    parsed = lines.withColumn("_p", parse_click_line(line_col))
    out = parsed.select(
        *[c for c in lines.columns if c != line_col],
        F.col(line_col),
        "_p.user",
        "_p.url",
        "_p.ts_ms",
        "_p.error",
    )
    if strict:
        out = out.withColumn(
            "error",
            F.when(
                F.col("error").isNotNull(),
                F.raise_error(F.concat(F.lit("bad click line: "), F.col("error"))),
            ).otherwise(F.col("error")),
        )
    return out


def good_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull())


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull())
