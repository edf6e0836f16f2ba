"""Word jobs over lines of text files: tokens, counts and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.text import count_words, split_words
from clickloom.operators.aggregates import running_count, running_sum as running_total
from clickloom.sources.tables import read_table


def tokenize(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """One row per token: ``line_id, pos`` (from 1) and ``word``, split at single spaces."""
    return lines.select(id_col, F.posexplode(split_words(line_col)).alias("pos", "word")).select(
        id_col, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain text files as ``source_file, line_id, line``.

    ``line_id`` is the 0-based line number within the file. Each file is
    read whole by one task so that line numbers follow file order; a final
    line break does not start an extra empty line.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.regexp_replace("value", "\\r?\\n$", "").alias("value"),
    )
    return raw.select(
        "source_file", F.posexplode(F.split("value", "\\r?\\n", -1)).alias("line_id", "line")
    ).select("source_file", F.col("line_id").cast("bigint").alias("line_id"), "line")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the text table split into words exactly as the word counts do."""
    return tokenize(read_table(spark, data_dir, "text_lines"))


# Java-style split: strip trailing spaces first; '' -> [''], all-space -> [].
_TOKENS_CTE = """
WITH toks AS (
  SELECT line_id, source_file, CASE
    WHEN line = '' THEN ['']
    WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
    ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM text_lines
), tok AS (
  SELECT line_id, source_file, CAST(generate_subscripts(words, 1) AS INTEGER) AS pos, unnest(words) AS word
  FROM toks
)
"""

TOKENIZE_LINES_SQL = _TOKENS_CTE + "SELECT line_id, pos, word FROM tok"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all lines (partial counts before the shuffle)."""
    return tokenize(read_table(spark, data_dir, "text_lines")).groupBy("word").agg(
        F.count(F.lit(1)).cast("bigint").alias("cnt")
    )


WORD_COUNT_SQL = _TOKENS_CTE + "SELECT word, count(*) AS cnt FROM tok GROUP BY word"


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word occurrence in file order, that word's count so far."""
    toks = tokenize(read_table(spark, data_dir, "text_lines"))
    return running_count(toks, ["word"], ["line_id", "pos"], "cnt").select("line_id", "pos", "word", "cnt")


RUNNING_WORD_COUNT_SQL = (
    _TOKENS_CTE
    + "SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM tok"
)


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the running total of words over its lines in file order."""
    lines = read_table(spark, data_dir, "text_lines").select(
        "source_file", "line_id", count_words("line").alias("n_words")
    )
    return running_total(lines, ["source_file"], ["line_id"], F.col("n_words"), "total").select(
        "source_file", "line_id", "n_words", "total"
    )


RUNNING_SUM_SQL = (
    _TOKENS_CTE
    + """, n AS (SELECT line_id, source_file, CAST(len(words) AS BIGINT) AS n_words FROM toks)
SELECT source_file, line_id, n_words,
       CAST(sum(n_words) OVER (PARTITION BY source_file ORDER BY line_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM n"""
)
