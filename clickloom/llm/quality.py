"""Quality rules: repetition inside a document, and lines that many documents of a host share.

Lines are normalised and hashed, and the documents that hold each line are
counted per host. Lines above the limit (menus, notices, footers) are removed,
and documents with little left are rejected. Exact copies of a text count as one
document, and of a large group of near copies one document stays.

All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.storage import broadcast_if_small, stored
from clickloom.llm.words import let, ngram_hashes, words_column
from clickloom.sources.tables import read_table

#: A line found in more than this many different texts of one host is boilerplate.
MAX_DOCUMENTS_PER_HOST = 50
#: A document is rejected if boilerplate makes up more than this share of its words.
MAX_REMOVED_SHARE = 0.8
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
NGRAM = 5


def repeated_words(words: Column, n: int = NGRAM) -> Column:
    """Number of words that lie in an ``n``-word window which the array holds twice or more."""

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        pairs = let(ranked, lambda r: F.zip_with(
            r, F.slice(r, F.lit(2), F.size(r)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
        ))
        starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda acc, i: F.struct(
                (i + n).alias("end"), (acc["total"] + i + n - F.greatest(i, acc["end"])).alias("total")
            ),
            lambda acc: acc["total"],
        )

    return let(ngram_hashes(words, n), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``.

    A null text counts as empty. ``base_failed``: fewer than ``MIN_WORDS``
    words, or over ``MAX_REPEATED_PERCENT`` percent of them in repeated windows.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("_words", words_column(F.col("text"))).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
        "n_dup_lines": repeated_lines(text).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
    }).drop("_words").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )


def squeezed_lines(text: Column) -> Column:
    """The lines of the text in lower case, with single spaces between words and none around them."""
    squeezed = F.split(F.lower(F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]+", " ")), "\n")
    return F.transform(squeezed, F.trim)


def line_hash(line: Column) -> Column:
    """Hash of a squeezed line on its host (``source``); 0 for a line without words."""
    return F.when(line == "", F.lit(0).cast("long")).otherwise(F.xxhash64("source", line))


def boilerplate_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_HOST) -> DataFrame:
    """``(_document, _lines)``: for documents with lines above the host's limit, the hashes of those lines.

    ``_document`` is a hash of id, host and text, so repeated rows share an entry.
    """
    words = lambda line: F.when(line == "", 0).otherwise(
        F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)
    entries = F.transform(squeezed_lines(F.col("text")), lambda line: F.struct(
        line_hash(line).alias("line"), words(line).alias("words")))
    lines = docs.select(
        document_key().alias("document"), F.xxhash64("text").alias("copy"), entries.alias("entries")
    ).select(
        "document", "copy", F.aggregate("entries.words", F.lit(0), lambda a, b: a + b).alias("n_words"),
        F.posexplode("entries").alias("i", "entry"),
    ).select("document", "copy", "n_words", "i", "entry.*").where("line != 0")
    common = lines.groupBy("line").agg(F.count_distinct("copy").alias("documents")).where(
        F.col("documents") > max_documents).select("line")
    found = stored(lines.join(common, "line").distinct(), "boilerplate")
    spared = spared_lines(docs, found, max_documents)
    removed = found.join(broadcast_if_small(spared), ["document", "line"], "left_anti")
    return broadcast_if_small(
        removed.groupBy(F.col("document").alias("_document")).agg(F.collect_set("line").alias("_lines")), found)


def spared_lines(docs: DataFrame, found: DataFrame, max_documents: int) -> DataFrame:
    """``(document, line)``: common lines that stay in one document, as their text would be lost otherwise.

    Many near copies of a text make all its lines common, and each of them
    would be rejected. So lines are told apart by who holds them: menus stand in
    more than ``max_documents`` documents that have enough text besides, and
    go everywhere. The others stay in the document with the smallest id, if it
    is the first to hold most of its text.
    """
    rejected = stored(found.groupBy("document").agg(F.sum("words").alias("common"), F.first("n_words").alias("n_words"))
                      .where(F.col("common") > MAX_REMOVED_SHARE * F.col("n_words")), "rejected")
    few = broadcast_if_small(rejected)
    menus = found.join(few, "document", "left_anti").groupBy("line").agg(
        F.count_distinct("copy").alias("documents")).where(F.col("documents") > max_documents).select("line")
    # The condition needs both sides, so that only joined texts are judged.
    texts = docs.select(document_key().alias("document"), "doc_id", "text").join(few, "document").withColumn(
        "text", F.when(F.col("common") > 0, F.col("text")))
    good = with_text_statistics(texts).where("not base_failed").select("document", "doc_id").distinct()
    shared = stored(found.join(good, "document").join(broadcast_if_small(menus), "line", "left_anti"), "shared-lines")
    first = shared.groupBy("line").agg(F.min(F.struct("doc_id", "document")).alias("first"))
    spared = shared.join(broadcast_if_small(first), "line").where("document = first.document").groupBy(
        "document", "n_words").agg(F.sum("words").alias("own")).where("2 * own > n_words").select("document")
    return shared.join(broadcast_if_small(spared), "document").select("document", "line").distinct()


def document_key() -> Column:
    return F.xxhash64("doc_id", "source", F.coalesce("text", F.lit("")))


def judge(docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_HOST) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``, ``source``) with its statistics and verdict.

    Adds the columns of ``with_text_statistics``, ``clean_text`` (the text
    without boilerplate lines; a null text stays null), ``n_removed_words``
    and ``kept``. Columns of those names are replaced. A null source is a host
    of its own.
    """
    common = boilerplate_lines(docs.select("doc_id", "text", "source"), max_documents)
    joined = docs.join(common, document_key() == F.col("_document"), "left")
    cleaned = let(F.transform(squeezed_lines(F.col("text")), line_hash), lambda h: F.array_join(F.filter(
        F.split("text", "\n"), lambda line, i: ~F.array_contains("_lines", F.get(h, i))), "\n"))
    left = F.size(words_column(F.col("clean_text"))).cast("long")
    return (
        with_text_statistics(joined)
        .withColumn("clean_text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(cleaned))
        .withColumn("n_removed_words", F.when(F.col("_lines").isNull(), F.lit(0).cast("long")).otherwise(
            F.col("n_words") - left))
        .withColumn("kept", ~F.col("base_failed")
                    & (F.col("n_removed_words") <= MAX_REMOVED_SHARE * F.col("n_words")))
        .drop("_document", "_lines")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines; same columns (``n_chars`` follows the text)."""
    row = docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source")
    kept = judge(row).where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.when(
        F.col("clean_text") == F.col("text"), F.col("_row.n_chars")).otherwise(F.length("clean_text"))
        if "n_chars" in docs.columns else None}
    return kept.select(*[
        new[c].cast(t).alias(c) if new.get(c) is not None else F.col(f"_row.`{c}`").alias(c) for c, t in docs.dtypes
    ])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_removed_words",
    )
