"""From raw documents to packed training sequences.

Documents pass quality rules, near-duplicate removal and the removal of
repeated passages. Their sources are then mixed to target weights, and the
result is packed into sequences. Each stage is written as Parquet and works on
all that the stage before it kept.

Every stage but the last returns the columns of ``documents`` (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``, and any more). Null and empty texts
fail the quality rules; a text that passage removal leaves empty stays, with no
weight in the mix. An empty table gives empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.mixing import mix
from clickloom.llm.neardup import keep_one_of_each
from clickloom.llm.packing import pack_documents
from clickloom.llm.passages import remove_repeats
from clickloom.llm.quality import keep_good
from clickloom.llm.storage import stored
from clickloom.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules, without the lines that many documents of their host share."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its text or more.

    What stays in two documents would be cut from both as a repeated passage.
    """
    return keep_one_of_each(docs, percent=80)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    return remove_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or dropped until each source has its share."""
    return mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
