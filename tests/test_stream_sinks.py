"""Streaming sinks: text files and the folder-backed key-value store survive replays."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from clickloom.sinks import writers
from clickloom.sources.tables import read_table_stream


def test_text_stream_and_upsert_store(spark, odd, tmp_path):
    src = os.path.join(odd, "page_views.parquet")
    folder = tmp_path / "source"
    folder.mkdir()
    os.symlink(src, folder / "part-0.parquet")
    stream = read_table_stream(spark, str(folder), "page_views")
    q = writers.write_text_stream(
        writers.user_lines(stream), str(tmp_path / "lines"), str(tmp_path / "ck1"), trigger={"availableNow": True}
    )
    q.awaitTermination()
    lines = sorted(r[0] for r in spark.read.text(str(tmp_path / "lines")).collect())
    want = sorted(r[0] for r in duckdb.connect().execute(
        f"""SELECT "user" FROM '{src}' WHERE "user" IS NOT NULL""").fetchall())
    assert lines == want

    changes = read_table_stream(spark, str(folder), "page_views").where(
        F.col("user").isNotNull() & F.col("url").isNotNull()
    ).select("user", "url", "seq")
    for _ in range(2):  # a rerun from the same checkpoint adds nothing
        store_q = writers.upsert_stream(changes, str(tmp_path / "store"), str(tmp_path / "ck2"))
        store_q.processAllAvailable()
        store_q.stop()
    got = {r["user"]: (r["url"], r["seq"]) for r in writers.read_store(spark, str(tmp_path / "store")).collect()}
    want = {r[0]: (r[1], r[2]) for r in duckdb.connect().execute(f"""
        SELECT "user", arg_max(url, seq), max(seq) FROM '{src}'
        WHERE "user" IS NOT NULL AND url IS NOT NULL GROUP BY 1""").fetchall()}
    assert got == want
