"""Two-phase delivery: rows reach the client's target once, or not at all."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickloom.sinks.clients import JsonLines, write_with_client


class FailsAfter(JsonLines):
    """Opens clients that fail in one partition after some rows, on every attempt."""

    def open(self, partition, attempt):
        client = super().open(partition, attempt)
        if partition == 1:
            whole, rows = client.write, iter(range(5))
            client.write = lambda row: whole(row) if next(rows, None) is not None else 1 / 0
        return client


class Repeats(JsonLines):
    """Leaves behind what an attempt that was given up would have staged."""

    def open(self, partition, attempt):
        lost = super().open(partition, attempt + 10_000)
        lost.out.write(b'{"id": -1}\n')
        lost.close(failed=True)
        return super().open(partition, attempt)


def test_rows_are_delivered_once_or_not_at_all(spark, tmp_path):
    df = spark.range(0, 1000, 1, 4).withColumn("text", F.lit("é\n"))
    target = str(tmp_path / "out")
    with pytest.raises(Exception):
        write_with_client(df, FailsAfter(target, "first"))
    assert not os.path.exists(target) or os.listdir(target) == []
    write_with_client(df, Repeats(target, "first"))
    write_with_client(df, JsonLines(target, "first"))  # the job runs again
    write_with_client(df.limit(0), JsonLines(target, "none"))
    assert sorted(os.listdir(target)) == ["first", "none"]
    got = spark.read.schema("id bigint, text string").json(f"{target}/first")
    assert sorted(r.id for r in got.collect()) == list(range(1000))
    assert {r.text for r in got.collect()} == {"é\n"}
