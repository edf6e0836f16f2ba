"""The source mix comes near its targets, and token positions follow ids, not file names."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickloom.llm import mixing, tokens


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_every_source_comes_near_its_target(spark, data_root, table):
    rows = mixing.mix_report(spark, f"{data_root}/{table}").join(
        spark.read.parquet(f"{data_root}/{table}/documents.parquet").select("doc_id", "source"), "doc_id").collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    misses = {s: abs(taken[s] - t) / t for s, t in target.items() if t}
    assert max(misses.values()) < 0.07, misses
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_report(spark, f"{data_root}/{table}").join(
        spark.read.parquet(f"{data_root}/{table}/documents.parquet").select("doc_id", "source"), "doc_id").collect()), key=str)


def test_positions_follow_ids_beyond_a_hundred_thousand_files(spark, tmp_path):
    for name, ids in {"part-99999": [1, 2], "part-100000": [3], "part-100001": [4, 5]}.items():
        pq.write_table(pa.table({"doc_id": pa.array(ids, pa.int64()), "ids": pa.array([[7] * i for i in ids], pa.list_(pa.int32()))}),
                       tmp_path / f"{name}.parquet")
    got = {r.doc_id: (r.start, r.n_tokens) for r in tokens.token_positions(spark, str(tmp_path)).collect()}
    assert got == {1: (0, 1), 2: (1, 2), 3: (3, 3), 4: (6, 4), 5: (10, 5)}
