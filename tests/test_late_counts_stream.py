"""Late counts of a stream go on from one arrival to the next."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickloom.streaming.common import read_batches
from clickloom.streaming.lateness import late_url_count_stream

LINES = ["u,/a,100000", "u,/b,60000", "u,/b,61000"]


@pytest.mark.parametrize("cuts", [[3], [2, 3], [1, 2, 3]])
def test_window_with_late_rows_only_keeps_its_count(spark, tmp_path, cuts):
    source = tmp_path / "source"
    source.mkdir()
    at = datetime.datetime(2024, 6, 1, tzinfo=datetime.UTC)
    for n, (first, end) in enumerate(zip([0, *cuts], cuts)):
        seqs = list(range(first, end))
        rows = pa.table({"seq": seqs, "line": [LINES[i] for i in seqs], "arrival_ts": pa.array([at] * len(seqs))})
        pq.write_table(rows, source / f"part-{n}.parquet")
        os.utime(source / f"part-{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))  # arrivals go by file time
    out, late, state, ck = (str(tmp_path / x) for x in ("out", "late", "state", "checkpoint"))
    query = late_url_count_stream(spark, str(source), out, late, state, ck, max_files_per_trigger=1)
    query.processAllAvailable()
    query.stop()
    counts = sorted(r["cnt"] for r in read_batches(spark, out).where("url = '/b'").collect())
    assert counts == [1, 2]
