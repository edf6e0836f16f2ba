"""Property test: the split running scan equals a direct walk for any data and bucket size."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickloom.operators.scan import Agg, running

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot", None]), st.integers(-3, 3)), min_size=0, max_size=60
)


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, rpb=st.integers(1, 8), exclusive=st.booleans(), descending=st.booleans())
def test_split_scan_equals_walk(spark, rows, rpb, exclusive, descending):
    data = [(k, i * 7 - 100, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, seq bigint, v int")
    got = {
        r["seq"]: (r["s"], r["m"])
        for r in running(
            df, ["k"], ["seq"],
            [Agg("s", "sum", F.col("v").cast("bigint")), Agg("m", "max", F.col("v"))],
            exclusive=exclusive, descending=descending, rows_per_bucket_override=rpb,
        ).collect()
    }
    want = {}
    for key in {r[0] for r in data}:
        rs = sorted((r for r in data if r[0] == key), key=lambda r: r[1], reverse=descending)
        for i, r in enumerate(rs):
            frame = [x[2] for x in (rs[:i] if exclusive else rs[: i + 1])]
            want[r[1]] = (sum(frame) if frame else None, max(frame) if frame else None)
    assert got == want
