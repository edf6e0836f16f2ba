"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "page_views", "click_lines", "login_events", "order_events",
    "app_payments", "gateway_payments", "text_lines",
]
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return v
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for r in df.select(*cols).collect():
        vals = []
        for f, v in zip(df.schema.fields, r):
            if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) and v is not None:
                vals.append(("ts", v))
            else:
                vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    return names, rows


def assert_same(df: DataFrame, data_dir: str, sql: str) -> int:
    names, want = duck_rows(data_dir, sql)
    assert [n.lower() for n in names] == [c.lower() for c in df.columns], (names, df.columns)
    got = spark_rows(df)
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        missing = list((cw - cg).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )
    return len(got)
