"""Payment reconciliation and the settlement report against a direct walk per order."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from clickloom.operators.joins import reconcile
from clickloom.plans import orders


def walk(rows, tolerance=5000):
    """Direct walk: rows are (order_id, side, seq, ts); side 0 = app, 1 = gateway."""
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[3], r[1], r[2]))
        pending = None

        def alone(p):
            return (key, "app_only" if p[1] == 0 else "gateway_only",
                    p[2] if p[1] == 0 else None, p[2] if p[1] == 1 else None)

        for r in rs:
            if pending is not None and r[3] - pending[3] > tolerance:
                out.append(alone(pending))
                pending = None
            if pending is None:
                pending = r
            elif pending[1] != r[1]:
                app, gw = (pending, r) if pending[1] == 0 else (r, pending)
                out.append((key, "matched", app[2], gw[2]))
                pending = None
            else:
                out.append((key, "superseded", pending[2] if pending[1] == 0 else None,
                            pending[2] if pending[1] == 1 else None))
                pending = r
        if pending is not None:
            out.append(alone(pending))
    return out


def _table_rows(data_dir):
    con = duckdb.connect()
    q = f"""
    SELECT DISTINCT order_id, 0, seq, ts_ms FROM '{data_dir}/app_payments.parquet'
    UNION ALL SELECT DISTINCT order_id, 1, seq, ts_ms FROM '{data_dir}/gateway_payments.parquet'
    """
    return [tuple(r) for r in con.execute(q).fetchall()]


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_reconciliation_matches_walk(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    got = [tuple(r) for r in orders.payment_reconciliation(spark, data_dir).collect()]
    assert Counter(got) == Counter(walk(_table_rows(data_dir)))


@pytest.mark.parametrize("rpb", [3, 1_000_000])
def test_reconcile_edge_cases(spark, rpb):
    # Made-up payments: exact tolerance, a 5001 ms gap, same-side repeats, equal times.
    rows = [
        ("o1", 0, 1, 1000), ("o1", 1, 2, 3000),          # matched
        ("o2", 0, 3, 2000), ("o2", 1, 4, 7000),          # matched exactly on the tolerance
        ("o3", 0, 5, 1000), ("o3", 1, 6, 6001),          # gap 5001: both alone
        ("o4", 0, 7, 1000), ("o4", 0, 8, 1500), ("o4", 1, 9, 2000),  # first superseded
        ("o5", 1, 10, 1000), ("o5", 0, 11, 1000),        # equal times: app first
        ("o6", 1, 12, 500),                              # gateway only
        ("o7", 0, 13, 0), ("o7", 1, 14, 10), ("o7", 0, 15, 20), ("o7", 1, 16, 30), ("o7", 1, 17, 40),
    ]
    delivered = rows + rows[::3]  # made-up re-deliveries: exact copies of some rows
    df = spark.createDataFrame(
        [(k, "app" if s == 0 else "gateway", q, t) for k, s, q, t in delivered],
        "order_id string, side string, seq bigint, ts_ms bigint",
    )
    got = [tuple(r) for r in reconcile(df, distinct=True, rows_per_bucket_override=rpb).collect()]
    assert Counter(got) == Counter(walk(rows))


def test_settlement_report(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["order_id"]: r for r in orders.order_settlement_report(spark, data_dir).collect()}
    matches = {r["order_id"] for r in orders.order_pay_matches(spark, data_dir).collect()}
    recon = {}
    for r in orders.payment_reconciliation(spark, data_dir).collect():
        recon[r["order_id"]] = recon.get(r["order_id"], False) or r["status"] == "matched"
    con = duckdb.connect()
    creates = dict(con.execute(f"""
        SELECT order_id, count(*) FILTER (WHERE lower(trim(event_type)) = 'create')
        FROM (SELECT DISTINCT * FROM '{data_dir}/order_events.parquet') WHERE order_id IS NOT NULL GROUP BY 1
    """).fetchall())
    ids = {r[0] for r in con.execute(f"""
        SELECT order_id FROM '{data_dir}/order_events.parquet' UNION SELECT order_id FROM '{data_dir}/app_payments.parquet'
        UNION SELECT order_id FROM '{data_dir}/gateway_payments.parquet'""").fetchall() if r[0] is not None}
    assert set(got) == ids
    for oid, r in got.items():
        assert r["creates"] == creates.get(oid, 0)
        assert r["paid_in_time"] == (oid in matches)
        assert r["reconciled"] == recon.get(oid)
