"""Small hand-built logs run through the jobs, with expected rows worked out by hand.

All names, urls and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickloom.plans import orders, running, sql, watermarks

T0 = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)


def _write(folder, name, schema, rows):
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, folder / f"{name}.parquet")


PV = pa.schema([("seq", pa.int64()), ("user", pa.string()), ("url", pa.string()),
                ("ts_ms", pa.int64()), ("arrival_ts", pa.timestamp("us", tz="UTC"))])
LINES = pa.schema([("seq", pa.int64()), ("arrival_ts", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
LOGINS = pa.schema([("seq", pa.int64()), ("user_id", pa.string()), ("ip_address", pa.string()),
                    ("event_type", pa.string()), ("ts_ms", pa.int64())])
ORDERS = pa.schema([("seq", pa.int64()), ("user_id", pa.string()), ("order_id", pa.string()),
                    ("event_type", pa.string()), ("ts_ms", pa.int64())])


def _pv(rows):
    return [(i + 1, u, url, ts, T0 + dt.timedelta(seconds=i)) for i, (u, url, ts) in enumerate(rows)]


@pytest.fixture
def late_clicks(tmp_path):
    lines = [("./home", 1000), ("./home", 2000), ("./home", 10000), ("./home", 9000), ("./cart", 12000),
             ("./prod?id=100", 15000), ("./home", 9000), ("./home", 8000), ("./prod?id=200", 70000),
             ("./home", 8000), ("./prod?id=300", 72000), ("./home", 8000)]
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), f"Alice, {u}, {t}") for i, (u, t) in enumerate(lines)]
    rows.append((13, T0, "Alice, ./broken"))  # a malformed line is skipped
    _write(tmp_path, "click_lines", LINES, rows)
    return str(tmp_path)


def test_late_row_status(spark, late_clicks):
    got = {r["seq"]: (r["wm_ms"], r["status"]) for r in watermarks.late_row_status(spark, late_clicks).collect()}
    assert got == {
        1: (None, "on_time"), 2: (-1001, "on_time"), 3: (-1, "on_time"), 4: (7999, "on_time"),
        5: (7999, "on_time"), 6: (9999, "on_time"), 7: (12999, "late"), 8: (12999, "late"),
        9: (12999, "on_time"), 10: (67999, "late"), 11: (67999, "on_time"), 12: (69999, "too_late"),
    }


def test_allowed_lateness_refires(spark, late_clicks):
    out = watermarks.allowed_lateness_url_count(spark, late_clicks).collect()
    got = sorted(
        (r["url"], int(r["window_start"].timestamp() * 1000), r["kind"], r["fire_seq"], r["cnt"]) for r in out
    )
    want = sorted([
        ("./home", 0, "on_time", 5, 3), ("./home", 0, "late", 7, 4), ("./home", 0, "late", 8, 5),
        ("./home", 0, "late", 10, 6), ("./home", 10000, "on_time", 9, 1), ("./cart", 10000, "on_time", 9, 1),
        ("./prod?id=100", 10000, "on_time", 9, 1), ("./prod?id=200", 70000, "on_time", None, 1),
        ("./prod?id=300", 70000, "on_time", None, 1),
    ], key=lambda r: (r[0], r[1], r[2], r[3] or 0))
    assert sorted(got, key=lambda r: (r[0], r[1], r[2], r[3] or 0)) == want


def test_late_url_count_changelog(spark, late_clicks):
    out = watermarks.late_url_count_changelog(spark, late_clicks).collect()
    got = sorted(
        ((r["url"], int(r["window_start"].timestamp() * 1000), r["fire_seq"] or 0, r["op"], r["cnt"]) for r in out)
    )
    want = sorted([
        ("./home", 0, 5, "+I", 3), ("./home", 0, 7, "-U", 3), ("./home", 0, 7, "+U", 4),
        ("./home", 0, 8, "-U", 4), ("./home", 0, 8, "+U", 5), ("./home", 0, 10, "-U", 5), ("./home", 0, 10, "+U", 6),
        ("./home", 10000, 9, "+I", 1), ("./cart", 10000, 9, "+I", 1), ("./prod?id=100", 10000, 9, "+I", 1),
        ("./prod?id=200", 70000, 0, "+I", 1), ("./prod?id=300", 70000, 0, "+I", 1),
    ])
    assert got == want
    # Applying the changes in order leaves each window's last count.
    table = {}
    for url, ws, _, op, cnt in sorted(got, key=lambda r: (r[2], r[3] != "-U")):
        if op == "-U":
            assert table.pop((url, ws)) == cnt
        else:
            assert (url, ws) not in table
            table[(url, ws)] = cnt
    assert table[("./home", 0)] == 6 and len(table) == 6


def test_late_events(spark, late_clicks):
    rows = watermarks.late_events(spark, late_clicks).collect()
    assert [(r["seq"], r["wm_ms"], r["ts_ms"]) for r in rows] == [(12, 69999, 8000)]


def test_login_patterns(spark, tmp_path):
    rows = [(1, "user_1", "a", "fail", 2000), (2, "user_1", "a", "fail", 3000), (3, "user_2", "b", "fail", 4000),
            (4, "user_1", "a", "FAIL", 5000), (5, "user_2", "b", "success", 6000), (6, "user_2", "b", " fail", 7000),
            (7, "user_2", "b", "fail", 8000), (7, "user_2", "b", "fail", 8000), (8, "user_3", None, None, 9000)]
    _write(tmp_path, "login_events", LOGINS, rows)
    alerts = {(r["user_id"], r["ts1_ms"], r["ts2_ms"], r["ts3_ms"]) for r in orders.login_fail_alerts(spark, str(tmp_path)).collect()}
    assert alerts == {("user_1", 2000, 3000, 5000), ("user_2", 4000, 7000, 8000)}
    strict = {(r["user_id"], r["seq1"]) for r in orders.consecutive_login_fails(spark, str(tmp_path)).collect()}
    assert strict == {("user_1", 1)}


def test_login_fail_alerts_within(spark, tmp_path):
    # made-up edge cases: a run spanning just under the limit, one spanning exactly the limit,
    # a run that only fits once an older failure drops out, and a copied row
    rows = [(1, "user_1", "a", "fail", 0), (2, "user_1", "a", "fail", 4000), (3, "user_1", "a", "fail", 9999),
            (4, "user_2", "b", "fail", 0), (5, "user_2", "b", "fail", 5000), (6, "user_2", "b", "fail", 10000),
            (7, "user_2", "b", "success", 11000), (8, "user_2", "b", "fail", 12000),
            (8, "user_2", "b", "fail", 12000), (9, "user_3", "c", "fail", 0), (10, "user_3", "c", "fail", 30000)]
    _write(tmp_path, "login_events", LOGINS, rows)
    got = {(r["user_id"], r["seq1"], r["seq3"]) for r in orders.login_fail_alerts_within(spark, str(tmp_path)).collect()}
    assert got == {("user_1", 1, 3), ("user_2", 5, 8)}
    shorter = orders.login_fail_alerts_within(spark, str(tmp_path), within_ms=5000).collect()
    assert shorter == []


def test_order_pay_patterns(spark, tmp_path):
    rows = [(1, "user_1", "order_1", "create", 1000), (2, "user_2", "order_2", "create", 2000),
            (3, "user_1", "order_1", "modify", 10000), (4, "user_1", "order_1", "pay", 60000),
            (5, "user_2", "order_3", "create", 600000), (6, "user_2", "order_3", "PAY", 1200000),
            # made-up edge cases: a payment exactly at the deadline, one before creation,
            # two creations before one payment
            (7, "user_4", "order_4", "create", 0), (8, "user_4", "order_4", "pay", 900000),
            (9, "user_5", "order_5", "pay", 100), (10, "user_5", "order_5", "create", 200),
            (11, "user_6", "order_6", "create", 0), (12, "user_6", "order_6", "create", 10),
            (13, "user_6", "order_6", "pay", 20)]
    _write(tmp_path, "order_events", ORDERS, rows)
    m = {(r["create_seq"], r["pay_seq"]) for r in orders.order_pay_matches(spark, str(tmp_path)).collect()}
    assert m == {(1, 4), (5, 6), (11, 13), (12, 13)}
    t = {(r["create_seq"], r["deadline_ts_ms"]) for r in orders.order_pay_timeouts(spark, str(tmp_path)).collect()}
    assert t == {(2, 902000), (7, 900000), (10, 900200)}


def test_event_time_followups(spark, tmp_path):
    _write(tmp_path, "page_views", PV, _pv([("Mary", "./home", 1000), ("Mary", "./home", 11000),
                                            ("Alice", "./cart", 11001)]))
    out = watermarks.event_time_followups(spark, str(tmp_path)).collect()
    arrivals = sorted((r["seq"], r["wm_ms"]) for r in out if r["kind"] == "arrival")
    timers = sorted((r["user"], r["ts_ms"]) for r in out if r["kind"] == "timer")
    assert arrivals == [(1, None), (2, 999), (3, 10999)]
    assert timers == [("Alice", 21001), ("Mary", 11000), ("Mary", 21000)]


def test_table_examples(spark, tmp_path):
    clicks = [("Alice", "./home", 1000), ("Bob", "./cart", 1000), ("Alice", "./prod?id=1", 5000),
              ("Cary", "./home", 60000), ("Bob", "./prod?id=3", 90000), ("Alice", "./prod?id=7", 105000)]
    _write(tmp_path, "page_views", PV, _pv(clicks))
    d = str(tmp_path)
    counts = {r["user"]: r["cnt"] for r in sql.sql_user_click_count(spark, d).collect()}
    assert counts == {"Alice": 3, "Bob": 2, "Cary": 1}
    log = running.user_count_changelog(spark, d).collect()
    assert sorted(r["op"] for r in log) == ["+I"] * 3 + ["+U"] * 3 + ["-U"] * 3
    reports = {(r["user"], r["fire_ts_ms"], r["cnt"]) for r in watermarks.periodic_pv_report(spark, d).collect()}
    assert reports == {("Alice", 11000, 2), ("Bob", 11000, 1), ("Cary", 70000, 1)}


def test_interval_join_bounds(spark, tmp_path):
    order_rows = [(1, "Mary", "order-1", "create", 5000), (2, "Alice", "order-2", "create", 5000),
                  (3, "Bob", "order-3", "create", 20000), (4, "Alice", "order-4", "create", 20000),
                  (5, "Cary", "order-5", "create", 51000)]
    _write(tmp_path, "order_events", ORDERS, order_rows)
    views = [("Bob", "./a", 2000), ("Alice", "./b", 3000), ("Alice", "./c", 3500), ("Bob", "./d", 2500),
             ("Alice", "./e", 12000), ("Bob", "./f", 30000), ("Bob", "./g", 23000), ("Bob", "./h", 33000)]
    _write(tmp_path, "page_views", PV, _pv(views))
    got = sorted((r["order_id"], r["view_ts_ms"]) for r in orders.order_click_interval_join(spark, str(tmp_path)).collect())
    assert got == [("order-2", 3000), ("order-2", 3500), ("order-2", 12000),
                   ("order-3", 23000), ("order-3", 30000)]
