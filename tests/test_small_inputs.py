"""Small made-up inputs with hand-worked results for maps, running aggregates, windows and joins.

All users, urls, orders and times below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from clickloom.plans import feeds, orders, running, sinks, sql, windows
from tests.test_fixtures import ORDERS, PV, T0, _pv, _write

APP = pa.schema([("seq", pa.int64()), ("order_id", pa.string()), ("channel", pa.string()), ("ts_ms", pa.int64())])
GW = pa.schema([("seq", pa.int64()), ("order_id", pa.string()), ("channel", pa.string()),
                ("result", pa.string()), ("ts_ms", pa.int64())])


def test_maps_and_filters(spark, tmp_path):
    _write(tmp_path, "page_views", PV, _pv([("Mary", "./home", 1000), ("Bob", "./cart", 2000)]))
    d = str(tmp_path)
    assert [r["user"] for r in feeds.extract_user(spark, d).orderBy("seq").collect()] == ["Mary", "Bob"]
    assert [r["seq"] for r in feeds.filter_user(spark, d, "Mary").collect()] == [1]
    flat = feeds.flat_map_clicks(spark, d, "Mary").orderBy("seq", "pos").collect()
    assert [r["value"] for r in flat] == ["./home", "Bob", "./cart"]
    labels = feeds.relabel_user(spark, d, "Mary").orderBy("seq").collect()
    assert [r["label"] for r in labels] == ["Mary", "error"]
    routes = feeds.route_by_user(spark, d, "Bob", "Mary").orderBy("seq").collect()
    assert [r["route"] for r in routes] == ["second", "first"]


def test_running_min_max_and_max_by(spark, tmp_path):
    _write(tmp_path, "page_views", PV, _pv([("Mary", "./home", 1000), ("Mary", "./home1", 5000), ("Bob", "./cart", 2000)]))
    d = str(tmp_path)
    best = {r["seq"]: (r["best_url"], r["best_ts_ms"]) for r in running.running_max_by(spark, d).collect()}
    assert best == {1: ("./home", 1000), 2: ("./home1", 5000), 3: ("./cart", 2000)}
    mm = {r["seq"]: (r["first_url"], r["min_ts_ms"], r["max_ts_ms"]) for r in running.running_min_max(spark, d).collect()}
    assert mm[2] == ("./home", 1000, 5000)


def test_running_leader_prefers_latest_to_reach(spark, tmp_path):
    values = [5] * 9 + [1] + [2] * 2 + [3] * 3 + [4] * 4
    _write(tmp_path, "page_views", PV, _pv([(str(v), "./x", 1000) for v in values]))
    out = running.running_leader(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r["leader"], r["cnt"]) for r in out] == [("5", i) for i in range(1, 10)] + [("5", 9)] * 10
    # A tie goes to the key that reached the count most recently.
    _write(tmp_path, "page_views", PV, _pv([("a", "./x", 1), ("b", "./x", 2)]))
    out = running.running_leader(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r["leader"], r["cnt"]) for r in out] == [("a", 1), ("b", 1)]


def test_window_uv_and_changelog(spark, tmp_path):
    clicks = [("Alice", "./home", 1000), ("Bob", "./cart", 1000), ("Alice", "./prod?id=1", 5000),
              ("Cary", "./home", 60000), ("Bob", "./prod?id=3", 90000), ("Alice", "./prod?id=7", 105000)]
    _write(tmp_path, "page_views", PV, _pv(clicks))
    uv = {int(r["window_start"].timestamp() * 1000): r["uv"] for r in windows.window_uv(spark, str(tmp_path)).collect()}
    assert uv == {0: 2, 60000: 1, 90000: 1, 100000: 1}


def test_hourly_top_users_and_counts(spark, tmp_path):
    clicks = [("Alice", "./home", 1000), ("Bob", "./cart", 1000), ("Alice", "./prod?id=1", 1500000),
              ("Alice", "./prod?id=4", 3300000), ("Bob", "./prod?id=5", 3660000), ("Cary", "./home", 5400000),
              ("Cary", "./prod?id=7", 7140000)]
    _write(tmp_path, "page_views", PV, _pv(clicks))
    d = str(tmp_path)
    top = [(int(r["window_start"].timestamp()), r["row_num"], r["user"], r["cnt"])
           for r in sql.hourly_user_top_n(spark, d).orderBy("window_start", "row_num").collect()]
    assert top == [(0, 1, "Alice", 3), (0, 2, "Bob", 1), (3600, 1, "Cary", 2), (3600, 2, "Bob", 1)]
    counts = {(r["user"], int(r["end_t"].timestamp())): r["cnt"] for r in sql.sql_hourly_user_count(spark, d).collect()}
    assert counts == {("Alice", 3600): 3, ("Bob", 3600): 1, ("Bob", 7200): 1, ("Cary", 7200): 2}


def test_window_and_history_joins(spark, tmp_path):
    _write(tmp_path, "order_events", ORDERS, [(1, "a", "o1", "create", 1000), (2, "b", "o2", "create", 1000),
                                               (3, "a", "o3", "create", 2000), (4, "b", "o4", "create", 2000)])
    _write(tmp_path, "page_views", PV, _pv([("a", "./x", 3000), ("b", "./x", 3000), ("a", "./y", 4000), ("b", "./y", 4000)]))
    pairs = orders.window_join(spark, str(tmp_path)).collect()
    assert len(pairs) == 8 and {r["user"] for r in pairs} == {"a", "b"}
    _write(tmp_path, "app_payments", APP, [(1, "a", "app", 1000), (2, "b", "app", 2000)])
    _write(tmp_path, "gateway_payments", GW, [(1, "a", "card", "success", 3000), (2, "b", "card", "success", 4000)])
    assert orders.history_join(spark, str(tmp_path)).count() == 2


def test_payments_match_on_the_tolerance(spark, tmp_path):
    _write(tmp_path, "app_payments", APP, [(1, "order-1", "app", 1000), (2, "order-2", "app", 2000)])
    _write(tmp_path, "gateway_payments", GW, [(1, "order-1", "card", "success", 3000),
                                               (2, "order-2", "card", "success", 7000)])
    got = sorted(tuple(r) for r in orders.payment_reconciliation(spark, str(tmp_path)).collect())
    assert got == [("order-1", "matched", 1, 1), ("order-2", "matched", 2, 2)]


def test_latest_url_upsert(spark, tmp_path):
    nine = [("Mary", "./home", 1000), ("Bob", "./cart", 2000), ("Alice", "./prod?id=100", 3000),
            ("Bob", "./prod?id=1", 3300), ("Bob", "./prod?id=2", 3200), ("Alice", "./prod?id=200", 3500),
            ("Bob", "./home", 2000), ("Bob", "./prod?id=3", 3600), ("Alice", "./prod?id=300", 4000)]
    rows = _pv(nine) + [(10, "Mary", None, 5000, T0 + dt.timedelta(seconds=20))]  # a null url is ignored
    _write(tmp_path, "page_views", PV, rows)
    got = {r["user"]: r["url"] for r in sinks.upsert_latest_url(spark, str(tmp_path)).collect()}
    assert got == {"Mary": "./home", "Alice": "./prod?id=300", "Bob": "./prod?id=3"}
    lines = sorted(r["user"] for r in sinks.write_user_lines(spark, str(tmp_path), str(tmp_path / "lines")).collect())
    assert lines == sorted(u for u, _, _ in nine) + ["Mary"]


def test_parse_accepts_signs_and_rejects_overflow(spark, tmp_path):
    # Made-up raw lines covering the parser's edge cases.
    lines = ["a, ./x, +5", "b,./y,-7", "\tc ,\t./z , 12\t", "d, ./w, 9223372036854775808", "e, ./v, 1.5",
             "f, ./u", "", "   ", ", ./t, 3", "g, ./s, 4, extra, 9"]
    schema = pa.schema([("seq", pa.int64()), ("arrival_ts", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
    pq.write_table(pa.Table.from_pylist(
        [{"seq": i, "arrival_ts": T0, "line": s} for i, s in enumerate(lines)], schema=schema), tmp_path / "click_lines.parquet")
    got = {r["seq"]: (r["user"], r["url"], r["ts_ms"], r["error"] is None)
           for r in feeds.parse_click_lines_job(spark, str(tmp_path)).collect()}
    assert got[0] == ("a", "./x", 5, True)
    assert got[1] == ("b", "./y", -7, True)
    assert got[2] == ("c", "./z", 12, True)
    assert got[3][3] is False and got[4][3] is False and got[5][3] is False
    assert got[6][3] is False and got[7][3] is False
    assert got[8] == ("", "./t", 3, True)
    assert got[9] == ("g", "./s", 4, True)


def test_read_text_files_numbers_lines_per_file(spark, tmp_path):
    from clickloom.plans.text import read_text_files, tokenize

    folder = tmp_path / "texts"
    folder.mkdir()
    # Made-up text files: a trailing newline, a blank line and a line of spaces.
    (folder / "a.txt").write_text("hello world\nhello  there\n", encoding="utf-8")
    (folder / "b.txt").write_text("one\n\n   \nlast", encoding="utf-8")
    rows = read_text_files(spark, str(folder)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"].rsplit("/", 1)[-1], []).append((r["line_id"], r["line"]))
    assert sorted(by_file["a.txt"]) == [(0, "hello world"), (1, "hello  there")]
    assert sorted(by_file["b.txt"]) == [(0, "one"), (1, ""), (2, "   "), (3, "last")]
    words = [(r["pos"], r["word"]) for r in tokenize(spark.createDataFrame(
        [(1, "hello  there "), (2, ""), (3, "   ")], "line_id bigint, line string")).orderBy("line_id", "pos").collect()]
    assert words == [(1, "hello"), (2, ""), (3, "there"), (1, "")]
