"""Streams over the order of events end equal to plain SQL, however the events arrive and wherever a run stops."""

from __future__ import annotations

from functools import partial

import pytest

from clickloom.plans import orders
from clickloom.sinks.merged import MergedTable
from clickloom.sources.tables import read_table
from clickloom.streaming import histories
from tests.compare import assert_same
from tests.test_merged_streams import arrive

OUTCOMES_SQL = f"""
SELECT create_seq, order_id, user_id, 'matched' AS status, pay_seq, create_ts_ms, create_ts_ms + 900000 AS deadline_ts_ms
FROM ({orders.ORDER_PAY_MATCHES_SQL}) UNION ALL
SELECT create_seq, order_id, user_id, 'timeout', NULL, create_ts_ms, deadline_ts_ms FROM ({orders.ORDER_PAY_TIMEOUTS_SQL})"""

PERIODS_SQL = """
WITH e AS (SELECT DISTINCT seq, order_id, user_id, ts_ms, lower(trim(event_type)) AS status FROM order_events WHERE order_id IS NOT NULL),
s AS (SELECT * FROM e QUALIFY lag(status) OVER (PARTITION BY order_id ORDER BY ts_ms, seq) IS DISTINCT FROM status)
SELECT seq, order_id, user_id, status, ts_ms AS valid_from_ms,
       lead(ts_ms) OVER (PARTITION BY order_id ORDER BY ts_ms, seq) AS valid_to_ms FROM s"""

REMINDERS_SQL = """
WITH v AS (SELECT DISTINCT seq, "user", url, ts_ms FROM page_views
           WHERE "user" != 'anonymous' AND url LIKE './cart%' AND ts_ms IS NOT NULL),
n AS (SELECT *, lead(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS next FROM v)
SELECT seq, "user", url, ts_ms, ts_ms + 1800000 AS due_ms FROM n
WHERE coalesce(next - ts_ms > 1800000, true) AND NOT EXISTS (
  SELECT 1 FROM order_events o WHERE lower(trim(o.event_type)) = 'create' AND o.user_id = n."user"
    AND o.ts_ms BETWEEN n.ts_ms AND n.ts_ms + 1800000)"""

JOBS = {
    "failures": (["login_events"], {"alerts": histories.ALERTS}, histories.login_fail_alerts_stream, orders.LOGIN_FAIL_ALERTS_SQL),
    "failures in 10 s": (["login_events"], {"alerts": histories.ALERTS}, partial(histories.login_fail_alerts_stream, within_ms=10_000),
                         orders.LOGIN_FAIL_ALERTS_WITHIN_SQL),
    "order outcomes": (["order_events"], {"matches": histories.OUTCOMES, "timeouts": histories.OUTCOMES},
                       histories.order_timeout_stream, OUTCOMES_SQL),
    "order status": (["order_events"], {"periods": histories.PERIODS}, histories.order_status_history, PERIODS_SQL),
    "abandoned carts": (["page_views", "order_events"], {"reminders": histories.REMINDERS}, histories.abandoned_cart_alerts, REMINDERS_SQL),
    "payments": (["app_payments", "gateway_payments"], {"matched": histories.RECONCILED}, histories.payment_reconciliation_stream, None),
}


@pytest.mark.parametrize("name", JOBS)
def test_history_equals_sql(spark, odd, tmp_path, name):
    tables, outputs, job, sql = JOBS[name]
    start = lambda: job(spark, *(f"{tmp_path}/{x}" for x in (*tables, *outputs, "events", "checkpoint"))).awaitTermination()
    # The later half arrives first, so that nearly every row is late.
    for k, batch in enumerate(reversed(list(zip(*(arrive(read_table(spark, odd, t), (0.2, 0.5), 0.1) for t in tables))))):
        for table, part in zip(tables, batch):
            part.write.mode("append").parquet(f"{tmp_path}/{table}")
        if k == 1:  # the first try fails once its results are published, before its events are
            publish = MergedTable.publish
            MergedTable.publish = lambda t, version: 1 / 0 if t.path.endswith("events") else publish(t, version)
            try:
                with pytest.raises(Exception):
                    start()
            finally:
                MergedTable.publish = publish
        start()
    results = [histories.table(spark, f"{tmp_path}/{x}", schema).read() for x, schema in outputs.items()]
    got = results[0] if len(results) == 1 else results[0].unionByName(results[1])
    if sql is None:
        want = orders.payment_reconciliation(spark, odd)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) and want.count()
    else:
        assert_same(got, odd, sql)


def test_reminders_wait_for_event_time(spark, tmp_path):
    views = lambda *rows: spark.createDataFrame(
        [(seq, "u", "./cart", ts, None) for seq, ts in rows], "seq bigint, user string, url string, ts_ms bigint, arrival_ts timestamp")
    orders = spark.createDataFrame([], "seq bigint, user_id string, order_id string, event_type string, ts_ms bigint")
    orders.write.parquet(f"{tmp_path}/orders")
    seen = []
    for rows in ([(1, 0)], [(2, 5000)], [(3, 900)]):  # the last one is late and takes back the first reminder
        views(*rows).write.mode("append").parquet(f"{tmp_path}/views")
        histories.abandoned_cart_alerts(spark, *(f"{tmp_path}/{x}" for x in ("views", "orders", "out", "events", "ck")), wait_ms=1000).awaitTermination()
        due = histories.read_due(histories.table(spark, f"{tmp_path}/out", histories.REMINDERS), "due_ms")
        seen.append(sorted(r.seq for r in due.collect()))
    assert seen == [[], [1], [3]]
