"""Order, payment and sign-in jobs: stream joins, reconciliation and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.text import normalized_type
from clickloom.functions.time import SECOND, MINUTE, ms_to_ts
from clickloom.operators import joins, patterns
from clickloom.sources.tables import one_per_seq, read_clicks, read_table

PAY_WITHIN_MS = 15 * MINUTE


def window_join(spark: SparkSession, data_dir: str, size_ms: int = 5 * SECOND) -> DataFrame:
    """Each order event paired with every click of its user in the same tumbling window."""
    orders = one_per_seq(read_table(spark, data_dir, "order_events")).select(
        F.col("seq").alias("order_seq"), "user_id", F.col("ts_ms").alias("order_ts")
    )
    views = read_clicks(spark, data_dir).select(F.col("seq").alias("view_seq"), "user", F.col("ts_ms").alias("view_ts"))
    out = joins.window_join(orders, views, "user_id", "user", "order_ts", "view_ts", size_ms)
    return out.select("user", ms_to_ts("_ws").alias("window_start"), "order_seq", "view_seq")


WINDOW_JOIN_SQL = """
WITH o AS (SELECT DISTINCT seq, user_id, ts_ms FROM order_events),
c AS (SELECT DISTINCT seq, "user", ts_ms FROM page_views
      WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL)
SELECT c."user", make_timestamp((o.ts_ms - ((o.ts_ms % 5000) + 5000) % 5000) * 1000) AS window_start,
       o.seq AS order_seq, c.seq AS view_seq
FROM o JOIN c ON o.user_id = c."user"
 AND o.ts_ms - ((o.ts_ms % 5000) + 5000) % 5000 = c.ts_ms - ((c.ts_ms % 5000) + 5000) % 5000
"""


def _creates(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = one_per_seq(read_table(spark, data_dir, "order_events"))
    return orders.where(normalized_type("event_type") == "create")


def order_click_interval_join(
    spark: SparkSession, data_dir: str, lower_ms: int = -5000, upper_ms: int = 10_000
) -> DataFrame:
    """Each order creation paired with its user's clicks from 5 s before to 10 s after it."""
    orders = _creates(spark, data_dir).select(
        F.col("seq").alias("order_seq"), "order_id", "user_id", F.col("ts_ms").alias("order_ts_ms")
    )
    views = read_clicks(spark, data_dir).select(
        F.col("seq").alias("view_seq"), "user", F.col("ts_ms").alias("view_ts_ms"), "url"
    )
    out = joins.interval_join(orders, views, "user_id", "user", "order_ts_ms", "view_ts_ms", lower_ms, upper_ms)
    return out.select("order_seq", "view_seq", "order_id", "user", "order_ts_ms", "view_ts_ms", "url")


ORDER_CLICK_INTERVAL_JOIN_SQL = """
WITH o AS (SELECT DISTINCT seq, order_id, user_id, ts_ms FROM order_events WHERE lower(trim(event_type)) = 'create'),
c AS (SELECT DISTINCT seq, "user", url, ts_ms FROM page_views
      WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL)
SELECT o.seq AS order_seq, c.seq AS view_seq, o.order_id, c."user", o.ts_ms AS order_ts_ms, c.ts_ms AS view_ts_ms, c.url
FROM o JOIN c ON o.user_id = c."user" AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
"""


def history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app payment paired with every provider payment of the same order."""
    app = one_per_seq(read_table(spark, data_dir, "app_payments")).select(
        "order_id", F.col("seq").alias("app_seq"), F.col("ts_ms").alias("app_ts_ms")
    )
    gw = one_per_seq(read_table(spark, data_dir, "gateway_payments")).select(
        "order_id", F.col("seq").alias("gateway_seq"), F.col("ts_ms").alias("gateway_ts_ms")
    )
    return joins.history_join(app, gw, "order_id").select(
        "order_id", "app_seq", "gateway_seq", "app_ts_ms", "gateway_ts_ms"
    )


HISTORY_JOIN_SQL = """
WITH a AS (SELECT DISTINCT seq, order_id, ts_ms FROM app_payments),
g AS (SELECT DISTINCT seq, order_id, ts_ms FROM gateway_payments)
SELECT a.order_id, a.seq AS app_seq, g.seq AS gateway_seq, a.ts_ms AS app_ts_ms, g.ts_ms AS gateway_ts_ms
FROM a JOIN g ON a.order_id = g.order_id
"""


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    app = one_per_seq(read_table(spark, data_dir, "app_payments")).select(
        "order_id", F.lit("app").alias("side"), "seq", "ts_ms"
    )
    gw = one_per_seq(read_table(spark, data_dir, "gateway_payments")).select(
        "order_id", F.lit("gateway").alias("side"), "seq", "ts_ms"
    )
    return app.unionByName(gw)


def payment_reconciliation(spark: SparkSession, data_dir: str, tolerance_ms: int = 5000) -> DataFrame:
    """App payments matched one-to-one with provider payments per order within ``tolerance_ms``."""
    return joins.reconcile(_payments(spark, data_dir), tolerance_ms=tolerance_ms).select(
        "order_id", "status", "app_seq", "gateway_seq"
    )


def write_reconciliation(result: DataFrame, path: str) -> None:
    """Store matched pairs and unmatched rows, one folder per status."""
    result.write.mode("overwrite").partitionBy("status").parquet(path)


def login_fail_alerts(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every ``n`` successive sign-in failures of a user; other events between are ignored."""
    return _alerts(_fail_runs(spark, data_dir, n), n)


def _fail_runs(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    logins = one_per_seq(read_table(spark, data_dir, "login_events"))
    fails = logins.where(F.coalesce(normalized_type("event_type") == "fail", F.lit(False))).select(
        "user_id", "seq", "ts_ms"
    )
    return patterns.successive(fails, ["user_id"], ["ts_ms", "seq"], n, ["seq", "ts_ms"])


def _alerts(runs: DataFrame, n: int) -> DataFrame:
    cols = [F.col("user_id"), F.col("seq").alias("seq1")]
    cols += [F.col(f"next{k}.seq").alias(f"seq{k + 1}") for k in range(1, n)]
    cols += [F.col("ts_ms").alias("ts1_ms")]
    cols += [F.col(f"next{k}.ts_ms").alias(f"ts{k + 1}_ms") for k in range(1, n)]
    return runs.select(*cols)


LOGIN_FAIL_ALERTS_SQL = """
WITH f AS (SELECT DISTINCT seq, user_id, ts_ms FROM login_events WHERE lower(trim(event_type)) = 'fail'),
r AS (SELECT user_id, seq, ts_ms,
        lead(seq, 1) OVER w AS s2, lead(seq, 2) OVER w AS s3,
        lead(ts_ms, 1) OVER w AS t2, lead(ts_ms, 2) OVER w AS t3
      FROM f WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))
SELECT user_id, seq AS seq1, s2 AS seq2, s3 AS seq3, ts_ms AS ts1_ms, t2 AS ts2_ms, t3 AS ts3_ms
FROM r WHERE s3 IS NOT NULL
"""


def consecutive_login_fails(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """``n`` sign-in failures of a user with no other sign-in event between them."""
    logins = one_per_seq(read_table(spark, data_dir, "login_events")).select("user_id", "seq", "ts_ms", "event_type")
    is_fail = F.coalesce(normalized_type("event_type") == "fail", F.lit(False))
    runs = patterns.consecutive(logins, ["user_id"], ["ts_ms", "seq"], is_fail, n, ["seq", "ts_ms"])
    return _alerts(runs, n)


CONSECUTIVE_LOGIN_FAILS_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, ts_ms, coalesce(lower(trim(event_type)) = 'fail', false) AS f FROM login_events),
r AS (SELECT user_id, seq, ts_ms, f,
        lead(seq, 1) OVER w AS s2, lead(seq, 2) OVER w AS s3,
        lead(ts_ms, 1) OVER w AS t2, lead(ts_ms, 2) OVER w AS t3,
        lead(f, 1) OVER w AS f2, lead(f, 2) OVER w AS f3
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))
SELECT user_id, seq AS seq1, s2 AS seq2, s3 AS seq3, ts_ms AS ts1_ms, t2 AS ts2_ms, t3 AS ts3_ms
FROM r WHERE f AND f2 AND f3
"""


LOGIN_WITHIN_MS = 10 * SECOND


def login_fail_alerts_within(
    spark: SparkSession, data_dir: str, n: int = 3, within_ms: int = LOGIN_WITHIN_MS
) -> DataFrame:
    """Every ``n`` successive sign-in failures of a user spanning less than ``within_ms``.

    The failure run is matched as in ``login_fail_alerts`` (other events
    between are ignored); a run whose last failure comes ``within_ms`` or more
    after its first has timed out and raises no alert. The bound is a filter on
    the run's own two end times, so it adds no shuffle to the neighbour pass.
    """
    runs = _fail_runs(spark, data_dir, n)
    return _alerts(runs.where(F.col(f"next{n - 1}.ts_ms") - F.col("ts_ms") < within_ms), n)


LOGIN_FAIL_ALERTS_WITHIN_SQL = """
WITH f AS (SELECT DISTINCT seq, user_id, ts_ms FROM login_events WHERE lower(trim(event_type)) = 'fail'),
r AS (SELECT user_id, seq, ts_ms,
        lead(seq, 1) OVER w AS s2, lead(seq, 2) OVER w AS s3,
        lead(ts_ms, 1) OVER w AS t2, lead(ts_ms, 2) OVER w AS t3
      FROM f WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))
SELECT user_id, seq AS seq1, s2 AS seq2, s3 AS seq3, ts_ms AS ts1_ms, t2 AS ts2_ms, t3 AS ts3_ms
FROM r WHERE s3 IS NOT NULL AND t3 - ts_ms < 10000
"""


def order_pay_outcomes(spark: SparkSession, data_dir: str, within_ms: int = PAY_WITHIN_MS) -> DataFrame:
    """Every order creation with its first later payment: ``matched`` in time or ``timeout``."""
    orders = one_per_seq(read_table(spark, data_dir, "order_events").where(F.col("order_id").isNotNull()))
    t = normalized_type("event_type")
    return patterns.followed_by(
        orders.select("order_id", "user_id", "seq", "ts_ms", "event_type"),
        "order_id",
        F.coalesce(t == "create", F.lit(False)),
        F.coalesce(t == "pay", F.lit(False)),
        within_ms,
    )


def order_pay_matches(spark: SparkSession, data_dir: str, within_ms: int = PAY_WITHIN_MS) -> DataFrame:
    """Each order creation with the order's first later payment made within 15 minutes."""
    out = order_pay_outcomes(spark, data_dir, within_ms).where(F.col("status") == "matched")
    return out.select(
        "order_id", "user_id", F.col("seq").alias("create_seq"), F.col("end_seq").alias("pay_seq"),
        F.col("ts_ms").alias("create_ts_ms"), F.col("end_ts").alias("pay_ts_ms"),
    )


_ORDER_PAY_CTE = """
WITH o AS (SELECT DISTINCT seq, order_id, user_id, ts_ms, lower(trim(event_type)) AS t FROM order_events
           WHERE order_id IS NOT NULL),
n AS (SELECT *, min(CASE WHEN t = 'pay' THEN {'ts': ts_ms, 'seq': seq} END) OVER (
        PARTITION BY order_id ORDER BY ts_ms, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
      FROM o)
"""

ORDER_PAY_MATCHES_SQL = (
    _ORDER_PAY_CTE
    + """SELECT order_id, user_id, seq AS create_seq, nxt.seq AS pay_seq, ts_ms AS create_ts_ms, nxt.ts AS pay_ts_ms
FROM n WHERE t = 'create' AND nxt IS NOT NULL AND nxt.ts - ts_ms < 900000"""
)


def order_pay_timeouts(spark: SparkSession, data_dir: str, within_ms: int = PAY_WITHIN_MS) -> DataFrame:
    """Side output: each order creation not paid within 15 minutes, with its deadline."""
    out = order_pay_outcomes(spark, data_dir, within_ms).where(F.col("status") == "timeout")
    return out.select(
        "order_id", "user_id", F.col("seq").alias("create_seq"), F.col("ts_ms").alias("create_ts_ms"),
        (F.col("ts_ms") + F.lit(within_ms)).alias("deadline_ts_ms"),
    )


ORDER_PAY_TIMEOUTS_SQL = (
    _ORDER_PAY_CTE
    + """SELECT order_id, user_id, seq AS create_seq, ts_ms AS create_ts_ms, ts_ms + 900000 AS deadline_ts_ms
FROM n WHERE t = 'create' AND (nxt IS NULL OR nxt.ts - ts_ms >= 900000)"""
)


def order_settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: creations, whether it was paid in time, whether its payment reconciled."""
    orders = one_per_seq(read_table(spark, data_dir, "order_events").where(F.col("order_id").isNotNull()))
    creates = orders.groupBy("order_id").agg(
        F.count_if(F.coalesce(normalized_type("event_type") == "create", F.lit(False))).cast("bigint").alias("creates")
    )
    paid = order_pay_matches(spark, data_dir).select("order_id").distinct().withColumn("_paid", F.lit(True))
    recon = (
        payment_reconciliation(spark, data_dir)
        .groupBy("order_id")
        .agg(F.max(F.col("status") == "matched").alias("reconciled"))
    )
    ids = (
        orders.select("order_id")
        .unionByName(read_table(spark, data_dir, "app_payments").select("order_id"))
        .unionByName(read_table(spark, data_dir, "gateway_payments").select("order_id"))
        .where(F.col("order_id").isNotNull())
        .distinct()
    )
    return (
        ids.join(creates, "order_id", "left")
        .join(paid, "order_id", "left")
        .join(recon, "order_id", "left")
        .select(
            "order_id",
            F.coalesce(F.col("creates"), F.lit(0).cast("bigint")).alias("creates"),
            F.coalesce(F.col("_paid"), F.lit(False)).alias("paid_in_time"),
            "reconciled",
        )
    )
