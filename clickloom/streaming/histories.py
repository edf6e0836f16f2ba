"""Streaming jobs whose results depend on the order of each key's events, however late those arrive.

A job keeps the events of its keys in one ``MergedTable`` and what follows from
them in others. A micro-batch adds its events and works out anew the results of
the buckets they fall into, with the operators that the batch jobs use. So a
late event corrects results already published, none is dropped for being late,
and a busy key is split across tasks.

Results are committed before the events. A batch that stops in between runs
again, finds its results committed and adds the same events. A batch rewrites
the buckets it touches, so let batches grow with the table: trigger by the
minute or hour, not by the second.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.text import normalized_type
from clickloom.functions.time import MINUTE, SECOND
from clickloom.operators import patterns
from clickloom.operators.joins import reconcile
from clickloom.operators.neighbors import with_neighbors
from clickloom.operators.scan import Agg, running
from clickloom.sinks.merged import MergedTable, key_bucket
from clickloom.sources.tables import read_table_stream
from clickloom.streaming.common import start_batches

FAILS = "user_id string, seq bigint, ts_ms bigint"
ALERTS = "user_id string, seq1 bigint, seq2 bigint, seq3 bigint, ts1_ms bigint, ts2_ms bigint, ts3_ms bigint"
ORDER_EVENTS = "order_id string, user_id string, seq bigint, ts_ms bigint, status string"
OUTCOMES = ("create_seq bigint, order_id string, user_id string, status string, pay_seq bigint, "
            "create_ts_ms bigint, deadline_ts_ms bigint")
PERIODS = "seq bigint, order_id string, user_id string, status string, valid_from_ms bigint, valid_to_ms bigint"
PAYMENTS = "order_id string, side string, seq bigint, ts_ms bigint"
RECONCILED = "order_id string, status string, app_seq bigint, gateway_seq bigint"
CART_EVENTS = "user string, kind int, seq bigint, ts_ms bigint, url string"
REMINDERS = "seq bigint, user string, url string, ts_ms bigint, due_ms bigint"


def table(spark: SparkSession, path: str, schema: str) -> MergedTable:
    """The table under ``path``, dealt to buckets by the key of its events: the order or the user."""
    key = next(k for k in ("order_id", "user_id", "user") if f"{k} string" in schema)
    return MergedTable(spark, path, schema, key_bucket(key))


def read_due(results: MergedTable, due: str, at_end: bool = False) -> DataFrame:
    """The rows whose time in ``due`` the latest event has reached; at the end of the input, all rows."""
    version = results.version()
    rows = results.read(version)
    return rows if at_end else rows.where(F.col(due) <= F.lit(version.marks.get("ts_ms")).cast("bigint"))


def keep_results(
    rows: DataFrame, events: MergedTable, results: dict[MergedTable, Callable[[DataFrame], DataFrame]],
    checkpoint: str, trigger: dict | None = None, identity: tuple[str, ...] = ("seq",),
) -> StreamingQuery:
    """Add ``rows`` to ``events`` and keep every table of ``results`` equal to its function of all events.

    Rows that are equal in ``identity`` are copies of one event.
    """
    def add(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new).dropDuplicates(list(identity))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if events.has_step(batch_id):
            return
        new = batch.persist()
        try:
            times = (events.version(batch_id).marks.get("ts_ms"), new.agg(F.max("ts_ms")).first()[0])
            latest = max((t for t in times if t is not None), default=None)
            staged = events.stage(batch_id, new, add)
            for result, derive in results.items():
                if not result.has_step(batch_id):
                    result.replace(batch_id, derive(staged.rows()), set(staged.new)).commit(ts_ms=latest)
            staged.commit(ts_ms=latest)
        finally:
            new.unpersist()

    return start_batches(rows, checkpoint, handle, trigger)


def failure_runs(fails: DataFrame, within_ms: int | None = None) -> DataFrame:
    """Every three successive failures of a user, if given only those that span less than ``within_ms``."""
    runs = patterns.successive(fails, ["user_id"], ["ts_ms", "seq"], 3, ["seq", "ts_ms"])
    if within_ms is not None:
        runs = runs.where(F.col("next2.ts_ms") - F.col("ts_ms") < within_ms)
    return runs.select(
        "user_id", F.col("seq").alias("seq1"), F.col("next1.seq").alias("seq2"), F.col("next2.seq").alias("seq3"),
        F.col("ts_ms").alias("ts1_ms"), F.col("next1.ts_ms").alias("ts2_ms"), F.col("next2.ts_ms").alias("ts3_ms"))


def login_fail_alerts_stream(
    spark: SparkSession, source: str, alerts_path: str, state_path: str, checkpoint: str,
    within_ms: int | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a table of alerts on every three successive sign-in failures of a user."""
    logins = read_table_stream(spark, source, "login_events", max_files_per_trigger)
    fails = logins.where(normalized_type("event_type") == "fail").select("user_id", "seq", "ts_ms")
    alerts = {table(spark, alerts_path, ALERTS): lambda events: failure_runs(events, within_ms)}
    return keep_results(fails, table(spark, state_path, FAILS), alerts, checkpoint, trigger)


def _order_events(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    events = read_table_stream(spark, source, "order_events", max_files_per_trigger).where("order_id IS NOT NULL")
    return events.select("order_id", "user_id", "seq", "ts_ms", normalized_type("event_type").alias("status"))


def order_outcomes(events: DataFrame, status: str, within_ms: int) -> DataFrame:
    """The order creations that end as ``status``: ``matched`` with a payment in time, or ``timeout``."""
    kinds = events.withColumnRenamed("status", "kind")
    paid = patterns.followed_by(kinds, "order_id", F.col("kind") == "create", F.col("kind") == "pay", within_ms)
    return paid.where(F.col("status") == status).select(
        F.col("seq").alias("create_seq"), "order_id", "user_id", "status", F.col("end_seq").alias("pay_seq"),
        F.col("ts_ms").alias("create_ts_ms"), (F.col("ts_ms") + within_ms).alias("deadline_ts_ms"))


def order_timeout_stream(
    spark: SparkSession, source: str, matches_path: str, timeouts_path: str, state_path: str, checkpoint: str,
    within_ms: int = 15 * MINUTE, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a table of order creations paid in time and one of those that are not.

    An unpaid creation counts as timed out from its deadline on: read the second table by ``read_due``.
    """
    outcomes = {
        table(spark, matches_path, OUTCOMES): lambda events: order_outcomes(events, "matched", within_ms),
        table(spark, timeouts_path, OUTCOMES): lambda events: order_outcomes(events, "timeout", within_ms)}
    rows = _order_events(spark, source, max_files_per_trigger)
    return keep_results(rows, table(spark, state_path, ORDER_EVENTS), outcomes, checkpoint, trigger)


def status_periods(events: DataFrame) -> DataFrame:
    """The periods of each order: from a row whose status differs from the one before until the next such row."""
    order = ["ts_ms", "seq"]
    after = with_neighbors(events, ["order_id"], order, [-1], ["status"])
    starts = after.where(F.col("prev1").isNull() | (F.col("prev1.status") != F.col("status"))).drop("prev1", "rank_no")
    return with_neighbors(starts, ["order_id"], order, [1], ["ts_ms"]).select(
        "seq", "order_id", "user_id", "status", F.col("ts_ms").alias("valid_from_ms"), F.col("next1.ts_ms").alias("valid_to_ms"))


def order_status_history(
    spark: SparkSession, source: str, history_path: str, state_path: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a history of every order's status: one row per period in which it held."""
    rows = _order_events(spark, source, max_files_per_trigger)
    return keep_results(rows, table(spark, state_path, ORDER_EVENTS), {table(spark, history_path, PERIODS): status_periods},
                        checkpoint, trigger)


def payment_reconciliation_stream(
    spark: SparkSession, app_source: str, gateway_source: str, out_path: str, state_path: str, checkpoint: str,
    tolerance_ms: int = 5 * SECOND, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a table of app and provider payments matched one to one per order, and of those left alone."""
    sides = [read_table_stream(spark, source, f"{side}_payments", max_files_per_trigger).select(
        "order_id", F.lit(side).alias("side"), "seq", "ts_ms") for side, source in (("app", app_source), ("gateway", gateway_source))]
    result = {table(spark, out_path, RECONCILED): lambda events: reconcile(events, tolerance_ms=tolerance_ms)}
    return keep_results(sides[0].unionByName(sides[1]), table(spark, state_path, PAYMENTS), result, checkpoint, trigger,
                        identity=("side", "seq"))


def abandoned_carts(events: DataFrame, wait_ms: int) -> DataFrame:
    """Cart views (``kind`` 0) that neither another one nor an order creation (1) follows within ``wait_ms``.

    An order created at the very time of the view follows it.
    """
    later = running(events, ["user"], ["ts_ms", "kind", "seq"], [
        Agg("_view", "min", F.when(F.col("kind") == 0, F.col("ts_ms"))),
        Agg("_order", "min", F.when(F.col("kind") == 1, F.col("ts_ms")))], exclusive=True, descending=True)
    follows = F.least("_view", "_order") - F.col("ts_ms") <= wait_ms
    return later.where((F.col("kind") == 0) & ~F.coalesce(follows, F.lit(False))).select(
        "seq", "user", "url", "ts_ms", (F.col("ts_ms") + wait_ms).alias("due_ms"))


def abandoned_cart_alerts(
    spark: SparkSession, views_source: str, orders_source: str, alerts_path: str, state_path: str, checkpoint: str,
    wait_ms: int = 30 * MINUTE, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a table of reminders for signed-in users who viewed the cart and left it for ``wait_ms``.

    A reminder is due when that time has passed: read the table by ``read_due``.
    """
    views = read_table_stream(spark, views_source, "page_views", max_files_per_trigger).where(
        F.col("url").startswith("./cart") & F.col("ts_ms").isNotNull() & (F.col("user") != "anonymous"))
    orders = read_table_stream(spark, orders_source, "order_events", max_files_per_trigger).where(
        normalized_type("event_type") == "create")
    rows = views.select("user", F.lit(0).alias("kind"), "seq", "ts_ms", "url").unionByName(orders.select(
        F.col("user_id").alias("user"), F.lit(1).alias("kind"), "seq", "ts_ms", F.lit(None).cast("string").alias("url")))
    alerts = {table(spark, alerts_path, REMINDERS): lambda events: abandoned_carts(events, wait_ms)}
    return keep_results(rows, table(spark, state_path, CART_EVENTS), alerts, checkpoint, trigger, identity=("kind", "seq"))
