"""Every query with reference SQL returns the same multiset of rows as DuckDB.

Runs on the small scale and on the odd tables (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from clickloom.plans import feeds, layout, orders, running, sinks, sql, text, visits, watermarks, windows
from tests.compare import assert_same

CASES = {
    "page_flow_report": (visits.page_flow_report, visits.PAGE_FLOW_REPORT_SQL),
    "attack_campaigns": (visits.attack_campaigns, visits.ATTACK_CAMPAIGNS_SQL),
    "sliding_url_count_changelog": (watermarks.sliding_url_count_changelog, watermarks.SLIDING_URL_COUNT_CHANGELOG_SQL),
    "user_sessions": (visits.user_sessions, visits.USER_SESSIONS_SQL),
    "product_conversion_report": (visits.product_conversion_report, visits.PRODUCT_CONVERSION_REPORT_SQL),
    "account_takeover_alerts": (visits.account_takeover_alerts, visits.ACCOUNT_TAKEOVER_ALERTS_SQL),
    "also_viewed_products": (visits.also_viewed_products, visits.ALSO_VIEWED_PRODUCTS_SQL),
    "daily_purchase_funnel": (visits.daily_purchase_funnel, visits.DAILY_PURCHASE_FUNNEL_SQL),
    "read_click_lines": (feeds.read_click_lines, feeds.READ_CLICK_LINES_SQL),
    "parse_click_lines": (feeds.parse_click_lines_job, feeds.PARSE_CLICK_LINES_SQL),
    "dedup_page_views": (feeds.dedup_page_views, feeds.DEDUP_PAGE_VIEWS_SQL),
    "extract_user": (feeds.extract_user, feeds.EXTRACT_USER_SQL),
    "filter_user": (feeds.filter_user, feeds.FILTER_USER_SQL),
    "flat_map_clicks": (feeds.flat_map_clicks, feeds.FLAT_MAP_CLICKS_SQL),
    "relabel_user": (feeds.relabel_user, feeds.RELABEL_USER_SQL),
    "route_by_user": (feeds.route_by_user, feeds.ROUTE_BY_USER_SQL),
    "map_with_setup": (feeds.map_with_setup, feeds.MAP_WITH_SETUP_SQL),
    "union_click_feeds": (feeds.union_click_feeds, feeds.UNION_CLICK_FEEDS_SQL),
    "merge_user_activity": (feeds.merge_user_activity, feeds.MERGE_USER_ACTIVITY_SQL),
    "partition_by_parity": (layout.partition_by_parity, layout.PARTITION_BY_PARITY_SQL),
    "replicate_to_shards": (layout.replicate_to_shards, layout.REPLICATE_TO_SHARDS_SQL),
    "tokenize_lines": (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "running_word_count": (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    "running_sum": (text.running_sum, text.RUNNING_SUM_SQL),
    "keyed_reduce_count": (running.keyed_reduce_count, running.KEYED_REDUCE_COUNT_SQL),
    "running_min_max": (running.running_min_max, running.RUNNING_MIN_MAX_SQL),
    "running_max_by": (running.running_max_by, running.RUNNING_MAX_BY_SQL),
    "running_leader": (running.running_leader, running.RUNNING_LEADER_SQL),
    "user_count_changelog": (running.user_count_changelog, running.USER_COUNT_CHANGELOG_SQL),
    "processing_time_url_count": (windows.processing_time_url_count, windows.PROCESSING_TIME_URL_COUNT_SQL),
    "tumbling_user_count": (windows.tumbling_user_count, windows.TUMBLING_USER_COUNT_SQL),
    "sliding_url_count": (windows.sliding_url_count, windows.SLIDING_URL_COUNT_SQL),
    "manual_window_url_count": (windows.manual_window_url_count, windows.MANUAL_WINDOW_URL_COUNT_SQL),
    "window_uv": (windows.window_uv, windows.WINDOW_UV_SQL),
    "window_pv_per_uv": (windows.window_pv_per_uv, windows.WINDOW_PV_PER_UV_SQL),
    "early_firing_count": (windows.early_firing_count, windows.EARLY_FIRING_COUNT_SQL),
    "hourly_traffic_summary": (windows.hourly_traffic_summary, windows.HOURLY_TRAFFIC_SUMMARY_SQL),
    "hourly_top_urls_by_visitors": (windows.hourly_top_urls_by_visitors, windows.HOURLY_TOP_URLS_BY_VISITORS_SQL),
    "sliding_url_top_n": (windows.sliding_url_top_n, windows.SLIDING_URL_TOP_N_SQL),
    "hourly_user_top_n": (sql.hourly_user_top_n, sql.HOURLY_USER_TOP_N_SQL),
    "sql_select_clicks": (sql.sql_select_clicks, sql.SQL_SELECT_CLICKS_SQL),
    "sql_user_click_count": (sql.sql_user_click_count, sql.SQL_USER_CLICK_COUNT_SQL),
    "sql_hourly_user_count": (sql.sql_hourly_user_count, sql.SQL_HOURLY_USER_COUNT_SQL),
    "assign_event_time": (watermarks.assign_event_time, watermarks.ASSIGN_EVENT_TIME_SQL),
    "bounded_disorder_flags": (watermarks.bounded_disorder_flags, watermarks.BOUNDED_DISORDER_FLAGS_SQL),
    "watermark_trace": (watermarks.watermark_trace, watermarks.WATERMARK_TRACE_SQL),
    "punctuated_watermark_trace": (watermarks.punctuated_watermark_trace, watermarks.PUNCTUATED_WATERMARK_TRACE_SQL),
    "time_lag_watermark_trace": (watermarks.time_lag_watermark_trace, watermarks.TIME_LAG_WATERMARK_TRACE_SQL),
    "union_watermark_trace": (watermarks.union_watermark_trace, watermarks.UNION_WATERMARK_TRACE_SQL),
    "lateness_audit_by_hour": (watermarks.lateness_audit_by_hour, watermarks.LATENESS_AUDIT_BY_HOUR_SQL),
    "late_row_status": (watermarks.late_row_status, watermarks.LATE_ROW_STATUS_SQL),
    "late_events": (watermarks.late_events, watermarks.LATE_EVENTS_SQL),
    "allowed_lateness_url_count": (watermarks.allowed_lateness_url_count, watermarks.ALLOWED_LATENESS_URL_COUNT_SQL),
    "late_url_count_changelog": (watermarks.late_url_count_changelog, watermarks.LATE_URL_COUNT_CHANGELOG_SQL),
    "window_close_report": (watermarks.window_close_report, watermarks.WINDOW_CLOSE_REPORT_SQL),
    "event_time_followups": (watermarks.event_time_followups, watermarks.EVENT_TIME_FOLLOWUPS_SQL),
    "processing_time_followups": (watermarks.processing_time_followups, watermarks.PROCESSING_TIME_FOLLOWUPS_SQL),
    "periodic_pv_report": (watermarks.periodic_pv_report, watermarks.PERIODIC_PV_REPORT_SQL),
    "periodic_pv_rearmed": (watermarks.periodic_pv_rearmed, watermarks.PERIODIC_PV_REARMED_SQL),
    "window_join": (orders.window_join, orders.WINDOW_JOIN_SQL),
    "order_click_interval_join": (orders.order_click_interval_join, orders.ORDER_CLICK_INTERVAL_JOIN_SQL),
    "history_join": (orders.history_join, orders.HISTORY_JOIN_SQL),
    "login_fail_alerts": (orders.login_fail_alerts, orders.LOGIN_FAIL_ALERTS_SQL),
    "consecutive_login_fails": (orders.consecutive_login_fails, orders.CONSECUTIVE_LOGIN_FAILS_SQL),
    "login_fail_alerts_within": (orders.login_fail_alerts_within, orders.LOGIN_FAIL_ALERTS_WITHIN_SQL),
    "order_pay_matches": (orders.order_pay_matches, orders.ORDER_PAY_MATCHES_SQL),
    "order_pay_timeouts": (orders.order_pay_timeouts, orders.ORDER_PAY_TIMEOUTS_SQL),
    "write_user_lines": (sinks.write_user_lines, sinks.WRITE_USER_LINES_SQL),
    "publish_users_topic": (sinks.publish_users_topic, sinks.PUBLISH_USERS_TOPIC_SQL),
    "insert_clicks_jdbc": (sinks.insert_clicks_jdbc, sinks.INSERT_CLICKS_JDBC_SQL),
    "upsert_latest_url": (sinks.upsert_latest_url, sinks.UPSERT_LATEST_URL_SQL),
}

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, dataset):
    fn, query = CASES[name]
    data_dir = os.path.join(data_root, dataset)
    assert_same(fn(spark, data_dir), data_dir, query)


def test_rearmed_walk_with_users_across_batches(spark, data_root):
    """Tiny Arrow batches make users span batches in the per-partition walk."""
    data_dir = os.path.join(data_root, "sf0.001")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        assert_same(watermarks.periodic_pv_rearmed(spark, data_dir), data_dir, watermarks.PERIODIC_PV_REARMED_SQL)
    finally:
        spark.conf.set(key, old)
