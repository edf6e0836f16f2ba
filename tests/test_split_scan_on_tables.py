"""Order-sensitive jobs give the same rows when hot keys and global orders are split.

The session's bucket size is forced down so that every user with more than
a few hundred clicks, every frequent word and every global order is split
into ranges; results must still equal the reference SQL.
"""

from __future__ import annotations

import os

import pytest

from clickloom.operators.scan import ROWS_PER_BUCKET_CONF
from tests.compare import assert_same
from tests.test_oracles import CASES

SCAN_QUERIES = [
    "running_word_count", "running_sum", "keyed_reduce_count", "running_min_max", "running_max_by",
    "running_leader", "user_count_changelog", "assign_event_time", "bounded_disorder_flags",
    "watermark_trace", "punctuated_watermark_trace", "union_watermark_trace", "lateness_audit_by_hour",
    "late_row_status", "late_events", "allowed_lateness_url_count", "late_url_count_changelog", "window_close_report",
    "event_time_followups", "periodic_pv_rearmed", "login_fail_alerts", "consecutive_login_fails", "login_fail_alerts_within",
    "order_pay_matches",
    "order_pay_timeouts", "user_sessions", "product_conversion_report", "account_takeover_alerts", "daily_purchase_funnel",
]


@pytest.fixture
def small_buckets(spark):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "300")
    yield
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


@pytest.mark.parametrize("name", SCAN_QUERIES)
def test_split_scan_matches_sql(spark, data_root, small_buckets, name):
    fn, query = CASES[name]
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same(fn(spark, data_dir), data_dir, query)
