"""Windows and days are aligned to UTC whatever the session time zone."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.test_oracles import CASES

ZONED = [
    "tumbling_user_count", "sliding_url_top_n", "hourly_traffic_summary", "hourly_user_top_n",
    "sql_hourly_user_count", "processing_time_url_count", "lateness_audit_by_hour", "time_lag_watermark_trace",
]


@pytest.fixture
def pacific(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("name", ZONED)
def test_results_do_not_depend_on_session_zone(spark, data_root, pacific, name):
    fn, query = CASES[name]
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same(fn(spark, data_dir), data_dir, query)
