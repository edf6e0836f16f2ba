"""Windowed page-view (PV) and unique-visitor (UV) jobs over the click log.

Inputs are "clicks": page views with user, url and event time present,
one row per ``seq``. Windows are epoch-aligned and half-open. All counts
are partial aggregations, so hot users and urls are pre-combined per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.time import HOUR, SECOND, ms_to_ts, ts_to_ms, ts_to_us, window_start_ms, window_start_us
from clickloom.operators import sketches
from clickloom.operators.windows import (
    early_firing_count as early_firing,
    top_n,
    window_count,
    window_distinct,
    window_pv_uv,
)
from clickloom.sources.tables import one_per_seq, read_clicks, read_clicks_with_copies, read_table

# DuckDB: clicks as the jobs define them, and a window start helper.
CLICKS_CTE = """
WITH c AS (
  SELECT DISTINCT seq, "user", url, ts_ms FROM page_views
  WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
)
"""


def processing_time_url_count(spark: SparkSession, data_dir: str, size_seconds: int = 5) -> DataFrame:
    """Views per url in tumbling windows of arrival (wall-clock) time."""
    pv = one_per_seq(
        read_table(spark, data_dir, "page_views").where(F.col("url").isNotNull()).select("seq", "url", "arrival_ts")
    )
    size_us = size_seconds * 1_000_000
    ws = window_start_us(ts_to_us("arrival_ts"), size_us)
    out = pv.withColumn("_ws", ws).groupBy("url", "_ws").agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
    return out.select(
        "url",
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"),
        "cnt",
    )


PROCESSING_TIME_URL_COUNT_SQL = """
WITH d AS (SELECT DISTINCT seq, url, epoch_us(arrival_ts) AS us FROM page_views WHERE url IS NOT NULL)
SELECT url, make_timestamp(us - (us % 5000000 + 5000000) % 5000000) AS window_start,
       make_timestamp(us - (us % 5000000 + 5000000) % 5000000 + 5000000) AS window_end,
       count(*) AS cnt
FROM d GROUP BY 1, 2, 3
"""


def tumbling_user_count(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND) -> DataFrame:
    """Clicks per user per tumbling event-time window."""
    return window_count(read_clicks(spark, data_dir), ["user"], "ts_ms", size_ms)


def _tumble_sql(key: str, size_ms: int) -> str:
    ws = f"(ts_ms - ((ts_ms % {size_ms}) + {size_ms}) % {size_ms})"
    return (
        CLICKS_CTE
        + f"""SELECT {key}, make_timestamp({ws} * 1000) AS window_start,
       make_timestamp(({ws} + {size_ms}) * 1000) AS window_end, count(*) AS cnt
FROM c GROUP BY 1, 2, 3"""
    )


TUMBLING_USER_COUNT_SQL = _tumble_sql('"user"', 10_000)


def sliding_url_count(
    spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND, slide_ms: int = 5 * SECOND
) -> DataFrame:
    """Views per url in sliding event-time windows (10 s every 5 s by default)."""
    return window_count(read_clicks(spark, data_dir), ["url"], "ts_ms", size_ms, slide_ms)


def _sliding_cte(size_ms: int, slide_ms: int) -> str:
    k = size_ms // slide_ms
    last = f"(ts_ms - ((ts_ms % {slide_ms}) + {slide_ms}) % {slide_ms})"
    return (
        CLICKS_CTE
        + f""", w AS (
  SELECT c.*, {last} - i * {slide_ms} AS ws FROM c, range({k}) AS r(i)
)
"""
    )


SLIDING_URL_COUNT_SQL = (
    _sliding_cte(10_000, 5_000)
    + """SELECT url, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS cnt FROM w GROUP BY 1, 2, 3"""
)


def manual_window_url_count(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND) -> DataFrame:
    """Views per url per tumbling window (what the hand-built keyed-state job intends)."""
    return window_count(read_clicks(spark, data_dir), ["url"], "ts_ms", size_ms)


MANUAL_WINDOW_URL_COUNT_SQL = _tumble_sql("url", 10_000)


def window_uv(spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND) -> DataFrame:
    """Exact distinct users per tumbling window (copies cannot change a distinct count)."""
    return window_distinct(read_clicks_with_copies(spark, data_dir), [], "user", "ts_ms", size_ms, "uv")


WINDOW_UV_SQL = (
    CLICKS_CTE
    + """SELECT make_timestamp((ts_ms - ((ts_ms % 10000) + 10000) % 10000) * 1000) AS window_start,
       make_timestamp((ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000) * 1000) AS window_end,
       count(DISTINCT "user") AS uv
FROM c GROUP BY 1, 2"""
)


def window_pv_per_uv(
    spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND, slide_ms: int = 2 * SECOND
) -> DataFrame:
    """Views, distinct users and views per user in sliding windows (10 s every 2 s)."""
    return window_pv_uv(read_clicks(spark, data_dir), "user", "ts_ms", size_ms, slide_ms)


WINDOW_PV_PER_UV_SQL = (
    _sliding_cte(10_000, 2_000)
    + """SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS pv, count(DISTINCT "user") AS uv, count(*)::DOUBLE / count(DISTINCT "user") AS pv_per_uv
FROM w GROUP BY 1, 2"""
)


def early_firing_count(
    spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND, tick_ms: int = SECOND
) -> DataFrame:
    """Cumulative clicks of each user's open window at every tick, without purging."""
    return early_firing(read_clicks(spark, data_dir), "user", "ts_ms", size_ms, tick_ms)


EARLY_FIRING_COUNT_SQL = (
    CLICKS_CTE
    + """, w AS (SELECT "user", ts_ms, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS ws FROM c),
t AS (SELECT DISTINCT "user", ws FROM w),
k AS (SELECT "user", ws, ws + CASE WHEN i < 10 THEN i * 1000 ELSE 9999 END AS tick FROM t, range(11) r(i))
SELECT k."user", make_timestamp(k.ws * 1000) AS window_start, make_timestamp((k.ws + 10000) * 1000) AS window_end,
       k.tick AS tick_ms, count(*) AS cnt
FROM k JOIN w ON k."user" = w."user" AND k.ws = w.ws AND w.ts_ms <= k.tick
GROUP BY 1, 2, 3, 4"""
)


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: views, distinct visitors, views per visitor and the most viewed url."""
    clicks = read_clicks(spark, data_dir).withColumn("_ws", window_start_ms("ts_ms", HOUR))
    per_user = clicks.groupBy("_ws", "user").agg(F.count(F.lit(1)).alias("_c"))
    totals = per_user.groupBy("_ws").agg(
        F.sum("_c").cast("bigint").alias("pv"), F.count(F.lit(1)).cast("bigint").alias("uv")
    )
    per_url = clicks.groupBy("_ws", "url").agg(F.count(F.lit(1)).cast("bigint").alias("_c"))
    # Most clicks first, then url ascending: the minimum of (-count, url).
    top = per_url.groupBy("_ws").agg(
        F.min(F.struct((-F.col("_c")).alias("neg"), F.col("url").alias("url"))).alias("_t")
    )
    return totals.join(top, "_ws").select(
        ms_to_ts("_ws").alias("window_start"),
        "pv",
        "uv",
        (F.col("pv").cast("double") / F.col("uv").cast("double")).alias("pv_per_uv"),
        F.col("_t.url").alias("top_url"),
        (-F.col("_t.neg")).cast("bigint").alias("top_cnt"),
    )


HOURLY_TRAFFIC_SUMMARY_SQL = (
    CLICKS_CTE
    + """, h AS (SELECT *, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws FROM c),
t AS (SELECT ws, count(*) AS pv, count(DISTINCT "user") AS uv FROM h GROUP BY ws),
u AS (SELECT ws, url, count(*) AS n FROM h GROUP BY ws, url),
r AS (SELECT ws, url, n, row_number() OVER (PARTITION BY ws ORDER BY n DESC, url) AS rn FROM u)
SELECT make_timestamp(t.ws * 1000) AS window_start, pv, uv, pv::DOUBLE / uv AS pv_per_uv,
       r.url AS top_url, r.n AS top_cnt
FROM t JOIN r ON t.ws = r.ws AND r.rn = 1"""
)


def hourly_top_urls_by_visitors(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per hour, the ``n`` urls with the most distinct visitors (copies change nothing)."""
    clicks = read_clicks_with_copies(spark, data_dir).withColumn("_ws", window_start_ms("ts_ms", HOUR))
    uv = clicks.select("_ws", "url", "user").distinct().groupBy("_ws", "url").agg(
        F.count(F.lit(1)).cast("bigint").alias("uv")
    )
    ranked = top_n(uv, ["_ws"], [F.col("uv").desc(), F.col("url").asc()], n, "rank_no")
    return ranked.select(
        ms_to_ts("_ws").alias("window_start"), F.col("rank_no").cast("int"), "url", "uv"
    )


HOURLY_TOP_URLS_BY_VISITORS_SQL = (
    CLICKS_CTE
    + """, h AS (SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws, url, count(DISTINCT "user") AS uv
           FROM c GROUP BY 1, 2),
r AS (SELECT ws, url, uv, row_number() OVER (PARTITION BY ws ORDER BY uv DESC, url) AS rn FROM h)
SELECT make_timestamp(ws * 1000) AS window_start, CAST(rn AS INTEGER) AS rank_no, url, uv FROM r WHERE rn <= 3"""
)


def sliding_url_top_n(
    spark: SparkSession,
    data_dir: str,
    n: int = 2,
    size_ms: int = 10 * SECOND,
    slide_ms: int = 5 * SECOND,
) -> DataFrame:
    """The ``n`` most viewed urls of every sliding window, ties by url ascending."""
    counts = window_count(read_clicks(spark, data_dir), ["url"], "ts_ms", size_ms, slide_ms)
    ranked = top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("url").asc()], n, "rank_no")
    return ranked.select("window_start", "window_end", F.col("rank_no").cast("int"), "url", "cnt")


SLIDING_URL_TOP_N_SQL = (
    _sliding_cte(10_000, 5_000)
    + """, u AS (SELECT ws, url, count(*) AS cnt FROM w GROUP BY 1, 2),
r AS (SELECT ws, url, cnt, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS rn FROM u)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       CAST(rn AS INTEGER) AS rank_no, url, cnt FROM r WHERE rn <= 2"""
)


def hourly_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per hour from mergeable HLL sketches (copies change nothing)."""
    clicks = read_clicks_with_copies(spark, data_dir)
    return sketches.approx_distinct(clicks, [window_start_ms("ts_ms", HOUR).alias("_ws")], "user").select(
        ms_to_ts("_ws").alias("window_start"), "uv_est"
    )


def hourly_uv_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mergeable HLL sketch of the distinct visitors of each hour: ``window_start, sketch``.

    Store these (``write_hourly_uv_sketches``) to answer distinct-visitor
    questions over any span of whole hours later without rereading clicks.
    """
    clicks = read_clicks_with_copies(spark, data_dir)
    return sketches.sketch_distinct(clicks, [window_start_ms("ts_ms", HOUR).alias("_ws")], "user").select(
        ms_to_ts("_ws").alias("window_start"), "sketch"
    )


def write_hourly_uv_sketches(hourly: DataFrame, path: str) -> None:
    """Store hourly sketches as parquet; ``uv_rollup`` reads them back as they are."""
    hourly.write.mode("overwrite").parquet(path)


def uv_rollup(hourly: DataFrame) -> DataFrame:
    """Distinct visitors per hour, per UTC day and over the whole span, from hourly sketches alone.

    Returns ``level`` (``hour``, ``day``, ``all``), ``period_start``,
    ``period_end`` (half-open; the whole span runs from the first to the end
    of the last hour with clicks) and ``uv_est``. A day's estimate is the
    union of its hours' sketches, not a sum, so a visitor seen in several
    hours counts once.
    """
    g = hourly.select(ts_to_ms("window_start").alias("_h"), "sketch")
    return sketches.roll_up_hours(g, "_h").select(
        "level", ms_to_ts("_start_ms").alias("period_start"), ms_to_ts("_end_ms").alias("period_end"), "uv_est"
    )


def hourly_uv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly visitor sketches of the click log rolled up into hours, days and the whole span."""
    return uv_rollup(hourly_uv_sketches(spark, data_dir))


def daily_url_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per url per UTC day from mergeable HLL sketches."""
    from clickloom.functions.time import utc_date

    clicks = read_clicks_with_copies(spark, data_dir)
    return sketches.approx_distinct(clicks, [F.col("url"), utc_date("ts_ms").alias("day")], "user").select(
        "url", "day", "uv_est"
    )


def hourly_heavy_urls_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Per hour, the urls holding at least ``share`` of the hour's views."""
    clicks = read_clicks(spark, data_dir)
    return sketches.heavy_hitters(clicks, window_start_ms("ts_ms", HOUR), "url", share).select(
        ms_to_ts("_group").alias("window_start"), "url", "cnt_est"
    )


