"""Watermark traces, lateness audits, late-data jobs and timer reports.

The arrival order of a log is ascending ``seq``. A row "sees" the watermark
derived from the rows before it, so every job here is a running maximum
along ``seq`` (split into ranges, never one task) followed by narrow
per-row rules and ordinary aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.time import HOUR, SECOND, ms_to_ts, ts_to_us, window_start_ms
from clickloom.operators import timers
from clickloom.operators.aggregates import running_count
from clickloom.operators.scan import Agg, running
from clickloom.operators.watermarks import bounded_disorder, first_reaching, lateness
from clickloom.sources.lines import good_lines, parse_click_lines
from clickloom.sources.tables import one_per_seq, read_clicks, read_table
from clickloom.session import checkpointed


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views with an event time, one row per ``seq``.

    Copies are removed with a partial aggregation before the shuffle, so
    even a huge group of copies of one row collapses inside each map task.
    """
    pv = read_table(spark, data_dir, "page_views").where(F.col("ts_ms").isNotNull())
    return one_per_seq(pv.select("seq", "user", "url", "ts_ms", "arrival_ts"))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good parsed lines of the raw click feed (``seq`` is unique in the feed)."""
    lines = read_table(spark, data_dir, "click_lines")
    return good_lines(parse_click_lines(lines)).select("seq", "user", "url", "ts_ms", "arrival_ts")


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of each click and the ordered-input watermark it sees (max earlier time - 1)."""
    traced = bounded_disorder(_timed(spark, data_dir), "ts_ms", 0)
    return traced.select("seq", ms_to_ts("ts_ms").alias("event_time"), "wm_ms")


_TIMED_CTE = """
WITH d AS (SELECT DISTINCT seq, "user", url, ts_ms, arrival_ts FROM page_views WHERE ts_ms IS NOT NULL),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)
"""

ASSIGN_EVENT_TIME_SQL = _TIMED_CTE + "SELECT seq, make_timestamp(ts_ms * 1000) AS event_time, prior - 1 AS wm_ms FROM m"


def bounded_disorder_flags(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Clicks a watermark with ``delay_ms`` of allowed disorder would treat as late."""
    traced = bounded_disorder(_timed(spark, data_dir), "ts_ms", delay_ms)
    is_late = F.coalesce(F.col("ts_ms") <= F.col("wm_ms"), F.lit(False))
    return traced.select("seq", "ts_ms", "wm_ms", is_late.alias("is_late"))


BOUNDED_DISORDER_FLAGS_SQL = (
    _TIMED_CTE
    + "SELECT seq, ts_ms, prior - 5001 AS wm_ms, coalesce(ts_ms <= prior - 5001, false) AS is_late FROM m"
)


def watermark_trace(spark: SparkSession, data_dir: str, delay_ms: int = 3500) -> DataFrame:
    """The watermark after each click: greatest event time so far - ``delay_ms`` - 1."""
    out = running(_timed(spark, data_dir), [], ["seq"], [Agg("_m", "max", F.col("ts_ms"))])
    return out.select("seq", (F.col("_m") - F.lit(delay_ms + 1)).alias("wm_ms"))


WATERMARK_TRACE_SQL = """
WITH d AS (SELECT DISTINCT seq, ts_ms FROM page_views WHERE ts_ms IS NOT NULL)
SELECT seq, max(ts_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 3501 AS wm_ms FROM d
"""


def punctuated_watermark_trace(spark: SparkSession, data_dir: str, marker_url: str = "./home") -> DataFrame:
    """The watermark when only marker clicks (default: url ``./home``) advance it, to their time."""
    rows = _timed(spark, data_dir).withColumn(
        "is_marker", F.coalesce(F.col("url") == F.lit(marker_url), F.lit(False))
    )
    out = running(rows, [], ["seq"], [Agg("wm_ms", "max", F.when(F.col("is_marker"), F.col("ts_ms")))])
    return out.select("seq", "is_marker", "wm_ms")


PUNCTUATED_WATERMARK_TRACE_SQL = """
WITH d AS (SELECT DISTINCT seq, url, ts_ms FROM page_views WHERE ts_ms IS NOT NULL)
SELECT seq, coalesce(url = './home', false) AS is_marker,
       max(CASE WHEN url = './home' THEN ts_ms END) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS wm_ms
FROM d
"""


def time_lag_watermark_trace(spark: SparkSession, data_dir: str, lag_seconds: int = 5) -> DataFrame:
    """A watermark trailing each click's arrival (wall-clock) time by ``lag_seconds``."""
    pv = one_per_seq(read_table(spark, data_dir, "page_views").select("seq", "arrival_ts"))
    return pv.select("seq", (F.col("arrival_ts") - F.make_dt_interval(secs=F.lit(lag_seconds))).alias("wm"))


TIME_LAG_WATERMARK_TRACE_SQL = """
SELECT DISTINCT seq, make_timestamp(epoch_us(arrival_ts) - 5000000) AS wm FROM page_views
"""


def union_watermark_trace(
    spark: SparkSession, data_dir: str, feed_delay_ms: int = 2000, log_delay_ms: int = 5000
) -> DataFrame:
    """Watermark of the merged feed and log inputs, as each merged row sees it.

    Rows merge by arrival time, the feed before the log on ties, then
    ``seq``. Each input's watermark is its greatest earlier event time minus
    its delay minus 1; the merged watermark is the smaller of the two, null
    until both inputs have had a row.
    """
    feed = _feed(spark, data_dir).select(F.lit("feed").alias("source"), F.lit(0).alias("_src"), "seq", "ts_ms", "arrival_ts")
    log = _timed(spark, data_dir).select(F.lit("log").alias("source"), F.lit(1).alias("_src"), "seq", "ts_ms", "arrival_ts")
    merged = feed.unionByName(log).withColumn("_arr", ts_to_us("arrival_ts"))
    out = running(
        merged,
        [],
        ["_arr", "_src", "seq"],
        [
            Agg("_feed_max", "max", F.when(F.col("_src") == 0, F.col("ts_ms"))),
            Agg("_log_max", "max", F.when(F.col("_src") == 1, F.col("ts_ms"))),
        ],
        exclusive=True,
    )
    wm = F.least(
        F.col("_feed_max") - F.lit(feed_delay_ms + 1), F.col("_log_max") - F.lit(log_delay_ms + 1)
    )
    both = F.col("_feed_max").isNotNull() & F.col("_log_max").isNotNull()
    return out.select("source", "seq", F.when(both, wm).alias("wm_ms"))


_FEED_CTE = r"""
WITH f AS (SELECT seq, line, arrival_ts, string_split(line, ',') AS parts FROM click_lines),
t AS (SELECT seq, arrival_ts, len(parts) AS n,
        regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
        regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r,
        regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tt FROM f),
g AS (SELECT seq, arrival_ts, u AS "user", r AS url, TRY_CAST(tt AS BIGINT) AS ts_ms FROM t
      WHERE n >= 3 AND regexp_full_match(tt, '[+-]?[0-9]+') AND TRY_CAST(tt AS BIGINT) IS NOT NULL)
"""

UNION_WATERMARK_TRACE_SQL = (
    _FEED_CTE
    + """, lg AS (SELECT DISTINCT seq, ts_ms, arrival_ts FROM page_views WHERE ts_ms IS NOT NULL),
u AS (SELECT 'feed' AS source, 0 AS src, seq, ts_ms, arrival_ts FROM g
      UNION ALL SELECT 'log', 1, seq, ts_ms, arrival_ts FROM lg),
w AS (SELECT source, seq,
        max(CASE WHEN src = 0 THEN ts_ms END) OVER o AS fm,
        max(CASE WHEN src = 1 THEN ts_ms END) OVER o AS lm
      FROM u WINDOW o AS (ORDER BY epoch_us(arrival_ts), src, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT source, seq, CASE WHEN fm IS NOT NULL AND lm IS NOT NULL THEN least(fm - 2001, lm - 5001) END AS wm_ms FROM w"""
)


def lateness_audit_by_hour(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Per event-time hour: rows, rows a ``delay_ms`` watermark finds late, and how far behind."""
    traced = bounded_disorder(_timed(spark, data_dir), "ts_ms", delay_ms)
    late = F.coalesce(F.col("ts_ms") <= F.col("wm_ms"), F.lit(False))
    out = traced.withColumn("_ws", window_start_ms("ts_ms", HOUR)).groupBy("_ws").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.max(F.when(late, F.col("wm_ms") - F.col("ts_ms"))).alias("max_behind_ms"),
    )
    return out.select(ms_to_ts("_ws").alias("window_start"), "n_rows", "late_rows", "max_behind_ms")


LATENESS_AUDIT_BY_HOUR_SQL = (
    _TIMED_CTE
    + """, c AS (SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws, ts_ms, prior - 5001 AS wm,
             coalesce(ts_ms <= prior - 5001, false) AS late FROM m)
SELECT make_timestamp(ws * 1000) AS window_start, count(*) AS n_rows, count(*) FILTER (WHERE late) AS late_rows,
       max(CASE WHEN late THEN wm - ts_ms END) AS max_behind_ms
FROM c GROUP BY ws"""
)


def classify_feed(
    spark: SparkSession, data_dir: str, size_ms: int, delay_ms: int, allowed_ms: int, slide_ms: int | None = None
) -> DataFrame:
    """Good feed rows with ``wm_ms`` (the watermark they see), their window and lateness status.

    Windows that start every ``slide_ms`` overlap: then a row comes once for each that it lies in.

    Also carries ``_prior``, the greatest earlier event time, from which
    record highs (the rows that move the watermark) are read.
    """
    rows = running(_feed(spark, data_dir), [], ["seq"], [Agg("_prior", "max", F.col("ts_ms"))], exclusive=True)
    ws = window_start_ms("ts_ms", slide_ms or size_ms)
    if slide_ms:
        ws = F.explode(F.sequence(ws - F.lit(size_ms - slide_ms), ws, F.lit(slide_ms)))
    return (
        rows.withColumn("wm_ms", F.col("_prior") - F.lit(delay_ms + 1))
        .withColumn("_ws", ws)
        .withColumn("status", lateness(F.col("wm_ms"), F.col("_ws") + F.lit(size_ms), allowed_ms))
    )


def _highs(classified: DataFrame) -> DataFrame:
    return classified.where(
        F.col("_prior").isNull() | (F.col("ts_ms") > F.col("_prior"))
    ).select(F.col("ts_ms").alias("value"), F.col("seq").alias("at"))


def late_row_status(
    spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND, delay_ms: int = 2000, allowed_ms: int = 60_000
) -> DataFrame:
    """Every good feed row as on time, late or too late for its window."""
    c = classify_feed(spark, data_dir, size_ms, delay_ms, allowed_ms)
    return c.select("seq", "ts_ms", ms_to_ts("_ws").alias("window_start"), "wm_ms", "status")


_FEED_STATUS_CTE = (
    _FEED_CTE
    + """, m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
              max(ts_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS mx FROM g),
s AS (SELECT *, prior - 2001 AS wm, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS ws FROM m),
k AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 10000 - 1 THEN 'on_time'
                     WHEN wm >= ws + 10000 - 1 + 60000 THEN 'too_late' ELSE 'late' END AS status FROM s)
"""
)

LATE_ROW_STATUS_SQL = (
    _FEED_STATUS_CTE
    + "SELECT seq, ts_ms, make_timestamp(ws * 1000) AS window_start, wm AS wm_ms, status FROM k"
)


def late_events(
    spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND, delay_ms: int = 2000, allowed_ms: int = 60_000
) -> DataFrame:
    """Side output: good feed rows that arrive after their window and its allowed lateness."""
    c = classify_feed(spark, data_dir, size_ms, delay_ms, allowed_ms)
    return c.where(F.col("status") == "too_late").select(
        "seq", "user", "url", "ts_ms", ms_to_ts("_ws").alias("window_start"), "wm_ms"
    )


LATE_EVENTS_SQL = (
    _FEED_STATUS_CTE
    + """SELECT seq, "user", url, ts_ms, make_timestamp(ws * 1000) AS window_start, wm AS wm_ms
FROM k WHERE status = 'too_late'"""
)


def allowed_lateness_url_count(
    spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND, delay_ms: int = 2000, allowed_ms: int = 60_000,
    slide_ms: int | None = None,
) -> DataFrame:
    """Views per url per window that fire once on time and again for every late row.

    The on-time firing counts the window's on-time rows and is emitted by the
    first row whose watermark passes the window (``fire_seq``). Each late row
    re-fires the window with the on-time count plus the late rows so far.
    Too-late rows are never counted (see ``late_events``).
    """
    # Read by three branches below: stored once rather than re-parsed and re-scanned.
    c = checkpointed(
        classify_feed(spark, data_dir, size_ms, delay_ms, allowed_ms, slide_ms).select(
            "seq", "url", "ts_ms", "_ws", "status", "_prior"
        )
    )
    on_time = c.where(F.col("status") == "on_time").groupBy("url", "_ws").agg(
        F.count(F.lit(1)).cast("bigint").alias("_on")
    )
    thresholds = on_time.select((F.col("_ws") + F.lit(size_ms + delay_ms)).alias("_t"))
    # Each row once: in the latest of its windows.
    once = c.where(F.col("ts_ms") - F.col("_ws") < (slide_ms or size_ms))
    fired = first_reaching(_highs(once), thresholds if slide_ms is None else thresholds.distinct(), "_t")
    on_rows = (
        on_time.withColumn("_t", F.col("_ws") + F.lit(size_ms + delay_ms))
        .join(fired, "_t", "left")
        .select("url", "_ws", F.lit("on_time").alias("kind"), F.col("reach_at").alias("fire_seq"), F.col("_on").alias("cnt"))
    )
    late = running_count(c.where(F.col("status") == "late"), ["url", "_ws"], ["seq"], "_n")
    late_rows = late.join(on_time, ["url", "_ws"], "left").select(
        "url", "_ws", F.lit("late").alias("kind"), F.col("seq").alias("fire_seq"),
        (F.coalesce(F.col("_on"), F.lit(0)) + F.col("_n")).cast("bigint").alias("cnt"),
    )
    out = on_rows.unionByName(late_rows)
    return out.select(
        "url", ms_to_ts("_ws").alias("window_start"), ms_to_ts(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
        "kind", "fire_seq", "cnt",
    )


ALLOWED_LATENESS_URL_COUNT_SQL = (
    _FEED_STATUS_CTE
    + """, o AS (SELECT url, ws, count(*) AS n FROM k WHERE status = 'on_time' GROUP BY 1, 2),
hi AS (SELECT seq, mx FROM m WHERE prior IS NULL OR ts_ms > prior),
of AS (SELECT o.url, o.ws, o.n, (SELECT seq FROM hi WHERE hi.mx - 2001 >= o.ws + 10000 - 1 ORDER BY mx LIMIT 1) AS fs FROM o),
l AS (SELECT url, ws, seq, count(*) OVER (PARTITION BY url, ws ORDER BY seq) AS n FROM k WHERE status = 'late')
SELECT url, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       'on_time' AS kind, fs AS fire_seq, n AS cnt FROM of
UNION ALL
SELECT l.url, make_timestamp(l.ws * 1000), make_timestamp((l.ws + 10000) * 1000), 'late', l.seq,
       coalesce(o.n, 0) + l.n
FROM l LEFT JOIN o ON l.url = o.url AND l.ws = o.ws"""
)


def late_url_count_changelog(
    spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND, delay_ms: int = 2000, allowed_ms: int = 60_000,
    slide_ms: int | None = None,
) -> DataFrame:
    """The allowed-lateness url counts as a changelog of each window's result.

    A window's first firing inserts its count (``+I``); every late row that
    re-fires it retracts the count it replaces (``-U``) and adds the new one
    (``+U``), so a table that applies the changes in ``fire_seq`` order holds
    each window's latest count. A late firing adds exactly one row to the
    count, so the replaced count is the new one minus one: the changes are a
    row-wise expansion of the firings, with no window over a hot url's rows.
    """
    fires = allowed_lateness_url_count(spark, data_dir, size_ms, delay_ms, allowed_ms, slide_ms)
    first = (F.col("kind") == "on_time") | (F.col("cnt") == 1)
    ops = F.when(first, F.array(F.struct(F.lit("+I").alias("op"), F.col("cnt").alias("c")))).otherwise(
        F.array(
            F.struct(F.lit("-U").alias("op"), (F.col("cnt") - 1).alias("c")),
            F.struct(F.lit("+U").alias("op"), F.col("cnt").alias("c")),
        )
    )
    return fires.select("url", "window_start", "window_end", "fire_seq", F.explode(ops).alias("_o")).select(
        "url", "window_start", "window_end", "fire_seq", F.col("_o.op").alias("op"), F.col("_o.c").alias("cnt")
    )


LATE_URL_COUNT_CHANGELOG_SQL = (
    "WITH f AS ("
    + ALLOWED_LATENESS_URL_COUNT_SQL
    + """)
SELECT url, window_start, window_end, fire_seq, '+I' AS op, cnt FROM f WHERE kind = 'on_time' OR cnt = 1
UNION ALL SELECT url, window_start, window_end, fire_seq, '-U', cnt - 1 FROM f WHERE kind = 'late' AND cnt > 1
UNION ALL SELECT url, window_start, window_end, fire_seq, '+U', cnt FROM f WHERE kind = 'late' AND cnt > 1"""
)


def sliding_url_count_changelog(spark: SparkSession, data_dir: str, slide_ms: int = 5 * SECOND) -> DataFrame:
    """The same changelog for 10-second windows that start every ``slide_ms``."""
    changes = late_url_count_changelog(spark, data_dir, slide_ms=slide_ms)
    return changes.select("url", "window_start", "window_end", "op", "fire_seq", "cnt")


SLIDING_URL_COUNT_CHANGELOG_SQL = "SELECT url, window_start, window_end, op, fire_seq, cnt FROM (" + LATE_URL_COUNT_CHANGELOG_SQL.replace(
    "ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS ws FROM m",
    "ts_ms - ((ts_ms % 5000) + 5000) % 5000 - 5000 * k AS ws FROM m, range(2) AS windows(k)") + ")"


def window_close_report(
    spark: SparkSession, data_dir: str, size_ms: int = 10 * SECOND, delay_ms: int = 5000
) -> DataFrame:
    """Clicks per user per window with ``delay_ms`` of disorder, and the watermark that closed it.

    Rows whose window had already closed for the watermark they saw are
    dropped. ``close_wm_ms`` is the first watermark value at or past the
    window's last millisecond, or null when only the end of input closed it.
    """
    # Read by two branches below: stored once rather than re-parsed and re-scanned.
    c = checkpointed(
        classify_feed(spark, data_dir, size_ms, delay_ms, 0).select("seq", "user", "ts_ms", "_ws", "status", "_prior")
    )
    counts = c.where(F.col("status") == "on_time").groupBy("user", "_ws").agg(
        F.count(F.lit(1)).cast("bigint").alias("cnt")
    )
    thresholds = counts.select((F.col("_ws") + F.lit(size_ms + delay_ms)).alias("_t"))
    closed = first_reaching(_highs(c), thresholds, "_t")
    return (
        counts.withColumn("_t", F.col("_ws") + F.lit(size_ms + delay_ms))
        .join(closed, "_t", "left")
        .select(
            "user",
            ms_to_ts("_ws").alias("window_start"),
            ms_to_ts(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
            "cnt",
            (F.col("reach_value") - F.lit(delay_ms + 1)).alias("close_wm_ms"),
        )
    )


WINDOW_CLOSE_REPORT_SQL = (
    _FEED_CTE
    + """, m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
              max(ts_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS mx FROM g),
s AS (SELECT *, prior - 5001 AS wm, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS ws FROM m),
cnt AS (SELECT "user", ws, count(*) AS cnt FROM s WHERE wm IS NULL OR wm < ws + 10000 - 1 GROUP BY 1, 2),
hi AS (SELECT DISTINCT mx FROM m)
SELECT "user", make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, cnt,
       (SELECT min(mx) - 5001 FROM hi WHERE hi.mx - 5001 >= cnt.ws + 10000 - 1) AS close_wm_ms
FROM cnt"""
)


def event_time_followups(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Each click with the watermark it sees, plus one follow-up per user and time + ``delay_ms``."""
    return timers.event_time_followups(read_clicks(spark, data_dir), delay_ms).select(
        "kind", "seq", "user", "ts_ms", "wm_ms"
    )


EVENT_TIME_FOLLOWUPS_SQL = """
WITH c AS (SELECT DISTINCT seq, "user", ts_ms FROM page_views
           WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL)
SELECT 'arrival' AS kind, seq, "user", ts_ms,
       max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm_ms FROM c
UNION ALL
SELECT DISTINCT 'timer', NULL::BIGINT, "user", ts_ms + 10000, NULL::BIGINT FROM c
"""


def processing_time_followups(spark: SparkSession, data_dir: str, delay_seconds: int = 10) -> DataFrame:
    """Each click on arrival, plus one follow-up per user and arrival time + ``delay_seconds``."""
    pv = one_per_seq(
        read_table(spark, data_dir, "page_views").where(F.col("user").isNotNull()).select("seq", "user", "arrival_ts")
    )
    return timers.processing_time_followups(pv, delay_seconds).select("kind", "seq", "user", "at_ts")


PROCESSING_TIME_FOLLOWUPS_SQL = """
WITH c AS (SELECT DISTINCT seq, "user", epoch_us(arrival_ts) AS us FROM page_views WHERE "user" IS NOT NULL)
SELECT 'arrival' AS kind, seq, "user", make_timestamp(us) AS at_ts FROM c
UNION ALL
SELECT DISTINCT 'timer', NULL::BIGINT, "user", make_timestamp(us + 10000000) FROM c
"""


def periodic_pv_report(spark: SparkSession, data_dir: str, period_ms: int = 10_000) -> DataFrame:
    """Each user's cumulative views ``period_ms`` after the user's first click."""
    return timers.periodic_report(read_clicks(spark, data_dir), period_ms).select("user", "fire_ts_ms", "cnt")


PERIODIC_PV_REPORT_SQL = """
WITH c AS (SELECT DISTINCT seq, "user", ts_ms FROM page_views
           WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT "user", arg_min(ts_ms, seq) + 10000 AS fire FROM c GROUP BY "user")
SELECT f."user", f.fire AS fire_ts_ms, count(*) FILTER (WHERE c.ts_ms <= f.fire) AS cnt
FROM f JOIN c ON c."user" = f."user" GROUP BY 1, 2
"""


def periodic_pv_rearmed(spark: SparkSession, data_dir: str, period_ms: int = 10_000) -> DataFrame:
    """Each user's cumulative views every period, re-armed by the first click after each report."""
    return timers.rearmed_report(read_clicks(spark, data_dir), period_ms).select("user", "fire_ts_ms", "cnt")


# Direct walk per user in seq order, one recursion step per click.
PERIODIC_PV_REARMED_SQL = """
WITH RECURSIVE c AS (
  SELECT "user", ts_ms, row_number() OVER (PARTITION BY "user" ORDER BY seq) AS rn
  FROM (SELECT DISTINCT seq, "user", ts_ms FROM page_views
        WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL)
), w("user", rn, fire) AS (
  SELECT "user", rn, ts_ms + 10000 FROM c WHERE rn = 1
  UNION ALL
  SELECT c."user", c.rn, CASE WHEN c.ts_ms > w.fire THEN c.ts_ms + 10000 ELSE w.fire END
  FROM w JOIN c ON c."user" = w."user" AND c.rn = w.rn + 1
), f AS (SELECT DISTINCT "user", fire FROM w)
SELECT f."user", f.fire AS fire_ts_ms, count(*) FILTER (WHERE c.ts_ms <= f.fire) AS cnt
FROM f JOIN c ON c."user" = f."user" GROUP BY 1, 2
"""
