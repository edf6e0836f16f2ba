"""Jobs over the raw feeds and simple per-click maps.

Every job takes ``(spark, data_dir)`` and reads the tables it needs from
``data_dir``; parameters have the defaults the shop uses. Each ``*_SQL``
constant states the same result in DuckDB SQL over views named after the
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import transforms
from clickloom.sources.lines import good_lines, parse_click_lines
from clickloom.sources.tables import one_per_seq, read_table

DEFAULT_NAME = "anonymous"


def read_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw click feed, one row per received line, unchanged."""
    return read_table(spark, data_dir, "click_lines").select("seq", "line")


READ_CLICK_LINES_SQL = "SELECT seq, line FROM click_lines"


def parse_click_lines_job(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every feed line parsed into ``user, url, ts_ms``; malformed lines carry ``error``."""
    lines = read_table(spark, data_dir, "click_lines")
    return parse_click_lines(lines, strict=strict).select("seq", "user", "url", "ts_ms", "error")


def write_parsed_lines(parsed: DataFrame, clicks_path: str, quarantine_path: str, mode: str = "overwrite") -> None:
    """Store good rows as the clicks table and bad lines with their error apart."""
    good_lines(parsed).select("seq", "user", "url", "ts_ms").write.mode(mode).parquet(clicks_path)
    parsed.where(F.col("error").isNotNull()).select("seq", "line", "error").write.mode(mode).parquet(
        quarantine_path
    )


# Lines are split at commas; fields are trimmed of code points <= U+0020.
_PARSE_CTE = r"""
WITH f AS (
  SELECT seq, line, string_split(line, ',') AS parts FROM click_lines
), t AS (
  SELECT seq, line, len(parts) AS n,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tt
  FROM f
), p AS (
  SELECT seq, line, u, r, tt, n,
         CASE WHEN n >= 3 AND regexp_full_match(tt, '[+-]?[0-9]+') THEN TRY_CAST(tt AS BIGINT) END AS ts
  FROM t
)
"""

PARSE_CLICK_LINES_SQL = (
    _PARSE_CTE
    + """
SELECT seq,
       CASE WHEN ts IS NOT NULL THEN u END AS "user",
       CASE WHEN ts IS NOT NULL THEN r END AS url,
       ts AS ts_ms,
       CASE WHEN n < 3 THEN 'expected 3 fields, found ' || n
            WHEN NOT regexp_full_match(tt, '[+-]?[0-9]+') THEN 'time is not an integer'
            WHEN ts IS NULL THEN 'time outside the 64-bit range' END AS error
FROM p
"""
)


def dedup_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log with re-delivered copies removed: one row per ``seq``."""
    return one_per_seq(read_table(spark, data_dir, "page_views")).select(
        "seq", "user", "url", "ts_ms", "arrival_ts"
    )


def write_dedup_page_views(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store the de-duplicated log; a rerun over the same input writes the same rows."""
    dedup_page_views(spark, data_dir).write.mode("overwrite").parquet(path)


DEDUP_PAGE_VIEWS_SQL = """
SELECT DISTINCT ON (seq) seq, "user", url, ts_ms, CAST(arrival_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrival_ts FROM page_views
"""


def extract_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click mapped to its user (``seq, user``)."""
    return transforms.extract(read_table(spark, data_dir, "page_views"), "seq", "user")


EXTRACT_USER_SQL = 'SELECT seq, "user" FROM page_views'


def filter_user(spark: SparkSession, data_dir: str, name: str = DEFAULT_NAME) -> DataFrame:
    """The clicks of one named user, all columns unchanged."""
    return transforms.keep_user(read_table(spark, data_dir, "page_views"), name).select(
        "seq", "user", "url", "ts_ms", "arrival_ts"
    )


FILTER_USER_SQL = """
SELECT seq, "user", url, ts_ms, CAST(arrival_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrival_ts FROM page_views WHERE "user" = 'anonymous'
"""


def flat_map_clicks(spark: SparkSession, data_dir: str, name: str = DEFAULT_NAME) -> DataFrame:
    """The named user's click gives its url; any other gives its user and its url."""
    return transforms.flat_map_clicks(read_table(spark, data_dir, "page_views"), name)


FLAT_MAP_CLICKS_SQL = """
SELECT seq, 1 AS pos, url AS value FROM page_views WHERE "user" = 'anonymous'
UNION ALL
SELECT seq, 1 AS pos, "user" AS value FROM page_views WHERE "user" IS DISTINCT FROM 'anonymous'
UNION ALL
SELECT seq, 2 AS pos, url AS value FROM page_views WHERE "user" IS DISTINCT FROM 'anonymous'
"""


def relabel_user(spark: SparkSession, data_dir: str, name: str = DEFAULT_NAME) -> DataFrame:
    """Each click labelled with its user if it is the named one, else ``error``."""
    return transforms.relabel(read_table(spark, data_dir, "page_views"), name)


RELABEL_USER_SQL = """
SELECT seq, CASE WHEN "user" = 'anonymous' THEN "user" ELSE 'error' END AS label FROM page_views
"""


def route_by_user(
    spark: SparkSession, data_dir: str, first: str = DEFAULT_NAME, second: str = "u000000000"
) -> DataFrame:
    """Clicks with a ``route``: ``first``, ``second`` or ``main``; the first rule that holds wins."""
    pv = read_table(spark, data_dir, "page_views")
    return transforms.route(
        pv,
        [("first", F.col("user") == F.lit(first)), ("second", F.col("user") == F.lit(second))],
    ).select("seq", "user", "url", "ts_ms", "arrival_ts", "route")


ROUTE_BY_USER_SQL = """
SELECT seq, "user", url, ts_ms, CAST(arrival_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrival_ts,
       CASE WHEN "user" = 'anonymous' THEN 'first'
            WHEN "user" = 'u000000000' THEN 'second'
            ELSE 'main' END AS route
FROM page_views
"""


def map_with_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click mapped to its event time by a function holding a per-task resource."""
    pv = read_table(spark, data_dir, "page_views").select("seq", "ts_ms")
    return transforms.map_with_setup(pv, transforms.event_time_batch, "seq bigint, ts_ms bigint")


MAP_WITH_SETUP_SQL = "SELECT seq, ts_ms FROM page_views"


def union_click_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log and the good parsed feed lines as one stream, duplicates kept."""
    log = read_table(spark, data_dir, "page_views")
    feed = good_lines(parse_click_lines(read_table(spark, data_dir, "click_lines")))
    return transforms.tag_union([("log", log), ("feed", feed)], ["seq", "user", "url", "ts_ms"])


UNION_CLICK_FEEDS_SQL = (
    _PARSE_CTE
    + """
SELECT 'log' AS source, seq, "user", url, ts_ms FROM page_views
UNION ALL
SELECT 'feed' AS source, seq, u AS "user", r AS url, ts AS ts_ms FROM p WHERE ts IS NOT NULL
"""
)


def merge_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-in and order events mapped to one activity record type and merged."""
    logins = read_table(spark, data_dir, "login_events").select(
        F.lit("login").alias("source"), "seq", "user_id", "ts_ms",
        F.concat(F.lit("login_"), F.col("event_type")).alias("activity"),
    )
    orders = read_table(spark, data_dir, "order_events").select(
        F.lit("order").alias("source"), "seq", "user_id", "ts_ms",
        F.concat(F.lit("order_"), F.col("event_type")).alias("activity"),
    )
    return logins.unionByName(orders)


MERGE_USER_ACTIVITY_SQL = """
SELECT 'login' AS source, seq, user_id, ts_ms, 'login_' || event_type AS activity FROM login_events
UNION ALL
SELECT 'order' AS source, seq, user_id, ts_ms, 'order_' || event_type AS activity FROM order_events
"""
