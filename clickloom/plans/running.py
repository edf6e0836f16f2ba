"""Per-user running aggregates over the click log in arrival (``seq``) order.

Each emits one updated result per click. Copies of a re-delivered click
count once (``one_per_seq``). Keys are split into ``seq`` ranges when hot,
so ``anonymous`` does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import aggregates
from clickloom.sources.tables import one_per_seq, read_table


def _users(spark: SparkSession, data_dir: str, *extra_not_null: str) -> DataFrame:
    pv = read_table(spark, data_dir, "page_views")
    cond = F.col("user").isNotNull()
    for c in extra_not_null:
        cond = cond & F.col(c).isNotNull()
    return one_per_seq(pv.where(cond).select("seq", "user", "url", "ts_ms"))


def keyed_reduce_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the number of that user's clicks so far."""
    return aggregates.running_count(_users(spark, data_dir), ["user"], ["seq"], "cnt").select(
        "seq", "user", "cnt"
    )


KEYED_REDUCE_COUNT_SQL = """
WITH d AS (SELECT DISTINCT seq, "user" FROM page_views WHERE "user" IS NOT NULL)
SELECT seq, "user", count(*) OVER (PARTITION BY "user" ORDER BY seq) AS cnt FROM d
"""


def running_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, after each click: earliest and latest event time so far, first url."""
    out = aggregates.running_min_max(_users(spark, data_dir), ["user"], ["seq"], "ts_ms", "url")
    return out.select("seq", "user", "first_url", "min_ts_ms", "max_ts_ms")


RUNNING_MIN_MAX_SQL = """
WITH d AS (SELECT DISTINCT seq, "user", url, ts_ms FROM page_views WHERE "user" IS NOT NULL)
SELECT seq, "user",
       first_value(url) OVER (PARTITION BY "user" ORDER BY seq) AS first_url,
       min(ts_ms) OVER (PARTITION BY "user" ORDER BY seq) AS min_ts_ms,
       max(ts_ms) OVER (PARTITION BY "user" ORDER BY seq) AS max_ts_ms
FROM d
"""


def running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, after each click, the click with the latest event time so far."""
    users = _users(spark, data_dir, "ts_ms")
    out = aggregates.running_max_by(users, ["user"], "seq", "ts_ms", ["seq", "url", "ts_ms"])
    return out.select("seq", "user", "best_seq", "best_url", "best_ts_ms")


RUNNING_MAX_BY_SQL = """
WITH d AS (SELECT DISTINCT seq, "user", url, ts_ms FROM page_views
           WHERE "user" IS NOT NULL AND ts_ms IS NOT NULL),
b AS (
  SELECT seq, "user",
         max({'t': ts_ms, 'n': -seq, 's': seq, 'u': url}) OVER (PARTITION BY "user" ORDER BY seq) AS best
  FROM d)
SELECT seq, "user", best.s AS best_seq, best.u AS best_url, best.t AS best_ts_ms FROM b
"""


def running_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the user with the most clicks so far; the latest to reach it leads."""
    return aggregates.running_leader(_users(spark, data_dir), "user", "seq").select("seq", "leader", "cnt")


RUNNING_LEADER_SQL = """
WITH d AS (SELECT DISTINCT seq, "user" FROM page_views WHERE "user" IS NOT NULL),
c AS (SELECT seq, "user", count(*) OVER (PARTITION BY "user" ORDER BY seq) AS c FROM d),
m AS (SELECT seq, max({'c': c, 's': seq, 'u': "user"}) OVER (ORDER BY seq) AS best FROM c)
SELECT seq, best.u AS leader, best.c AS cnt FROM m
"""


def user_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user click count as ``+I`` / ``-U`` / ``+U`` changes, one or two per click."""
    return aggregates.count_changelog(_users(spark, data_dir), "user", "seq").select("seq", "op", "user", "cnt")


USER_COUNT_CHANGELOG_SQL = """
WITH d AS (SELECT DISTINCT seq, "user" FROM page_views WHERE "user" IS NOT NULL),
c AS (SELECT seq, "user", count(*) OVER (PARTITION BY "user" ORDER BY seq) AS cnt FROM d)
SELECT seq, '+I' AS op, "user", cnt FROM c WHERE cnt = 1
UNION ALL SELECT seq, '-U', "user", cnt - 1 FROM c WHERE cnt > 1
UNION ALL SELECT seq, '+U', "user", cnt FROM c WHERE cnt > 1
"""
