"""Jobs stated in Spark SQL over the click log registered as a view.

``register_clicks`` exposes ``page_views`` as a named view with
``event_time``, the event time as a timestamp; the queries are then plain
Spark SQL and go through Catalyst like any DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.time import ms_to_ts
from clickloom.sources.tables import read_table


def register_view(df: DataFrame, name: str, ts_col: str | None = "ts_ms", time_name: str = "event_time") -> str:
    """Register ``df`` as temp view ``name``, adding ``time_name`` from epoch ms ``ts_col``."""
    if ts_col is not None:
        df = df.withColumn(time_name, ms_to_ts(ts_col))
    df.createOrReplaceTempView(name)
    return name


def register_clicks(spark: SparkSession, data_dir: str, name: str = "clicks_log") -> str:
    return register_view(read_table(spark, data_dir, "page_views"), name)


def hourly_user_top_n(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` most active users of every hour, with their rank, in SQL."""
    view = register_clicks(spark, data_dir)
    return spark.sql(
        f"""
        WITH clicks AS (
          SELECT DISTINCT seq, `user`, url, event_time FROM {view}
          WHERE `user` IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
        ), counts AS (
          SELECT window.start AS window_start, window.end AS window_end, `user`, count(*) AS cnt
          FROM clicks GROUP BY window(event_time, '1 hour'), `user`
        ), ranked AS (
          SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, `user`) AS row_num
          FROM counts
        )
        SELECT window_start, window_end, CAST(row_num AS INT) AS row_num, `user`, cnt
        FROM ranked WHERE row_num <= {int(n)}
        """
    )


HOURLY_USER_TOP_N_SQL = """
WITH c AS (SELECT DISTINCT seq, "user", ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws FROM page_views
           WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
u AS (SELECT ws, "user", count(*) AS cnt FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, "user") AS rn FROM u)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       CAST(rn AS INTEGER) AS row_num, "user", cnt FROM r WHERE rn <= 2
"""


def sql_select_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``url, user`` of every click, selected in SQL; insert-only on streams too."""
    view = register_clicks(spark, data_dir)
    return spark.sql(f"SELECT url, `user` FROM {view}")


SQL_SELECT_CLICKS_SQL = 'SELECT url, "user" FROM page_views'


def sql_user_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user (null user as its own group), one per ``seq``, in SQL."""
    view = register_view(read_table(spark, data_dir, "page_views"), "clicks_by_seq", None)
    return spark.sql(
        f"""
        SELECT `user`, count(*) AS cnt
        FROM (SELECT DISTINCT seq, `user` FROM {view})
        GROUP BY `user`
        """
    )


SQL_USER_CLICK_COUNT_SQL = """
SELECT "user", count(*) AS cnt FROM (SELECT DISTINCT seq, "user" FROM page_views) GROUP BY "user"
"""


def sql_hourly_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null urls per user per hour with the window end as ``end_t``, in SQL."""
    view = register_clicks(spark, data_dir)
    return spark.sql(
        f"""
        SELECT `user`, window.end AS end_t, count(url) AS cnt
        FROM (SELECT DISTINCT seq, `user`, url, event_time FROM {view}
              WHERE `user` IS NOT NULL AND ts_ms IS NOT NULL)
        GROUP BY `user`, window(event_time, '1 hour')
        """
    )


SQL_HOURLY_USER_COUNT_SQL = """
WITH c AS (SELECT DISTINCT seq, "user", url, ts_ms FROM page_views WHERE "user" IS NOT NULL AND ts_ms IS NOT NULL)
SELECT "user", make_timestamp((ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 + 3600000) * 1000) AS end_t,
       count(url) AS cnt
FROM c GROUP BY 1, 2
"""


def user_click_counts(page_views: DataFrame) -> DataFrame:
    """Final per-user count of distinct ``seq`` for non-null users (streaming upsert target)."""
    return (
        page_views.where(F.col("user").isNotNull())
        .select("seq", "user")
        .dropDuplicates(["seq"])
        .groupBy("user")
        .agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
    )
