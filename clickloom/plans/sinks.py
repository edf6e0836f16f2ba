"""Jobs that deliver the click log to sinks and return what was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sinks import clients, writers
from clickloom.sources.tables import read_table


def write_user_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each click's user as a UTF-8 line into rolling files; return the lines written."""
    lines = writers.user_lines(read_table(spark, data_dir, "page_views"))
    path = out_dir or writers.output_folder(lines, "user_lines")
    writers.write_text(lines, path)
    return spark.read.text(path).select(F.col("value").alias("user"))


WRITE_USER_LINES_SQL = 'SELECT "user" FROM page_views WHERE "user" IS NOT NULL'


def publish_users_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``topic, value`` messages that publish each click's user on topic ``clicks``."""
    return writers.topic_payload(read_table(spark, data_dir, "page_views"), "user", "clicks")


PUBLISH_USERS_TOPIC_SQL = """SELECT 'clicks' AS topic, "user" AS value FROM page_views WHERE "user" IS NOT NULL"""


def insert_clicks_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``user, url`` rows inserted into the relational table, one per click."""
    return writers.jdbc_payload(read_table(spark, data_dir, "page_views"))


INSERT_CLICKS_JDBC_SQL = 'SELECT "user", url FROM page_views'


def index_click_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search document per click, ``{"<user>": "<url>"}``, for index ``clicks``."""
    return writers.click_documents(read_table(spark, data_dir, "page_views"))


def upsert_latest_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-value store's content: each user's most recently received url."""
    return writers.latest_url_per_user(read_table(spark, data_dir, "page_views")).select("user", "url", "seq")


UPSERT_LATEST_URL_SQL = """
SELECT "user", arg_max(url, seq) AS url, max(seq) AS seq FROM page_views
WHERE "user" IS NOT NULL AND url IS NOT NULL GROUP BY "user"
"""


def write_custom_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hand every click to a client of its task, which here writes JSON lines; return what was delivered."""
    pv = read_table(spark, data_dir, "page_views").select("seq", "user", "url", "ts_ms")
    path = out_dir or writers.output_folder(pv, "custom_sink")
    clients.write_with_client(pv, clients.JsonLines(path, "clicks"))
    return spark.read.schema("seq bigint, user string, url string, ts_ms bigint").json(f"{path}/clicks")
