"""Chance that a visit leads to an order, learnt from earlier visits."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.text import normalized_type
from clickloom.operators.scan import Agg, running
from clickloom.operators.sessions import GAP_MS, with_session
from clickloom.session import checkpointed
from clickloom.sources.tables import one_per_seq, read_clicks, read_table

PAGES = 32


def visit_features(clicks: DataFrame) -> DataFrame:
    """One row per visit: its times and numbers that describe it.

    These are its clicks, its length, and the clicks on each page and on its last one; pages share
    ``PAGES`` places by a hash, so that a shop may have any number of them.
    """
    page = F.pmod(F.hash(F.regexp_replace(F.lower(F.substring_index("url", "?", 1)), r"/+\z", "")), F.lit(PAGES))
    seen = with_session(clicks.select("user", "ts_ms", "seq", page.alias("page")))
    visits = seen.groupBy("user", F.col("session_ms").alias("start_ms")).agg(
        F.max("ts_ms").alias("end_ms"), F.log1p(F.count("*")).alias("clicks"),
        F.max_by("page", F.struct("ts_ms", "seq")).alias("last"),
        *[F.log1p(F.count_if(F.col("page") == k)).alias(f"page{k}") for k in range(PAGES)])
    return visits.withColumn("length", F.log1p(F.col("end_ms") - F.col("start_ms"))).select(
        "*", *[(F.col("last") == k).cast("double").alias(f"last{k}") for k in range(PAGES)]).drop("last")


def with_bought(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """``visits`` plus ``bought``: whether the user ordered from the visit's start to ``GAP_MS`` after its end.

    Visits of a user lie further apart than that, so an order can only belong to the last one before it.
    """
    merged = visits.select("user", F.col("start_ms").alias("ts_ms"), F.lit(0).alias("kind"), "start_ms", "end_ms").unionByName(
        orders.select("user", "ts_ms", F.lit(1).alias("kind")), allowMissingColumns=True)
    last = F.when(F.col("kind") == 0, F.struct("start_ms", "end_ms"))
    bought = running(merged, ["user"], ["ts_ms", "kind"], [Agg("_visit", "max", last)]).where(
        (F.col("kind") == 1) & (F.col("ts_ms") <= F.col("_visit.end_ms") + GAP_MS)
    ).select("user", F.col("_visit.start_ms").alias("start_ms")).distinct()
    return visits.join(bought.withColumn("bought", F.lit(1.0)), ["user", "start_ms"], "left").fillna(0.0, ["bought"])


def visit_purchase_scores(spark: SparkSession, data_dir: str, split_ms: int = 1_717_545_600_000) -> DataFrame:
    """Score each visit of signed-in users that starts at ``split_ms`` or later with its chance of an order.

    The model learns from all visits whose time to order ended before; without any, each score is 0.5.
    """
    clicks = read_clicks(spark, data_dir).where("user != 'anonymous'")
    visits = checkpointed(visit_features(clicks))
    orders = one_per_seq(read_table(spark, data_dir, "order_events").where(
        (normalized_type("event_type") == "create") & (F.col("ts_ms") < split_ms))).select(F.col("user_id").alias("user"), "ts_ms")
    inputs = [c for c in visits.columns if c not in ("user", "start_ms", "end_ms")]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    past = checkpointed(with_bought(visits.where(F.col("end_ms") + GAP_MS < split_ms), orders).select(*inputs, "bought"))
    later = visits.where(F.col("start_ms") >= split_ms)
    if past.isEmpty():
        return later.select("user", "start_ms", "end_ms", F.lit(0.5).alias("score"))
    model = LogisticRegression(labelCol="bought", regParam=1e-3, maxIter=50).fit(assembler.transform(past))
    return model.transform(assembler.transform(later)).select(
        "user", "start_ms", "end_ms", vector_to_array("probability")[1].alias("score"))
