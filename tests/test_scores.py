"""Scores of later visits tell those that led to an order from the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickloom.functions.text import normalized_type
from clickloom.plans.scores import visit_purchase_scores, with_bought
from clickloom.sources.tables import read_table


def test_scores_rank_visits_that_bought_first(spark, sf01):
    orders = read_table(spark, sf01, "order_events").where(normalized_type("event_type") == "create")
    scored = with_bought(visit_purchase_scores(spark, sf01), orders.select(F.col("user_id").alias("user"), "ts_ms")).toPandas()
    bought = scored.bought == 1
    ranks = scored.score.rank()
    pairs = bought.sum() * (~bought).sum()
    right = (ranks[bought].sum() - bought.sum() * (bought.sum() + 1) / 2) / pairs
    assert bought.sum() >= 100 and right >= 0.85
    assert abs(scored.score.mean() - bought.mean()) < 0.1 and scored.score.between(0, 1).all()


def test_without_earlier_visits_every_score_is_even(spark, odd):
    assert {r.score for r in visit_purchase_scores(spark, odd, split_ms=0).collect()} == {0.5}
