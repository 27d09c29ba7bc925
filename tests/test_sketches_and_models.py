"""Approximate reports meet their error bounds; models beat simple baselines."""

import math

import pyspark.sql.functions as F
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from marketlens.operators import models, sketches
from marketlens.plans.facts import clean_reviews, distinct_lines, order_persons
from marketlens.functions.columns import elapsed_days, year_month
from marketlens.sources.tables import load_marketplace
from tests.conftest import data_dir


def test_distinct_buyers_within_three_percent(spark):
    m = load_marketplace(spark, data_dir("sf0.01"))
    exact = dict(order_persons(m).groupBy(year_month().alias("m"))
                 .agg(F.count_distinct("customer_unique_id")).collect())
    for month, estimate in sketches.approx_distinct_buyers_by_month(spark, m).collect():
        assert abs(estimate - exact[month]) <= 0.03 * exact[month]


def test_quantiles_follow_the_rank_rule(spark):
    m = load_marketplace(spark, data_dir("odd"))
    days = (order_persons(m).where(F.col("order_delivered_customer_date").isNotNull())
            .select("customer_state", elapsed_days("order_purchase_timestamp",
                                                   "order_delivered_customer_date").alias("d")))
    values = {}
    for state, d in days.collect():
        values.setdefault(state, []).append(d)
    for r in sketches.delivery_days_quantiles(spark, m).collect():
        v = sorted(values[r.customer_state])
        n = len(v)
        assert r.delivered == n
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(k - rank) <= max(0.01 * n, 0) for k in ranks)


def test_heavy_hitters_rule(spark):
    m = load_marketplace(spark, data_dir("sf0.01"))
    lines = distinct_lines(m)
    n = lines.count()
    exact = dict(lines.groupBy("product_id").count().collect())
    got = dict(sketches.heavy_hitter_products(spark, m).collect())
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_late_delivery_model_ranks_late_orders_higher(spark):
    m = load_marketplace(spark, data_dir("sf0.01"))
    scored = models.late_delivery_risk_model(spark, m)
    truth = m.order_headers.select(
        "order_id", (F.col("order_delivered_customer_date")
                     > F.col("order_estimated_delivery_date")).cast("double").alias("label"))
    expected = m.order_headers.where(
        (F.col("order_purchase_timestamp") >= "2018-04-01")
        & F.col("order_delivered_customer_date").isNotNull()).count()
    joined = scored.join(truth, "order_id")
    assert scored.count() == expected
    assert not any("order_items" in f for f in scored.inputFiles())  # reads prepared rows, joined once
    assert joined.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability").evaluate(joined)
    assert auc >= 0.60


def test_review_model_beats_the_mean(spark):
    m = load_marketplace(spark, data_dir("sf0.01"))
    r = (clean_reviews(m).where(F.col("review_score").isNotNull())
         .join(m.order_headers.select("order_id", "order_purchase_timestamp"), "order_id"))
    mean = r.where(F.col("order_purchase_timestamp") < "2018-04-01").select(
        F.avg("review_score")).first()[0]
    later = r.where(F.col("order_purchase_timestamp") >= "2018-04-01")
    predicted = models.review_score_model(spark, m)
    assert not any("order_items" in f for f in predicted.inputFiles())  # reads prepared rows, joined once
    scored = later.join(predicted, "review_id")
    assert scored.count() == later.count()
    model_mae, mean_mae = scored.select(
        F.avg(F.abs(F.col("predicted_score") - F.col("review_score"))),
        F.avg(F.abs(F.lit(mean) - F.col("review_score")))).first()
    assert model_mae <= 0.9 * mean_mae
