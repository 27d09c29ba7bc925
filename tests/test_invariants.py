"""Laws that tie reports together, and independence from input partitioning."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import (customers, payments, quality, reviews, sales)
from marketlens.sources.tables import load_marketplace
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def m(spark, request):
    return load_marketplace(spark, data_dir(request.param))


def total(df, column):
    return df.select(F.sum(column)).first()[0]


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_renamed_reports_hold_the_same_rows(spark, m):
    assert as_set(sales.aov_trend_by_state(spark, m)) == as_set(sales.aov_by_state_month(spark, m))
    assert as_set(payments.payment_diversity(spark, m)) == as_set(
        payments.multi_payment_customers(spark, m))


def test_dedup_leaves_no_repeats_and_is_idempotent(spark, m, scratch):
    clean = quality.dedup_reviews(spark, m, scratch)
    assert clean.count() == m.order_reviews.select("review_id").distinct().count()
    again = quality.dedup_reviews(spark, m.replace(order_reviews=clean), scratch + "-again")
    assert as_set(again) == as_set(clean)
    assert quality.duplicate_review_ids(spark, m.replace(order_reviews=clean)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, m):
    shuffled = m.replace(**{t: df.repartition(7) for t, df in m.items()})
    for report in (customers.customer_spend_rank, customers.customer_retention,
                   customers.new_customers_by_state_month, reviews.seller_review_rank,
                   reviews.top_product_per_month, sales.monthly_revenue_growth):
        assert as_set(report(spark, shuffled)) == as_set(report(spark, m)), report.__name__
