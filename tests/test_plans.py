"""Plan shape: pruned and filtered scans, no Python in the reports, no
whole-table single-task windows."""

import pytest

from marketlens.operators import (customers, fulfilment, reviews, sales, sellers)
from marketlens.sources.tables import load_marketplace
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def m(spark):
    return load_marketplace(spark, data_dir("sf0.001"))


def test_scans_read_only_needed_columns(spark, m):
    text = plan(sales.monthly_revenue(spark, m))
    assert "shipping_limit_date" not in text and "product_id" not in text
    assert "order_approved_at" not in text


def test_null_filters_reach_the_scan(spark, m):
    text = plan(fulfilment.delivery_vs_estimate_by_state(spark, m))
    assert "PushedFilters: [IsNotNull(order_delivered_customer_date)" in text


@pytest.mark.parametrize("report", [
    sales.aov_by_state_month, customers.customer_spend_rank, customers.customer_retention,
    sellers.top_sellers_per_category, reviews.seller_review_rank,
    reviews.top_product_per_month,
    customers.repeat_purchase_interval])
def test_no_python_and_no_single_task_window(spark, m, report):
    text = plan(report(spark, m))
    assert "Python" not in text and "ArrowEval" not in text
    # Ranks are computed from range-partitioned values or from aggregates,
    # never by a dense_rank window that would sort a whole table or a hot
    # key in one task.
    assert "dense_rank(" not in text


def test_lines_shuffle_once_for_order_level_work(spark, m):
    text = plan(sellers.price_over_freight_orders(spark, m))
    # One exchange on order_id serves deduplication, the pair sums and the
    # whole-order window; the final sort adds a range exchange.
    assert text.count("Exchange hashpartitioning") == 1


def test_consecutive_orders_need_no_per_person_window(spark, m):
    text = plan(customers.repeat_purchase_interval(spark, m))
    assert "lag(order_purchase_timestamp" not in text
