"""Hand-computed results on the edge-case marketplace."""

from decimal import Decimal

import pytest

from marketlens.operators import (customers, fulfilment, reviews, sales, sellers)
from tests.fixtures import variant_marketplace


@pytest.fixture(scope="module")
def m(spark):
    return variant_marketplace(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_tied_spending_shares_a_rank(spark, m):
    got = sorted(rows(customers.customer_spend_rank(spark, m)))
    assert got == [("v1", Decimal("100.00"), 1), ("v2", Decimal("0.00"), 2),
                   ("v3", Decimal("100.00"), 1)]


def test_simultaneous_first_orders_go_to_the_smallest_order_id(spark, m):
    assert sorted(rows(customers.new_customers_by_state_month(spark, m))) == [
        ("2018-02", "SP", 1), ("2018-03", "MG", 1), ("2018-04", "SP", 1)]
    assert rows(customers.customer_retention(spark, m)) == [(3, Decimal("33.33"))]


def test_growth_after_a_zero_month_is_null(spark, m):
    assert rows(sales.monthly_revenue_growth(spark, m)) == [
        ("2018-02", Decimal("100.00"), None, None),
        ("2018-03", Decimal("0.00"), Decimal("100.00"), -100.0),
        ("2018-04", Decimal("100.00"), Decimal("0.00"), None)]


def test_null_freight_drops_the_line_from_sums_only(spark, m):
    assert rows(sales.sales_totals(spark, m)) == [(4, Decimal("200.00"))]
    assert sorted(rows(sales.aov_by_state_month(spark, m))) == [
        ("MG", "2018-03", Decimal("0.00"), 1, 0.0),
        ("SP", "2018-02", Decimal("100.00"), 1, 100.0),
        ("SP", "2018-04", Decimal("100.00"), 1, 100.0)]


def test_unknown_products_leave_category_reports(spark, m):
    assert rows(sellers.top_categories_by_revenue(spark, m)) == [("books", Decimal("100.00"))]
    got = rows(fulfilment.product_cancellation_rate(spark, m, min_orders=1))
    assert got == [("px", 1, 1, 1.0), ("p1", 2, 0, 0.0), ("p2", 1, 0, 0.0)]


def test_null_score_wins_its_month_and_fails_the_quality_bar(spark, m):
    assert rows(reviews.top_product_per_month(spark, m)) == [
        ("2018-02", "p1", 4.0), ("2018-04", "px", None)]
    assert rows(reviews.high_quality_products(spark, m)) == [("p1", 1, 4.0)]
