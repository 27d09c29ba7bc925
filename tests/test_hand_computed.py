"""Report values on the hand-sized marketplace, worked out by hand.

These pin down readings that a report and its reference SQL could share by
mistake: what counts as a pair, where NULLs sort, which rows are late.
"""

from decimal import Decimal

import pytest

from marketlens.operators import (customers, fulfilment, payments, quality, reviews, sales,
                                  sellers)
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import TABLES, Marketplace
from tests.fixtures import small_marketplace, table_rows, ts


@pytest.fixture(scope="module")
def m(spark):
    return small_marketplace(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def close(a, b):
    return abs(a - b) < 1e-9


def test_foreign_key_orphans_skip_null_keys(spark, m):
    got = {(r.child_table, r.child_column): r.orphan_rows
           for r in quality.foreign_key_audit(spark, m).collect()}
    assert got[("products", "product_category_name")] == 1
    assert sum(got.values()) == 1


def test_dedup_keeps_earliest_with_nulls_last(spark, m):
    got = sorted((r.review_id, r.order_id, r.review_score)
                 for r in quality.dedup_reviews(spark, m).collect())
    assert got == [("r1", "o1", 5), ("r2", "o1", 3), ("r3", "o2", 2), ("r4", "o4", 5)]


def test_duplicate_review_ids_on_raw_rows(spark, m):
    assert sorted(rows(quality.duplicate_review_ids(spark, m))) == [("r1", 2), ("r4", 2)]


def test_totals_count_copies_once(spark, m):
    assert rows(sales.unique_customers_sellers(spark, m)) == [(4, 2)]
    assert rows(sales.sales_totals(spark, m)) == [(8, Decimal("535.00"))]


def test_orders_by_payment_type_counts_orders(spark, m):
    assert sorted(rows(payments.orders_by_payment_type(spark, m))) == [
        ("credit_card", 2), ("voucher", 2)]


def test_order_loses_review_kept_for_another_order(spark, m):
    assert rows(reviews.orders_without_reviews(spark, m)) == [(2,)]


def test_untranslated_categories_drop_out(spark, m):
    assert rows(sellers.top_categories_by_revenue(spark, m)) == [("books", Decimal("410.00"))]
    assert rows(sellers.top_sellers_by_category_count(spark, m)) == [("s1", 2), ("s2", 1)]


def test_scores_run_over_line_review_pairs(spark, m):
    (pid, avg), = rows(reviews.top_rated_products(spark, m))
    assert pid == "p1" and close(avg, 23 / 6)
    got = rows(reviews.high_quality_products(spark, m, min_score=3))
    assert [g[:2] for g in got] == [("p2", 3), ("p1", 6)]
    assert close(got[0][2], 13 / 3) and close(got[1][2], 23 / 6)
    (cat, score), = rows(reviews.on_time_review_score_by_category(spark, m))
    assert cat == "books" and close(score, 4.2)


def test_person_spanning_records(spark, m):
    assert rows(payments.multi_payment_customers(spark, m)) == [("u1", 2)]
    assert sorted(rows(customers.customer_spend_rank(spark, m)), key=lambda r: r[2]) == [
        ("u1", Decimal("425.00"), 1), ("u3", Decimal("60.00"), 2), ("u2", Decimal("50.00"), 3)]
    assert sorted(rows(customers.loyalty_tiers(spark, m))) == [
        ("u1", 2, "Silver"), ("u2", 2, "Silver"), ("u3", 1, "Bronze")]


def test_growth_skips_months_without_sales(spark, m):
    got = rows(sales.monthly_revenue_growth(spark, m))
    assert got[0] == ("2018-01", Decimal("325.00"), None, None)
    assert got[1][:3] == ("2018-04", Decimal("210.00"), Decimal("325.00"))
    assert close(got[1][3], -460 / 13)


def test_multi_product_and_price_over_freight(spark, m):
    assert rows(sellers.multi_product_seller_orders(spark, m)) == [("o4", "s1", 2)]
    assert sorted(rows(sellers.price_over_freight_orders(spark, m))) == [
        ("o1", "s1"), ("o2", "s1"), ("o3", "s2")]


def test_cancellation_rate_can_exceed_one(spark, m):
    got = rows(fulfilment.product_cancellation_rate(spark, m, min_orders=1))
    assert [g[:3] for g in got] == [("p3", 1, 2), ("p1", 3, 0), ("p2", 2, 0)]
    assert [g[3] for g in got] == [2.0, 0.0, 0.0]


def test_signed_fractional_days_rounded(spark, m):
    got = dict(rows(fulfilment.delivery_vs_estimate_by_state(spark, m)))
    assert got == {"RJ": Decimal("0.50"), "MG": Decimal("0.00"), "SP": Decimal("-1.08")}


def test_weekdays_sunday_first_and_padded(spark, m):
    got = rows(fulfilment.delivery_time_by_weekday(spark, m))
    assert [g[0] for g in got] == ["Sunday   ", "Monday   ", "Saturday "]
    assert close(got[0][1], 3.5) and close(got[1][1], 2.0) and close(got[2][1], 61 / 12)


def test_item_weighted_seller_measures(spark, m):
    late = sorted(rows(fulfilment.seller_late_rate(spark, m, min_items=1)))
    assert late == [("s1", 5, 0.2), ("s2", 3, 0.0)]
    days = dict(rows(fulfilment.delivery_time_by_seller(spark, m)))
    assert close(days["s2"], 3.5) and close(days["s1"], 193 / 60)


def test_first_orders_and_cohorts(spark, m):
    assert sorted(rows(customers.new_customers_by_state_month(spark, m))) == [
        ("2018-01", "SP", 2), ("2018-04", "MG", 1)]
    assert rows(customers.cohort_lifetime_value(spark, m)) == [
        ("2018-01", Decimal("475.00")), ("2018-04", Decimal("60.00"))]
    assert rows(customers.customer_retention(spark, m)) == [(3, Decimal("33.33"))]


def test_review_timing_and_monthly_best(spark, m):
    (hours,), = rows(reviews.time_to_first_review(spark, m))
    assert close(hours, 292 / 3)
    got = rows(reviews.top_product_per_month(spark, m))
    assert [g[:2] for g in got] == [("2018-01", "p1"), ("2018-01", "p2"), ("2018-04", "p2")]
    assert [g[2] for g in got] == [4.0, 4.0, 5.0]


def test_aov_of_exactly_the_threshold_is_excluded(spark, m):
    assert rows(sales.high_aov_city_months(spark, m)) == [("santos", "2018-01", 162.5)]


def with_table(m, name, df):
    """The bundle ``m`` with table ``name`` replaced by ``df``."""
    return Marketplace(**{t: (df if t == name else m.table(t)) for t in TABLES})


def test_installment_uptake_takes_largest_count_once_per_order_and_category(spark, m):
    plans = spark.createDataFrame(table_rows("order_payments", [
        "order_id", "payment_sequential", "payment_type", "payment_installments"], [
        ("o1", 1, "credit_card", 1), ("o1", 2, "credit_card", 3),
        ("o2", 1, "voucher", 1),
        ("o3", 1, "credit_card", None),
        ("o4", 1, "credit_card", 2), ("o4", 1, "credit_card", 2),
        ("o5", 1, "credit_card", 10)]), SCHEMAS["order_payments"])
    got = rows(payments.installment_uptake_by_category(
        spark, with_table(m, "order_payments", plans)))
    # o1 has three books lines (two copies) and one untranslated line: one
    # books order paid in 3; o2 (1) and o4 (2) are the April books orders;
    # o3 has no count and o5 no lines.
    assert got == [("books", "2018-01", 1, 1, 1.0, 3.0), ("books", "2018-04", 2, 1, 0.5, 1.5)]


def test_review_speed_counts_each_seller_once_per_order(spark, m):
    extra = spark.createDataFrame(table_rows("order_reviews", [
        "review_id", "order_id", "review_score", "review_creation_date"], [
        ("r5", "o2", 1, ts("2018-04-10 00:00:00")),
        ("r6", "o2", 4, None)]), SCHEMAS["order_reviews"])
    got = rows(reviews.seller_review_reply_speed(
        spark, with_table(m, "order_reviews", m.order_reviews.unionByName(extra))))
    # o1 was delivered 2018-01-10 22:00 and is reviewed 2 h (r1) and 50 h (r2)
    # later, for both of its sellers; o2 (12:00 on 04-12) gets r3 12 h after
    # and r5 60 h before delivery; o4's two s1 lines share r4, 24 h after.
    # r6 has no creation date; o3 was never delivered.
    assert got == [("s1", 1, 1, -60.0, 1), ("s1", 2, 1, 12.0, 0), ("s1", 3, 1, 50.0, 0),
                   ("s1", 5, 2, 13.0, 0), ("s2", 3, 1, 50.0, 0), ("s2", 5, 1, 2.0, 0)]


def test_shipping_limit_compliance_per_distinct_line(spark, m):
    headers = spark.createDataFrame(table_rows("order_headers", [
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_carrier_date"], [
        ("o1", "c1", ts("2018-01-07 10:00:00"), ts("2018-01-08 12:00:00")),
        ("o2", "c2", ts("2018-04-07 10:00:00"), ts("2018-04-10 00:00:00")),
        ("o3", "c3", ts("2018-01-15 09:00:00"), ts("2018-01-16 00:00:00")),
        ("o4", "c4", ts("2018-04-02 00:00:00"), None)]), SCHEMAS["order_headers"])
    items = spark.createDataFrame(table_rows("order_items", [
        "order_id", "order_item_id", "seller_id", "shipping_limit_date"], [
        ("o1", 1, "s1", ts("2018-01-09 00:00:00")), ("o1", 1, "s1", ts("2018-01-09 00:00:00")),
        ("o1", 2, "s2", ts("2018-01-08 00:00:00")),
        ("o2", 1, "s1", ts("2018-04-08 00:00:00")),
        ("o3", 1, "s2", None),
        ("o4", 1, "s1", ts("2018-04-03 00:00:00"))]), SCHEMAS["order_items"])
    bundle = with_table(with_table(m, "order_headers", headers), "order_items", items)
    # s1: o1's copied line 12 h early and o2's 48 h late; s2: o1's line 12 h
    # late, o3's line has no limit; o4 was never picked up.
    assert rows(fulfilment.seller_shipping_limit_compliance(spark, bundle)) == [
        ("s2", 1, 1, 1.0, 12.0), ("s1", 2, 1, 0.5, 18.0)]


def test_approval_delay_counts_an_order_once_per_type(spark, m):
    headers = spark.createDataFrame(table_rows("order_headers", [
        "order_id", "customer_id", "order_purchase_timestamp", "order_approved_at"], [
        ("o1", "c1", ts("2018-01-07 10:00:00"), ts("2018-01-07 10:30:00")),
        ("o2", "c2", ts("2018-04-07 10:00:00"), ts("2018-04-09 10:00:00")),
        ("o3", "c3", ts("2018-01-15 09:00:00"), None),
        ("o4", "c4", ts("2018-04-02 00:00:00"), ts("2018-04-02 06:00:00")),
        ("o5", "c3", None, ts("2018-04-16 00:00:00"))]), SCHEMAS["order_headers"])
    plans = spark.createDataFrame(table_rows("order_payments", [
        "order_id", "payment_sequential", "payment_type"], [
        ("o1", 1, "credit_card"), ("o1", 2, "credit_card"), ("o2", 1, "voucher"),
        ("o3", 1, "credit_card"), ("o4", 1, "voucher"), ("o5", 1, "boleto"),
        ("o9", 1, "boleto")]), SCHEMAS["order_payments"])
    bundle = with_table(with_table(m, "order_headers", headers), "order_payments", plans)
    # o1 paid twice by card counts once; o3 was never approved; o5 has no
    # purchase time, so no delay; o9 is not a known order.
    assert rows(fulfilment.approval_delay_by_payment_type(spark, bundle)) == [
        ("2018-01", "credit_card", 1, 0.5, 0), ("2018-04", "voucher", 2, 27.0, 1),
        (None, "boleto", 1, None, 0)]


def test_delivery_stages_keep_deliveries_stamped_before_pickup(spark, m):
    headers = spark.createDataFrame(table_rows("order_headers", [
        "order_id", "customer_id", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date"], [
        ("o1", "c1", ts("2018-01-07 00:00:00"), ts("2018-01-07 12:00:00"),
         ts("2018-01-08 12:00:00"), ts("2018-01-10 12:00:00")),
        ("o2", "c2", ts("2018-04-07 00:00:00"), None,
         ts("2018-04-08 00:00:00"), ts("2018-04-12 00:00:00")),
        ("o3", "c3", ts("2018-01-15 00:00:00"), ts("2018-01-16 00:00:00"),
         ts("2018-01-18 00:00:00"), ts("2018-01-17 00:00:00")),
        ("o4", "c4", ts("2018-04-02 00:00:00"), ts("2018-04-02 00:00:00"),
         ts("2018-04-03 00:00:00"), ts("2018-04-09 00:00:00")),
        ("o6", "c9", ts("2018-04-02 00:00:00"), ts("2018-04-02 00:00:00"),
         ts("2018-04-03 00:00:00"), ts("2018-04-04 00:00:00"))]), SCHEMAS["order_headers"])
    # SP: o1 (0.5, 1, 2, 3.5 days) and o3, delivered a day before its pickup
    # (1, 2, -1, 2); MG: o4 (0, 1, 6, 7). o2 was never approved and o6's
    # customer record is unknown.
    assert rows(fulfilment.delivery_stage_breakdown(
        spark, with_table(m, "order_headers", headers))) == [
        ("MG", 1, 0.0, 1.0, 6.0, 7.0, 0), ("SP", 2, 0.75, 1.5, 0.5, 2.75, 1)]


def test_top_categories_by_state_ranks_within_each_state(spark, m):
    names = spark.createDataFrame(table_rows("category_translation", [
        "product_category_name", "product_category_name_english"], [
        ("livros", "books"), ("sem_traducao", "gifts")]), SCHEMAS["category_translation"])
    bundle = with_table(m, "category_translation", names)
    # SP: o1's two distinct p1 lines (220.00) and its p2 line (55.00); o3's
    # product has no category. RJ: o2 (150.00). MG: o4's p1 (40.00) and p2 (20.00).
    assert rows(sellers.top_categories_by_state(spark, bundle)) == [
        ("MG", "books", Decimal("40.00"), 1, 1), ("MG", "gifts", Decimal("20.00"), 1, 2),
        ("RJ", "books", Decimal("150.00"), 1, 1),
        ("SP", "books", Decimal("220.00"), 1, 1), ("SP", "gifts", Decimal("55.00"), 1, 2)]
    assert rows(sellers.top_categories_by_state(spark, bundle, k=1)) == [
        ("MG", "books", Decimal("40.00"), 1, 1), ("RJ", "books", Decimal("150.00"), 1, 1),
        ("SP", "books", Decimal("220.00"), 1, 1)]


def test_review_rate_splits_late_and_on_time_orders(spark, m):
    extra = spark.createDataFrame(table_rows("order_headers", [
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date"], [
        ("o6", "c5", ts("2018-04-20 00:00:00"), ts("2018-04-25 00:00:00"),
         ts("2018-04-24 00:00:00")),
        ("o7", "c5", ts("2018-04-21 00:00:00"), ts("2018-04-25 00:00:00"), None)]),
        SCHEMAS["order_headers"])
    bundle = with_table(m, "order_headers", m.order_headers.unionByName(extra))
    # January: o1 on time and reviewed. April: o4 on time (delivered at the
    # estimate) and reviewed; o2 late and reviewed; o6 late without a review;
    # o7 has no estimate. o3 and o5 were never delivered.
    assert rows(reviews.review_rate_by_lateness(spark, bundle)) == [
        ("2018-01", 1, 1, 1.0, 0, 0, None), ("2018-04", 1, 1, 1.0, 2, 1, 0.5)]


def test_handoff_trend_groups_by_seller_state_and_month(spark, m):
    headers = spark.createDataFrame(table_rows("order_headers", [
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_carrier_date"], [
        ("o1", "c1", ts("2018-01-07 10:00:00"), ts("2018-01-08 12:00:00")),
        ("o2", "c2", ts("2018-04-07 10:00:00"), ts("2018-04-10 00:00:00"))]),
        SCHEMAS["order_headers"])
    items = spark.createDataFrame(table_rows("order_items", [
        "order_id", "order_item_id", "seller_id", "shipping_limit_date"], [
        ("o1", 1, "s1", ts("2018-01-09 00:00:00")), ("o1", 1, "s1", ts("2018-01-09 00:00:00")),
        ("o1", 2, "s2", ts("2018-01-08 00:00:00")),
        ("o2", 1, "s1", ts("2018-04-08 00:00:00")),
        ("o2", 2, "s9", ts("2018-04-08 00:00:00"))]), SCHEMAS["order_items"])
    states = spark.createDataFrame(table_rows("sellers", ["seller_id", "seller_state"], [
        ("s1", "SP"), ("s2", "RJ")]), SCHEMAS["sellers"])
    bundle = with_table(with_table(with_table(m, "order_headers", headers), "order_items",
                                   items), "sellers", states)
    # RJ's s2 hands o1 over 12 h late; SP's s1 hands o1 over 12 h early in
    # January and o2 48 h late in April; s9 is not a known seller.
    assert rows(fulfilment.seller_handoff_trend(spark, bundle)) == [
        ("RJ", "2018-01", 1, 1, 1.0, 12.0), ("SP", "2018-01", 1, 0, 0.0, -12.0),
        ("SP", "2018-04", 1, 1, 1.0, 48.0)]
