"""Reports over the hand-sized marketplace; every expected value was worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions import ranking
from marketlens.operators import customers, fulfilment, quality, reviews, sellers
from marketlens.sources.schemas import SCHEMAS
from tests.fixtures import money, small_marketplace, table_rows, ts

D = Decimal


@pytest.fixture(scope="module")
def market(spark):
    return small_marketplace(spark)


def assert_rows(df, expected):
    found, expected = (sorted(map(tuple, rows), key=str) for rows in (df.collect(), expected))
    assert len(found) == len(expected)
    for row, values in zip(found, expected):
        assert row == tuple(pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in values)


def lines(spark, market, rows):
    return market.replace(order_items=spark.createDataFrame(table_rows(
        "order_items", ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"], rows),
        SCHEMAS["order_items"]))


def test_category_bought_from_several_sellers(spark, market):
    one = money("1.00")
    m = lines(spark, market, [("o1", 1, "p1", "s1", one, one), ("o2", 1, "p1", "s2", one, one), ("o2", 2, "p1", "s1", one, one),
                              ("o3", 1, "p1", "s1", one, one), ("o5", 1, "p2", "s2", one, one)])
    assert_rows(customers.multi_seller_category_customers(spark, m), [("u1", "books", 2)])


def test_sellers_with_equal_scores_share_a_rank(spark, market):
    one = money("1.00")
    m = lines(spark, market, [("o1", 1, "p1", "s1", one, one), ("o2", 1, "p1", "s2", one, one), ("o4", 1, "p1", "s3", one, one),
                              ("o1", 2, "p1", "s4", one, one), ("o3", 1, "p1", "s5", one, one)])
    assert_rows(reviews.seller_review_rank(spark, m, min_reviews=1), [
        ("books", "s3", 5.0, 1), ("books", "s1", 4.0, 2), ("books", "s4", 4.0, 2), ("books", "s2", 2.0, 3)])


def test_third_seller_of_a_category_by_id(spark, market):
    m = lines(spark, market, [("o1", i, "p1", s, money(p), money("0.00")) for i, (s, p) in enumerate(
        [("s4", "5.00"), ("s3", "5.00"), ("s2", "9.00"), ("s1", "5.00")])])
    assert_rows(sellers.top_sellers_per_category(spark, m), [
        ("books", "s2", D(9), 1), ("books", "s1", D(5), 2), ("books", "s3", D(5), 3)])


def test_written_reviews_and_product_weights(spark, market):
    m = market.replace(
        order_reviews=spark.createDataFrame(table_rows(
            "order_reviews", ["review_id", "review_score", "review_creation_date", "review_comment_title",
                              "review_comment_message"], [
                ("a", 5, ts("2018-01-02"), "ok", " \n"), ("b", 5, ts("2018-01-09"), None, "good"), ("c", 1, ts("2018-01-09"), "", None),
                ("d", 5, ts("2018-01-03"), None, None)]), SCHEMAS["order_reviews"]),
        products=spark.createDataFrame(table_rows("products", ["product_id", "product_weight_g"], [
            ("p1", 2000), ("p2", 400), ("p3", 499)]), SCHEMAS["products"]))
    found = {(r["year_month"], r["review_score"]): tuple(r)[2:5] for r in reviews.review_text_presence(spark, m).collect()}
    assert found[("2018-01", 1)] == (1, 0, 0) and found[("2018-01", 5)][:2] == (3, 1)
    # Lines: four of p1 with freight 10 each; p2 with 5 and 10, p3 with 5 and 5.
    sizes = sorted((r["lines"], r["avg_freight"], r["freight_per_kg"]) for r in fulfilment.freight_by_product_size(spark, m).collect())
    assert sizes == [(4, 6.25, pytest.approx(25 / (0.8 + 0.998))), (4, 10.0, pytest.approx(5.0))]


def test_audits_count_each_broken_rule(spark, market):
    m = market.replace(customers=spark.createDataFrame(table_rows(
        "customers", ["customer_id", "customer_unique_id", "customer_city", "customer_state"], [
            ("a", "u", "x" * 100, "SP"), ("a", "u", "x" * 101, " sp"), (None, "u" * 51, "é" * 100, "RJ"), (None, None, None, None)]),
        SCHEMAS["customers"]))
    broken = {(r["column_name"], r["rule"]): r["violations"]
              for r in quality.column_constraint_audit(spark, m).where("table_name = 'customers'").collect()}
    assert broken == {("customer_id", "not_null"): 2, ("customer_id", "max_length"): 0, ("customer_unique_id", "max_length"): 1,
                      ("customer_city", "max_length"): 1, ("customer_state", "max_length"): 1}
    keys = {r["table_name"]: (r["duplicate_rows"], r["null_key_rows"]) for r in quality.primary_key_audit(spark, m).collect()}
    assert keys == {"customers": (1, 2), "order_items": (1, 0), "order_reviews": (2, 0), "order_payments": (0, 0),
                    "order_headers": (0, 0), "products": (0, 0), "sellers": (0, 0), "category_translation": (0, 0)}
    report = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in quality.data_quality_report(spark, m).collect()}
    assert report["customers", "customer_id", "null_key"] == 2 and report["order_reviews", "review_id", "duplicate_key"] == 2
    assert report["order_headers", "customer_id", "orphan"] == 5  # c1 to c5 are gone


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_of_many_values(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        values = spark.range(200_000).select(((F.col("id") * 7919) % 200_000).alias("v"))
        ranked = ranking.dense_rank_desc(values, "v", "place")
        assert ranked.where("place <> 200000 - v").isEmpty() and ranked.count() == 200_000
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
