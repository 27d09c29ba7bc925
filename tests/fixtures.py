"""A hand-sized marketplace whose report values were worked out by hand.

All ids, names and values are made up for the tests. Unlisted columns are
NULL. The first item line of o1 appears twice on purpose: exact copies must
count once.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import Marketplace


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def money(text):
    return None if text is None else Decimal(text)


def table_rows(table, columns, values):
    """Rows of ``table`` in schema order from the named ``columns``; the rest NULL."""
    names = [f.name for f in SCHEMAS[table].fields]
    out = []
    for v in values:
        row = dict(zip(columns, v))
        out.append(tuple(row.get(n) for n in names))
    return out


def small_marketplace(spark) -> Marketplace:
    data = {
        "customers": table_rows("customers", ["customer_id", "customer_unique_id", "customer_city",
                                         "customer_state"], [
            ("c1", "u1", "santos", "SP"), ("c2", "u1", "niteroi", "RJ"),
            ("c3", "u2", "santos", "SP"), ("c4", "u3", "betim", "MG"),
            ("c5", "u4", "betim", "MG")]),
        "order_headers": table_rows("order_headers", [
            "order_id", "customer_id", "order_status", "order_purchase_timestamp",
            "order_delivered_customer_date", "order_estimated_delivery_date"], [
            ("o1", "c1", "delivered", ts("2018-01-07 10:00:00"), ts("2018-01-10 22:00:00"),
             ts("2018-01-12 00:00:00")),
            ("o2", "c2", "delivered", ts("2018-04-07 10:00:00"), ts("2018-04-12 12:00:00"),
             ts("2018-04-12 00:00:00")),
            ("o3", "c3", "canceled", ts("2018-01-15 09:00:00"), None, ts("2018-01-25 00:00:00")),
            ("o4", "c4", "delivered", ts("2018-04-02 00:00:00"), ts("2018-04-04 00:00:00"),
             ts("2018-04-04 00:00:00")),
            ("o5", "c3", "processing", ts("2018-04-15 09:00:01"), None,
             ts("2018-04-30 00:00:00"))]),
        "order_items": table_rows("order_items", ["order_id", "order_item_id", "product_id",
                                             "seller_id", "price", "freight_value"], [
            ("o1", 1, "p1", "s1", money("100.00"), money("10.00")),
            ("o1", 1, "p1", "s1", money("100.00"), money("10.00")),
            ("o1", 2, "p1", "s1", money("100.00"), money("10.00")),
            ("o1", 3, "p2", "s2", money("50.00"), money("5.00")),
            ("o2", 1, "p1", "s1", money("140.00"), money("10.00")),
            ("o3", 1, "p3", "s2", money("20.00"), money("5.00")),
            ("o3", 2, "p3", "s2", money("20.00"), money("5.00")),
            ("o4", 1, "p1", "s1", money("30.00"), money("10.00")),
            ("o4", 2, "p2", "s1", money("10.00"), money("10.00"))]),
        "order_payments": table_rows("order_payments", ["order_id", "payment_sequential",
                                                   "payment_type"], [
            ("o1", 1, "credit_card"), ("o1", 2, "credit_card"), ("o2", 1, "voucher"),
            ("o3", 1, "credit_card"), ("o4", 1, "voucher")]),
        "order_reviews": table_rows("order_reviews", ["review_id", "order_id", "review_score",
                                                 "review_creation_date",
                                                 "review_answer_timestamp"], [
            ("r1", "o1", 5, ts("2018-01-11 00:00:00"), ts("2018-01-12 00:00:00")),
            ("r1", "o3", 1, ts("2018-01-11 00:00:00"), ts("2018-01-13 00:00:00")),
            ("r2", "o1", 3, ts("2018-01-13 00:00:00"), ts("2018-01-14 00:00:00")),
            ("r3", "o2", 2, ts("2018-04-13 00:00:00"), ts("2018-04-14 00:00:00")),
            ("r4", "o4", 5, ts("2018-04-05 00:00:00"), ts("2018-04-06 00:00:00")),
            ("r4", "o4", 1, None, ts("2018-04-06 00:00:00"))]),
        "products": table_rows("products", ["product_id", "product_category_name"], [
            ("p1", "livros"), ("p2", "sem_traducao"), ("p3", None)]),
        "category_translation": table_rows("category_translation", [
            "product_category_name", "product_category_name_english"], [("livros", "books")]),
        "sellers": table_rows("sellers", ["seller_id"], [("s1",), ("s2",)]),
        "geolocation": [],
    }
    return Marketplace(**{t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in data.items()})


def variant_marketplace(spark) -> Marketplace:
    """Edge cases: tied spending, two first orders at one instant in two
    states, a month whose revenue is zero, a NULL freight, an unknown product,
    a NULL status, an order without lines and an unscored review."""
    data = {
        "customers": table_rows("customers", ["customer_id", "customer_unique_id", "customer_city",
                                         "customer_state"], [
            ("c10", "v1", "santos", "SP"), ("c11", "v2", "betim", "MG"),
            ("c12", "v3", "santos", "SP"), ("c13", "v3", "niteroi", "RJ")]),
        "order_headers": table_rows("order_headers", [
            "order_id", "customer_id", "order_status", "order_purchase_timestamp",
            "order_delivered_customer_date", "order_estimated_delivery_date"], [
            ("o10", "c10", "delivered", ts("2018-02-01 10:00:00"), ts("2018-02-05 10:00:00"),
             ts("2018-02-10 00:00:00")),
            ("o11", "c11", None, ts("2018-03-01 10:00:00"), None, ts("2018-03-10 00:00:00")),
            ("o12", "c12", "canceled", ts("2018-04-01 10:00:00"), None,
             ts("2018-04-10 00:00:00")),
            ("o13", "c13", "canceled", ts("2018-04-01 10:00:00"), None,
             ts("2018-04-10 00:00:00"))]),
        "order_items": table_rows("order_items", ["order_id", "order_item_id", "product_id",
                                             "seller_id", "price", "freight_value"], [
            ("o10", 1, "p1", "s1", money("100.00"), money("0.00")),
            ("o11", 1, "p1", "s1", money("0.00"), money("0.00")),
            ("o11", 2, "p2", "s1", money("50.00"), None),
            ("o12", 1, "px", "s2", money("60.00"), money("40.00"))]),
        "order_payments": table_rows("order_payments", ["order_id", "payment_sequential",
                                                   "payment_type", "payment_value"], [
            ("o10", 1, "credit_card", money("100.00")), ("o11", 1, "voucher", money("0.00")),
            ("o13", 1, "voucher", money("20.00"))]),
        "order_reviews": table_rows("order_reviews", ["review_id", "order_id", "review_score",
                                                 "review_creation_date"], [
            ("r10", "o10", 4, ts("2018-02-06 00:00:00")),
            ("r12", "o12", None, ts("2018-04-03 00:00:00"))]),
        "products": table_rows("products", ["product_id", "product_category_name"], [
            ("p1", "livros"), ("p2", "livros")]),
        "category_translation": table_rows("category_translation", [
            "product_category_name", "product_category_name_english"], [("livros", "books")]),
        "sellers": table_rows("sellers", ["seller_id"], [("s1",), ("s2",)]),
        "geolocation": [],
    }
    return Marketplace(**{t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in data.items()})
