"""Distances and freight on a few coordinates, worked out by hand."""

from decimal import Decimal
from math import pi

import pytest

from marketlens.operators import geography
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import TABLES, Marketplace
from tests.fixtures import money, table_rows, ts


@pytest.fixture(scope="module")
def m(spark):
    """The customer's centroid lies a quarter of the equator from the first
    seller's; the second seller's prefix has no sample."""
    data = {t: [] for t in TABLES}
    data["geolocation"] = table_rows(
        "geolocation", ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"],
        [(1, money("1"), money("0")), (1, money("1"), money("0")), (1, money("-1"), money("0")),
         (1, None, None), (2, money("0"), money("90"))])
    data["customers"] = table_rows(
        "customers", ["customer_id", "customer_unique_id", "customer_zip_code_prefix"], [("c", "p", 1)])
    data["sellers"] = table_rows("sellers", ["seller_id", "seller_zip_code_prefix"], [("near", 2), ("lost", 3)])
    data["order_headers"] = table_rows(
        "order_headers", ["order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date"],
        [("o", "c", ts("2018-01-01 00:00:00"), ts("2018-01-03 12:00:00"))])
    first = ("o", 1, "x", "near", money("10.00"), money("5.00"))
    data["order_items"] = table_rows(
        "order_items", ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"],
        [first, first, ("o", 2, "x", "near", money("20.00"), money("7.50")),
         ("o", 3, "y", "lost", money("6.00"), money("2.00"))])
    return Marketplace(**{t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in data.items()})


def test_centroids_count_repeated_samples_once(spark, m):
    got = {r[0]: tuple(r)[1:] for r in geography.zip_code_centroids(spark, m).collect()}
    assert {k: tuple(map(float, v)) for k, v in got.items()} == {1: (3, 2, 0, 0), 2: (1, 1, 0, 90)}


def test_distance_between_centroids(spark, m):
    got = {r.seller_id: r for r in geography.order_shipping_distance(spark, m).collect()}
    assert got["near"].distance_km == pytest.approx(6371 * pi / 2)
    assert got["near"].freight == Decimal("12.50")
    assert got["lost"].distance_km is None and got["lost"].freight == Decimal("2.00")


def test_freight_per_distance_band(spark, m):
    got = {r[0]: [float(x) for x in r[1:]] for r in geography.freight_by_distance_band(spark, m).collect()}
    assert got == {10000: pytest.approx([1, 12.5, 12.5 / 42.5, 2.5]), None: pytest.approx([1, 2, 0.25, 2.5])}
