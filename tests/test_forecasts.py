"""Forecasts of demand on invented sales and against what was sold."""

import datetime as dt

import pytest

from marketlens.functions.columns import year_month
from marketlens.operators import forecasts
from marketlens.plans.facts import distinct_lines, translated_products
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import load_marketplace
from tests.conftest import data_dir
from tests.fixtures import small_marketplace, table_rows


def sales_of(spark, sold):
    """A marketplace with the given (month, product, lines), one order per month and product."""
    orders = [(f"o{i}", "c1", dt.datetime.fromisoformat(f"{month}-15")) for i, (month, _, _) in enumerate(sold)]
    lines = [(f"o{i}", j, product, "s1") for i, (_, product, n) in enumerate(sold) for j in range(n)]
    tables = {"order_headers": (["order_id", "customer_id", "order_purchase_timestamp"], orders),
              "order_items": (["order_id", "order_item_id", "product_id", "seller_id"], lines + lines[:5]),
              "products": (["product_id", "product_category_name"], [("p1", "livros"), ("p2", "jogos"), ("p3", "velho")]),
              "category_translation": (["product_category_name", "product_category_name_english"],
                                       [("livros", "books"), ("jogos", "games"), ("velho", "old")])}
    return small_marketplace(spark).replace(**{
        t: spark.createDataFrame(table_rows(t, *given), SCHEMAS[t]) for t, given in tables.items()})


def test_growth_is_shared_out_by_category(spark):
    months = ["2017-10", "2017-11", "2017-12", "2018-01", "2018-02", "2018-03"]
    sold = [(month, p, n * 2 ** i) for i, month in enumerate(months) for p, n in (("p1", 3), ("p2", 1))]
    later = [("2018-04", "p2", 500), ("2016-10", "p3", 7)]  # unknown at the start, and too old to count
    found = {tuple(r)[:2]: r[2] for r in forecasts.category_demand_forecast(spark, sales_of(spark, sold + later)).collect()}
    assert found == {(c, f"2018-{4 + i:02}"): pytest.approx(n * 2 ** (6 + i))
                     for c, n in (("books", 3), ("games", 1), ("old", 0)) for i in range(6)}


def test_a_short_history_carries_its_mean_on(spark):
    m = sales_of(spark, [("2018-02", "p1", 2), ("2018-03", "p1", 40)])
    found = forecasts.category_demand_forecast(spark, m, months=11).orderBy("year_month").collect()
    assert [r["forecast_lines"] for r in found] == [pytest.approx(21)] * 11 and found[-1]["year_month"] == "2019-02"
    assert forecasts.category_demand_forecast(spark, m, start="2017-01-01").collect() == []


def test_forecast_beats_the_last_quarter(spark):
    m = load_marketplace(spark, data_dir("sf0.01"))
    sold = (distinct_lines(m, "product_id").join(m.order_headers, "order_id").join(translated_products(m), "product_id")
            .groupBy("product_category_name_english", year_month().alias("year_month")).count()).toPandas()
    actual = {tuple(r[:2]): r[2] for r in sold.itertuples(index=False)}
    errors = [0.0, 0.0]
    for category, month, expected in forecasts.category_demand_forecast(spark, m).collect():
        mean = sum(actual.get((category, f"2018-0{i}"), 0) for i in (1, 2, 3)) / 3
        for i, guess in enumerate((expected, mean)):
            errors[i] += abs(actual.get((category, month), 0) - guess)
    assert 0 < errors[0] <= 0.9 * errors[1]
