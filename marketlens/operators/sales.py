"""Totals, breakdowns and monthly sales reports.

Revenue is always price + freight_value of an item line, summed with NULLs
skipped. Every report that needs revenue per state, city or month sums it per
order first and joins one row per order (see :mod:`marketlens.plans.facts`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import line_revenue, ratio, revenue_sum, year_month
from marketlens.plans.facts import (distinct_lines, order_persons, order_revenue,
                                    translated_products)
from marketlens.sources.schemas import TABLES
from marketlens.sources.tables import Marketplace, marketplace


def table_row_counts(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Rows of each of the nine tables as loaded, repeats and NULLs included."""
    m = marketplace(spark, tables)
    counts = [m.table(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in TABLES]
    return reduce(DataFrame.unionByName, counts)


def orders_by_status(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Orders per status. The NULL status forms a row whose count is 0, because
    the count skips NULL values; largest count first."""
    m = marketplace(spark, tables)
    return (m.order_headers.groupBy("order_status")
            .agg(F.count("order_status").alias("status_count"))
            .orderBy(F.col("status_count").desc(), F.col("order_status").asc_nulls_last()))


def unique_customers_sellers(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Distinct persons and distinct sellers, with or without orders."""
    m = marketplace(spark, tables)
    sellers = m.sellers.select(F.count_distinct("seller_id")).scalar()
    return (m.customers.agg(F.count_distinct("customer_unique_id").alias("unique_customers"))
            .select("unique_customers", sellers.alias("unique_sellers")))


def sales_totals(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Item lines sold and their revenue over all orders, cancelled ones included."""
    m = marketplace(spark, tables)
    return distinct_lines(m, "price", "freight_value").agg(F.count(F.lit(1)).alias("total_items_sold"),
                                 revenue_sum(line_revenue()).alias("total_revenue"))


def orders_by_state(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Orders per customer state (states compared as stored); most first."""
    m = marketplace(spark, tables)
    return (order_persons(m).groupBy("customer_state")
            .agg(F.count("order_id").alias("order_number"))
            .orderBy(F.col("order_number").desc(), F.col("customer_state").asc_nulls_last()))


def _sales_by(m: Marketplace, *dims: str) -> DataFrame:
    """Revenue and orders-with-lines per ``dims`` (year_month and customer fields).

    One row per order carries its summed revenue, so the distinct order count
    is a plain count. Stored totals are added up when the bundle carries them.
    """
    of_customer = [d for d in dims if d != "year_month"]
    stored = m.facts.get((city_sales if of_customer else monthly_sales).__name__)
    if stored is not None:
        return stored.groupBy(*dims).agg(revenue_sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    orders = order_persons(m) if of_customer else m.order_headers
    per_order = order_revenue(m).join(
        orders.select("order_id", *of_customer, year_month().alias("year_month")), "order_id")
    return per_order.groupBy(*dims).agg(revenue_sum("revenue").alias("revenue"),
                                        F.count(F.lit(1)).alias("orders"))


def monthly_sales(m: Marketplace) -> DataFrame:
    """Revenue and orders with lines per purchase month, of unknown customers too."""
    return _sales_by(m, "year_month")


def city_sales(m: Marketplace) -> DataFrame:
    """Revenue and orders with lines per customer city, customer state and purchase month."""
    return _sales_by(m, "customer_city", "customer_state", "year_month")


def monthly_revenue(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Revenue per purchase month; months without lines are absent."""
    m = marketplace(spark, tables)
    return (_sales_by(m, "year_month")
            .select("year_month", F.col("revenue").alias("total_revenue_per_month"))
            .orderBy("year_month"))


def monthly_revenue_growth(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Monthly revenue, the previous month with sales, and the change in percent.

    The previous month is the latest earlier month that has lines, so gaps are
    skipped. The change is unrounded and NULL when the previous revenue is NULL
    or zero. The window runs over one row per month in a single task, which the
    calendar bounds.
    """
    m = marketplace(spark, tables)
    monthly = _sales_by(m, "year_month").select(
        "year_month", F.col("revenue").alias("current_month_revenue"))
    w = Window.orderBy("year_month")
    prev = F.lag("current_month_revenue", 1).over(w)
    change = (F.col("current_month_revenue") - F.col("previous_month_revenue")).cast("double")
    return (monthly.withColumn("previous_month_revenue", prev)
            .withColumn("growth_rate_percentage",
                        ratio(change, "previous_month_revenue") * F.lit(100.0))
            .orderBy("year_month"))


def aov_by_state_month(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Revenue, orders with lines and average order value per state and month."""
    m = marketplace(spark, tables)
    return (_sales_by(m, "customer_state", "year_month")
            .select("customer_state", "year_month",
                    F.col("revenue").alias("total_revenue_for_group"),
                    F.col("orders").alias("total_orders_for_group"),
                    ratio("revenue", "orders").alias("aov"))
            .orderBy("year_month", F.col("customer_state").asc_nulls_last()))


def aov_trend_by_state(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """The average-order-value report under its business names; state, month."""
    return (aov_by_state_month(spark, tables)
            .withColumnsRenamed({"total_revenue_for_group": "total_revenue",
                                 "total_orders_for_group": "total_orders"})
            .orderBy(F.col("customer_state").asc_nulls_last(), "year_month"))


def monthly_sales_by_state(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Revenue and order volume per customer state and purchase month."""
    m = marketplace(spark, tables)
    return (_sales_by(m, "customer_state", "year_month")
            .select("customer_state", "year_month", F.col("revenue").alias("total_revenue"),
                    F.col("orders").alias("order_volume"))
            .orderBy("year_month", F.col("customer_state").asc_nulls_last()))


def high_aov_city_months(spark: SparkSession, tables: "str | Marketplace",
                         above: int = 150) -> DataFrame:
    """City and month pairs whose average order value is strictly above ``above``.

    The test is revenue > above * orders in exact decimals. Cities are taken as
    stored without their state, so same-named cities of two states merge.
    """
    m = marketplace(spark, tables)
    sales = _sales_by(m, "customer_city", "year_month")
    return (sales.where(F.col("revenue") > F.lit(above) * F.col("orders"))
            .select("customer_city", "year_month", ratio("revenue", "orders").alias("aov"))
            .orderBy("year_month", F.col("aov").desc(), F.col("customer_city").asc_nulls_last()))


def monthly_orders_by_status(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Orders per status and purchase month; NULL status is its own value."""
    m = marketplace(spark, tables)
    return (m.order_headers.groupBy("order_status", year_month().alias("year_month"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("order_status").asc_nulls_last(), "year_month"))



def category_monthly_revenue(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Revenue, lines and orders per English category and purchase month.

    The trend behind the category ranking: unknown products, NULL and
    untranslated categories drop out, like in the category reports. Lines
    are summed per (order, product) first, so the product join carries one
    row per order and product.
    """
    m = marketplace(spark, tables)
    per_order = (distinct_lines(m, "product_id", "price", "freight_value")
                 .groupBy("order_id", "product_id")
                 .agg(F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("n")))
    months = m.order_headers.select("order_id", year_month().alias("year_month"))
    categories = translated_products(m).select("product_id", "product_category_name_english")
    return (per_order.join(months, "order_id").join(categories, "product_id")
            .groupBy("product_category_name_english", "year_month")
            .agg(revenue_sum("revenue").alias("revenue"), F.sum("n").alias("lines"),
                 F.count_distinct("order_id").alias("orders"))
            .orderBy("product_category_name_english", "year_month"))


def sales_cube(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Sales for every subset of month, customer state and English category.

    ``by_month``, ``by_state`` and ``by_category`` name the subset; a property
    outside it is NULL, as is an unknown value inside it. Orders and persons
    count once in every row, so they do not add up over categories or months.

    An order has one month and one state, so it is counted per category and
    once over all of them; its persons are then made distinct per cell. Both
    steps are plain sums that aggregate before their shuffle, where distinct
    counts over a cube would copy every line for every subset and count.
    """
    m = marketplace(spark, tables)
    category = "product_category_name_english"
    lines = (distinct_lines(m, "product_id", "price", "freight_value")
             .join(translated_products(m).select("product_id", category), "product_id", "left"))
    both = F.array(F.lit(True), F.lit(False))
    orders = (lines.select("order_id", category, line_revenue().alias("revenue"), F.explode(both).alias("by_category"))
              .groupBy("order_id", "by_category", F.when(F.col("by_category"), F.col(category)).alias(category))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")))
    placed = orders.join(order_persons(m).select(
        "order_id", "customer_unique_id", "customer_state", year_month().alias("year_month")), "order_id")
    cell = ["by_month", "by_state", "by_category", "year_month", "customer_state", category]
    cells = (placed.withColumn("by_month", F.explode(both)).withColumn("by_state", F.explode(both))
             .withColumn("year_month", F.when(F.col("by_month"), F.col("year_month")))
             .withColumn("customer_state", F.when(F.col("by_state"), F.col("customer_state"))))
    persons = cells.groupBy("customer_unique_id", *cell).agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    return persons.groupBy(*cell).agg(
        F.sum("lines").alias("lines"), F.sum("orders").alias("orders"),
        F.count("customer_unique_id").alias("persons"), revenue_sum("revenue").alias("revenue"))
