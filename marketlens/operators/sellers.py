"""Seller and category rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import line_revenue, ratio, revenue_sum
from marketlens.functions.ranking import top_k, top_per_group
from marketlens.plans.facts import (category_revenue, distinct_lines, in_english, line_review_sums,
                                    seller_categories, translated_products)
from marketlens.sources.tables import Marketplace, marketplace


def top_sellers_by_revenue(spark: SparkSession, tables: "str | Marketplace",
                           k: int = 10) -> DataFrame:
    """The ``k`` sellers with most line revenue; NULL revenue ranks first."""
    m = marketplace(spark, tables)
    revenue = distinct_lines(m, "seller_id", "price", "freight_value").groupBy("seller_id").agg(
        revenue_sum(line_revenue()).alias("total_revenue"))
    return top_k(revenue, k, F.col("total_revenue").desc_nulls_first(), F.col("seller_id"))


def _category_seller_revenue(m: Marketplace) -> DataFrame:
    """Revenue per (English category, seller); lines summed per product first."""
    return (in_english(m, category_revenue(m, "seller_id"))
            .groupBy("product_category_name_english", "seller_id")
            .agg(revenue_sum("revenue").alias("total_revenue")))


def top_categories_by_revenue(spark: SparkSession, tables: "str | Marketplace",
                              k: int = 5) -> DataFrame:
    """The ``k`` English-named categories with most revenue."""
    m = marketplace(spark, tables)
    revenue = (in_english(m, category_revenue(m))
               .groupBy("product_category_name_english")
               .agg(revenue_sum("revenue").alias("total_revenue")))
    return top_k(revenue, k, F.col("total_revenue").desc_nulls_first(),
                 F.col("product_category_name_english"))


def _seller_category_counts(m: Marketplace) -> DataFrame:
    """Distinct non-NULL raw categories per seller (translated or not)."""
    return (seller_categories(m).groupBy("seller_id")
            .agg(F.count_distinct("product_category_name").alias("n_categories")))


def top_sellers_by_category_count(spark: SparkSession, tables: "str | Marketplace",
                                  k: int = 3) -> DataFrame:
    """The ``k`` sellers offering the most distinct raw categories."""
    m = marketplace(spark, tables)
    counts = _seller_category_counts(m).withColumnRenamed(
        "n_categories", "number_of_distinct_categories")
    return top_k(counts, k, F.col("number_of_distinct_categories").desc(), F.col("seller_id"))


def wide_portfolio_sellers(spark: SparkSession, tables: "str | Marketplace",
                           more_than: int = 5) -> DataFrame:
    """Sellers whose sold products span more than ``more_than`` raw categories."""
    m = marketplace(spark, tables)
    return (_seller_category_counts(m)
            .where(F.col("n_categories") > more_than)
            .select("seller_id", F.col("n_categories").alias("distinct_category_count"))
            .orderBy(F.col("distinct_category_count").desc(), "seller_id"))


def top_sellers_per_category(spark: SparkSession, tables: "str | Marketplace",
                             k: int = 3) -> DataFrame:
    """Up to ``k`` highest-revenue sellers per English category; ties are cut
    by seller_id."""
    m = marketplace(spark, tables)
    ranked = top_per_group(_category_seller_revenue(m), ["product_category_name_english"], k,
                           [F.col("total_revenue").desc_nulls_first(), F.col("seller_id")],
                           "rank_within_category")
    return ranked.orderBy("product_category_name_english", "rank_within_category")


def multi_product_seller_orders(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Order and seller pairs whose lines carry more than one distinct product."""
    m = marketplace(spark, tables)
    return (distinct_lines(m, "seller_id", "product_id").groupBy("order_id", "seller_id")
            .agg(F.count_distinct("product_id").alias("product_count"))
            .where(F.col("product_count") > 1))


def price_over_freight_orders(spark: SparkSession, tables: "str | Marketplace",
                              factor: int = 2) -> DataFrame:
    """Order and seller pairs whose summed price is strictly above ``factor``
    times the freight of the whole order (all sellers' lines).

    Lines are already partitioned by order, so the per-pair sums and the
    per-order window run without another shuffle. Sorted by that summed
    price, highest first.
    """
    m = marketplace(spark, tables)
    pairs = (distinct_lines(m, "seller_id", "price", "freight_value")
             .groupBy("order_id", "seller_id")
             .agg(F.sum("price").alias("p"), F.sum("freight_value").alias("f")))
    whole_order = F.sum("f").over(Window.partitionBy("order_id"))
    return (pairs.withColumn("order_freight", whole_order)
            .where(F.col("p") > F.lit(factor) * F.col("order_freight"))
            .orderBy(F.col("p").desc(), "order_id", "seller_id")
            .select("order_id", "seller_id"))


def seller_activity_churn(spark: SparkSession, tables: "str | Marketplace",
                          quiet_months: int = 3) -> DataFrame:
    """Sellers active in each purchase month and how many then go quiet.

    A seller is active in a month when it has item lines in orders purchased
    that month. It churns from that month when it has no lines in any of the
    next ``quiet_months`` months. churned_sellers and churn_rate are NULL for
    the last months, whose following months the data does not cover yet.

    Each active month is spread to the ``quiet_months`` earlier months it
    keeps alive, and an anti join finds the active months nothing keeps
    alive, so the work is linear in the active (seller, month) pairs.
    """
    m = marketplace(spark, tables)
    months = m.order_headers.select(
        "order_id", (F.year("order_purchase_timestamp") * 12
                     + F.month("order_purchase_timestamp") - 1).alias("month_index"))
    active = (distinct_lines(m, "seller_id").select("order_id", "seller_id").distinct()
              .join(months, "order_id").select("seller_id", "month_index").distinct())
    kept_alive = (active.select("seller_id", F.explode(F.sequence(
                      F.col("month_index") - quiet_months, F.col("month_index") - 1))
                      .alias("month_index")).distinct())
    quiet = active.join(kept_alive, ["seller_id", "month_index"], "left_anti")
    last = months.select(F.max("month_index")).scalar()
    observed = F.col("month_index") + quiet_months <= last
    counts = (active.groupBy("month_index").agg(F.count(F.lit(1)).alias("active_sellers"))
              .join(quiet.groupBy("month_index").agg(F.count(F.lit(1)).alias("quiet")),
                    "month_index", "left"))
    churned = F.when(observed, F.coalesce(F.col("quiet"), F.lit(0))).cast("bigint")
    return (counts.select(
                F.format_string("%04d-%02d", F.floor(F.col("month_index") / 12),
                                F.col("month_index") % 12 + 1).alias("year_month"),
                "active_sellers", churned.alias("churned_sellers"),
                ratio(churned, F.col("active_sellers")).alias("churn_rate"))
            .orderBy("year_month"))


#: Lower bounds of the item price bands, in currency units.
PRICE_BANDS = (0, 50, 100, 200, 500, 1000)


def category_price_bands(spark: SparkSession, tables: "str | Marketplace",
                         bands: tuple[int, ...] = PRICE_BANDS) -> DataFrame:
    """Lines, revenue and review score per English category and price band.

    A line falls in the highest band whose lower bound does not exceed its
    price (NULL price, NULL band). avg_review_score is the mean non-NULL score
    over pairs of the band's lines with every cleaned review of their order.
    Unknown products, NULL and untranslated categories drop out.
    """
    m = marketplace(spark, tables)
    band = F.lit(None).cast("int")
    for lower in sorted(bands):
        band = F.when(F.col("price") >= lower, F.lit(lower)).otherwise(band)
    lines = (distinct_lines(m, "product_id", "price", "freight_value")
             .join(translated_products(m).select("product_id", "product_category_name_english"),
                   "product_id")
             .withColumn("price_band", band))
    cat = "product_category_name_english"
    sales = lines.groupBy(cat, "price_band").agg(
        F.count(F.lit(1)).alias("lines"), revenue_sum(line_revenue()).alias("revenue"))
    scores = (line_review_sums(m, lines, cat, "price_band")
              .select(cat, "price_band", ratio("score_total", "scored").alias("avg_review_score")))
    keys = [sales[cat].eqNullSafe(scores[cat]),
            sales["price_band"].eqNullSafe(scores["price_band"])]
    return (sales.join(scores, keys, "left")
            .select(sales[cat], sales["price_band"], "lines", "revenue", "avg_review_score")
            .orderBy(cat, F.col("price_band").asc_nulls_last()))


def top_categories_by_state(spark: SparkSession, tables: "str | Marketplace",
                            k: int = 3) -> DataFrame:
    """Up to ``k`` highest-revenue English categories per customer state.

    Revenue is price plus freight of the distinct lines; orders counts the
    orders with lines in the category. Ties are cut by category name and a
    NULL state forms its own group. Lines are summed per order and product
    before any join, and per order and category before the per-state totals,
    so a large state only ever ranks one row per category.
    """
    m = marketplace(spark, tables)
    per_order_product = (distinct_lines(m, "product_id", "price", "freight_value")
                         .groupBy("order_id", "product_id")
                         .agg(F.sum(line_revenue()).alias("revenue")))
    buyers = (m.order_headers.select("order_id", "customer_id")
              .join(m.customers.select("customer_id", "customer_state"), "customer_id"))
    categories = translated_products(m).select("product_id", "product_category_name_english")
    per_order_category = (per_order_product.join(buyers, "order_id")
                          .join(categories, "product_id")
                          .groupBy("customer_state", "product_category_name_english", "order_id")
                          .agg(F.sum("revenue").alias("revenue")))
    totals = (per_order_category.groupBy("customer_state", "product_category_name_english")
              .agg(revenue_sum("revenue").alias("total_revenue"),
                   F.count(F.lit(1)).alias("orders")))
    ranked = top_per_group(totals, ["customer_state"], k,
                           [F.col("total_revenue").desc_nulls_first(),
                            F.col("product_category_name_english")], "rank_within_state")
    return ranked.orderBy(F.col("customer_state").asc_nulls_last(), "rank_within_state")
