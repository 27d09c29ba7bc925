"""Payment behaviour reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import ratio, year_month
from marketlens.plans.facts import distinct_lines, person_payment_types, translated_products
from marketlens.sources.tables import Marketplace, marketplace


def orders_by_payment_type(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Distinct orders per payment type; an order paid two ways counts twice.
    Payments need not belong to a known order."""
    m = marketplace(spark, tables)
    return (m.order_payments.groupBy("payment_type")
            .agg(F.count_distinct("order_id").alias("count_unique_orders"))
            .orderBy(F.col("count_unique_orders").desc(), F.col("payment_type").asc_nulls_last()))


def multi_payment_customers(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Persons who used more than one payment type across their orders."""
    m = marketplace(spark, tables)
    return (person_payment_types(m).where(F.col("n_types") > 1)
            .withColumnRenamed("n_types", "number_of_distinct_payment_types"))


def payment_diversity(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """The multi-payment persons under the payment report's column name."""
    m = marketplace(spark, tables)
    return (person_payment_types(m).where(F.col("n_types") > 1)
            .withColumnRenamed("n_types", "payment_types_count"))


def monthly_orders_by_payment_type(spark: SparkSession,
                                   tables: "str | Marketplace") -> DataFrame:
    """Distinct orders per purchase month and payment type; payments of unknown
    orders drop out."""
    m = marketplace(spark, tables)
    types = m.order_payments.select("order_id", "payment_type").distinct()
    months = m.order_headers.select("order_id", year_month().alias("year_month"))
    return (types.join(months, "order_id")
            .groupBy("year_month", "payment_type").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy("year_month", F.col("payment_type").asc_nulls_last()))


def installments_profile(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Payments, orders and amounts per payment type and number of instalments."""
    m = marketplace(spark, tables)
    return (m.order_payments.groupBy("payment_type", "payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("payment_value").alias("total_value"),
                 (F.sum("payment_value").cast("double") / F.count("payment_value"))
                 .alias("avg_value"))
            .orderBy(F.col("payment_type").asc_nulls_last(),
                     F.col("payment_installments").asc_nulls_last()))


def installment_uptake_by_category(spark: SparkSession,
                                   tables: "str | Marketplace") -> DataFrame:
    """How often buyers pay in instalments, per English category and month.

    An order's instalment count is the largest count among its payments; an
    order whose payments carry no count drops out. Each order counts once
    for every English category it has lines in, in its purchase month (a
    NULL purchase time forms its own month). Per category and month:
    orders, those paid in more than one instalment, their share and the
    mean instalment count. Where uptake is high, a credit offer pays off.
    """
    m = marketplace(spark, tables)
    plans = (m.order_payments.groupBy("order_id")
             .agg(F.max("payment_installments").alias("installments"))
             .where(F.col("installments").isNotNull()))
    order_products = (distinct_lines(m, "product_id").select("order_id", "product_id")
                      .distinct()
                      .join(m.order_headers.select(
                          "order_id", year_month().alias("year_month")), "order_id")
                      .join(plans, "order_id"))
    categories = translated_products(m).select("product_id", "product_category_name_english")
    order_categories = (order_products.join(categories, "product_id")
                        .select("order_id", "year_month", "installments",
                                "product_category_name_english")
                        .distinct())
    return (order_categories.groupBy("product_category_name_english", "year_month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("installments") > 1).alias("instalment_orders"),
                 F.avg("installments").alias("avg_installments"))
            .withColumn("instalment_share", ratio("instalment_orders", "orders"))
            .select("product_category_name_english", "year_month", "orders",
                    "instalment_orders", "instalment_share", "avg_installments")
            .orderBy(F.col("product_category_name_english").asc_nulls_last(),
                     F.col("year_month").asc_nulls_last()))
