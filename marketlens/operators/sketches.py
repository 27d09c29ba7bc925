"""Approximate reports for when exact answers cost more than they are worth.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary
that Spark merges across tasks, so neither ever gathers a group's values in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import elapsed_days, year_month
from marketlens.operators.fulfilment import DELIVERED, PURCHASED
from marketlens.plans.facts import distinct_lines, order_persons
from marketlens.sources.tables import Marketplace, marketplace


def approx_distinct_buyers_by_month(spark: SparkSession, tables: "str | Marketplace",
                                    relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buying persons per purchase month (every status).

    With a relative error of 1% Spark keeps 2^14 registers per month, a
    standard error of about 0.8%, so a 3% deviation is a 3.7-sigma event;
    only the sketches (about 16 KiB per month and task) are shuffled.
    """
    m = marketplace(spark, tables)
    return (order_persons(m).groupBy(year_month().alias("year_month"))
            .agg(F.approx_count_distinct("customer_unique_id", relative_error)
                 .cast("double").alias("buyers_estimate"))
            .orderBy("year_month"))


def delivery_days_quantiles(spark: SparkSession, tables: "str | Marketplace",
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state.

    The returned values' ranks lie within n / accuracy of the exact ranks.
    """
    m = marketplace(spark, tables)
    days = elapsed_days(PURCHASED, DELIVERED)
    return (order_persons(m).where(F.col(DELIVERED).isNotNull())
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.percentile_approx(days, [0.5, 0.9], accuracy).alias("q"))
            .select("customer_state", "delivered", F.col("q")[0].alias("p50_days"),
                    F.col("q")[1].alias("p90_days"))
            .orderBy(F.col("customer_state").asc_nulls_last()))


def heavy_hitter_products(spark: SparkSession, tables: "str | Marketplace",
                          share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all item lines.

    Line counts per product come from an ordinary map-side combined
    aggregate, so the estimate is exact; the total is a scalar subquery over
    those counts rather than a second pass over the lines.
    """
    m = marketplace(spark, tables)
    counts = (distinct_lines(m, "product_id").groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("n")))
    total = counts.select(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= F.lit(share) * total)
            .select("product_id", F.col("n").cast("double").alias("lines_estimate"))
            .orderBy(F.col("lines_estimate").desc(), "product_id"))
