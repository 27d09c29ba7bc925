"""What will be sold in the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.facts import distinct_lines, translated_products
from marketlens.sources.tables import Marketplace, marketplace


def category_demand_forecast(spark: SparkSession, tables: "str | Marketplace", start: str = "2018-04-01",
                             months: int = 6, history: int = 12) -> DataFrame:
    """Item lines that each English category is expected to sell in each of ``months`` months from ``start``.

    Only lines purchased before ``start``, the first day of a month, are used.
    Single categories sell too little to show a trend of their own, so all
    sales of the last ``history`` months give the growth and a category takes
    its share of them. With fewer than half of these months on record the mean
    is carried on. A category that sold nothing in them is expected to sell nothing.
    """
    m = marketplace(spark, tables)
    first = dt.date.fromisoformat(start)
    bought, category = F.col("order_purchase_timestamp"), "product_category_name_english"
    offset = (F.year(bought) - first.year) * 12 + F.month(bought) - first.month
    past = m.order_headers.where(bought < F.lit(start).cast("timestamp_ntz")).select("order_id", offset.alias("month"))
    sold = (distinct_lines(m, "product_id").join(past, "order_id")
            .join(translated_products(m).select("product_id", category), "product_id")
            .groupBy(category, "month").agg(F.count(F.lit(1)).alias("n")))
    totals = sold.where(F.col("month") >= -history).groupBy("month").agg(F.sum("n").alias("n"))
    known, total, slope, level = totals.agg(
        F.count(F.lit(1)), F.sum("n"), F.regr_slope(F.ln("n"), F.col("month")),
        F.regr_intercept(F.ln("n"), F.col("month"))).first()
    trend = known >= max(2, history / 2)
    ahead = F.explode(F.array(*[
        F.struct(F.lit(f"{first.year + (first.month - 1 + i) // 12}-{(first.month - 1 + i) % 12 + 1:02}").alias("year_month"),
                 (F.exp(F.lit(level + slope * i)) if trend else F.lit((total or 0) / max(known, 1))).alias("all_lines"))
        for i in range(months)])).alias("ahead")
    recent = F.coalesce(F.sum(F.when(F.col("month") >= -history, F.col("n"))), F.lit(0))
    return (sold.groupBy(category).agg((recent / F.lit(float(total or 1))).alias("share")).select(category, "share", ahead)
            .select(category, "ahead.year_month", (F.col("share") * F.col("ahead.all_lines")).alias("forecast_lines")))
