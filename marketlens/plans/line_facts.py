"""One wide table of item lines for analysts' own queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import elapsed_days, line_revenue, ratio, year_month
from marketlens.functions.lookups import with_lookup
from marketlens.plans.facts import ITEM_KEY, clean_reviews, distinct_lines, order_review_totals
from marketlens.session import work_path
from marketlens.sources import store
from marketlens.sources.tables import Marketplace, marketplace

COLUMNS = ["order_id", "order_item_id", "year_month", "order_status", "customer_unique_id", "customer_state",
           "seller_id", "seller_state", "product_id", "product_category_name_english", "price", "freight_value",
           "revenue", "delivery_days", "late", "avg_review_score"]


def order_facts(m: Marketplace) -> DataFrame:
    """What lines take from their order: month, status, buyer, delivery and review score."""
    delivered = F.col("order_delivered_customer_date")
    buyers = m.customers.select("customer_id", "customer_unique_id", "customer_state")
    scores = order_review_totals(clean_reviews(m)).select(
        "order_id", ratio("score_sum", "scored_rows").alias("avg_review_score"))
    return (m.order_headers.join(buyers, "customer_id", "left")
            .select("order_id", year_month().alias("year_month"), "order_status", "customer_unique_id",
                    "customer_state", elapsed_days("order_purchase_timestamp", delivered).alias("delivery_days"),
                    (delivered > F.col("order_estimated_delivery_date")).alias("late"))
            .join(scores, "order_id", "full"))


def line_facts(m: Marketplace) -> DataFrame:
    """One row per distinct item line with all :data:`COLUMNS`; none drops out.

    Everything known per order is put together first and meets the lines once,
    on the partitioning that also removes their copies.
    """
    lines = (distinct_lines(m, "product_id", "seller_id", "price", "freight_value")
             .withColumn("revenue", line_revenue()).join(order_facts(m), "order_id", "left"))
    categories = m.products.join(F.broadcast(m.category_translation), "product_category_name")
    with_seller = with_lookup(lines, m.sellers, "seller_id", ["seller_state"], ITEM_KEY)
    return with_lookup(with_seller, categories, "product_id", ["product_category_name_english"], ITEM_KEY
                       ).select(*COLUMNS)


def sales_line_facts(spark: SparkSession, tables: "str | Marketplace", output: str | None = None) -> DataFrame:
    """Write the wide table of item lines, split by purchase month, and open it.

    Columns of an unknown order, buyer, seller, product or category are NULL. A
    query over some months reads only their folders; months are written in
    files of even size, however different their sales are.
    """
    facts = line_facts(marketplace(spark, tables))
    output = output or work_path(spark, "sales_line_facts", unique=True)
    store.replace_table(spark, facts.hint("rebalance", F.col("year_month")), output, partition_by=["year_month"])
    return store.read_table(spark, output, facts.schema).select(*COLUMNS)
