"""Streaming jobs: review deduplication, monthly revenue, orders by status and
new customers by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlens.functions.columns import line_revenue, revenue_sum, year_month
from marketlens.plans.facts import deduplicated_reviews, upsert_reviews
from marketlens.sources import segments, store
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import read_table_file
from marketlens.streaming.common import looked_up, read_stream, run, versioned_sink


def stream_review_dedup(spark: SparkSession, source: str, stored: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the stored clean review table equal to the earliest row per id.

    Every micro-batch is stored as a small segment and merged under the cleaning
    rule, so a late row that wins replaces the stored one, whatever the arrival
    order or batch sizes. Read the table with
    :func:`marketlens.plans.jobs.merged_reviews`.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        segments.add_change(spark, stored, deduplicated_reviews(batch), upsert_reviews, batch_id + 1)

    stream = read_stream(spark, source, "order_reviews", max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def stream_monthly_revenue(spark: SparkSession, source: str, tables: str, stored: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Revenue per purchase month while item lines arrive.

    Copies of one (order_id, order_item_id) count once even when they arrive
    apart: the seen keys live in the state store. Late lines update old months,
    and lines that arrive before their order wait for it in the stored table.
    Read the result with :func:`streamed_monthly_revenue`.
    """
    lines = (read_stream(spark, source, "order_items", max_files_per_trigger)
             .dropDuplicates(["order_id", "order_item_id"]))

    def add(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        arrived = batch.groupBy("order_id").agg(revenue_sum(line_revenue()).alias("revenue"))
        return looked_up(previous, arrived, _order_months(spark, tables), revenue_sum("revenue"))

    return run(lines.writeStream.foreachBatch(versioned_sink(spark, stored, add)),
               checkpoint, available_now)


def _order_months(spark: SparkSession, tables: str) -> DataFrame:
    return read_table_file(spark, f"{tables.rstrip('/')}/order_headers.parquet",
                           "order_headers").select("order_id", year_month().alias("year_month"))


def streamed_monthly_revenue(spark: SparkSession, tables: str, stored: str) -> DataFrame:
    """Revenue per month of all lines that the stream has stored, with the
    orders known by now."""
    return (looked_up(store.read_table(spark, stored), None, _order_months(spark, tables),
                      revenue_sum("revenue"))
            .where(F.col("order_id").isNull())
            .select("year_month", F.col("revenue").alias("total_revenue_per_month")))


def stream_orders_by_status(spark: SparkSession, source: str, stored: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Order counts per status while orders arrive; the NULL status counts 0."""
    counts = (read_stream(spark, source, "order_headers", max_files_per_trigger)
              .groupBy("order_status").agg(F.count("order_status").alias("status_count")))

    def replace(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        return batch

    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(versioned_sink(spark, stored, replace)))
    return run(writer, checkpoint, available_now)


def stream_new_customers_by_month(spark: SparkSession, source: str, stored: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None,
                                  available_now: bool = True) -> StreamingQuery:
    """Each person's earliest order while orders arrive.

    The first order of each customer record is stored, a segment per batch; a
    late, earlier order thus moves the person to its month, and orders may
    arrive before their customer record. Read the counts with
    :func:`streamed_new_customers_by_month`.
    """
    orders = read_stream(spark, source, "order_headers", max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        segments.add_change(spark, stored, _first_orders(batch), _earliest, batch_id + 1)

    return run(orders.writeStream.foreachBatch(add), checkpoint, available_now)


def _first_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(F.min("order_purchase_timestamp").alias("order_purchase_timestamp"))


def _earliest(table: DataFrame, changes: DataFrame) -> DataFrame:
    return _first_orders(table.unionByName(changes))


def _persons(spark: SparkSession, tables: str) -> DataFrame:
    return read_table_file(spark, f"{tables.rstrip('/')}/customers.parquet",
                           "customers").select("customer_id", "customer_unique_id")


def streamed_new_customers_by_month(spark: SparkSession, tables: str, stored: str) -> DataFrame:
    """Persons by month of their first order among all orders that the stream
    has stored, with the customer records known by now."""
    columns = StructType([f for f in SCHEMAS["order_headers"] if f.name in ("customer_id", "order_purchase_timestamp")])
    return (segments.open_merged(spark, stored, columns, _earliest).join(_persons(spark, tables), "customer_id")
            .groupBy("customer_unique_id").agg(F.min("order_purchase_timestamp").alias("first_order_date"))
            .groupBy(year_month("first_order_date").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("new_customers_count")))
