"""Batch jobs that write tables: typed loading, review cleaning, incremental
review merging and publishing every report.

Every table is written through :mod:`marketlens.sources.store`, so a job that
stops part way leaves readers on the previous complete contents and a re-run
ends with exactly one copy of each output. Later steps read the written
tables back, which also cuts the lineage a failed task would otherwise have
to recompute.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.operators.fulfilment import seller_deliveries
from marketlens.operators.sales import city_sales, monthly_sales
from marketlens.plans.catalog import PUBLISHED_REPORTS
from marketlens.plans.facts import (REVIEW_COLUMNS, clean_reviews, deduplicated_reviews, order_categories,
                                    order_persons, person_payment_types, person_totals, product_review_sums,
                                    seller_category_revenue, upsert_reviews)
from marketlens.session import work_path
from marketlens.sources import segments, store
from marketlens.sources.schemas import SCHEMAS, TABLES
from marketlens.sources.staging import stage_raw_reviews
from marketlens.sources.tables import Marketplace, read_table_file, table_path


#: Storage key of each large table: items, orders and payments meet on
#: order_id; customers are joined by customer_id; reviews are cleaned per
#: review_id; products are joined by product_id.
BUCKET_KEYS = {"order_items": "order_id", "order_headers": "order_id",
               "order_payments": "order_id", "customers": "customer_id",
               "order_reviews": "review_id", "products": "product_id"}


def _count(df: DataFrame):
    return df.select(F.count(F.lit(1))).scalar()


def bucket_count(table_bytes: int, bucket_bytes: int) -> int:
    """Buckets for a table of ``table_bytes``; Spark allows 100,000 at most."""
    return min(100_000, max(1, -(-table_bytes // bucket_bytes)))


def load_marketplace_tables(spark: SparkSession, tables: str, output: str | None = None,
                            fmt: str = "parquet", parallel_jobs: int = 4, bucketed: bool = True,
                            buckets: int | None = None,
                            bucket_bytes: int = 128 << 20) -> DataFrame:
    """Read the nine raw tables under their declared schemas and store each as
    a typed table below ``output``; report rows read and rows written.

    Rows are written unchanged: repeats and NULLs are kept and nothing is
    deduplicated. rows_written counts the stored table read back. With
    ``bucketed`` the large tables are stored in hash buckets of the key most
    reports join or group on (see :data:`BUCKET_KEYS`), so reports over the
    stored tables skip those shuffles. Tables with the same key get the same
    number of ``buckets``; by default, as many as keep the buckets of the
    largest of them near ``bucket_bytes`` of input.
    """
    output = output or work_path(spark, "typed_tables", unique=True)
    suffix = "parquet" if fmt == "parquet" else fmt

    def path(t: str) -> str:
        return f"{tables.rstrip('/')}/{t}.{suffix}"

    counts = {key: buckets or bucket_count(
        max(store.stored_bytes(spark, path(t)) for t, k in BUCKET_KEYS.items() if k == key), bucket_bytes)
        for key in (set(BUCKET_KEYS.values()) if bucketed else ())}

    def load(t: str) -> DataFrame:
        source = read_table_file(spark, path(t), t, fmt)
        key = BUCKET_KEYS.get(t) if bucketed else None
        written = store.replace_table(spark, source, f"{output}/{t}", bucket_by=key,
                                      buckets=counts.get(key))
        return (source.agg(F.count(F.lit(1)).alias("rows_read"))
                .select(F.lit(t).alias("table_name"), "rows_read",
                        _count(written).alias("rows_written")))

    # The nine writes are independent Spark jobs; running a few at once keeps
    # the small tables from leaving the cluster idle.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        rows = list(pool.map(load, TABLES))
    return reduce(DataFrame.unionByName, rows)


def open_typed_tables(spark: SparkSession, output: str) -> Marketplace:
    """The nine tables as stored by :func:`load_marketplace_tables`."""
    layout = {}
    for t in TABLES:
        spec = store.bucketing(spark, f"{output}/{t}")
        if spec:
            layout[t] = spec[0]
    return Marketplace(**{t: store.read_table(spark, f"{output}/{t}", SCHEMAS[t])
                          for t in TABLES}, bucketed_by=layout)


def reload_table(spark: SparkSession, replacement: DataFrame, stored: str) -> DataFrame:
    """Replace a stored table's contents with ``replacement`` atomically.

    Readers see either the complete old or the complete new rows; re-running
    after a stop ends in the same contents. Returns the table read back.
    """
    return store.replace_table(spark, replacement, stored)


def review_cleanup(spark: SparkSession, tables: "str | Marketplace",
                   output: str | None = None) -> DataFrame:
    """Stage raw reviews, keep the earliest row per review_id, store the clean
    table and verify that no review_id occurs twice in what was stored.

    Raises when the stored table repeats an id. Returns the stored table.
    """
    raw = (tables.order_reviews if isinstance(tables, Marketplace)
           else read_table_file(spark, table_path(tables, "order_reviews"), "order_reviews"))
    text_only = all(isinstance(f.dataType, StringType) for f in raw.schema.fields)
    staged = stage_raw_reviews(raw, view_name=None) if text_only else raw.select(*REVIEW_COLUMNS)
    output = output or work_path(spark, "clean_reviews", unique=True)
    clean = store.replace_table(spark, deduplicated_reviews(staged), output)
    repeated = clean.groupBy("review_id").count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        raise RuntimeError(f"review cleanup left repeated review ids in {output}")
    return clean


def merge_review_batch(spark: SparkSession, stored: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw reviews into the stored clean review table.

    An incoming row replaces a stored one only if it wins under the cleaning
    rule (earliest creation, then answer time, NULLs last, then the smallest
    order_id, score, title, message). The batch is stored as a segment of its
    own size; see :mod:`marketlens.sources.segments`. Merging a batch again, or
    after a stop, changes nothing. Returns the merged table.
    """
    segments.add_change(spark, stored, deduplicated_reviews(batch), upsert_reviews)
    return merged_reviews(spark, stored)


def merged_reviews(spark: SparkSession, stored: str) -> DataFrame:
    """The clean review table with every batch merged so far."""
    return segments.open_merged(spark, stored, SCHEMAS["order_reviews"], upsert_reviews)


#: Facts per order that several published reports read, with the columns they need.
ORDER_FACTS = {
    order_persons: ["order_id", "customer_unique_id", "customer_city", "customer_state", "order_purchase_timestamp",
                    "order_delivered_customer_date", "order_estimated_delivery_date"],
    clean_reviews: ["order_id", "review_score", "review_creation_date"],
    order_categories: ["order_id", "seller_id", "product_category_name", "n_lines", "revenue"],
}
#: Totals per person, product, seller, city or month that several published reports read.
TOTAL_FACTS = (person_totals, person_payment_types, product_review_sums, city_sales, monthly_sales, seller_deliveries,
               seller_category_revenue)


def store_facts(spark: SparkSession, m: Marketplace, output: str, buckets: int,
                parallel_jobs: int = 4) -> Marketplace:
    """Store what several published reports compute alike, and return the tables with it.

    Facts per order are stored in the same ``buckets`` of order_id as the item
    lines, so the reports join them without a shuffle.
    """
    def per_order(fact):
        return fact.__name__, store.replace_table(spark, fact(m).select(*ORDER_FACTS[fact]), f"{output}/{fact.__name__}",
                                                  bucket_by="order_id", buckets=buckets)

    def total(fact):
        return fact.__name__, store.replace_table(spark, fact(m), f"{output}/{fact.__name__}")

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        m = m.with_facts(dict(pool.map(per_order, ORDER_FACTS)))
        return m.with_facts(dict(pool.map(total, TOTAL_FACTS)))


def publish_marketplace_reports(spark: SparkSession, tables: str, output: str | None = None,
                                parallel_jobs: int = 4) -> DataFrame:
    """Load the raw tables, clean reviews, then compute and store every report.

    Joins and totals that several reports share are stored once, below
    ``output/facts``. Each report is stored in its own folder ``output/reports/<name>``;
    reports run as concurrent Spark jobs so small ones do not leave the
    cluster idle. Returns one row per report with the stored row count.
    """
    output = output or work_path(spark, "published", unique=True)
    # The tables are stored by the call; only its row counts would be worked out later.
    load_marketplace_tables(spark, tables, f"{output}/tables")
    m = open_typed_tables(spark, f"{output}/tables")
    clean = review_cleanup(spark, m, f"{output}/clean_reviews")
    _, buckets = store.bucketing(spark, f"{output}/tables/order_items")
    m = store_facts(spark, m.replace(clean_reviews=clean), f"{output}/facts", buckets, parallel_jobs)

    def publish(item):
        name, report = item
        return name, store.replace_table(spark, report(spark, m), f"{output}/reports/{name}")

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        written = list(pool.map(publish, PUBLISHED_REPORTS.items()))
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("report_name"), "row_count") for name, df in written]
    return reduce(DataFrame.unionByName, counts)
