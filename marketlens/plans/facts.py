"""Intermediate facts shared by many reports.

Each function returns a lazy DataFrame; reports combine them, and Catalyst
prunes every column a report does not read.

Two shapes recur and are pre-aggregated here:

* Revenue is summed per order before any join, so joins carry one row per
  order instead of one per line, and "distinct orders with lines" becomes a
  plain count.
* Reviews are summed per order (pairs, scored pairs, score total) before they
  meet item lines, so the line x review many-to-many join is never expanded:
  a mean over line-review pairs is sum(lines * score_sum) / sum(lines * scored).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import line_revenue, nulls_last_key, revenue_sum
from marketlens.functions.ranking import first_per_group
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import Marketplace

ITEM_KEY = ["order_id", "order_item_id"]
REVIEW_COLUMNS = [f.name for f in SCHEMAS["order_reviews"].fields]
REVIEW_ORDER = ["review_creation_date", "review_answer_timestamp", "order_id",
                "review_score", "review_comment_title", "review_comment_message"]


def storable(fact: Callable[[Marketplace], DataFrame]) -> Callable[[Marketplace], DataFrame]:
    """A fact that a job with many reports can store once: it is read from the
    bundle when that carries it, and computed otherwise."""
    @wraps(fact)
    def stored_or_computed(m: Marketplace) -> DataFrame:
        stored = m.facts.get(fact.__name__)
        return fact(m) if stored is None else stored
    return stored_or_computed


def distinct_lines(m: Marketplace, *columns: str) -> DataFrame:
    """Item lines with exact repeated rows counted once.

    Rows that agree on (order_id, order_item_id) are copies of each other, so
    a distinct over the key plus just the ``columns`` a report reads (all
    columns when none are named) keeps one row per line and shuffles nothing
    else. The distinct is a plain hash aggregate.

    The lines are hash partitioned by order_id for the deduplication (or read
    that way, when stored bucketed by order_id). That partitioning also
    satisfies every later aggregation keyed by order (per order, per order
    and seller, per order and product) and the join with order_headers, so
    those steps add no shuffle of the largest table.
    """
    wanted = list(columns) or [c for c in m.order_items.columns if c not in ITEM_KEY]
    keep = ITEM_KEY + [c for c in wanted if c not in ITEM_KEY]
    lines = m.order_items.select(*keep)
    if m.bucketed_by.get("order_items") != "order_id":
        lines = lines.repartition("order_id")
    return lines.distinct()


def line_combinations(m: Marketplace, *columns: str) -> DataFrame:
    """Distinct combinations of item line columns without order_id (say seller
    and product).

    Repeated copies of a line cannot add a combination, so no line
    deduplication is needed: the distinct is aggregated partially in each
    task before its own shuffle. Combinations that include order_id are
    better taken from :func:`distinct_lines`, whose order partitioning later
    joins on order_id reuse.
    """
    return m.order_items.select(*columns).distinct()


def order_revenue(m: Marketplace) -> DataFrame:
    """One row per order with lines: revenue (NULL-skipping sum) and line count."""
    return (distinct_lines(m, "price", "freight_value").groupBy("order_id")
            .agg(F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines")))


@storable
def order_persons(m: Marketplace) -> DataFrame:
    """Orders joined to their customer record; the person is customer_unique_id."""
    return m.order_headers.join(m.customers, "customer_id", "inner")


def deduplicated_reviews(reviews: DataFrame) -> DataFrame:
    """One review per review_id: earliest creation, then answer time, NULLs last.

    Remaining ties go to the smallest order_id, score, title and message, so
    the result is deterministic; exact copies are interchangeable. The
    winner is a ``min`` over a struct, combined on the map side, so an id
    repeated on a large share of the rows is no harder than any other.
    """
    return first_per_group(reviews, ["review_id"], REVIEW_ORDER).select(*REVIEW_COLUMNS)


def upsert_reviews(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The clean review table after merging ``batch`` (raw rows) into ``stored``.

    Only stored rows whose review_id occurs in the batch compete with the
    batch's rows under the cleaning rule; every other stored row passes
    through an anti join. When the batch is small, adaptive execution
    broadcasts its ids and the stored table is filtered without a shuffle.
    """
    batch = batch.select(*REVIEW_COLUMNS)
    ids = batch.select("review_id").distinct()
    untouched = stored.select(*REVIEW_COLUMNS).join(ids, "review_id", "left_anti")
    touched = stored.select(*REVIEW_COLUMNS).join(ids, "review_id", "left_semi")
    return untouched.unionByName(deduplicated_reviews(touched.unionByName(batch)))


REVIEW_FACT_COLUMNS = ["review_id", "order_id", "review_score", "review_creation_date",
                       "review_answer_timestamp"]


@storable
def clean_reviews(m: Marketplace) -> DataFrame:
    """The cleaned reviews without their text, for reports.

    Title and message only break ties between rows that already agree on
    creation date, answer time, order_id and score, so ranking by those four
    keys alone keeps the same values in every column returned here while the
    (possibly very long) texts never enter the shuffle. The stored clean
    table is used when the bundle carries one.
    """
    if m.clean_reviews is not None:
        return m.clean_reviews.select(*REVIEW_FACT_COLUMNS)
    winners = first_per_group(m.order_reviews, ["review_id"], REVIEW_ORDER[:4])
    return winners.select(*REVIEW_FACT_COLUMNS)


def order_review_totals(reviews: DataFrame) -> DataFrame:
    """Per order: review rows, scored rows and the sum of their scores."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("review_score").alias("scored_rows"),
        F.sum("review_score").alias("score_sum"))


def first_order_times(m: Marketplace) -> DataFrame:
    """Each person's earliest purchase time over all their orders."""
    return person_totals(m).select("customer_unique_id", "first_order_date")


@storable
def person_totals(m: Marketplace) -> DataFrame:
    """Per ordering person: time and customer state of the first order (ties to the
    smallest order_id), orders, orders with lines, and revenue.

    Spark leaves out what a report does not select, the item lines included.
    """
    bought = "order_purchase_timestamp"
    return (order_persons(m).join(order_revenue(m), "order_id", "left").groupBy("customer_unique_id")
            .agg(F.min(bought).alias("first_order_date"),
                 F.min(nulls_last_key(bought, "order_id", "customer_state")).getField("v2").alias("first_state"),
                 F.count("order_id").alias("total_orders"),
                 F.count("lines").alias("orders_with_lines"),
                 revenue_sum("revenue").alias("revenue")))


def translated_products(m: Marketplace) -> DataFrame:
    """Products whose raw category has an English name.

    The translation table has a fixed, small number of rows (one per
    category), so it is broadcast.
    """
    return in_english(m, m.products)


def in_english(m: Marketplace, categorised: DataFrame) -> DataFrame:
    """Rows whose ``product_category_name`` has an English name, with that name."""
    return categorised.join(F.broadcast(m.category_translation), "product_category_name")


@storable
def order_categories(m: Marketplace) -> DataFrame:
    """What each order holds by seller and raw category: lines and revenue.

    Lines are summed per order, seller and product before they meet the
    products, so a category has a row for each of its products in the order.
    Lines of unknown products drop out.
    """
    sold = (distinct_lines(m, "product_id", "seller_id", "price", "freight_value")
            .groupBy("order_id", "seller_id", "product_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(line_revenue()).alias("revenue")))
    return (sold.join(m.products.select("product_id", "product_category_name"), "product_id")
            .select("order_id", "seller_id", "product_category_name", "n_lines", "revenue"))


def order_category_lines(m: Marketplace, *dims: str) -> DataFrame:
    """Lines (``n_lines``) by order, raw category and item line columns ``dims``, in parts to be summed."""
    if order_categories.__name__ in m.facts:
        sold = order_categories(m)
    else:
        sold = (distinct_lines(m, "product_id", *dims).groupBy("order_id", "product_id", *dims)
                .agg(F.count(F.lit(1)).alias("n_lines"))
                .join(m.products.select("product_id", "product_category_name"), "product_id"))
    return sold.select("order_id", *dims, "product_category_name", "n_lines")


@storable
def seller_category_revenue(m: Marketplace) -> DataFrame:
    """Revenue per seller and raw category (NULL included) of what they sold."""
    return (order_categories(m).groupBy("seller_id", "product_category_name")
            .agg(revenue_sum("revenue").alias("revenue")))


def category_revenue(m: Marketplace, *dims: str) -> DataFrame:
    """Revenue by raw category and, if ``dims`` names it, seller_id, in parts to be summed.

    Without stored :func:`seller_category_revenue` the lines are summed per
    product, which leaves fewer rows for the join than orders do.
    """
    if seller_category_revenue.__name__ in m.facts:
        sold = seller_category_revenue(m)
    else:
        sold = (distinct_lines(m, "product_id", *dims, "price", "freight_value").groupBy("product_id", *dims)
                .agg(F.sum(line_revenue()).alias("revenue"))
                .join(m.products.select("product_id", "product_category_name"), "product_id"))
    return sold.select(*dims, "product_category_name", "revenue")


def seller_categories(m: Marketplace) -> DataFrame:
    """Sellers with the raw categories (NULL included) of what they sold; pairs may repeat."""
    if seller_category_revenue.__name__ in m.facts:
        sold = seller_category_revenue(m)
    else:
        sold = line_combinations(m, "seller_id", "product_id").join(
            m.products.select("product_id", "product_category_name"), "product_id")
    return sold.select("seller_id", "product_category_name")


def person_revenue(m: Marketplace) -> DataFrame:
    """Revenue per person over all their orders with lines (column ``revenue``)."""
    return person_totals(m).where(F.col("orders_with_lines") > 0).select("customer_unique_id", "revenue")


@storable
def person_payment_types(m: Marketplace) -> DataFrame:
    """Distinct non-NULL payment types per person over all their orders
    (column ``n_types``); (order, type) pairs are made distinct first."""
    types = m.order_payments.select("order_id", "payment_type").distinct()
    return (types.join(order_persons(m).select("order_id", "customer_unique_id"), "order_id")
            .groupBy("customer_unique_id")
            .agg(F.count_distinct("payment_type").alias("n_types")))


def line_review_sums(m: Marketplace, lines: DataFrame, *dims: str) -> DataFrame:
    """Per ``dims``: line-review pairs, scored pairs and their score total.

    Lines are counted per (order, dims) first and meet one row of review
    totals per order, so the pairs are counted without being built.
    """
    return counted_review_sums(m, lines.groupBy("order_id", *dims).agg(F.count(F.lit(1)).alias("n_lines")), *dims)


@storable
def product_review_sums(m: Marketplace) -> DataFrame:
    """:func:`line_review_sums` of all lines per product."""
    return line_review_sums(m, distinct_lines(m, "product_id"), "product_id")


def counted_review_sums(m: Marketplace, counted: DataFrame, *dims: str) -> DataFrame:
    """:func:`line_review_sums` of lines already counted per order, as ``n_lines``."""
    totals = order_review_totals(clean_reviews(m))
    return (counted.join(totals, "order_id")
            .groupBy(*dims)
            .agg(F.sum(F.col("n_lines") * F.col("review_rows")).alias("pairs"),
                 F.sum(F.col("n_lines") * F.col("scored_rows")).alias("scored"),
                 F.sum(F.col("n_lines") * F.col("score_sum")).alias("score_total")))
