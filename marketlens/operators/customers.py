"""Person-level reports: rankings, first orders, cohorts, retention, loyalty.

A person is ``customer_unique_id``; every order has its own customer record,
so one person may own many ``customer_id`` values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import (MICROS_PER_DAY, elapsed_micros, revenue_sum,
                                          year_month)
from marketlens.functions.ranking import (dense_rank_desc, previous_in_group,
                                          quantile_score, top_k, top_per_group)
from marketlens.plans.facts import (distinct_lines, first_order_times, in_english, order_category_lines,
                                    order_persons, person_revenue, person_totals)
from marketlens.session import work_path
from marketlens.sources import store
from marketlens.sources.tables import Marketplace, marketplace


def top_customers_by_orders(spark: SparkSession, tables: "str | Marketplace",
                            k: int = 10) -> DataFrame:
    """The ``k`` persons with most orders, ties by customer_unique_id."""
    m = marketplace(spark, tables)
    counts = person_totals(m).select("customer_unique_id", F.col("total_orders").alias("total_orders_by_id"))
    return top_k(counts, k, F.col("total_orders_by_id").desc(),
                 F.col("customer_unique_id").asc_nulls_last())


def customer_spend_rank(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Spending per person with a dense rank over all persons, highest first.

    Only persons with at least one line appear. NULL spending ranks first.
    The rank is computed without a single-task window (see
    :func:`~marketlens.functions.ranking.dense_rank_desc`).
    """
    m = marketplace(spark, tables)
    spend = person_revenue(m).withColumnRenamed("revenue", "total_spending")
    return dense_rank_desc(spend, "total_spending", "spending_rank")


def customer_first_order(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Each person's earliest purchase time, every status included."""
    return first_order_times(marketplace(spark, tables))


def multi_seller_category_customers(spark: SparkSession,
                                    tables: "str | Marketplace") -> DataFrame:
    """Person and English category pairs bought from more than one seller."""
    m = marketplace(spark, tables)
    bought = in_english(m, order_category_lines(m, "seller_id")).select(
        "order_id", "product_category_name_english", "seller_id")
    return (bought.join(order_persons(m).select("order_id", "customer_unique_id"), "order_id")
            .groupBy("customer_unique_id", "product_category_name_english")
            .agg(F.count_distinct("seller_id").alias("distinct_sellers_count"))
            .where(F.col("distinct_sellers_count") > 1)
            .orderBy(F.col("distinct_sellers_count").desc(), "customer_unique_id",
                     "product_category_name_english"))


def repeat_customer_seller_pairs(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Person and seller pairs with more than one distinct order together.

    (order, seller) pairs are made distinct first; an order belongs to one
    person, so counting pairs per (person, seller) counts distinct orders.
    """
    m = marketplace(spark, tables)
    pairs = distinct_lines(m, "seller_id").select("order_id", "seller_id").distinct()
    return (pairs.join(order_persons(m).select("order_id", "customer_unique_id"), "order_id")
            .groupBy("customer_unique_id", "seller_id")
            .agg(F.count(F.lit(1)).alias("total_orders"))
            .where(F.col("total_orders") > 1))


def new_customers_by_month(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Persons counted once, in the month of their first order."""
    m = marketplace(spark, tables)
    return (first_order_times(m).groupBy(year_month("first_order_date").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("new_customers_count")).orderBy("year_month"))


def new_customers_by_state_month(spark: SparkSession,
                                 tables: "str | Marketplace") -> DataFrame:
    """Persons counted in the month and state of their first order.

    The first order is the earliest purchase, ties to the smallest order_id;
    its customer record gives the state.
    """
    m = marketplace(spark, tables)
    return (person_totals(m).groupBy(year_month("first_order_date").alias("year_month"),
                                     F.col("first_state").alias("customer_state"))
            .agg(F.count(F.lit(1)).alias("new_customers_count"))
            .orderBy("year_month", F.col("customer_state").asc_nulls_last()))


def cohort_lifetime_value(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """All-time revenue of the persons acquired in each month (a total).

    A person's acquisition month is that of their earliest order, which need
    not have lines; all later revenue is credited to that month.
    """
    m = marketplace(spark, tables)
    buyers = person_totals(m).where(F.col("customer_unique_id").isNotNull() & (F.col("orders_with_lines") > 0))
    return (buyers.groupBy(year_month("first_order_date").alias("acquisition_month"))
            .agg(revenue_sum("revenue").alias("total_revenue"))
            .orderBy("acquisition_month"))


def customer_retention(spark: SparkSession, tables: "str | Marketplace",
                       days: int = 90) -> DataFrame:
    """Persons with an order, and the percentage whose second order came within
    ``days`` days of the first (inclusive), rounded half away from zero.

    A person's two earliest orders tell: they are enough, and Spark keeps no
    more than two rows per person and task before the shuffle, so a very large
    buyer does not inflate it. Persons with one order stay in the denominator.
    """
    m = marketplace(spark, tables)
    bought = F.col("order_purchase_timestamp")
    earliest = top_per_group(order_persons(m).select("customer_unique_id", bought), ["customer_unique_id"], 2,
                             [bought], "nth")
    persons = earliest.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"), (F.max(bought) - F.min(bought)).alias("apart"))
    soon = (F.col("orders") == 2) & (F.col("apart") <= F.make_dt_interval(F.lit(days)))
    summary = persons.agg(F.count(F.lit(1)).alias("total"), F.count_if(soon).alias("retained"))
    # Half-up rounding of 100 * retained / total to 2 places, in exact integers.
    hundredths = F.when(F.col("total") > 0,
                        F.expr("(20000 * retained + total) div (2 * total)"))
    return summary.select(
        F.col("total").alias("total_customers_with_orders"),
        (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")
        .alias("retention_rate_percentage"))


#: Fewest orders for each loyalty tier, highest tier first.
LOYALTY_TIERS = {"Platinum": 5, "Gold": 3, "Silver": 2, "Bronze": 1}


def loyalty_tier(orders: "F.Column") -> "F.Column":
    """The highest tier that a person's number of orders reaches."""
    return F.coalesce(*[F.when(orders >= least, tier) for tier, least in LOYALTY_TIERS.items()])


def loyalty_tiers(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Tier per ordering person: 1 order Bronze, 2 Silver, 3-4 Gold, 5+ Platinum."""
    m = marketplace(spark, tables)
    # order_id is the key of order_headers and customer_id that of customers,
    # so each joined row is a distinct order and a plain count suffices.
    counts = person_totals(m).select("customer_unique_id", "total_orders")
    return counts.withColumn("loyalty_tier", loyalty_tier(F.col("total_orders")))


def repeat_purchase_interval(spark: SparkSession, tables: "str | Marketplace",
                             accuracy: int = 10_000) -> DataFrame:
    """Days between a person's consecutive orders, per acquisition month.

    Orders of a person are taken in purchase order (ties by order_id); each
    order after the first contributes the fractional days since the one
    before. Per month of the persons' first orders: repeat_orders counts those
    gaps, repeat_persons the persons with at least one, mean_days their mean
    and p50_days / p90_days approximate quantiles (rank error at most
    n / accuracy). The predecessor is found without a per-person window, so a
    buyer with a large share of all orders is spread over many tasks.
    """
    m = marketplace(spark, tables)
    orders = order_persons(m).select("customer_unique_id", "order_id",
                                     "order_purchase_timestamp")
    with_prev = previous_in_group(orders, ["customer_unique_id"],
                                  ["order_purchase_timestamp", "order_id"],
                                  "order_purchase_timestamp", "previous_purchase")
    gaps = (with_prev.where(F.col("previous_purchase").isNotNull())
            .select("customer_unique_id",
                    elapsed_micros("previous_purchase", "order_purchase_timestamp")
                    .cast("decimal(20,0)").alias("gap_us")))
    cohorts = first_order_times(m).select(
        "customer_unique_id", year_month("first_order_date").alias("acquisition_month"))
    days = F.col("gap_us").cast("double") / MICROS_PER_DAY
    return (gaps.join(cohorts, "customer_unique_id")
            .groupBy("acquisition_month")
            .agg(F.count(F.lit(1)).alias("repeat_orders"),
                 F.count_distinct("customer_unique_id").alias("repeat_persons"),
                 (F.sum("gap_us").cast("double") / F.count(F.lit(1)) / MICROS_PER_DAY)
                 .alias("mean_days"),
                 F.percentile_approx(days, [0.5, 0.9], accuracy).alias("q"))
            .select("acquisition_month", "repeat_orders", "repeat_persons", "mean_days",
                    F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))
            .orderBy("acquisition_month"))


def customer_rfm_scores(spark: SparkSession, tables: "str | Marketplace", output: str | None = None) -> DataFrame:
    """How recently, how often and for how much every person bought.

    ``recency_score`` rates the latest purchase and ``spending_score`` the revenue
    of all orders from 1 to 5 against all persons: 5 means that at least four
    fifths have a strictly smaller value. Equal values share a score, and unknown
    spending is below any other. The values behind the scores are stored at
    ``output``, one row per person.
    """
    m = marketplace(spark, tables)
    bought = order_persons(m).groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("latest_purchase"), F.count("order_id").alias("total_orders"))
    persons = store.replace_table(spark, bought.join(person_revenue(m), "customer_unique_id", "left"),
                                  output or work_path(spark, "rfm_values", unique=True))
    return persons.select("customer_unique_id", quantile_score(persons, "latest_purchase").alias("recency_score"),
                          loyalty_tier(F.col("total_orders")).alias("loyalty_tier"),
                          quantile_score(persons, "revenue").alias("spending_score"))
