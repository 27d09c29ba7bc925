"""Delivery, lateness and cancellation reports.

Durations are exact microsecond differences of the timestamps, summed as
decimals (a sum of microseconds overflows 64 bits at scale) and turned into
fractional days or hours at the end. Lateness compares full timestamps, so
noon on the estimated day is late against a midnight estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (MICROS_PER_DAY, MICROS_PER_HOUR, elapsed_micros, ratio,
                                          year_month)
from marketlens.functions.ranking import top_k
from marketlens.plans.facts import distinct_lines, order_persons, storable
from marketlens.sources.tables import Marketplace, marketplace

DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
PURCHASED = "order_purchase_timestamp"


def delivery_micros(start: str = PURCHASED, end: str = DELIVERED) -> Column:
    """Exact microseconds between two order timestamps, as a summable decimal."""
    return elapsed_micros(start, end).cast("decimal(20,0)")


def mean_days(micros: "str | Column", weight: "str | Column | None" = None) -> Column:
    """Mean of a microsecond column in fractional days (optionally weighted)."""
    c = F.col(micros) if isinstance(micros, str) else micros
    if weight is None:
        return ratio(F.sum(c), F.count(c)) / MICROS_PER_DAY
    w = F.col(weight) if isinstance(weight, str) else weight
    return ratio(F.sum(c * w), F.sum(F.when(c.isNotNull(), w))) / MICROS_PER_DAY


def is_late() -> Column:
    """Delivered strictly after the estimate (NULL delivery is not late)."""
    return F.coalesce(F.col(DELIVERED) > F.col(ESTIMATED), F.lit(False))


def product_cancellation_rate(spark: SparkSession, tables: "str | Marketplace", k: int = 5,
                              min_orders: int = 50) -> DataFrame:
    """Products with the highest cancelled-line rate among those in at least
    ``min_orders`` distinct orders.

    The numerator counts lines of orders with status exactly 'canceled' and
    the denominator distinct orders, so the rate can exceed 1. Top ``k``, ties
    by product_id.
    """
    m = marketplace(spark, tables)
    per_order = distinct_lines(m, "product_id").groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_lines"))
    status = m.order_headers.select("order_id", "order_status")
    stats = (per_order.join(status, "order_id")
             .groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("total_orders"),
                  F.coalesce(F.sum(F.when(F.col("order_status") == "canceled", F.col("n_lines"))),
                             F.lit(0)).alias("canceled_orders"))
             .where(F.col("total_orders") >= min_orders)
             .withColumn("cancellation_rate", ratio("canceled_orders", "total_orders")))
    return top_k(stats, k, F.col("cancellation_rate").desc_nulls_first(), F.col("product_id"))


def delivery_vs_estimate_by_state(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Mean days between actual and estimated delivery per customer state,
    rounded half away from zero to 2 places; negative means early."""
    m = marketplace(spark, tables)
    gaps = (order_persons(m).where(F.col(DELIVERED).isNotNull())
            .groupBy("customer_state")
            .agg(F.sum(delivery_micros(ESTIMATED, DELIVERED)).alias("s"),
                 F.count(F.lit(1)).alias("n")))
    # Exact half-up rounding of s / (n * micros per day) to hundredths.
    d = "(cast(n as decimal(20,0)) * 86400000000)"
    hundredths = F.expr(f"sign(s) * ((200 * abs(s) + {d}) div (2 * {d}))")
    return (gaps.select("customer_state",
                        (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")
                        .alias("average_days_between"))
            .orderBy(F.col("average_days_between").desc_nulls_first(),
                     F.col("customer_state").asc_nulls_last()))


def delivery_time_by_weekday(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Mean days from purchase to delivery per purchase weekday, Sunday first.

    Day names are English, right-padded with spaces to nine characters.
    """
    m = marketplace(spark, tables)
    delivered = m.order_headers.where(F.col(DELIVERED).isNotNull())
    return (delivered.groupBy(F.dayofweek(PURCHASED).alias("dow"),
                              F.rpad(F.date_format(PURCHASED, "EEEE"), 9, " ")
                              .alias("weekday_of_purchase"))
            .agg(mean_days(delivery_micros()).alias("avg_delivery_time_days"))
            .orderBy("dow").select("weekday_of_purchase", "avg_delivery_time_days"))


def _seller_delivery(m: Marketplace) -> DataFrame:
    """Per (order, seller) line counts joined to the order's timestamps.

    Lines are partitioned by order already, so both steps avoid a shuffle of
    the lines.
    """
    per_order = distinct_lines(m, "seller_id").groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n_lines"))
    times = m.order_headers.select("order_id", PURCHASED, DELIVERED, ESTIMATED)
    return per_order.join(times, "order_id")


@storable
def seller_deliveries(m: Marketplace) -> DataFrame:
    """Per seller: lines, those delivered after the estimate, and the line-weighted
    mean days from purchase to delivery."""
    return (_seller_delivery(m).groupBy("seller_id")
            .agg(F.sum("n_lines").alias("total_orders"),
                 F.sum(F.when(is_late(), F.col("n_lines")).otherwise(0)).alias("late"),
                 mean_days(delivery_micros(), "n_lines").alias("avg_delivery_time_days")))


def seller_late_rate(spark: SparkSession, tables: "str | Marketplace",
                     min_items: int = 50) -> DataFrame:
    """Share of a seller's lines delivered after the estimate, for sellers with
    at least ``min_items`` lines; undelivered lines are not late."""
    m = marketplace(spark, tables)
    stats = seller_deliveries(m).where(F.col("total_orders") >= min_items)
    return (stats.select("seller_id", "total_orders",
                         ratio("late", "total_orders").alias("late_order_percentage"))
            .orderBy(F.col("late_order_percentage").desc(), "seller_id"))


def delivery_time_by_seller(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Line-weighted mean days from purchase to delivery per seller; sellers
    with no delivered line are dropped; slowest first."""
    m = marketplace(spark, tables)
    stats = (seller_deliveries(m).select("seller_id", "avg_delivery_time_days")
             .where(F.col("avg_delivery_time_days").isNotNull()))
    return stats.orderBy(F.col("avg_delivery_time_days").desc(), "seller_id")


#: Upper bounds (exclusive) of the product weight classes, in grams.
WEIGHT_CLASSES = (500, 2000, 10000)


def freight_by_product_size(spark: SparkSession, tables: "str | Marketplace",
                            weight_classes: tuple[int, ...] = WEIGHT_CLASSES) -> DataFrame:
    """Freight per product weight class.

    A line's class is the index of the first bound its product's weight is
    below (0 for the lightest, len(bounds) for the heaviest, NULL when the
    weight or the product is unknown). Per class: lines, mean freight per
    line, and freight per kilogram (summed freight over summed weight, lines
    with a positive weight and a freight only).
    """
    m = marketplace(spark, tables)
    weight = F.col("product_weight_g")
    size = F.when(weight.isNull(), F.lit(None).cast("int"))
    for i, bound in enumerate(sorted(weight_classes)):
        size = size.when(weight < bound, F.lit(i))
    size = size.otherwise(F.lit(len(weight_classes)))
    lines = (distinct_lines(m, "product_id", "freight_value")
             .join(m.products.select("product_id", "product_weight_g"), "product_id", "left")
             .withColumn("weight_class", size))
    weighed = (weight > 0) & F.col("freight_value").isNotNull()
    return (lines.groupBy("weight_class")
            .agg(F.count(F.lit(1)).alias("lines"),
                 ratio(F.sum("freight_value"), F.count("freight_value")).alias("avg_freight"),
                 ratio(F.sum(F.when(weighed, F.col("freight_value"))),
                       F.sum(F.when(weighed, weight)) / F.lit(1000.0))
                 .alias("freight_per_kg"))
            .orderBy(F.col("weight_class").asc_nulls_last()))


def state_pair_delivery_trend(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Monthly delivery time and late share per seller state and customer state.

    Per (seller_state, customer_state, purchase month) over delivered item
    lines (unknown sellers drop out): lines, mean days from purchase to
    delivery and the share delivered after the estimate, line-weighted.
    """
    m = marketplace(spark, tables)
    lines = (distinct_lines(m, "seller_id")
             .join(m.sellers.select("seller_id", "seller_state"), "seller_id"))
    per_order = lines.groupBy("order_id", "seller_state").agg(F.count(F.lit(1)).alias("n_lines"))
    orders = (m.order_headers.where(F.col(DELIVERED).isNotNull())
              .select("order_id", "customer_id", PURCHASED, DELIVERED, ESTIMATED,
                      year_month().alias("year_month"))
              .join(m.customers.select("customer_id", "customer_state"), "customer_id"))
    return (per_order.join(orders, "order_id")
            .groupBy("seller_state", "customer_state", "year_month")
            .agg(F.sum("n_lines").alias("lines"),
                 mean_days(delivery_micros(), "n_lines").alias("avg_delivery_days"),
                 ratio(F.sum(F.when(is_late(), F.col("n_lines")).otherwise(0)), F.sum("n_lines"))
                 .alias("late_share"))
            .orderBy(F.col("seller_state").asc_nulls_last(),
                     F.col("customer_state").asc_nulls_last(), "year_month"))


def _picked_up_lines(m: Marketplace, *order_columns: str) -> DataFrame:
    """Distinct lines with a shipping limit whose order has a carrier pickup
    time, with that time and the named order columns."""
    picked_up = (m.order_headers.where(F.col("order_delivered_carrier_date").isNotNull())
                 .select("order_id", "order_delivered_carrier_date", *order_columns))
    return (distinct_lines(m, "seller_id", "shipping_limit_date")
            .where(F.col("shipping_limit_date").isNotNull())
            .join(picked_up, "order_id"))


def _handoff_measures() -> list:
    """Lines, lines picked up after their limit and mean hours past the limit."""
    micros = elapsed_micros("shipping_limit_date", "order_delivered_carrier_date").cast(
        "decimal(20,0)")
    return [F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("order_delivered_carrier_date")
                       > F.col("shipping_limit_date")).alias("late_handoffs"),
            (F.sum(micros).cast("double") / F.count(F.lit(1)) / MICROS_PER_HOUR)
            .alias("avg_hours_past_limit")]


def seller_shipping_limit_compliance(spark: SparkSession,
                                     tables: "str | Marketplace") -> DataFrame:
    """How often sellers hand lines to the carrier after their shipping limit.

    An order has one carrier pickup time, which stands for each of its lines.
    Per seller, over distinct lines whose order has a pickup time and whose
    own shipping limit is known: the lines, those picked up strictly after
    the limit, that share and the mean hours from limit to pickup (negative
    when early). Sellers with no such line are left out; worst share first.
    Late handoffs eat into the delivery estimate before the carrier starts.
    """
    m = marketplace(spark, tables)
    return (_picked_up_lines(m).groupBy("seller_id").agg(*_handoff_measures())
            .withColumn("late_handoff_share", ratio("late_handoffs", "lines"))
            .select("seller_id", "lines", "late_handoffs", "late_handoff_share",
                    "avg_hours_past_limit")
            .orderBy(F.col("late_handoff_share").desc(), F.col("seller_id").asc_nulls_last()))


def approval_delay_by_payment_type(spark: SparkSession,
                                   tables: "str | Marketplace") -> DataFrame:
    """Hours from purchase to payment approval per purchase month and payment type.

    An order counts once under every payment type it was paid with; payments
    of unknown orders and orders never approved drop out, a NULL purchase
    time forms its own month and a NULL type its own type. Per month and
    type: approved orders, the mean hours to approval and how many took over
    a day. Slow approval of one payment means delays every order paid with it.
    """
    m = marketplace(spark, tables)
    approved = (m.order_headers.where(F.col("order_approved_at").isNotNull())
                .select("order_id", year_month(PURCHASED).alias("year_month"), PURCHASED,
                        "order_approved_at"))
    types = m.order_payments.select("order_id", "payment_type").distinct()
    micros = elapsed_micros(PURCHASED, "order_approved_at").cast("decimal(20,0)")
    return (types.join(approved, "order_id")
            .groupBy("year_month", "payment_type")
            .agg(F.count(F.lit(1)).alias("approved_orders"),
                 (F.sum(micros).cast("double") / F.count(F.lit(1)) / MICROS_PER_HOUR)
                 .alias("avg_hours_to_approval"),
                 F.count_if(micros > F.lit(24 * 3_600_000_000)).alias("over_a_day"))
            .orderBy(F.col("year_month").asc_nulls_last(), F.col("payment_type").asc_nulls_last()))


def delivery_stage_breakdown(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Where delivery time goes, per customer state.

    Over orders with all four lifecycle times (purchase, approval, carrier
    pickup, delivery) whose customer record is known: the orders and the
    mean days of each stage, purchase to approval, approval to carrier
    pickup (the seller's part), pickup to delivery (the carrier's part) and
    purchase to delivery, plus how many were stamped as delivered before
    their pickup (kept in: their transit is negative). A NULL state forms
    its own row; slowest total first.
    """
    m = marketplace(spark, tables)
    stamps = [PURCHASED, "order_approved_at", "order_delivered_carrier_date", DELIVERED]
    orders = m.order_headers.select("order_id", "customer_id", *stamps)
    for c in stamps:
        orders = orders.where(F.col(c).isNotNull())
    with_state = orders.join(m.customers.select("customer_id", "customer_state"), "customer_id")

    def mean_stage_days(start: str, end: str) -> Column:
        micros = elapsed_micros(start, end).cast("decimal(20,0)")
        return F.sum(micros).cast("double") / F.count(F.lit(1)) / MICROS_PER_DAY

    return (with_state.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 mean_stage_days(PURCHASED, "order_approved_at").alias("avg_approval_days"),
                 mean_stage_days("order_approved_at", "order_delivered_carrier_date")
                 .alias("avg_handoff_days"),
                 mean_stage_days("order_delivered_carrier_date", DELIVERED)
                 .alias("avg_transit_days"),
                 mean_stage_days(PURCHASED, DELIVERED).alias("avg_total_days"),
                 F.count_if(F.col(DELIVERED) < F.col("order_delivered_carrier_date"))
                 .alias("delivered_before_pickup"))
            .orderBy(F.col("avg_total_days").desc(), F.col("customer_state").asc_nulls_last()))


def seller_handoff_trend(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Carrier handoff against shipping limits per seller state and month.

    The lines of :func:`seller_shipping_limit_compliance`, grouped by the
    seller's state and the order's purchase month: lines, lines picked up
    after their limit, that share and the mean hours past the limit. Lines
    of unknown sellers drop out; a NULL state or purchase time forms its own
    group. Shows whether a region's sellers hand over faster month by month.
    """
    m = marketplace(spark, tables)
    states = m.sellers.select("seller_id", "seller_state")
    return (_picked_up_lines(m, PURCHASED).join(states, "seller_id")
            .groupBy("seller_state", year_month(PURCHASED).alias("year_month"))
            .agg(*_handoff_measures())
            .withColumn("late_handoff_share", ratio("late_handoffs", "lines"))
            .select("seller_state", "year_month", "lines", "late_handoffs", "late_handoff_share",
                    "avg_hours_past_limit")
            .orderBy(F.col("seller_state").asc_nulls_last(), F.col("year_month").asc_nulls_last()))


def daily_open_orders(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Orders waiting for approval, for pickup or on their way at the end of each day.

    One row per day from the first to the last purchase. An open order counts
    once, by the furthest step it has reached; ``overdue`` counts those past
    their estimate. Canceled and unavailable orders, and delivered ones without
    a delivery time, never count, as nothing tells when their waiting ended.

    An order adds 1 on the day it enters a state and takes it back on the day
    it leaves, so the work grows with the orders and not with the days they
    wait. Only the sums per day are counted up in order.
    """
    m = marketplace(spark, tables)
    bought, approved, shipped, delivered, estimated = (F.to_date(c) for c in (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date"))
    status = F.coalesce("order_status", F.lit(""))
    ended = status.isin("canceled", "unavailable") | ((status == "delivered") & delivered.isNull())
    # State -> (first day in it, first day no longer in it); F.least and F.greatest skip unknown days.
    spans = {"awaiting_approval": (bought, F.least(approved, shipped, delivered)),
             "awaiting_pickup": (F.when(approved.isNotNull(), F.greatest(bought, approved)), F.least(shipped, delivered)),
             "in_transit": (F.when(shipped.isNotNull(), F.greatest(bought, shipped)), delivered),
             "overdue": (F.when(estimated.isNotNull(), F.greatest(bought, estimated)), delivered)}
    changes = []
    for state, (start, end) in spans.items():
        entered = start.isNotNull() & (end.isNull() | (start < end))
        changes += [F.struct(F.when(entered, day).alias("day"), F.lit(state).alias("state"), F.lit(n).alias("n"))
                    for day, n in ((start, 1), (end, -1))]
    moved = (m.order_headers.where(~ended).select(F.inline(F.array(*changes))).where("day is not null")
             .groupBy("day").agg(*[F.sum(F.when(F.col("state") == s, F.col("n"))).alias(s) for s in spans]))
    days = (m.order_headers.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).where("first is not null")
            .select(F.explode(F.sequence("first", "last")).alias("day")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(moved, "day", "left").select(
        "day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in spans])
