"""Review reports.

R is the cleaned review table (one row per review_id). Reviews attach to
orders, so a product's or seller's score pairs each item line with every
review of its order: a review of a three-line order counts three times. The
pairs are never materialised; reviews are summed per order first and each
line contributes those sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import elapsed_micros, ratio, year_month, MICROS_PER_HOUR
from marketlens.functions.ranking import dense_rank_desc, top_k
from marketlens.functions.text import words
from marketlens.plans.facts import (clean_reviews, counted_review_sums, deduplicated_reviews, distinct_lines,
                                    in_english, line_review_sums, order_category_lines, product_review_sums)
from marketlens.session import written
from marketlens.sources.tables import Marketplace, marketplace


def _mean_score() -> F.Column:
    return ratio("score_total", "scored")


def orders_without_reviews(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Orders with no review after cleaning; an order whose only review id was
    kept for another order counts as unreviewed."""
    m = marketplace(spark, tables)
    reviewed = clean_reviews(m).select("order_id")
    return (m.order_headers.join(reviewed, "order_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("orders_without_reviews_count")))


def top_rated_products(spark: SparkSession, tables: "str | Marketplace", k: int = 5,
                       min_reviews: int = 5) -> DataFrame:
    """The ``k`` best mean scores among listed products with at least
    ``min_reviews`` scored line-review pairs; ties by product_id."""
    m = marketplace(spark, tables)
    sums = product_review_sums(m)
    listed = sums.join(m.products.select("product_id"), "product_id", "left_semi")
    scored = (listed.where(F.col("scored") >= min_reviews)
              .select("product_id", _mean_score().alias("average_review_per_id")))
    return top_k(scored, k, F.col("average_review_per_id").desc_nulls_first(),
                 F.col("product_id"))


def on_time_review_score_by_category(spark: SparkSession,
                                     tables: "str | Marketplace") -> DataFrame:
    """Mean score per English category over orders delivered no later than their
    estimate (full timestamps; status is not tested); highest first."""
    m = marketplace(spark, tables)
    on_time = m.order_headers.where(
        F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")
    ).select("order_id")
    sold = in_english(m, order_category_lines(m).join(on_time, "order_id", "left_semi"))
    sums = counted_review_sums(m, sold, "product_category_name_english")
    return (sums.where(F.col("pairs") > 0)
            .select("product_category_name_english", _mean_score().alias("avg_score"))
            .orderBy(F.col("avg_score").desc_nulls_first(), "product_category_name_english"))


def seller_review_rank(spark: SparkSession, tables: "str | Marketplace",
                       min_reviews: int = 10) -> DataFrame:
    """Dense rank of sellers by mean score within each English category.

    Pairs with fewer than ``min_reviews`` scored line-review pairs are removed
    before ranking; equal means share a rank. The ranking reads the means twice,
    so they are written first.
    """
    m = marketplace(spark, tables)
    sums = counted_review_sums(m, in_english(m, order_category_lines(m, "seller_id")),
                                "product_category_name_english", "seller_id")
    means = (sums.where(F.col("scored") >= min_reviews)
             .select("product_category_name_english", "seller_id",
                     _mean_score().alias("average_review_score")))
    ranked = dense_rank_desc(written(means, "seller-scores"), "average_review_score", "seller_rank",
                             keys=["product_category_name_english"])
    return ranked.orderBy("product_category_name_english", "seller_rank", "seller_id")


def high_quality_products(spark: SparkSession, tables: "str | Marketplace", k: int = 5,
                          min_score: float = 4) -> DataFrame:
    """The ``k`` best-scored products among those averaging at least
    ``min_score``, with their line-review pair count (NULL scores included).
    Sorted by score, not by sales."""
    m = marketplace(spark, tables)
    sums = product_review_sums(m)
    good = (sums.select("product_id", F.col("pairs").alias("total_items_sold"),
                        _mean_score().alias("average_review_score"))
            .where(F.col("average_review_score") >= min_score))
    return top_k(good, k, F.col("average_review_score").desc_nulls_first(), F.col("product_id"))


def time_to_first_review(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Mean hours from purchase to each order's earliest review; negative gaps
    stay in, orders without a dated review are left out."""
    m = marketplace(spark, tables)
    first = (clean_reviews(m).groupBy("order_id")
             .agg(F.min("review_creation_date").alias("first_review"))
             .where(F.col("first_review").isNotNull()))
    gaps = first.join(m.order_headers.select("order_id", "order_purchase_timestamp"), "order_id")
    micros = elapsed_micros("order_purchase_timestamp", "first_review").cast("decimal(20,0)")
    return gaps.agg((F.sum(micros).cast("double") / F.count(micros) / MICROS_PER_HOUR)
                    .alias("avg_review_time_hrs"))


def top_product_per_month(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Every product tied for the best mean score in its purchase month.

    No minimum count applies; a NULL mean (only unscored reviews) ranks above
    all values. The month's best value comes from an aggregate and is joined
    back, so no month is ranked inside one task.
    """
    m = marketplace(spark, tables)
    months = m.order_headers.select("order_id", year_month().alias("year_month"))
    lines = distinct_lines(m, "product_id").join(months, "order_id")
    sums = line_review_sums(m, lines, "year_month", "product_id")
    means = (sums.where(F.col("pairs") > 0)
             .select("year_month", "product_id", _mean_score().alias("average_score")))
    best = means.groupBy("year_month").agg(
        F.max(F.col("average_score").isNull()).alias("has_null"),
        F.max("average_score").alias("best"))
    keep = F.when(F.col("has_null"), F.col("average_score").isNull()).otherwise(
        F.col("average_score") == F.col("best"))
    # One row per month, which the calendar bounds.
    return (means.join(F.broadcast(best), "year_month").where(keep)
            .select("year_month", "product_id", "average_score")
            .orderBy("year_month", "product_id"))


def review_answer_delay(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """How fast reviews are answered, per creation month and score.

    Over the cleaned reviews: reviews counts them, answered those with an
    answer time, and avg_answer_hours is the mean of answer minus creation
    time in fractional hours over reviews with both times. A NULL creation
    date forms its own month, a NULL score its own score.
    """
    m = marketplace(spark, tables)
    r = clean_reviews(m)
    micros = elapsed_micros("review_creation_date", "review_answer_timestamp").cast(
        "decimal(20,0)")
    return (r.groupBy(year_month("review_creation_date").alias("year_month"), "review_score")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count("review_answer_timestamp").alias("answered"),
                 (F.sum(micros).cast("double") / F.count(micros) / MICROS_PER_HOUR)
                 .alias("avg_answer_hours"))
            .orderBy(F.col("year_month").asc_nulls_last(), F.col("review_score").asc_nulls_last()))


def seller_lateness_review_gap(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """How much a seller's late deliveries cost in review score.

    Over delivered lines paired with every cleaned review of their order:
    per seller, the scored pairs and mean score of lines delivered strictly
    after the estimate and of the others, and score_gap = on-time mean minus
    late mean (NULL unless both exist). Sellers with no scored delivered
    pair are left out.
    """
    m = marketplace(spark, tables)
    delivered = m.order_headers.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", (F.col("order_delivered_customer_date")
                     > F.col("order_estimated_delivery_date")).alias("late"))
    lines = distinct_lines(m, "seller_id").join(delivered, "order_id")
    sums = line_review_sums(m, lines, "seller_id", "late")

    def side(flag: bool, name: str) -> list:
        pick = F.col("late") == F.lit(flag)
        return [F.coalesce(F.sum(F.when(pick, F.col("scored"))), F.lit(0)).alias(f"{name}_pairs"),
                ratio(F.sum(F.when(pick, F.col("score_total"))),
                      F.sum(F.when(pick, F.col("scored")))).alias(f"{name}_avg_score")]

    return (sums.groupBy("seller_id").agg(*side(True, "late"), *side(False, "on_time"))
            .where((F.col("late_pairs") + F.col("on_time_pairs")) > 0)
            .withColumn("score_gap", F.col("on_time_avg_score") - F.col("late_avg_score"))
            .orderBy(F.col("score_gap").desc_nulls_last(), "seller_id"))


def review_text_presence(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """How often customers write, per creation month and score.

    Over the cleaned reviews (full rows, as the text itself is the subject):
    reviews, those with a title and those with a message, where text counts
    only if something other than spaces remains, and the message share.
    A NULL creation date forms its own month, a NULL score its own score.
    """
    m = marketplace(spark, tables)
    r = (m.clean_reviews if m.clean_reviews is not None
         else deduplicated_reviews(m.order_reviews))

    def written(c: str):
        return F.coalesce(F.length(F.trim(F.col(c))) > 0, F.lit(False))

    return (r.groupBy(year_month("review_creation_date").alias("year_month"), "review_score")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(written("review_comment_title")).alias("with_title"),
                 F.count_if(written("review_comment_message")).alias("with_message"))
            .withColumn("message_share", ratio("with_message", "reviews"))
            .orderBy(F.col("year_month").asc_nulls_last(), F.col("review_score").asc_nulls_last()))


def seller_review_reply_speed(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """How quickly buyers review after delivery, per seller and score.

    Each cleaned review of a delivered order counts once for every seller
    with lines in that order (not once per line). Per seller and score:
    those reviews, the mean hours from delivery to the review's creation
    (negative when the review was created first) and how many were created
    before delivery. Reviews without a creation date drop out; a NULL score
    forms its own group. Low scores that arrive fast point at buyers who
    react to a bad delivery at once.
    """
    m = marketplace(spark, tables)
    delivered = (m.order_headers.where(F.col("order_delivered_customer_date").isNotNull())
                 .select("order_id", "order_delivered_customer_date"))
    order_sellers = distinct_lines(m, "seller_id").select("order_id", "seller_id").distinct()
    dated = (clean_reviews(m).where(F.col("review_creation_date").isNotNull())
             .select("order_id", "review_score", "review_creation_date"))
    pairs = order_sellers.join(delivered, "order_id").join(dated, "order_id")
    micros = elapsed_micros("order_delivered_customer_date", "review_creation_date").cast(
        "decimal(20,0)")
    return (pairs.groupBy("seller_id", "review_score")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 (F.sum(micros).cast("double") / F.count(F.lit(1)) / MICROS_PER_HOUR)
                 .alias("avg_hours_to_review"),
                 F.count_if(F.col("review_creation_date")
                            < F.col("order_delivered_customer_date")).alias("before_delivery"))
            .orderBy(F.col("seller_id").asc_nulls_last(), F.col("review_score").asc_nulls_last()))


def review_rate_by_lateness(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Whether late deliveries make buyers write, per purchase month.

    Over delivered orders with an estimated delivery date, split into late
    (delivered strictly after the estimate) and on time: the orders, those
    with at least one cleaned review and that review rate (NULL without
    orders). A NULL purchase time forms its own month.
    """
    m = marketplace(spark, tables)
    reviewed = clean_reviews(m).select("order_id").distinct().withColumn("reviewed", F.lit(True))
    delivered = (m.order_headers
                 .where(F.col("order_delivered_customer_date").isNotNull()
                        & F.col("order_estimated_delivery_date").isNotNull())
                 .select("order_id", year_month().alias("year_month"),
                         (F.col("order_delivered_customer_date")
                          > F.col("order_estimated_delivery_date")).alias("late")))
    flagged = delivered.join(reviewed, "order_id", "left")

    def side(late: bool, name: str) -> list:
        pick = F.col("late") == F.lit(late)
        return [F.count_if(pick).alias(f"{name}_orders"),
                F.count_if(pick & F.col("reviewed").isNotNull()).alias(f"{name}_reviewed")]

    return (flagged.groupBy("year_month").agg(*side(False, "on_time"), *side(True, "late"))
            .select("year_month", "on_time_orders", "on_time_reviewed",
                    ratio("on_time_reviewed", "on_time_orders").alias("on_time_review_rate"),
                    "late_orders", "late_reviewed",
                    ratio("late_reviewed", "late_orders").alias("late_review_rate"))
            .orderBy(F.col("year_month").asc_nulls_last()))


def review_word_scores(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Every word of review titles and messages, the cleaned reviews that use it and
    their mean score.

    A word is a run of letters; case and accents are ignored, so 'Não' and 'nao'
    are one. A review counts once per word, and no word is left out. The counts
    are combined before the shuffle, which so carries each task's vocabulary.
    """
    m = marketplace(spark, tables)
    reviews = m.clean_reviews if m.clean_reviews is not None else deduplicated_reviews(m.order_reviews)
    used = F.array_distinct(F.concat(*[F.coalesce(words(c), F.array().cast("array<string>"))
                                       for c in ("review_comment_title", "review_comment_message")]))
    return (reviews.select(F.explode(used).alias("word"), "review_score").groupBy("word")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score")))
