"""Prediction reports trained with Spark ML on past orders.

Features are built with DataFrame aggregations (one row per order) and the
models are Spark ML tree ensembles, so training and scoring are distributed
like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import elapsed_days
from marketlens.operators.fulfilment import DELIVERED, ESTIMATED, PURCHASED
from marketlens.plans.facts import clean_reviews, distinct_lines
from marketlens.session import written
from marketlens.sources.tables import Marketplace, marketplace

PURCHASE_FEATURES = ["estimated_days", "purchase_month", "purchase_weekday", "purchase_hour",
                     "n_lines", "n_sellers", "n_products", "price", "freight", "freight_share",
                     "weight_g", "volume_cm3", "cross_state_lines", "remote_sellers"]
CATEGORICAL = ["customer_state"]


#: What the order's own lines tell, without looking up products or sellers.
BASKET_FEATURES = ["estimated_days", "purchase_month", "purchase_weekday", "purchase_hour",
                   "n_lines", "n_sellers", "n_products", "price", "freight", "freight_share"]


def basket_features(m: Marketplace) -> DataFrame:
    """Per order: promised delivery time, calendar position, basket size and
    value, from orders, their lines and the customer record only."""
    baskets = (distinct_lines(m, "seller_id", "product_id", "price", "freight_value")
               .groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("n_lines"),
                    F.count_distinct("seller_id").alias("n_sellers"),
                    F.count_distinct("product_id").alias("n_products"),
                    F.sum("price").cast("double").alias("price"),
                    F.sum("freight_value").cast("double").alias("freight")))
    orders = (m.order_headers.select("order_id", "customer_id", PURCHASED, ESTIMATED)
              .join(m.customers.select("customer_id", "customer_state"), "customer_id", "left"))
    ts = F.col(PURCHASED)
    return (orders.join(baskets, "order_id", "left")
            .select("order_id", PURCHASED, "customer_state",
                    elapsed_days(PURCHASED, ESTIMATED).alias("estimated_days"),
                    F.month(ts).alias("purchase_month"), F.dayofweek(ts).alias("purchase_weekday"),
                    F.hour(ts).alias("purchase_hour"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                      for c in ["n_lines", "n_sellers", "n_products", "price", "freight"]],
                    F.coalesce(F.try_divide(F.col("freight"), F.col("price") + F.col("freight")),
                               F.lit(0.0)).alias("freight_share")))


def purchase_features(m: Marketplace) -> DataFrame:
    """Per order: what is known when it is placed.

    Promised delivery time, calendar position, basket size and value,
    weight and volume of the products, and whether the sellers ship from
    another state than the customer's.
    """
    lines = (distinct_lines(m, "seller_id", "product_id", "price", "freight_value")
             .join(m.products.select("product_id", "product_weight_g",
                                     (F.col("product_length_cm") * F.col("product_height_cm")
                                      * F.col("product_width_cm")).alias("volume")),
                   "product_id", "left")
             .join(m.sellers.select("seller_id", "seller_state"), "seller_id", "left"))
    orders = (m.order_headers.select("order_id", "customer_id", PURCHASED, ESTIMATED)
              .join(m.customers.select("customer_id", "customer_state"), "customer_id", "left"))
    baskets = (lines.join(orders.select("order_id", "customer_state"), "order_id")
               .groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("n_lines"),
                    F.count_distinct("seller_id").alias("n_sellers"),
                    F.count_distinct("product_id").alias("n_products"),
                    F.sum("price").cast("double").alias("price"),
                    F.sum("freight_value").cast("double").alias("freight"),
                    F.sum("product_weight_g").cast("double").alias("weight_g"),
                    F.sum("volume").cast("double").alias("volume_cm3"),
                    F.count_if(F.col("seller_state") != F.col("customer_state"))
                    .alias("cross_state_lines"),
                    F.count_distinct(F.when(F.col("seller_state") != F.col("customer_state"),
                                            F.col("seller_id"))).alias("remote_sellers")))
    ts = F.col(PURCHASED)
    return (orders.join(baskets, "order_id", "left")
            .select("order_id", PURCHASED, "customer_state",
                    elapsed_days(PURCHASED, ESTIMATED).alias("estimated_days"),
                    F.month(ts).alias("purchase_month"), F.dayofweek(ts).alias("purchase_weekday"),
                    F.hour(ts).alias("purchase_hour"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                      for c in ["n_lines", "n_sellers", "n_products", "price", "freight",
                                "weight_g", "volume_cm3", "cross_state_lines", "remote_sellers"]],
                    F.coalesce(F.try_divide(F.col("freight"), F.col("price") + F.col("freight")),
                               F.lit(0.0)).alias("freight_share")))


def _assembler(features: list[str]) -> list:
    index = StringIndexer(inputCols=CATEGORICAL, outputCols=[c + "_ix" for c in CATEGORICAL],
                          handleInvalid="keep")
    assemble = VectorAssembler(inputCols=features + [c + "_ix" for c in CATEGORICAL],
                               outputCol="features", handleInvalid="keep")
    return [index, assemble]


def late_delivery_risk_model(spark: SparkSession, tables: "str | Marketplace",
                             cutoff: str = "2018-04-01", seed: int = 7) -> DataFrame:
    """Chance that an order arrives after its estimate, scored at purchase time.

    Trained on delivered orders purchased before ``cutoff`` (label: delivered
    strictly after the estimate); scores the delivered orders purchased on or
    after it. Only purchase-time facts are used, never carrier or delivery
    times.
    """
    m = marketplace(spark, tables)
    labels = m.order_headers.where(F.col(DELIVERED).isNotNull()).select(
        "order_id", (F.col(DELIVERED) > F.col(ESTIMATED)).cast("double").alias("label"))
    is_train = F.col(PURCHASED) < cutoff
    # Indexing, splitting and training each read the rows again.
    rows = written(purchase_features(m).join(labels, "order_id"), "delivery-features")
    train = rows.where(is_train)
    score = rows.where(~is_train)
    # A random forest ranks late orders better than boosted trees on small
    # histories and trains its trees in parallel.
    model = Pipeline(stages=_assembler(PURCHASE_FEATURES) + [
        RandomForestClassifier(numTrees=100, maxDepth=6, seed=seed, maxBins=64)]).fit(train)
    return model.transform(score).select(
        "order_id", vector_to_array("probability")[1].alias("late_probability"))


def review_score_model(spark: SparkSession, tables: "str | Marketplace",
                       cutoff: str = "2018-04-01", seed: int = 7) -> DataFrame:
    """Predicted review score in [1, 5] for reviews of orders purchased on or
    after ``cutoff``, learnt from earlier ones.

    Features describe the order, its delivery against the promise, the basket
    and the customer; no review text or score is used. The trees minimise
    absolute error, the error measure that matters for a 1-5 score.
    """
    m = marketplace(spark, tables)
    delivery = m.order_headers.select(
        "order_id", "order_status",
        F.col(DELIVERED).isNotNull().cast("double").alias("delivered"),
        F.coalesce(elapsed_days(PURCHASED, DELIVERED), F.lit(-1.0)).alias("delivery_days"),
        F.coalesce(elapsed_days(ESTIMATED, DELIVERED), F.lit(0.0)).alias("days_late"),
        F.coalesce((F.col(DELIVERED) > F.col(ESTIMATED)).cast("double"), F.lit(0.0))
        .alias("late"))
    reviews = clean_reviews(m).where(F.col("review_score").isNotNull()).select(
        "review_id", "order_id", F.col("review_score").cast("double").alias("label"))
    # Indexing, splitting and training each read the rows again.
    rows = written(reviews.join(basket_features(m), "order_id").join(delivery, "order_id"), "review-features")
    features = BASKET_FEATURES + ["delivered", "delivery_days", "days_late", "late"]
    status = StringIndexer(inputCol="order_status", outputCol="order_status_ix",
                           handleInvalid="keep")
    stages = [status] + _assembler(features + ["order_status_ix"]) + [
        GBTRegressor(maxIter=40, maxDepth=4, stepSize=0.1, lossType="absolute", seed=seed,
                     maxBins=64)]
    model = Pipeline(stages=stages).fit(rows.where(F.col(PURCHASED) < cutoff))
    scored = model.transform(rows.where(F.col(PURCHASED) >= cutoff))
    return scored.select("review_id",
                         F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction")))
                         .alias("predicted_score"))
