"""Zip-code centroids and seller-to-customer shipping distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import MICROS_PER_DAY, elapsed_micros, ratio
from marketlens.plans.facts import distinct_lines
from marketlens.sources.tables import Marketplace, marketplace

EARTH_RADIUS_KM = 6371.0


def zip_code_centroids(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Samples, distinct points and mean coordinates per zip-code prefix.

    Repeated rows count once; far-off points are kept, NULL coordinates are
    skipped in the means and do not form a point.
    """
    m = marketplace(spark, tables)
    geo = m.geolocation.distinct()
    return geo.groupBy("geolocation_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("geolocation_lat", "geolocation_lng").alias("points"),
        ratio(F.sum("geolocation_lat"), F.count("geolocation_lat")).alias("lat"),
        ratio(F.sum("geolocation_lng"), F.count("geolocation_lng")).alias("lng"))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km (degrees in)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Rounding can lift a above 1. F.least would turn an unknown place into 1.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(a > 1, 1.0).otherwise(F.sqrt(a)))


def order_shipping_distance(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Freight and seller-to-customer distance per (order, seller).

    The distance runs between the zip-code centroids of the customer record
    and the seller; it is NULL when the seller is unknown or a prefix has no
    centroid.
    """
    m = marketplace(spark, tables)
    centroids = zip_code_centroids(spark, m).select("geolocation_zip_code_prefix", "lat", "lng")
    pairs = (distinct_lines(m, "seller_id", "freight_value").groupBy("order_id", "seller_id")
             .agg(F.sum("freight_value").cast("decimal(21,2)").alias("freight")))
    customer_at = (m.order_headers.select("order_id", "customer_id")
                   .join(m.customers.select("customer_id", "customer_zip_code_prefix"),
                         "customer_id", "left")
                   .join(centroids.withColumnsRenamed({"lat": "c_lat", "lng": "c_lng"}),
                         F.col("customer_zip_code_prefix") == F.col("geolocation_zip_code_prefix"),
                         "left")
                   .select("order_id", "c_lat", "c_lng"))
    seller_at = (m.sellers.select("seller_id", "seller_zip_code_prefix")
                 .join(centroids.withColumnsRenamed({"lat": "s_lat", "lng": "s_lng"}),
                       F.col("seller_zip_code_prefix") == F.col("geolocation_zip_code_prefix"),
                       "left")
                 .select("seller_id", "s_lat", "s_lng"))
    return (pairs.join(customer_at, "order_id").join(seller_at, "seller_id", "left")
            .select("order_id", "seller_id",
                    haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
                    .alias("distance_km"), "freight"))


def freight_by_distance_band(spark: SparkSession, tables: "str | Marketplace",
                             band_km: int = 250) -> DataFrame:
    """Freight and delivery time per band of seller-to-customer distance.

    Each (order, seller) pair of order_shipping_distance falls in the band
    ``floor(distance / band_km) * band_km`` (NULL when the distance is
    unknown). Per band: pairs, mean freight per pair, freight as a share of
    price plus freight, and the mean days from purchase to delivery over
    delivered pairs.
    """
    m = marketplace(spark, tables)
    money = (distinct_lines(m, "seller_id", "price").groupBy("order_id", "seller_id")
             .agg(F.sum("price").alias("price")))
    times = m.order_headers.select(
        "order_id", elapsed_micros("order_purchase_timestamp",
                                   "order_delivered_customer_date").cast("decimal(20,0)")
        .alias("delivery_us"))
    band = (F.floor(F.col("distance_km") / band_km) * band_km).cast("int")
    pairs = (order_shipping_distance(spark, m).join(money, ["order_id", "seller_id"])
             .join(times, "order_id").withColumn("distance_band_km", band))
    return (pairs.groupBy("distance_band_km")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 ratio(F.sum("freight"), F.count("freight")).alias("avg_freight"),
                 ratio(F.sum("freight"), F.sum(F.col("price") + F.col("freight")))
                 .alias("freight_share"),
                 (ratio(F.sum("delivery_us"), F.count("delivery_us")) / MICROS_PER_DAY)
                 .alias("avg_delivery_days"))
            .orderBy(F.col("distance_band_km").asc_nulls_last()))
