"""Where to build distribution centres."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import ratio
from marketlens.operators.geography import EARTH_RADIUS_KM, haversine_km, zip_code_centroids
from marketlens.session import work_path
from marketlens.sources.tables import Marketplace, marketplace


def order_places(m: Marketplace) -> DataFrame:
    """``lat``, ``lng`` and ``orders`` per zip-code prefix that has both orders and a complete centroid."""
    placed = (m.order_headers.join(m.customers, "customer_id")
              .groupBy(F.col("customer_zip_code_prefix").alias("prefix")).agg(F.count(F.lit(1)).alias("orders")))
    centroids = zip_code_centroids(m.geolocation.sparkSession, m).where("lat is not null and lng is not null")
    return placed.join(centroids, F.col("prefix") == F.col("geolocation_zip_code_prefix")).select("lat", "lng", "orders")


def weighted_sample(places: DataFrame, size: int) -> np.ndarray:
    """Rows (lat, lng, weight) of at most about ``size`` places that stand for all of them.

    Half of the chance of a place follows its orders and half its orders times
    their distance from the middle, so that far regions are not missed. Weights
    are divided by the chance. Of few places all are taken, with their own orders.
    """
    middle = places.agg(*[F.sum(F.col(c) * F.col("orders")) / F.sum("orders") for c in ("lat", "lng")]).first()
    away = F.col("orders") * haversine_km(F.col("lat"), F.col("lng"), F.lit(middle[0]), F.lit(middle[1]))
    count, orders, far = places.agg(F.count(F.lit(1)), F.sum("orders"), F.sum(away)).first()
    chance = F.lit(1.0) if count <= size else F.least(F.lit(1.0), size / 2 * (F.col("orders") / orders + away / max(far, 1e-9)))
    drawn = F.pmod(F.xxhash64("lat", "lng"), F.lit(1 << 30)) / (1 << 30)
    rows = places.withColumn("chance", chance).where(drawn < F.col("chance"))
    return np.array(rows.select("lat", "lng", F.col("orders") / F.col("chance")).orderBy("lat", "lng").collect(), float)


def _km(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Distances between unit vectors along the sphere."""
    chord = np.sqrt(np.maximum(0, 2 - 2 * points @ sites.T))
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, chord / 2))


def best_sites(places: np.ndarray, k: int, candidates: int = 400, seed: int = 7) -> np.ndarray:
    """``k`` rows (lat, lng) with a small mean distance from the weighted ``places``.

    Sites start at places and are exchanged for others while this shortens the
    way. Then each moves to the point between its places that is nearest to all.
    """
    rng = np.random.default_rng(seed)
    lat, lng = np.radians(places[:, 0]), np.radians(places[:, 1])
    points = np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)
    weight = places[:, 2]
    some = rng.choice(len(points), min(candidates, len(points)), replace=False, p=weight / weight.sum())
    to = _km(points, points[some])
    chosen = rng.integers(len(some), size=k)
    cost = weight @ to[:, chosen].min(axis=1)
    while True:
        trials = []
        for i in range(k):
            others = to[:, np.delete(chosen, i)].min(axis=1, initial=np.inf)
            total = weight @ np.minimum(others[:, None], to)
            trials.append((total.min(), i, int(total.argmin())))
        least, i, new = min(trials)
        if least >= cost * (1 - 1e-9):
            break
        cost, chosen[i] = least, new
    sites = best = points[some[chosen]]
    for _ in range(100):
        away = _km(points, sites)
        own = away.argmin(axis=1)
        pull = weight / np.maximum(away.min(axis=1), 0.1)
        moved = np.stack([np.bincount(own, pull * x, minlength=k) for x in points.T], axis=1)
        length = np.linalg.norm(moved, axis=1, keepdims=True)
        sites = np.where(length > 0, moved / np.maximum(length, 1e-300), sites)
        total = weight @ _km(points, sites).min(axis=1)
        if total < cost:
            cost, best = total, sites
    return np.degrees(np.stack([np.arcsin(np.clip(best[:, 2], -1, 1)), np.arctan2(best[:, 1], best[:, 0])], axis=1))


def distribution_centre_sites(spark: SparkSession, tables: "str | Marketplace", k: int = 5,
                              sample_places: int = 4000) -> DataFrame:
    """The ``k`` sites from which all orders together have the shortest way to their customers.

    Orders of every status count at the centroid of the customer's zip-code
    prefix and are served by the nearest site. Sites are chosen from a weighted
    sample of about ``sample_places`` places; the orders and mean distance of
    each site cover all places. Without any known place there are no sites.
    """
    path = work_path(spark, "order_places", unique=True)
    order_places(marketplace(spark, tables)).write.parquet(path)
    places = spark.read.schema("lat double, lng double, orders long").parquet(path)
    sample = weighted_sample(places, sample_places) if not places.isEmpty() else np.empty((0, 3))
    found = best_sites(sample, k).tolist() if len(sample) else []
    sites = spark.createDataFrame([(i, *site) for i, site in enumerate(found, 1)], "site int, lat double, lng double")
    if not found:
        return sites.select("*", F.lit(0).cast("long").alias("orders"), F.lit(None).cast("double").alias("mean_km"))
    nearest = F.array_min(F.array(*[
        F.struct(haversine_km(F.col("lat"), F.col("lng"), F.lit(lat), F.lit(lng)).alias("km"), F.lit(i).alias("site"))
        for i, (lat, lng) in enumerate(found, 1)]))
    served = (places.select("orders", nearest.alias("at")).groupBy(F.col("at.site").alias("site"))
              .agg(F.sum("orders").alias("orders"), F.sum(F.col("orders") * F.col("at.km")).alias("km")))
    return sites.join(served, "site", "left").select(
        "site", "lat", "lng", F.coalesce("orders", F.lit(0)).alias("orders"), ratio("km", "orders").alias("mean_km"))
