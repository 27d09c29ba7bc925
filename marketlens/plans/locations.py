"""Settling one city and state name per zip-code prefix."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import one_spaced, without_accents
from marketlens.session import work_path
from marketlens.sources import store
from marketlens.sources.tables import Marketplace, marketplace

#: Column prefix of place names in each table that has them.
PLACES = {"customers": "customer", "sellers": "seller", "geolocation": "geolocation"}


def city_name(city: "str | Column") -> Column:
    """A city in lower case, without accents and surplus spaces; NULL if empty."""
    return one_spaced(F.lower(without_accents(city)))


def state_name(state: "str | Column") -> Column:
    """A state in upper case, without accents and surplus spaces; NULL if empty."""
    return one_spaced(F.upper(without_accents(state)))


def settled_places(m: Marketplace) -> DataFrame:
    """``zip_code_prefix``, ``city``, ``state`` and ``agreement``: the most frequent
    names of each prefix over all tables, and their share of its rows. Ties go to
    the smallest city, then state."""
    votes = reduce(DataFrame.union, [m.table(t).select(
        F.col(f"{p}_zip_code_prefix").alias("zip_code_prefix"), city_name(f"{p}_city").alias("city"),
        state_name(f"{p}_state").alias("state")) for t, p in PLACES.items()]).dropna()
    counts = votes.groupBy("zip_code_prefix", "city", "state").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(-F.col("n"), "city", "state")).alias("first")
    return (counts.groupBy("zip_code_prefix").agg(first, F.sum("n").alias("votes"))
            .select("zip_code_prefix", "first.city", "first.state",
                    (-F.col("first.col1") / F.col("votes")).alias("agreement")))


def with_settled_places(rows: DataFrame, prefix: str, settled: DataFrame) -> DataFrame:
    """``rows`` with the city and state of their zip-code prefix, or with their own
    standardised names where the prefix is NULL or unknown."""
    places = settled.select(F.col("zip_code_prefix").alias(f"{prefix}_zip_code_prefix"), "city", "state")
    city, state = f"{prefix}_city", f"{prefix}_state"
    known = F.col("city").isNotNull()
    return (rows.join(places, f"{prefix}_zip_code_prefix", "left")
            .withColumn(city, F.when(known, F.col("city")).otherwise(city_name(city)))
            .withColumn(state, F.when(known, F.col("state")).otherwise(state_name(state)))
            .select(*rows.columns))


def location_cleanup(spark: SparkSession, tables: "str | Marketplace", output: str | None = None) -> DataFrame:
    """Settle the place names and write customers and sellers with them.

    The cleaned tables are stored at ``output/customers`` and ``output/sellers``,
    the settled names, which are returned, at ``output/places``.
    """
    m = marketplace(spark, tables)
    output = output or work_path(spark, "locations", unique=True)
    settled = store.replace_table(spark, settled_places(m), f"{output}/places")
    for table in ("customers", "sellers"):
        store.replace_table(spark, with_settled_places(m.table(table), PLACES[table], settled), f"{output}/{table}")
    return settled
