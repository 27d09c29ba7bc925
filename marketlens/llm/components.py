"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every
    node with a link to another one.

    Each pass hangs all neighbours of a node on the smallest of them, first the
    larger ones, then the smaller ones, until every component is a star. The
    number of passes grows with the logarithm of the longest path. Only minima
    and joins are used, so that a node with very many links is no group that
    one task has to hold, and every pass is written to the shared folder.
    """
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high <> low").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = (both.where("other > node").join(lowest, "node")
                  .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        parent = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = (larger.join(parent, "high")
                   .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
                   .where("high <> low").distinct())
        edges = stored(smaller, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        state = now


def merge(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of the row pairs (a, b) in ``least``, which holds the
    smallest row that each row reaches. A task that finds links among its rows
    returns these instead of all pairs: at most one link per row."""
    while True:
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(least, high[apart], low[apart])
        while (least[least] != least).any():
            least[:] = least[least]
