"""Exact search for the vectors with the largest inner product.

Components are small integers, the terms of a document and their weights.
Documents stand in ranges of consecutive ids, and these in blocks. The largest
products each term can reach add up to a bound for a range or block. Every query
is first sent to the range with the highest bound; its k-th best score there
tells which other ranges can hold something better, and only these are visited.
Within a range, blocks are scored from the highest bound down, until no further
one can reach the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import read, stored
from marketlens.llm.vectors import finite, matrix

SCALE = 256
FOUND = "query_id long, vec_id long, score long"


def bounds(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The highest product each query can have with vectors between ``low`` and ``high``."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int, block_rows: int = 256, reach: np.ndarray | None = None) -> pd.DataFrame:
    """The ``k`` best vectors for each query; equal scores go to the smaller id.

    ``ids`` must ascend. A query does not find the row with its own id. Scores
    below a query's ``reach`` may be left out. All values are whole numbers in
    double precision, which is exact while scores stay below 2^53.
    """
    starts = np.arange(0, len(ids), block_rows)
    reachable = bounds(queries, np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts))
    reach = np.full(len(queries), -np.inf) if reach is None else reach
    found = []
    for own, query, bound, least in zip(query_ids, queries, reachable, reach):
        best_ids, best = ids[:0], np.empty(0)
        for block in np.argsort(-bound, kind="stable"):
            least = max(least, best[-1]) if len(best) == k else least
            if bound[block] < least:
                break
            rows = slice(starts[block], starts[block] + block_rows)
            score = vectors[rows] @ query
            near = (ids[rows] != own) & (score >= least)
            if near.any():
                best_ids, best = np.r_[best_ids, ids[rows][near]], np.r_[best, score[near]]
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
        found.append((np.full(len(best), own), best_ids, best))
    query_id, vec_id, score = (np.concatenate(x) for x in zip(*found))
    return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score.astype(np.int64)})


def extremes(rows: pd.DataFrame) -> pd.DataFrame:
    """The highest and lowest components per ``length`` and ``part``."""
    found = [(*key, matrix(own["high"]).max(axis=0), matrix(own["low"]).min(axis=0))
             for key, own in rows.groupby(["length", "part"])]
    return pd.DataFrame(found, columns=["length", "part", "high", "low"])


def range_limits(there: DataFrame) -> DataFrame:
    """One row of :func:`extremes` per range, without moving the vectors."""
    schema = "length int, part int, high array<double>, low array<double>"

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(extremes, batches)

    return (there.select("length", "part", F.col("vector").alias("high"), F.col("vector").alias("low"))
            .mapInPandas(each, schema).groupBy("length", "part").applyInPandas(extremes, schema))


def copied(n: int | str) -> Column:
    """0 to ``n`` - 1, on a copy of the row each."""
    return F.explode(F.sequence(F.lit(0), ((F.col(n) if isinstance(n, str) else F.lit(n)) - 1).cast("int")))


def ranges_in_reach(asked: DataFrame, limits: DataFrame, group_rows: int = 4096) -> DataFrame:
    """``vec_id``, ``length``, ``part``, ``bound`` for every range whose bound is at least the
    query's ``reach``; for an infinite reach, the best range. Groups of queries
    meet groups of ranges."""
    chunks, pieces = (max(1, -(-df.count() // group_rows)) for df in (asked, limits))
    left = (asked.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int"))
            .select("*", copied(pieces).alias("piece")))
    right = (limits.withColumn("piece", F.pmod("part", F.lit(pieces)).cast("int"))
             .select("*", copied(chunks).alias("chunk")))

    def choose(queries: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or there.empty:
            return pd.DataFrame({"vec_id": [], "length": [], "part": [], "bound": []})
        bound = bounds(matrix(queries["vector"]), matrix(there["high"]), matrix(there["low"]))
        reach = queries["reach"].to_numpy()
        query, part = np.nonzero(bound >= np.where(np.isposinf(reach), bound.max(axis=1), reach)[:, None])
        return pd.DataFrame({"vec_id": queries["vec_id"].to_numpy()[query], "length": queries["length"].iloc[0],
                             "part": there["part"].to_numpy()[part], "bound": bound[query, part]})

    keys = ["length", "chunk", "piece"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        choose, "vec_id long, length int, part int, bound double")


def visit(pairs: DataFrame, asked: DataFrame, there: DataFrame, k: int, query_rows: int) -> DataFrame:
    """The best vectors of each range for the queries sent there by ``pairs`` (vec_id,
    length, part). A range with many visitors serves them in groups of bounded size."""
    crowds = stored(pairs.groupBy("length", "part").agg(
        F.ceil(F.count(F.lit(1)) / query_rows).cast("int").alias("chunks")), "search-crowds")
    left = (pairs.join(crowds, ["length", "part"]).join(asked.drop("length"), "vec_id")
            .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int")).drop("chunks"))
    right = (there.join(crowds, ["length", "part"]).select("*", copied("chunks").alias("chunk"))
             .drop("chunks"))

    def search(queries: pd.DataFrame, range_: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or range_.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        range_ = range_.sort_values("vec_id")
        reach = queries["reach"].to_numpy()
        return search_blocks(queries["vec_id"].to_numpy(), matrix(queries["vector"]), range_["vec_id"].to_numpy(),
                             matrix(range_["vector"]), k, reach=np.where(np.isposinf(reach), -np.inf, reach))

    keys = ["length", "part", "chunk"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)


def top_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5, query_rows: int = 4096,
                candidate_rows: int = 16_384) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` for each query.

    Both tables have ``vec_id`` and ``vector`` (doubles that are whole numbers);
    vectors of different lengths do not meet. Rows without an id take no part. Of
    rows with the same id, the smallest vector by its components counts. Further
    columns are ignored.
    """
    def once(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
                .withColumn("length", F.size("vector")))

    parts = max(1, -(-candidates.count() // candidate_rows))
    there = stored(once(candidates.where("vec_id is not null").select("vec_id", "vector")
                        .repartitionByRange(parts, "vec_id")).withColumn("part", F.spark_partition_id()), "search-ranges")
    asked = stored(once(queries.where("vec_id is not null").select("vec_id", "vector")), "search-queries")
    limits = stored(range_limits(there), "search-limits")
    start = asked.withColumn("reach", F.lit(float("inf")))
    best = ranges_in_reach(start, limits).groupBy("vec_id", "length").agg(F.max_by("part", "bound").alias("part"))
    best = stored(best, "search-first")
    first = stored(visit(best, start, there, k, query_rows), "search-found")
    scores = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("kth"))
    informed = stored(asked.join(scores, "vec_id", "left").select(
        "vec_id", "vector", "length", F.when(F.col("n") == k, F.col("kth").cast("double"))
        .otherwise(F.lit(float("-inf"))).alias("reach")), "search-reach")
    further = stored(ranges_in_reach(informed, limits).select("vec_id", "length", "part")
                     .join(best, ["vec_id", "length", "part"], "left_anti"), "search-further")
    found = first.union(visit(further, informed, there, k, query_rows))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    whole = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = stored(read(spark, tables, "embeddings").where(finite("embedding"))
                  .select("vec_id", whole.alias("vector")), "search-vectors")
    return top_vectors(rows.where(F.col("vec_id") % 50 == 0), rows)
