"""Vector operators against all pairs, with odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import embedding_dedup, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(90, 8)).astype(np.float32)
    points[30:60] = points[0] + 0.2 * points[30:60]
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    rows += [(100, None, 0), (101, [0.0] * 8, 0), (102, [float("nan")] * 8, 0), (103, points[0].tolist(), None),
             (104, [None] + [1.0] * 7, 1), (105, points[2].tolist(), 0), (106, [1.0, 2.0], 0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_links_match_all_pairs(spark, vectors):
    found = embedding_dedup.near_vectors(vectors, tile_rows=16).toPandas().set_index("vec_id")
    usable = [r for r in vectors.collect() if r["vec_id"] < 90 or r["vec_id"] == 105]
    x = np.array([r["embedding"] for r in usable], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label, ids = np.array([r["label"] for r in usable]), np.array([r["vec_id"] for r in usable])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    assert (found.loc[ids, "n_links"] == near.sum(axis=1) - 1).all() and near.sum() > 200
    least = ids.copy()
    for _ in ids:
        least = np.array([least[own].min() for own in near])
    assert (found.loc[ids, "component_id"] == least).all()
    assert (found.loc[[100, 101, 102, 103, 104, 106], "n_links"] == 0).all()
    assert embedding_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_meet_only_tiles_in_reach(spark):
    """Ten tight groups at right angles: a vector meets its own tile and no other group's."""
    rng = np.random.default_rng(5)
    points = np.eye(10)[np.arange(600) % 10] + 0.01 * rng.normal(size=(600, 10))
    rows = spark.createDataFrame([(i, p.tolist(), "x", 10) for i, p in enumerate(points)],
                                 "vec_id long, vector array<double>, label string, length int")
    placed = embedding_dedup.tiles_in_reach(rows, {("x", 10): np.eye(10)}, 0.93, 30)
    assert placed.count() == 600 * 2  # each group of 60 is cut into two tiles
    found = embedding_dedup.near_vectors(rows.drop("length"), vector="vector", tile_rows=30).toPandas()
    assert (found["n_links"] == 59).all() and (found["component_id"] == found["vec_id"] % 10).all()


def test_search_matches_all_scores_with_ties(spark):
    rng = np.random.default_rng(8)
    points = rng.integers(-2, 3, size=(300, 6)).astype(float)
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    found = vector_search.top_vectors(rows.where("vec_id % 50 = 0"), rows, k=5, query_rows=4, candidate_rows=70)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 300, 50):
        score = points @ points[q]
        score[q] = -np.inf
        order = np.lexsort((np.arange(300), -score))[:5]
        assert by_query[q] == [(i, int(score[i])) for i in order]
    assert vector_search.top_vectors(rows.limit(0), rows.limit(0)).count() == 0


def test_search_over_many_ranges_visits_few_of_them(spark):
    """Vectors of one group of ids point the same way, so that other groups cannot compete."""
    rng = np.random.default_rng(9)
    points = np.zeros((1800, 12))
    points[np.arange(1800), np.arange(1800) // 150] = 40
    points += rng.integers(0, 3, size=points.shape)
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    found = vector_search.top_vectors(rows.where("vec_id % 300 = 0"), rows, k=3, candidate_rows=2).toPandas()
    for q in range(0, 1800, 300):
        score = points @ points[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(1800), -score))[:3]
        own = found[found["query_id"] == q].sort_values("rank")
        assert [*zip(own["vec_id"], own["score"])] == [(i, int(score[i])) for i in best]
    there = rows.withColumn("length", F.lit(12)).withColumn("part", (F.col("vec_id") / 50).cast("int"))
    asked = there.where("vec_id % 300 = 0").withColumn("reach", F.lit(1600.0)).drop("part")
    assert vector_search.ranges_in_reach(asked, vector_search.range_limits(there)).count() == 6 * 3


def test_search_with_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0]), (3, [2.0, 0.0]), (3, [9.0, 0.0]),
            (None, [99.0, 0.0]), (4, [5.0])]
    data = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vector_search.top_vectors(data.where("vec_id is null or vec_id in (1, 4)"), data, k=5)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 3), (1, 2, 3, 2)]
