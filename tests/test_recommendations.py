"""Recommended items equal adding up all partner lists, of which only a part is read."""

import random
from collections import Counter

from pyspark.sql import functions as F

from marketlens.operators.baskets import (customer_product_recommendations, first_partners, needed_partners,
                                          ranked_partners, recommended_items)
from tests.fixtures import small_marketplace

K = 3


def popular_items():
    """Owners and pairs made up for the test: p0 to p3 go with very many items, few of them often; q0 goes
    once with each of its many."""
    rng = random.Random(5)
    pairs = Counter()
    for i in range(4):
        for j in range(4, 400):
            if rng.random() < 0.8:
                pairs[f"p{i}", f"r{j:03}"] = 1 + 300 // (1 + (j * (7 + i)) % 397)
    for j in range(300):
        pairs["q0", f"r{j:03}"] = 1
    pairs["p0", "p1"], pairs["p2", "q0"], pairs["p9", "r005"] = 500, 2, 1
    some = ["p0", "p1", "p2", "p3", "p9", "q0", "r005", "r010", "r020", "alone"]
    owned = {f"u{u}": set(rng.sample(some, 1 + u % 5)) for u in range(60)}
    return owned, pairs


def frames(spark, owned, pairs):
    return (spark.createDataFrame([(u, i) for u, items in owned.items() for i in items], "owner string, item string"),
            spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "a string, b string, n long"))


def test_best_items_equal_full_sums(spark):
    owned, pairs = popular_items()
    both = Counter(pairs) + Counter({(b, a): n for (a, b), n in pairs.items()})
    expected = set()
    for owner, items in owned.items():
        scores = Counter()
        for (a, b), n in both.items():
            if a in items and b not in items:
                scores[b] += n
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:K]
        expected |= {(owner, rank, item, score) for rank, (item, score) in enumerate(best, 1)}
    rows = recommended_items(*frames(spark, owned, pairs), "owner", "item", K).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_sets_of_popular_items_read_few_partners(spark):
    owned, pairs = popular_items()
    owned = {u: items for u, items in owned.items() if items & {"p0", "p1", "p2", "p3"}}
    rows, weights = frames(spark, owned, pairs)
    partners = ranked_partners(weights).cache()
    members = (rows.join(rows.groupBy("owner").agg(F.count("item").alias("m")), "owner")
               .select(F.col("m").alias("_n"), F.xxhash64("owner").alias("_x"), F.lit(0).alias("_y"),
                       F.col("item").alias("a")))
    whole = members.join(partners, "a").count()
    read = first_partners(needed_partners(members, partners, ["_n", "_x", "_y"], K), partners).count()
    partners.unpersist()
    assert read * 4 < whole


def test_orders_are_joined_with_buyers_once(spark):
    found = customer_product_recommendations(spark, small_marketplace(spark))
    # What the buyers have was written by then, so the last step reads no orders.
    assert "order_id" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.isEmpty()  # whoever bought p1 or p2 has both, and nothing goes with p3


def test_unknown_owners_and_items(spark):
    owned = spark.createDataFrame([("u1", "a"), (None, "a"), ("u2", None), ("u3", "a"), ("u3", None), ("u4", "b")],
                                  "owner string, item string")
    pairs = spark.createDataFrame([("a", "b", 2)], "a string, b string, n long")
    assert {tuple(r) for r in recommended_items(owned, pairs, "owner", "item", K).collect()} == {
        ("u1", 1, "b", 2), (None, 1, "b", 2), ("u3", 1, "b", 2), ("u4", 1, "a", 2)}
