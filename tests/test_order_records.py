"""Open orders by day, the sales cube, recommendations and order records on invented rows."""

import itertools
import json
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marketlens.operators import baskets, fulfilment, sales
from marketlens.plans import order_documents
from marketlens.sources.schemas import SCHEMAS
from tests.fixtures import money, small_marketplace, table_rows, ts

STEPS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
         "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]


def with_orders(spark, *rows):
    return small_marketplace(spark).replace(order_headers=spark.createDataFrame(
        table_rows("order_headers", STEPS, rows), SCHEMAS["order_headers"]))


def test_open_orders_by_day(spark):
    far = ts("2018-02-01 00:00:00")
    m = with_orders(
        spark,
        # Approved on the 2nd, shipped at the midnight that ends it, delivered on the 4th, due on the 3rd.
        ("a", "c1", "delivered", ts("2018-01-01 10:00:00"), ts("2018-01-02 09:00:00"), ts("2018-01-03 00:00:00"),
         ts("2018-01-04 08:00:00"), ts("2018-01-03 00:00:00")),
        ("b", "c1", None, ts("2018-01-02 23:59:59"), None, None, None, far),  # never approved
        ("c", "c1", "shipped", ts("2018-01-02 10:00:00"), None, ts("2018-01-01 10:00:00"), None, far),  # shipped early
        ("d", "c1", "canceled", ts("2018-01-01 10:00:00"), None, None, None, far),
        ("e", "c1", "delivered", ts("2018-01-01 10:00:00"), None, None, None, far),  # nobody knows when
        ("f", "c1", "delivered", ts("2018-01-05 10:00:00"), None, None, ts("2018-01-05 11:00:00"), far))
    found = [(r["day"].day, *r[1:]) for r in fulfilment.daily_open_orders(spark, m).orderBy("day").collect()]
    assert found == [(1, 1, 0, 0, 0), (2, 1, 1, 1, 0), (3, 1, 0, 2, 1), (4, 1, 0, 1, 0), (5, 1, 0, 1, 0)]


def test_every_subtotal_of_the_cube_adds_up(spark):
    cube = sales.sales_cube(spark, small_marketplace(spark)).cache()
    total = cube.where("not by_month and not by_state and not by_category").collect()
    # Lines of o1 (3), o2, o3 (2) and o4 (2) by the persons u1, u1, u2 and u3.
    assert [tuple(r)[6:] for r in total] == [(8, 4, 3, money("535.00"))]
    subsets = cube.groupBy("by_month", "by_state", "by_category").agg(F.sum("lines"), F.sum("revenue")).collect()
    assert len(subsets) == 8 and {tuple(r)[3:] for r in subsets} == {(8, money("535.00"))}
    books = cube.where("by_category and not by_month and not by_state and product_category_name_english = 'books'").first()
    assert tuple(books)[6:] == (4, 3, 2, money("410.00"))


def test_recommendations_match_brute_force(spark):
    rng = random.Random(3)
    products = [f"p{i:02}" for i in range(15)]
    owned = {f"u{i:02}": set(rng.sample(products, rng.choice([1, 1, 1, 2, 5, 15]))) for i in range(60)}
    weights = {pair: rng.randint(1, 4) for pair in itertools.combinations(products, 2) if rng.random() < 0.6}
    found = baskets.recommended_items(
        spark.createDataFrame([(u, p) for u, has in owned.items() for p in has], "owner string, item string"),
        spark.createDataFrame([(*pair, n) for pair, n in weights.items()], "a string, b string, n long"),
        "owner", "item", 4)
    wanted = []
    for u, has in owned.items():
        score = Counter()
        for (a, b), n in weights.items():
            for mine, other in ((a, b), (b, a)):
                if mine in has and other not in has:
                    score[other] += n
        best = sorted(score.items(), key=lambda s: (-s[1], s[0]))[:4]
        wanted += [(u, i, p, n) for i, (p, n) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == wanted


def test_order_records_survive_json(spark, scratch):
    # Made-up review text with everything that JSON has to escape.
    odd = 'a "quoted"\r\n\\ line  \t👍 \x01 ' + "ç" * 5000
    reviews = table_rows("order_reviews", ["review_id", "order_id", "review_score", "review_comment_title",
                                           "review_comment_message", "review_creation_date"], [
        ("r2", "o1", 5, "", odd, ts("2018-01-11 00:00:00")), ("r2", "o2", 1, "later", None, ts("2018-01-12 00:00:00")),
        ("r1", "o1", None, None, " x ", None), ("r3", "lost", 1, None, None, None)])
    m = small_marketplace(spark).replace(order_reviews=spark.createDataFrame(reviews, SCHEMAS["order_reviews"]))
    extra = table_rows("order_headers", STEPS, [("o9", "nobody", None, ts("2018-01-01 10:00:00.000001"), None, None, None, None)])
    m = m.replace(order_headers=m.order_headers.union(spark.createDataFrame(extra, SCHEMAS["order_headers"])))
    back = order_documents.order_documents(spark, m, scratch)
    found = {r["order_id"]: r for r in back.collect()}
    assert found == {r["order_id"]: r for r in order_documents.order_records(m).collect()} and len(found) == 6
    assert [tuple(r) for r in found["o1"]["reviews"]] == [("r1", None, None, " x "), ("r2", 5, "", odd)]
    assert [tuple(i) for i in found["o1"]["items"]] == [
        (1, "p1", "s1", money("100.00"), money("10.00")), (2, "p1", "s1", money("100.00"), money("10.00")),
        (3, "p2", "s2", money("50.00"), money("5.00"))]
    assert tuple(found["o9"]) == ("o9", None, None, ts("2018-01-01 10:00:00.000001"), None, None, [], [], [])
    lines = defaultdict(int)
    for row in spark.read.option("lineSep", "\n").text(scratch).collect():
        lines[json.loads(row["value"])["order_id"]] += 1
    assert lines == {o: 1 for o in found}
