"""Baskets, buyer scores, words, places and the wide line table on invented rows."""

import itertools
import random
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.functions import lookups, ranking, text
from marketlens.operators import baskets, customers, reviews, sales
from marketlens.plans import line_facts, locations
from marketlens.sources import store
from marketlens.sources.schemas import SCHEMAS
from tests.fixtures import money, small_marketplace, table_rows, ts, variant_marketplace


def swapped(spark, **tables):
    """The small marketplace with some tables given as (columns, rows)."""
    return small_marketplace(spark).replace(**{
        t: spark.createDataFrame(table_rows(t, *given), SCHEMAS[t]) for t, given in tables.items()})


def test_pairs_of_products_match_brute_force(spark):
    rng = random.Random(1)
    orders = {f"o{i}": rng.choices([f"p{j}" for j in range(12)], k=rng.randint(1, 6)) for i in range(60)}
    lines = [(o, i, p, "s1") for o, products in orders.items() for i, p in enumerate(products)]
    m = swapped(spark, order_items=(["order_id", "order_item_id", "product_id", "seller_id"], lines + lines[:20]))
    alone = Counter(p for products in orders.values() for p in set(products))
    pairs = Counter(pair for products in orders.values() for pair in itertools.combinations(sorted(set(products)), 2))
    found = {(r["product_a"], r["product_b"]): r[2:] for r in baskets.products_bought_together(spark, m).collect()}
    assert found == {(a, b): (n, alone[a], alone[b], pytest.approx(n * 60 / (alone[a] * alone[b])))
                     for (a, b), n in pairs.items()}


def test_a_very_large_basket_is_spread_over_tasks(spark):
    basket = spark.range(3000).select(F.lit("o1").alias("basket"), F.format_string("%05d", "id").alias("item"))
    pairs = baskets.basket_pairs(basket, "basket", "item")
    assert pairs.count() == pairs.distinct().count() == 3000 * 2999 // 2
    tasks = pairs.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(tasks) > 4 and tasks.max() < 0.5 * tasks.sum()


def test_scores_count_all_smaller_values(spark):
    rng = random.Random(2)
    for values in ([rng.choice([None, *range(9)]) for _ in range(997)], [5] * 10, [None] * 3, [1], []):
        df = spark.createDataFrame([(v,) for v in values], "v int")
        found = Counter((r["v"], r["s"]) for r in df.select("v", ranking.quantile_score(df, "v").alias("s")).collect())
        low = lambda v: sum((w is None or w < v) for w in values) if v is not None else 0
        score = {v: 1 + 5 * (low(v) - (0 if v is None else 0)) // len(values) for v in set(values)}
        assert found == Counter((v, score[v]) for v in values)


def test_buyer_scores_by_hand(spark):
    # Latest purchases: v1 in February, v2 in March, v3 (two orders) in April; spending 100, 0 and 100.
    found = customers.customer_rfm_scores(spark, variant_marketplace(spark)).collect()
    assert sorted(map(tuple, found)) == [("v1", 1, "Bronze", 2), ("v2", 2, "Bronze", 1), ("v3", 4, "Silver", 2)]


def test_words_ignore_case_accents_and_length(spark):
    long = "bom " * 5000 + "última"
    m = swapped(spark, order_reviews=(["review_id", "order_id", "review_score", "review_comment_title",
                                       "review_comment_message"], [
        ("r1", "o1", 1, "Não", "nao NÃO!\r\nnão2nao"), ("r2", "o1", 4, None, "NÃO 👍 汉字"), ("r3", "o1", None, "", long),
        ("r4", "o1", None, "ultima", None), ("r5", "o1", 5, None, None)]))
    found = {r["word"]: (r["reviews"], r["avg_review_score"]) for r in reviews.review_word_scores(spark, m).collect()}
    assert found == {"nao": (2, 2.5), "汉字": (1, 4.0), "bom": (1, None), "ultima": (2, None)}


def test_accents_follow_canonical_decomposition(spark):
    rng = random.Random(4)
    chars = [chr(c) for c in range(0x20, 0x2FFF) if unicodedata.category(chr(c)) not in ("Cn", "Cs")]
    samples = ["".join(rng.choices(chars, k=40)) for _ in range(300)]
    plain = lambda s: "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c)[0] != "M")
    rows = spark.createDataFrame([(s,) for s in samples], "s string").select("s", text.without_accents("s").alias("t"))
    assert all(r["t"] == plain(r["s"]) for r in rows.collect())


PLACES = [(1, "São Paulo", "SP"), (1, "sao  paulo ", " sp"), (1, "osasco", "SP"), (2, "Betim", "MG"), (2, "Araxá", "MG"),
          (3, None, "SP"), (3, "   ", "SP"), (None, "Nitéroi ", "rj")]


def cleaned(spark, places, folder):
    buyers = [(f"c{i}", *p) for i, p in enumerate(places)]
    m = swapped(spark, customers=(["customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"], buyers),
                sellers=(["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"], [("s1", 2, "?", "RJ")]))
    found = sorted(map(tuple, locations.location_cleanup(spark, m, folder).collect()))
    rows = store.read_table(spark, f"{folder}/customers").orderBy("customer_id").collect()
    return found, [(r["customer_city"], r["customer_state"]) for r in rows], store.read_table(
        spark, f"{folder}/sellers").first()["seller_city"]


def test_places_are_settled_by_majority(spark, scratch):
    places, buyers, seller = cleaned(spark, PLACES, f"{scratch}/a")
    assert places == [(1, "sao paulo", "SP", pytest.approx(2 / 3)), (2, "?", "RJ", pytest.approx(1 / 3))]
    assert buyers == [("sao paulo", "SP")] * 3 + [("?", "RJ")] * 2 + [(None, "SP")] * 2 + [("niteroi", "RJ")]
    assert seller == "?"
    shout = [(p, c and f"\t{unicodedata.normalize('NFD', c).upper()} ", s and s.lower()) for p, c, s in PLACES]
    assert cleaned(spark, shout, f"{scratch}/b") == (places, buyers, seller)


def test_no_line_drops_out_of_the_wide_table(spark, scratch):
    m = swapped(spark, order_items=(["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"], [
        ("o1", 1, "p1", "s1", money("100.00"), money("10.00")), ("o1", 1, "p1", "s1", money("100.00"), money("10.00")),
        ("o3", 1, "p9", "s9", money("5.00"), None), ("o9", 1, "p2", "s1", None, None)]),
        sellers=(["seller_id", "seller_state"], [("s1", "SP")]))
    found = {r["order_id"]: r for r in line_facts.sales_line_facts(spark, m, scratch).collect()}
    assert len(found) == 3 == line_facts.sales_line_facts(spark, m).count()
    assert tuple(found["o1"]) == ("o1", 1, "2018-01", "delivered", "u1", "SP", "s1", "SP", "p1", "books", money("100.00"),
                                  money("10.00"), money("110.00"), 3.5, False, 4.0)
    assert tuple(found["o3"])[2:] == ("2018-01", "canceled", "u2", "SP", "s9", None, "p9", None, money("5.00"), None, None,
                                      None, None, None)
    assert tuple(found["o9"])[2:] == (None, None, None, None, "s1", "SP", "p2", None, None, None, None, None, None, None)
    january = store.read_table(spark, scratch).where("year_month = '2018-01'")
    assert "PartitionFilters: [isnotnull(year_month" in january._jdf.queryExecution().toString()


def test_wide_table_adds_up_to_the_totals(spark):
    m = small_marketplace(spark)
    total = sales.sales_totals(spark, m).first()
    facts = line_facts.sales_line_facts(spark, m)
    assert tuple(facts.agg(F.count(F.lit(1)), F.sum("revenue")).first()) == tuple(total)


def test_lookups_of_frequent_keys_equal_a_join(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["hot", "hot", None, "lost", "lost", f"k{i % 50}"])) for i in range(2000)]
    data = spark.createDataFrame(rows, "id int, key string")
    names = spark.createDataFrame([("hot", "H", None)] + [(f"k{i}", f"K{i}", i) for i in range(40)], "key string, name string, n int")
    found = lookups.with_lookup(data, names, "key", ["name", "n"], ["id"], share=0.1)
    assert sorted(map(str, found.collect())) == sorted(map(str, data.join(names, "key", "left").select("id", "key", "name", "n").collect()))
