"""What is bought together, and what to recommend for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import top_per_group
from marketlens.plans.facts import order_persons
from marketlens.session import written
from marketlens.sources.tables import Marketplace, marketplace


def basket_pairs(baskets: DataFrame, basket: str, item: str, block_items: int = 500) -> DataFrame:
    """``a`` and ``b`` for every two different items of a basket, ``a`` the smaller.

    ``baskets`` has distinct (basket, item) rows. A basket of more than
    ``block_items`` items is cut into blocks that meet pairwise, so that the
    pairs of a very large basket are made by many tasks. Few rows make many
    pairs, so the number of tasks must not follow the bytes read: it is given.
    """
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = (baskets.groupBy(basket).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .withColumn("_blocks", F.ceil(F.col("_n") / block_items)).drop("_n"))
    placed = (baskets.join(sizes, basket).withColumn("_own", F.pmod(F.xxhash64(item), F.col("_blocks")))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    left = placed.select(basket, F.col("_own").alias("_x"), F.col("_other").alias("_y"), F.col(item).alias("a")
                         ).repartition(tasks, basket, "_x", "_y")
    right = placed.select(basket, F.col("_other").alias("_x"), F.col("_own").alias("_y"), F.col(item).alias("b"))
    return left.join(right, [basket, "_x", "_y"]).where("a < b").select("a", "b")


def products_bought_together(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Pairs of products that share orders, with how much more often than by chance.

    Orders of every status and unknown products count, several units once.
    ``lift`` is 1 for products that meet as often as their own frequencies
    suggest. No pair is left out for being rare.
    """
    m = marketplace(spark, tables)
    baskets = m.order_items.select("order_id", "product_id").distinct()
    orders = m.order_items.select(F.count_distinct("order_id")).scalar()
    popular = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = basket_pairs(baskets, "order_id", "product_id").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(popular.toDF("a", "orders_a"), "a").join(popular.toDF("b", "orders_b"), "b")
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders_together",
                    "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * orders / chance).alias("lift")))


def ranked_partners(pairs: DataFrame) -> DataFrame:
    """``a``, ``b``, ``n`` for every pair both ways, with ``b``'s place among the partners of ``a``.

    ``_place`` counts from 1, heaviest first, ties to the smaller ``b``;
    ``_block`` is its binary logarithm, so a list's first places lie in few blocks.
    """
    both_ways = pairs.select(F.inline(F.array(F.struct(F.col("a"), F.col("b"), F.col("n")),
                                              F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("n")))))
    heaviest = Window.partitionBy("a").orderBy(F.col("n").desc(), "b")
    return (both_ways.withColumn("_place", F.row_number().over(heaviest))
            .withColumn("_block", F.length(F.bin("_place")) - 1))


def added_up(weights: DataFrame, members: DataFrame, key: list[str]) -> DataFrame:
    """``key``, ``b`` and ``score``, the sum of ``n``, of every item that is no member of its set."""
    # Members join the sum without a weight, which marks what the set has already.
    return (weights.select(*key, "b", "n").union(members.where("_n > 1").select(*key, "a", F.lit(None).cast("long")))
            .repartition(*key).groupBy(*key, "b")
            .agg(F.sum("n").alias("score"), F.bool_or(F.col("n").isNull()).alias("_has"))
            .where("not _has").drop("_has"))


def first_partners(members: DataFrame, partners: DataFrame) -> DataFrame:
    """Each member with its partners up to place ``_reach`` that weigh ``_least`` or more."""
    last_block = F.length(F.bin("_reach")) - 1
    in_reach = F.filter(F.sequence(F.lit(0), last_block), lambda i: F.get("_tops", i) >= F.col("_least"))
    return (members.withColumn("_block", F.explode(in_reach)).drop("_tops").join(partners, ["a", "_block"])
            .where("n >= _least AND _place <= _reach"))


def needed_partners(members: DataFrame, partners: DataFrame, key: list[str], k: int) -> DataFrame:
    """How much of each member's partner list its set needs to find its ``k`` best items.

    Needed are partners up to place ``_reach`` with a weight of ``_least`` or
    more. ``_summed`` tells that their weights add up to whole scores; otherwise
    they only name the items to be scored.

    A set of m items has k items to recommend among the first k + m - 1 partners
    of any member. What these first partners add up to is a score that its k best
    items reach. An item that reaches it has an m-th of it with some member, and
    all of it but what the other members can add at most. Or: an item is among
    the first k + m - 1 of the longest list, or it is in another list too. Each
    set takes the way with the fewest rows, which may be adding up all lists.
    """
    length, n = F.col("_length"), F.col("_n")
    of_set = Window.partitionBy(*key)
    lists = partners.groupBy("a").agg(
        F.count(F.lit(1)).alias("_length"),
        F.sort_array(F.collect_list(F.when(F.col("_place").bitwiseAND(F.col("_place") - 1) == 0, F.col("n"))),
                     asc=False).alias("_tops"))
    listed = written(members.join(lists, "a").withColumn("_all", F.sum("_length").over(of_set))
                     .withColumn("_enough", F.least(length, n + (k - 1))), "item-sets")
    long = listed.where((n > 1) & (F.col("_all") > 2 * k * n))
    heads = first_partners(long.select(*key, "a", "_tops", F.col("_enough").alias("_reach"), F.lit(1).alias("_least")),
                           partners)
    reached = (top_per_group(added_up(heads, long, key), key, k, [F.col("score").desc(), F.col("b")], "_rank")
               .where(F.col("_rank") == k).select(*key, F.col("score").alias("_reached")))
    top, bound = F.col("_tops")[0], F.coalesce("_reached", F.lit(0))
    ways = (listed.join(reached, key, "left")
            .withColumn("_heavy", F.greatest(F.lit(1), F.ceil(bound / n), bound - F.sum(top).over(of_set) + top))
            .withColumn("_heavy_blocks", F.size(F.filter("_tops", lambda w: w >= F.col("_heavy"))))
            .withColumn("_longest", F.max(F.struct("_length", "a")).over(of_set) == F.struct("_length", "a"))
            .withColumn("_short", F.when(F.col("_longest"), F.col("_enough")).otherwise(length)))
    heavy_rows = F.least(length, F.pow(F.lit(2.0), F.col("_heavy_blocks")) - 1)
    costs = (ways.withColumn("_by_weight", F.sum(heavy_rows).over(of_set) * (n + 1))
             .withColumn("_by_place", F.sum("_short").over(of_set) * (n + 1)))
    summed = (n == 1) | (F.col("_all") <= F.least("_by_weight", "_by_place"))
    by_weight = ~summed & (F.col("_by_weight") < F.col("_by_place"))
    return costs.select(*key, "a", "_tops", summed.alias("_summed"),
                        F.when(by_weight | (summed & (n > 1)), length).otherwise(F.col("_short")).alias("_reach"),
                        F.when(by_weight, F.col("_heavy")).otherwise(1).alias("_least"))


def recommended_items(owned: DataFrame, pairs: DataFrame, owner: str, item: str, k: int = 10) -> DataFrame:
    """``owner``, ``rank``, ``item`` and ``score``: the ``k`` items that go best with what an owner has.

    ``owned`` has distinct (owner, item) rows; ``pairs`` has ``a``, ``b`` and the
    weight ``n`` of every two items, once. An item's score is the sum of its
    weights with all items owned; ties go to the smaller item.

    Most owners have one or two popular items, so owners of the same items are
    served together: each set of items is scored once, however many have it.
    A set is known by its size and two independent 64-bit hashes, which
    aggregate before the shuffle and need no list of its items. Popular items
    have very many partners in very many sets, so a set only reads those that
    can be among its best (see :func:`needed_partners`).
    """
    partners = written(ranked_partners(pairs), "item-partners")
    sets = written(owned.groupBy(owner).agg(F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64(item)).alias("_x"),
                                            F.bit_xor(F.xxhash64(F.lit(1), item)).alias("_y")), "owner-sets")
    key = ["_n", "_x", "_y"]
    one_owner = sets.groupBy(*key).agg(F.min(owner).alias(owner))
    members = owned.join(one_owner, owner).select(*key, F.col(item).alias("a"))
    members = written(needed_partners(members, partners, key, k), "item-sets")
    needed = first_partners(members, partners)
    named = needed.where("NOT _summed").select(*key, "b").distinct()
    looked_up = named.join(members.select(*key, "a"), key).join(partners.select("a", "b", "n"), ["a", "b"])
    scored = added_up(needed.where("_summed").select(*key, "b", "n").union(looked_up.select(*key, "b", "n")),
                      members, key)
    best = top_per_group(scored, key, k, [F.col("score").desc(), F.col("b")], "rank")
    return sets.join(best, key).select(owner, F.col("rank").cast("int").alias("rank"), F.col("b").alias(item), "score")


def customer_product_recommendations(spark: SparkSession, tables: "str | Marketplace", k: int = 10) -> DataFrame:
    """Up to ``k`` products for every buyer that others ordered together with what the buyer has.

    A product scores the number of orders it shares with each product the
    person has bought, in orders of any status, summed over these products.
    What the person has bought is never recommended. Baskets and purchases are
    written, as several steps read them.
    """
    m = marketplace(spark, tables)
    baskets = written(m.order_items.select("order_id", "product_id").distinct(), "baskets")
    bought = written(baskets.join(order_persons(m).select("order_id", "customer_unique_id"), "order_id")
                     .select("customer_unique_id", "product_id").distinct(), "bought-products")
    pairs = basket_pairs(baskets, "order_id", "product_id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    return recommended_items(bought, pairs, "customer_unique_id", "product_id", k)
