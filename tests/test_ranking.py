"""The distributed dense rank equals a plain window dense rank."""

import random

import pyspark.sql.functions as F
from pyspark.sql import Window

from marketlens.functions.ranking import dense_rank_desc, first_per_group


def test_global_dense_rank_with_ties_and_nulls(spark):
    rnd = random.Random(3)
    rows = [(f"k{i}", rnd.choice([None, 1.0, 2.0, 2.0, 3.5]) if i % 7 == 0
             else float(rnd.randint(0, 40))) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, v double").repartition(5)
    got = sorted(dense_rank_desc(df, "v", "r").collect())
    want = sorted(df.withColumn("r", F.dense_rank().over(
        Window.orderBy(F.col("v").desc_nulls_first())).cast("bigint")).collect())
    assert got == want


def test_keyed_dense_rank(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c"]), f"s{i}", float(rnd.randint(0, 6)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "k string, id string, v double")
    got = sorted(dense_rank_desc(df, "v", "r", keys=["k"]).collect())
    want = sorted(df.withColumn("r", F.dense_rank().over(
        Window.partitionBy("k").orderBy(F.col("v").desc())).cast("bigint")).collect())
    assert got == want


def test_first_per_group_puts_nulls_last(spark):
    df = spark.createDataFrame([("x", None, 1), ("x", 2, 5), ("x", 2, 3), ("y", None, 9)],
                               "k string, a int, b int")
    got = sorted(tuple(r) for r in first_per_group(df, ["k"], ["a", "b"]).collect())
    assert got == [("x", 2, 3), ("y", None, 9)]


def test_previous_in_group_equals_lag_with_a_hot_group(spark):
    from marketlens.functions.ranking import previous_in_group
    rnd = random.Random(11)
    # Made-up rows: group "hot" holds about half of them.
    rows = [("hot" if rnd.random() < 0.5 else f"g{rnd.randint(0, 30)}", i, rnd.randint(0, 50))
            for i in range(600)] + [(None, 1000, 3), (None, 1001, 1)]
    df = spark.createDataFrame(rows, "g string, id int, t int")
    got = sorted(previous_in_group(df, ["g"], ["t", "id"], "t", "prev").collect(), key=str)
    want = sorted(df.withColumn("prev", F.lag("t").over(
        Window.partitionBy("g").orderBy("t", "id"))).collect(), key=str)
    assert got == want
