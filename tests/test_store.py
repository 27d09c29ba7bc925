"""The versioned table store: newest committed version wins, nothing deleted."""

import pytest

from marketlens.sources import store


def test_versions_grow_and_readers_see_the_newest(spark, scratch):
    first = spark.createDataFrame([(1,), (2,)], "n int")
    second = spark.createDataFrame([(3,)], "n int")
    assert sorted(store.replace_table(spark, first, scratch).collect()) == [(1,), (2,)]
    assert store.replace_table(spark, second, scratch).collect() == [(3,)]
    assert store.versions(spark, scratch) == [1, 2]
    assert store.read_table(spark, scratch, below=2).count() == 2


def test_uncommitted_attempts_are_invisible_and_kept(spark, scratch):
    store.replace_table(spark, spark.createDataFrame([(1,)], "n int"), scratch)
    # An attempt that never committed: files but no _SUCCESS marker.
    spark.createDataFrame([(9,)], "n int").write.parquet(
        f"{scratch}/v00000002_aaaaaaaaaaaa/_temporary/0")
    assert store.read_table(spark, scratch).collect() == [(1,)]
    assert store.versions(spark, scratch, committed_only=False) == [1, 2]
    store.replace_table(spark, spark.createDataFrame([(5,)], "n int"), scratch)
    assert store.current_version(spark, scratch) == 3


def test_bucketed_versions_reopen_as_bucketed(spark, scratch):
    df = spark.createDataFrame([(f"o{i}", i) for i in range(20)], "order_id string, n int")
    back = store.replace_table(spark, df, scratch, bucket_by="order_id", buckets=3)
    assert store.bucketing(spark, scratch) == ("order_id", 3)
    assert sorted(back.collect()) == sorted(df.collect())


def test_missing_table(spark, scratch):
    assert not store.exists(spark, scratch)
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, scratch)
    assert store.read_table(spark, scratch, schema="n int").count() == 0
