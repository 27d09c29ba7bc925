"""Streaming jobs end equal to their batch reports, across restarts."""

import pyspark.sql.functions as F
import pytest

from marketlens.operators import quality_sql, sales_sql
from marketlens.plans.jobs import merged_reviews
from marketlens.sources import store
from marketlens.sources.tables import read_table_file, table_path
from marketlens.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def feed(spark, folder, table, scratch, start, chunks=3):
    """Deliver ``table`` in file order in ``chunks`` parts, restarting each time."""
    df = read_table_file(spark, table_path(folder, table), table).withColumn(
        "_pos", F.monotonically_increasing_id())
    parts = df.repartitionByRange(chunks, "_pos").withColumn("_part", F.spark_partition_id())
    parts.write.partitionBy("_part").parquet(f"{scratch}/staging")
    for i in range(chunks):
        (spark.read.parquet(f"{scratch}/staging/_part={i}").drop("_pos").coalesce(1)
         .write.mode("append").parquet(f"{scratch}/source"))
        query = start(f"{scratch}/source", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None


def test_review_dedup_stream(spark, scratch):
    folder, stored = data_dir("odd"), f"{scratch}/stored"
    feed(spark, folder, "order_reviews", scratch,
         lambda s, c: jobs.stream_review_dedup(spark, s, stored, c, max_files_per_trigger=1))
    assert_same_rows(merged_reviews(spark, stored), quality_sql.DEDUP_REVIEWS, folder)


def test_monthly_revenue_stream_counts_late_copies_once(spark, scratch):
    folder, stored = data_dir("odd"), f"{scratch}/stored"
    feed(spark, folder, "order_items", scratch,
         lambda s, c: jobs.stream_monthly_revenue(spark, s, folder, stored, c))
    assert_same_rows(jobs.streamed_monthly_revenue(spark, folder, stored),
                     sales_sql.MONTHLY_REVENUE, folder)


def test_orders_by_status_stream(spark, scratch):
    folder, stored = data_dir("odd"), f"{scratch}/stored"
    feed(spark, folder, "order_headers", scratch,
         lambda s, c: jobs.stream_orders_by_status(spark, s, stored, c))
    assert_same_rows(store.read_table(spark, stored), sales_sql.ORDERS_BY_STATUS, folder)


@pytest.mark.parametrize("job, result, arriving, lookup, sql", [
    (jobs.stream_monthly_revenue, jobs.streamed_monthly_revenue, "order_items", "order_headers",
     sales_sql.MONTHLY_REVENUE),
    ])
def test_rows_wait_for_a_lookup_that_arrives_later(spark, scratch, job, result, arriving, lookup, sql):
    """The lookup table grows from a third to all of its rows between restarts;
    the last rows come only after the stream has read everything."""
    folder, tables, stored = data_dir("odd"), f"{scratch}/tables", f"{scratch}/stored"
    full = read_table_file(spark, table_path(folder, lookup), lookup)
    part = F.pmod(F.xxhash64(full.columns[0]), F.lit(3))
    arrivals = iter(range(3))

    def start(source, checkpoint):
        i = next(arrivals)
        if i < 2:
            full.where(part == i).write.mode("append").parquet(f"{tables}/{lookup}.parquet")
        return job(spark, source, tables, stored, checkpoint)

    feed(spark, folder, arriving, scratch, start)
    full.where(part == 2).write.mode("append").parquet(f"{tables}/{lookup}.parquet")
    assert_same_rows(result(spark, tables, stored), sql, folder)


def test_replayed_batch_rewrites_the_same_version(spark, scratch):
    from marketlens.streaming.common import versioned_sink
    stored = f"{scratch}/stored"
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")

    def add(previous, rows):
        both = rows if previous is None else previous.unionByName(rows)
        return both.groupBy("k").agg(F.sum("n").alias("n"))

    write = versioned_sink(spark, stored, add)
    write(batch, 0)
    write(batch, 1)
    write(batch, 1)  # the same batch delivered again after a failure
    assert sorted(store.read_table(spark, stored).collect()) == [("a", 2), ("b", 4)]
    assert store.versions(spark, stored) == [1, 2]
