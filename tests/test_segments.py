"""Tables that take small changes: what is written, when, and what readers see."""

import pyspark.sql.functions as F

from marketlens.plans import jobs
from marketlens.plans.facts import deduplicated_reviews, upsert_reviews
from marketlens.sources import segments, store
from marketlens.sources.tables import load_marketplace
from tests.conftest import data_dir


def test_small_batches_write_small_segments(spark, scratch):
    reviews = load_marketplace(spark, data_dir("sf0.01")).order_reviews
    batch = F.pmod(F.xxhash64("order_id"), F.lit(40))
    jobs.merge_review_batch(spark, scratch, reviews.where(batch > 2))
    table = store.stored_bytes(spark, store.version_path(spark, scratch, 1))
    for i in (0, 1, 1, 0):
        merged = jobs.merge_review_batch(spark, scratch, reviews.where(batch == i))
    assert store.versions(spark, scratch) == [1] and segments.waiting(spark, scratch) == [2, 3, 4, 5]
    assert store.stored_bytes(spark, store.version_path(spark, f"{scratch}/changes", 5)) < table / 5
    expected = deduplicated_reviews(reviews.where(batch != 2))
    assert merged.exceptAll(expected).isEmpty() and expected.exceptAll(merged).isEmpty()


def test_segments_are_merged_into_the_table_now_and_then(spark, scratch):
    rows = lambda *ids: spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "id string, n long")
    least = lambda table, changes: table.unionByName(changes).groupBy("id").agg(F.min("n").alias("n"))
    schema = rows("a").schema
    seen = lambda: {r["id"]: r["n"] for r in segments.open_merged(spark, scratch, schema, least).collect()}
    assert seen() == {}
    for number, ids in enumerate(["ab", "ca", "d", "b", "xe"], 1):
        segments.add_change(spark, scratch, rows(*ids), least, number, share=100, segments=2)
    # The first segment exceeds an empty table; the fourth is the third one since.
    assert store.versions(spark, scratch) == [1, 4] and segments.waiting(spark, scratch) == [5]
    assert seen() == {"a": 0, "b": 0, "c": 0, "d": 0, "x": 0, "e": 1}
    segments.add_change(spark, scratch, rows(*"ca"), least, 2, share=100, segments=2)  # a batch delivered again
    assert segments.waiting(spark, scratch) == [5] and seen()["a"] == 0


def test_an_interrupted_segment_is_invisible(spark, scratch):
    reviews = load_marketplace(spark, data_dir("odd")).order_reviews
    before = jobs.merge_review_batch(spark, scratch, reviews.limit(50)).count()
    spark.createDataFrame([("half",)], "review_id string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/changes/v00000009_0123456789ab")
    assert jobs.merged_reviews(spark, scratch).count() == before
    assert upsert_reviews(jobs.merged_reviews(spark, scratch), reviews.limit(50)).count() == before
