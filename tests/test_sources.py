"""Loading under the declared schemas, from Parquet and from CSV."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.sources.schemas import SCHEMAS, max_length_columns, varchar_limit
from marketlens.sources.staging import stage_raw_reviews
from marketlens.sources.tables import load_marketplace, load_table, read_table_file
from tests.conftest import data_dir


def write_csv(df, path):
    (df.write.option("header", True).option("quoteAll", True).option("escape", '"')
     .option("nullValue", "\\N").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


def test_review_text_survives_a_csv_round_trip(spark, scratch):
    reviews = load_marketplace(spark, data_dir("odd")).order_reviews
    # Made-up review text with the awkward cases: quotes, CR LF, emoji,
    # outer spaces, an empty string next to NULL.
    extra = spark.createDataFrame([
        ("rx1", "ox1", 4, "", None, dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2, 3, 4, 5, 6)),
        ("rx2", "ox2", None, ' "quoted" ', 'line one\r\nline two\nthree 😀 ', None, None),
    ], SCHEMAS["order_reviews"])
    source = reviews.unionByName(extra)
    write_csv(source, f"{scratch}/order_reviews.csv")
    loaded = load_table(spark, scratch, "order_reviews", fmt="csv")
    assert loaded.schema == SCHEMAS["order_reviews"]
    assert loaded.exceptAll(source).count() == 0 and source.exceptAll(loaded).count() == 0


def test_csv_value_that_does_not_fit_fails(spark, scratch):
    bad = spark.createDataFrame([("p1", "x", "not a number")], "a string, b string, c string")
    bad.toDF("product_id", "product_category_name", "product_name_length").write.option(
        "header", True).csv(f"{scratch}/products.csv")
    with pytest.raises(Exception):
        load_table(spark, scratch, "products", fmt="csv").collect()


def test_parquet_with_other_types_is_rejected(spark, scratch):
    wrong = load_marketplace(spark, data_dir("odd")).products.withColumn(
        "product_weight_g", F.col("product_weight_g").cast("double"))
    wrong.write.parquet(f"{scratch}/products.parquet")
    with pytest.raises(TypeError):
        read_table_file(spark, f"{scratch}/products.parquet", "products")


def test_staging_turns_bad_values_into_null(spark):
    # Made-up dirty review rows.
    raw = spark.createDataFrame(
        [("r1", "o1", "5", None, None, "2018-01-02 03:04:05.5", "garbage"),
         ("r1", "o1", "five", "t", "m", "2018-13-45", "2018-01-03 00:00:00")],
        [f.name for f in SCHEMAS["order_reviews"].fields])
    staged = stage_raw_reviews(raw, "staged_reviews_test")
    rows = sorted(staged.collect(), key=lambda r: str(r.review_score))
    assert [r.review_score for r in rows] == [5, None]
    assert rows[0].review_creation_date == dt.datetime(2018, 1, 2, 3, 4, 5, 500000)
    assert rows[0].review_answer_timestamp is None and rows[1].review_creation_date is None
    assert spark.table("staged_reviews_test").count() == 2


def test_declared_text_limits():
    assert varchar_limit("customers", "customer_state") == 2
    assert varchar_limit("sellers", "seller_city") == 100
    assert varchar_limit("category_translation", "product_category_name_english") == 100
    assert varchar_limit("order_headers", "order_status") == 50
    assert varchar_limit("order_reviews", "review_comment_message") is None
    assert ("geolocation", "geolocation_state", 2) in max_length_columns()


def test_all_tables_load_from_csv(spark, scratch):
    from marketlens.plans import jobs
    from marketlens.sources.schemas import TABLES
    m = load_marketplace(spark, data_dir("odd"))
    for t in TABLES:
        write_csv(m.table(t), f"{scratch}/csv/{t}.csv")
    counts = {r.table_name: (r.rows_read, r.rows_written)
              for r in jobs.load_marketplace_tables(spark, f"{scratch}/csv", f"{scratch}/typed",
                                                    fmt="csv").collect()}
    stored = jobs.open_typed_tables(spark, f"{scratch}/typed")
    for t in TABLES:
        assert counts[t] == (m.table(t).count(),) * 2
        assert stored.table(t).exceptAll(m.table(t)).count() == 0
