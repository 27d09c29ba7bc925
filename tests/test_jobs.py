"""Jobs that write tables: one complete copy after a re-run or a stop."""

from functools import partial

import pyspark.sql.functions as F

from marketlens.operators import quality_sql
from marketlens.plans import jobs
from marketlens.plans.facts import deduplicated_reviews
from marketlens.sources import store
from marketlens.sources.tables import Marketplace, load_marketplace, load_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.fixtures import small_marketplace


def test_load_table_keeps_review_text_and_rows(spark):
    folder = data_dir("odd")
    assert_same_rows(load_table(spark, folder), "SELECT * FROM order_reviews", folder)


def test_typed_load_rerun_leaves_one_copy(spark, scratch):
    folder = data_dir("odd")
    first = {r.table_name: (r.rows_read, r.rows_written)
             for r in jobs.load_marketplace_tables(spark, folder, scratch).collect()}
    again = {r.table_name: (r.rows_read, r.rows_written)
             for r in jobs.load_marketplace_tables(spark, folder, scratch).collect()}
    assert first == again and all(a == b for a, b in first.values())
    m = jobs.open_typed_tables(spark, scratch)
    assert m.order_items.count() == first["order_items"][0]


def test_replacement_is_atomic_across_a_stop(spark, scratch):
    products = load_marketplace(spark, data_dir("odd")).products
    store.replace_table(spark, products, scratch)
    # A stopped replacement leaves an uncommitted version behind.
    products.limit(3).write.parquet(f"{scratch}/v00000002_000000000000/_temporary/0")
    assert store.read_table(spark, scratch).count() == products.count()
    kept = products.where(F.col("product_category_name").isNotNull())
    out = jobs.reload_table(spark, kept, scratch)
    assert out.count() == kept.count()
    assert out.where(F.col("product_category_name").isNull()).count() == 0
    assert jobs.reload_table(spark, kept, scratch).count() == kept.count()


def test_review_cleanup_matches_reference_and_is_idempotent(spark, scratch):
    folder = data_dir("odd")
    clean = jobs.review_cleanup(spark, folder, scratch)
    assert_same_rows(clean, quality_sql.DEDUP_REVIEWS, folder)
    again = deduplicated_reviews(clean)
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def test_merging_a_batch_twice_changes_nothing(spark, scratch):
    folder = data_dir("odd")
    reviews = load_marketplace(spark, folder).order_reviews
    created = F.col("review_creation_date")
    store.replace_table(spark, deduplicated_reviews(reviews.where(created < "2018-01-01")), scratch)
    batch = reviews.where(created >= "2018-01-01")
    once = jobs.merge_review_batch(spark, scratch, batch)
    twice = jobs.merge_review_batch(spark, scratch, batch)
    assert once.exceptAll(twice).count() == 0
    final = jobs.merge_review_batch(spark, scratch, reviews.where(created.isNull()))
    assert_same_rows(final, quality_sql.DEDUP_REVIEWS, folder)


def test_publish_writes_every_report_once(spark, scratch):
    folder = data_dir("sf0.001")
    counts = {r.report_name: r.row_count
              for r in jobs.publish_marketplace_reports(spark, folder, scratch).collect()}
    assert len(counts) == 45
    rerun = {r.report_name: r.row_count
             for r in jobs.publish_marketplace_reports(spark, folder, scratch).collect()}
    assert rerun == counts
    stored = store.read_table(spark, f"{scratch}/reports/monthly_revenue")
    assert stored.count() == counts["monthly_revenue"]


def test_published_reports_join_orders_with_customers_once(spark, scratch, monkeypatch):
    small = small_marketplace(spark)
    for name, table in small.items():
        table.write.parquet(f"{scratch}/raw/{name}.parquet")
    plans = {}

    def recorded(name, report):
        def run(session, tables):
            out = report(session, tables)
            plans[name] = out._jdf.queryExecution().executedPlan().toString()
            return out
        return run

    reports = dict(jobs.PUBLISHED_REPORTS)
    monkeypatch.setattr(jobs, "PUBLISHED_REPORTS", {n: recorded(n, r) for n, r in reports.items()})
    jobs.publish_marketplace_reports(spark, f"{scratch}/raw", f"{scratch}/out")
    assert len(plans) == 45
    assert [n for n, plan in plans.items() if "Join [customer_id" in plan] == []
    for name in ("cohort_lifetime_value", "new_customers_by_state_month", "customer_spend_rank", "loyalty_tiers",
                 "multi_seller_category_customers", "top_sellers_per_category", "wide_portfolio_sellers",
                 "on_time_review_score_by_category", "top_rated_products", "payment_diversity"):
        stored = store.read_table(spark, f"{scratch}/out/reports/{name}")
        assert sorted(map(str, stored.collect())) == sorted(map(str, reports[name](spark, small).collect())), name
    # The seller ranking reads its means twice, but joins reviews and lines for them once.
    assert [n for n in (*FROM_TOTALS, "seller_review_rank") if "order_id" in plans[n]] == []


#: Reports that only need totals which others need too.
FROM_TOTALS = ("monthly_revenue", "monthly_revenue_growth", "aov_by_state_month", "aov_trend_by_state",
               "monthly_sales_by_state", "high_aov_city_months", "seller_late_rate", "delivery_time_by_seller",
               "top_categories_by_revenue", "top_sellers_per_category", "top_sellers_by_category_count",
               "wide_portfolio_sellers")


def test_stored_totals_give_the_same_reports_on_odd_rows(spark, scratch):
    def with_odd_rows(table):
        """Every row twice, and once more with nothing but its first column."""
        first, *others = table.schema.fields
        bare = table.select(first.name, *[F.lit(None).cast(f.dataType).alias(f.name) for f in others])
        return table.union(table).union(bare)

    odd = Marketplace(**{name: with_odd_rows(table) for name, table in small_marketplace(spark).items()})
    stored = jobs.store_facts(spark, odd, scratch, buckets=2)
    for name in FROM_TOTALS:
        report = jobs.PUBLISHED_REPORTS[name]
        if name == "seller_late_rate":
            report = partial(report, min_items=1)
        expected = report(spark, odd).collect()
        assert expected or name in ("wide_portfolio_sellers", "high_aov_city_months"), name
        assert report(spark, stored).collect() == expected, name


def test_bucketed_tables_skip_order_shuffles(spark, scratch):
    from marketlens.operators import customers, sales
    folder = data_dir("odd")
    jobs.load_marketplace_tables(spark, folder, scratch, buckets=4).collect()
    stored = jobs.open_typed_tables(spark, scratch)
    assert stored.bucketed_by["order_items"] == "order_id"
    raw = load_marketplace(spark, folder)
    for report in (sales.monthly_revenue, customers.customer_spend_rank):
        assert sorted(report(spark, stored).collect()) == sorted(report(spark, raw).collect())
    df = sales.monthly_revenue(spark, stored)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Exchange hashpartitioning(order_id" not in text


def test_buckets_follow_the_size_of_the_tables(spark, scratch):
    folder = data_dir("sf0.01")
    largest = max(store.stored_bytes(spark, f"{folder}/{t}.parquet")
                  for t in ("order_items", "order_headers", "order_payments"))
    jobs.load_marketplace_tables(spark, folder, scratch, bucket_bytes=largest // 5 + 1).collect()
    assert {store.bucketing(spark, f"{scratch}/{t}") for t in ("order_items", "order_headers")} == {("order_id", 5)}
    assert jobs.bucket_count(0, 1 << 27) == 1 and jobs.bucket_count(20 << 40, 128 << 20) == 100_000


def test_review_cleanup_fails_when_ids_repeat(spark, scratch, monkeypatch):
    import pytest
    m = load_marketplace(spark, data_dir("odd"))
    # A broken cleaning step that keeps every row must be caught by the check.
    monkeypatch.setattr(jobs, "deduplicated_reviews", lambda reviews: reviews)
    with pytest.raises(RuntimeError, match="repeated review ids"):
        jobs.review_cleanup(spark, m, scratch)
