"""Loading under the enforced rules: reasons, cascades and what is stored."""

import pytest

from marketlens.operators import quality
from marketlens.plans import quarantine, quarantine_sql
from marketlens.sources import store
from marketlens.sources.schemas import SCHEMAS, TABLES
from marketlens.sources.tables import Marketplace
from tests.compare import assert_same_rows, folders
from tests.fixtures import money, table_rows

#: Invented rows; the rejected ones are named for their reason.
ROWS = {
    "customers": (["customer_id", "customer_unique_id", "customer_state"], [
        ("c1", "u1", "SP"), ("too-long-state", "u2", " sp"), (None, "u3", "SP"),
        ("twice", "u4", "SP"), ("twice", "u5", "RJ"), ("twice", "u4", "SP")]),
    "sellers": (["seller_id"], [("s1",)]),
    "products": (["product_id", "product_category_name"], [("p1", "has no translation")]),
    "category_translation": (["product_category_name"], []),
    "geolocation": (["geolocation_zip_code_prefix", "geolocation_state"], [(None, "SP"), (1, "SPX"), (1, "SP"), (1, "SP")]),
    "order_headers": (["order_id", "customer_id"], [
        ("o1", "c1"), ("of-rejected-customer", "too-long-state"), ("of-nobody", "c9"),
        ("one-orphan", "c9"), ("one-orphan", "c1"), ("o2", "twice")]),
    "order_items": (["order_id", "order_item_id", "product_id", "seller_id", "price"], [
        ("o1", 1, "p1", "s1", money("1.00")), ("o1", 1, "p1", "s1", None), ("o1", 2, "p9", "s1", None),
        ("o1", 3, "p1", "s9", None), ("o1", 3, "p1", "s9", None), ("of-rejected-customer", 1, "p1", "s1", None),
        ("o1", 4, None, "s1", None), ("one-orphan", 1, "p1", "s1", None)]),
    "order_payments": (["order_id", "payment_sequential"], [("o1", 1), ("o1", 1), ("of-nobody", 1)]),
    "order_reviews": (["review_id", "order_id"], [("r1", "o1"), ("r1", "o1"), ("r2", "of-rejected-customer"), ("r3", None)]),
}
#: read, accepted, column, duplicate, orphan
EXPECTED = {"customers": (6, 2, 2, 2, 0), "sellers": (1, 1, 0, 0, 0), "products": (1, 1, 0, 0, 0),
            "category_translation": (0, 0, 0, 0, 0), "geolocation": (4, 3, 1, 0, 0), "order_headers": (6, 3, 0, 1, 2),
            "order_items": (8, 3, 1, 1, 3), "order_payments": (3, 1, 0, 1, 1), "order_reviews": (4, 2, 1, 0, 1)}


@pytest.fixture(scope="module")
def raw(spark):
    return Marketplace(**{t: spark.createDataFrame(table_rows(t, *ROWS[t]), SCHEMAS[t]) for t in TABLES})


def test_rows_are_rejected_for_the_first_reason(spark, raw, scratch):
    found = quarantine.load_with_quarantine(spark, raw, scratch)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == EXPECTED
    accepted = quarantine.open_accepted(spark, scratch)
    assert {r["order_id"]: r["customer_id"] for r in accepted.order_headers.collect()} == {
        "o1": "c1", "one-orphan": "c1", "o2": "twice"}
    line = accepted.order_items.where("order_id = 'o1' and order_item_id = 1").collect()
    assert [r["price"] for r in line] == [money("1.00")]
    for table in TABLES:
        rejected = store.read_table(spark, f"{scratch}/rejected/{table}")
        assert rejected.columns == ["table_name", "reason", "detail", *SCHEMAS[table].names]
        whole = accepted.table(table).unionByName(rejected.select(*SCHEMAS[table].names))
        assert whole.exceptAll(raw.table(table)).isEmpty() and raw.table(table).exceptAll(whole).isEmpty()
    details = store.read_table(spark, f"{scratch}/rejected/order_items").where("reason = 'orphan'")
    assert {r["detail"] for r in details.collect()} == {
        "seller_id has no row in sellers", "order_id has no row in order_headers"}


@pytest.mark.parametrize("folder", folders(), ids=lambda f: f.rsplit("/", 1)[-1])
def test_counts_match_reference_sql_and_accepted_tables_are_clean(spark, folder, scratch):
    assert_same_rows(quarantine.load_with_quarantine(spark, folder, scratch), quarantine_sql.LOAD_WITH_QUARANTINE, folder)
    accepted = quarantine.open_accepted(spark, scratch)
    assert quality.data_quality_report(spark, accepted).where("enforced and violations > 0").isEmpty()
    again = quarantine.load_with_quarantine(spark, accepted)
    assert again.where("rows_read <> rows_accepted").isEmpty()


def test_very_many_copies_are_all_set_aside(spark):
    rows = spark.createDataFrame([("a", 250_001), ("b", 0), ("c", 1)], "name string, n long")
    assert {r[0]: r[1] for r in quarantine.copies(rows, "n").groupBy("name").count().collect()} == {"a": 250_001, "c": 1}


def test_accepted_rows_are_read_once_and_rejected_ones_not_again(spark, raw, scratch, monkeypatch):
    for table in TABLES:
        raw.table(table).write.parquet(f"{scratch}/raw/{table}.parquet")
    scans = {}
    store_table = store.replace_table

    def recorded(session, df, root, **layout):
        plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        # Rows in doubt carry the rule they break; a scan without it is one of the table itself.
        scans[root.removeprefix(f"{scratch}/out/")] = sum(
            "Relation [" in line and "shipping_limit_date" in line and "_broken" not in line for line in plan)
        return store_table(session, df, root, **layout)

    monkeypatch.setattr(store, "replace_table", recorded)
    found = quarantine.load_with_quarantine(spark, f"{scratch}/raw", f"{scratch}/out")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == EXPECTED
    assert scans["accepted/order_items"] == 1 and scans["rejected/order_items"] == 0
