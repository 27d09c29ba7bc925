"""Data-quality audits and review deduplication.

The declared keys and constraints (see :mod:`marketlens.sources.schemas`) are
checked rather than enforced on write: every audit returns one row per rule,
zero counts included, so a scheduled run shows what passed as well as what
failed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.facts import deduplicated_reviews
from marketlens.session import work_path
from marketlens.sources import store
from marketlens.sources.schemas import (FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, SCHEMAS,
                                        max_length_columns)
from marketlens.sources.tables import Marketplace, marketplace

def primary_key_audit(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Surplus rows and NULL-keyed rows for each declared primary key.

    duplicate_rows is the number of rows with a complete key minus the number
    of distinct complete keys. One grouped pass per table gives both counts.
    """
    m = marketplace(spark, tables)
    rows = []
    for pk in PRIMARY_KEYS:
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in pk.columns])
        groups = m.table(pk.table).groupBy(*pk.columns).agg(F.count(F.lit(1)).alias("n"))
        rows.append(groups.agg(
            F.coalesce(F.sum(F.when(complete, F.col("n") - 1)), F.lit(0)).alias("duplicate_rows"),
            F.coalesce(F.sum(F.when(~complete, F.col("n"))), F.lit(0)).alias("null_key_rows"))
            .select(F.lit(pk.table).alias("table_name"),
                    F.lit(",".join(pk.columns)).alias("key_columns"),
                    F.lit(pk.enforced).alias("enforced"),
                    F.col("duplicate_rows").cast("bigint"),
                    F.col("null_key_rows").cast("bigint")))
    return reduce(DataFrame.unionByName, rows)


def column_constraint_audit(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """NOT NULL and maximum-length violations per constrained column.

    Lengths count characters (code points), spaces included; NULL passes the
    length rule. Each table is scanned once and its counts unpivoted.
    """
    m = marketplace(spark, tables)
    lengths: dict[str, list[tuple[str, int]]] = {}
    for table, column, limit in max_length_columns():
        lengths.setdefault(table, []).append((column, limit))
    parts = []
    for table in SCHEMAS:
        checks = []
        for column in NOT_NULL.get(table, ()):
            checks.append((column, "not_null", None, F.count_if(F.col(column).isNull())))
        for column, limit in lengths.get(table, []):
            checks.append((column, "max_length", limit,
                           F.count_if(F.char_length(column) > limit)))
        if not checks:
            continue
        counts = m.table(table).agg(*[c[3].alias(f"c{i}") for i, c in enumerate(checks)])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"),
                                  F.lit(column).alias("column_name"),
                                  F.lit(rule).alias("rule"),
                                  F.lit(limit).cast("int").alias("limit_value"),
                                  F.col(f"c{i}").cast("bigint").alias("violations"))
                         for i, (column, rule, limit, _) in enumerate(checks)])
        parts.append(counts.select(F.inline(rows)))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_audit(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key, per key."""
    m = marketplace(spark, tables)
    rows = []
    for fk in FOREIGN_KEYS:
        # Child rows are counted per key value first, so the anti join sees one
        # row per distinct value and a value shared by many rows is no hot spot.
        child = (m.table(fk.child).select(F.col(fk.column).alias("k")).where(F.col("k").isNotNull())
                 .groupBy("k").agg(F.count(F.lit(1)).alias("n")))
        parent = m.table(fk.parent).select(F.col(fk.parent_column).alias("k"))
        rows.append(child.join(parent, "k", "left_anti")
                    .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"))
                    .select(F.lit(fk.child).alias("child_table"),
                            F.lit(fk.column).alias("child_column"),
                            F.lit(fk.parent).alias("parent_table"),
                            F.lit(fk.enforced).alias("enforced"), "orphan_rows"))
    return reduce(DataFrame.unionByName, rows)


def duplicate_review_ids(spark: SparkSession, tables: "str | Marketplace") -> DataFrame:
    """Review ids found on more than one raw row, with their row counts."""
    m = marketplace(spark, tables)
    return (m.order_reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def dedup_reviews(spark: SparkSession, tables: "str | Marketplace",
                  output: str | None = None) -> DataFrame:
    """Clean the review table and store it as a new table at ``output``.

    The result is written as a new version of ``output`` (never over the
    input) and returned read back. Applying the job to its own output changes
    nothing.
    """
    m = marketplace(spark, tables)
    output = output or work_path(spark, "clean_reviews", unique=True)
    if isinstance(tables, str) and output.rstrip("/").startswith(tables.rstrip("/") + "/order_reviews"):
        raise ValueError("the cleaned reviews must not overwrite the raw review table")
    return store.replace_table(spark, deduplicated_reviews(m.order_reviews), output)


def data_quality_report(spark: SparkSession, tables: "str | Marketplace",
                        output: str | None = None) -> DataFrame:
    """All key, column and foreign-key checks in one table, written to ``output``.

    Each primary key gives a 'duplicate_key' and a 'null_key' row, each
    column rule its own row, and each foreign key an 'orphan' row.
    """
    m = marketplace(spark, tables)
    pk = primary_key_audit(spark, m)
    pk_rows = pk.select("table_name", F.col("key_columns").alias("column_name"), "enforced",
                        F.inline(F.array(
                            F.struct(F.lit("duplicate_key").alias("rule"),
                                     F.col("duplicate_rows").alias("violations")),
                            F.struct(F.lit("null_key").alias("rule"),
                                     F.col("null_key_rows").alias("violations")))))
    column_rows = column_constraint_audit(spark, m).select(
        "table_name", "column_name", F.lit(True).alias("enforced"), "rule", "violations")
    fk_rows = foreign_key_audit(spark, m).select(
        F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"),
        "enforced", F.lit("orphan").alias("rule"), F.col("orphan_rows").alias("violations"))
    report = (pk_rows.unionByName(column_rows).unionByName(fk_rows)
              .select("table_name", "column_name", "rule", "enforced", "violations"))
    output = output or work_path(spark, "data_quality_report", unique=True)
    return store.replace_table(spark, report.coalesce(1), output)
