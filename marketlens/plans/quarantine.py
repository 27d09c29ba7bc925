"""Loading the nine tables under their enforced keys and column rules.

A row that breaks a rule is set aside with its reason instead of failing the
load or reaching the reports. Tables are loaded parents first, so that a
rejected customer record takes its orders with it, and these their lines,
payments and reviews.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import work_path
from marketlens.sources import store
from marketlens.sources.schemas import (FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, SCHEMAS, TABLES,
                                        max_length_columns)
from marketlens.sources.tables import Marketplace, marketplace

#: Why a row is rejected, in order of precedence.
REASONS = ("column", "duplicate", "orphan")
COPY_CHUNK = 100_000


def load_order() -> list[list[str]]:
    """The tables in groups: each table stands after the parents of its enforced keys."""
    parents = {t: {k.parent for k in FOREIGN_KEYS if k.enforced and k.child == t} for t in TABLES}
    groups, loaded = [], set()
    while len(loaded) < len(TABLES):
        groups.append([t for t in TABLES if t not in loaded and parents[t] <= loaded])
        loaded.update(groups[-1])
    return groups


def broken_column(table: str) -> Column:
    """The first column rule that a row breaks, as '<column> is NULL' or '<column> is
    longer than <n>'; NULL if it breaks none."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"{c} is NULL")) for c in NOT_NULL.get(table, ())]
    rules += [F.when(F.char_length(c) > n, F.lit(f"{c} is longer than {n}"))
              for t, c, n in max_length_columns() if t == table]
    return F.coalesce(*rules) if rules else F.lit(None).cast("string")


def with_lost_parents(rows: DataFrame, table: str, accepted: dict[str, DataFrame],
                      stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Add ``_orphan``: the first enforced foreign key that is set but matches no
    accepted parent row, NULL if all do.

    The unknown key values of rows without ``_broken`` are found and stored
    first, one row each. They are few in ordinary data, so that the rows
    themselves need no shuffle, and a key shared by many rows is no hot spot.
    """
    sound, lost = rows.where("_broken is null"), []
    for i, key in enumerate(k for k in FOREIGN_KEYS if k.enforced and k.child == table):
        known = accepted[key.parent].select(F.col(key.parent_column).alias(key.column))
        unknown = stored(sound.select(key.column).where(F.col(key.column).isNotNull()).distinct()
                         .join(known, key.column, "left_anti"), f"unknown_{key.column}")
        rows = rows.join(unknown.withColumn(f"_lost{i}", F.lit(True)), key.column, "left")
        lost.append(F.when(F.col(f"_lost{i}"), F.lit(f"{key.column} has no row in {key.parent}")))
    orphan = F.coalesce(*lost) if lost else F.lit(None).cast("string")
    return rows.select(*SCHEMAS[table].names, "_broken", orphan.alias("_orphan"))


def copies(rows: DataFrame, n: str) -> DataFrame:
    """Each row ``n`` times. A row with very many copies is spread over tasks."""
    return (rows.where(F.col(n) > 0)
            .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.expr(f"({n} - 1) div {COPY_CHUNK}"))))
            .repartition("_chunk")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(
                F.lit(COPY_CHUNK), F.col(n) - F.col("_chunk") * COPY_CHUNK))))
            .drop("_chunk", "_copy", n))


def repeated_keys(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Each ``key`` that several rows without ``_broken`` share."""
    return (rows.where("_broken is null").groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
            .where("_n > 1").drop("_n"))


def one_row_per_key(rows: DataFrame, key: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` (with ``_orphan``), whose keys all repeat, into one row per ``key`` and the rejected ones.

    A row whose parents are known is kept before one without, then the smallest
    by its columns in order. If no row of a key has its parents, none is kept,
    and all of them are orphans. Rejected rows have ``reason`` and ``detail`` first.
    """
    columns = [c for c in rows.columns if c != "_orphan"]
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    row = F.struct(F.col("_orphan").isNotNull().alias("lost"), *[F.struct(F.col(c).isNull(), F.col(c)).alias(c)
                                                                 for c in columns])
    best = distinct.groupBy(*key).agg(F.min(row).alias("_best"))
    judged = (distinct.join(best, list(key)).withColumn("_kept", (row == F.col("_best")) & F.col("_orphan").isNull())
              .withColumn("_all_lost", F.col("_best.lost")).drop("_best"))
    surplus = judged.select(
        F.when(F.col("_all_lost"), "orphan").otherwise("duplicate").alias("reason"),
        F.when(F.col("_all_lost"), F.col("_orphan")).otherwise(f"repeats {', '.join(key)}").alias("detail"),
        *columns, (F.col("_n") - F.col("_kept").cast("int")).alias("_n"))
    return judged.where("_kept").select(*columns), copies(surplus, "_n")


def load_with_quarantine(spark: SparkSession, tables: "str | Marketplace", output: str | None = None,
                         parallel_jobs: int = 4) -> DataFrame:
    """Store the acceptable rows of each table and set the others aside.

    A row is rejected for the first reason that applies: ``column`` (a NULL or
    overlong value), ``duplicate`` (another row with its enforced primary key is
    kept) or ``orphan`` (an enforced foreign key matches no accepted parent).
    Accepted rows are written unchanged to ``output/accepted/<table>``, rejected
    ones to ``output/rejected/<table>`` with ``table_name``, ``reason`` and
    ``detail`` before their own columns. ``output/checks`` lists the unknown and
    repeated keys and holds the rows in doubt: those that break a rule or share
    their key. They are few in ordinary data, and only they are compared and
    sorted out; all others are accepted as they are read. Returns one row per
    table with the rows read, accepted and rejected for each reason.
    """
    m = marketplace(spark, tables)
    output = output or work_path(spark, "quarantine", unique=True)
    keys = {k.table: k.columns for k in PRIMARY_KEYS if k.enforced}
    accepted: dict[str, DataFrame] = {}

    def load(table: str) -> tuple[str, DataFrame, DataFrame]:
        def stored(found: DataFrame, name: str) -> DataFrame:
            return store.replace_table(spark, found, f"{output}/checks/{table}/{name}")

        columns = SCHEMAS[table].names
        raw = m.table(table).withColumn("_broken", broken_column(table))
        rows, shares_key = with_lost_parents(raw, table, accepted, stored), F.lit(False)
        if table in keys:
            repeated = stored(repeated_keys(raw, keys[table]), "repeated_keys").withColumn("_repeated", F.lit(True))
            rows = rows.join(repeated, list(keys[table]), "left")
            shares_key = F.col("_broken").isNull() & F.col("_repeated").isNotNull()
        in_doubt = shares_key | F.coalesce("_broken", "_orphan").isNotNull()
        doubtful = stored(rows.where(in_doubt), "rows_in_doubt")
        clean = rows.where(~in_doubt).select(*columns)
        rejected = doubtful.where(~shares_key).select(
            F.when(F.col("_broken").isNotNull(), "column").otherwise("orphan").alias("reason"),
            F.coalesce("_broken", "_orphan").alias("detail"), *columns)
        if table in keys:
            kept, surplus = one_row_per_key(doubtful.where(shares_key).select(*columns, "_orphan"), keys[table])
            clean, rejected = clean.unionByName(kept), rejected.unionByName(surplus)
        good = store.replace_table(spark, clean, f"{output}/accepted/{table}")
        bad = store.replace_table(spark, rejected.select(F.lit(table).alias("table_name"), "*"),
                                  f"{output}/rejected/{table}")
        fate = (m.table(table).select(F.lit("read").alias("fate")).union(good.select(F.lit("accepted")))
                .union(bad.select("reason")))
        counted = {"rows_read": "read", "rows_accepted": "accepted", **{f"rejected_{r}": r for r in REASONS}}
        return table, good, fate.agg(*[F.count_if(F.col("fate") == f).alias(c) for c, f in counted.items()]).select(
            F.lit(table).alias("table_name"), "*")

    reports = {}
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        for group in load_order():
            for table, good, report in list(pool.map(load, group)):
                accepted[table], reports[table] = good, report
    return reduce(DataFrame.unionByName, [reports[t] for t in TABLES])


def open_accepted(spark: SparkSession, output: str) -> Marketplace:
    """The accepted tables stored below ``output``, for reports."""
    return Marketplace(**{t: store.read_table(spark, f"{output}/accepted/{t}", SCHEMAS[t]) for t in TABLES})
