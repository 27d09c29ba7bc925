"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import work_path


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One table of the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and opened again.

    Later steps then read a small table instead of computing it anew, and a
    lost executor costs only the tasks it was running.
    """
    path = work_path(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Python workers receive texts by ``rows`` at a time, unless the session
    says otherwise: Spark's default of 10,000 long texts fills their memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key, None) in (None, "10000"):
        spark.conf.set(key, str(rows))


def shared(value) -> Broadcast:
    """A model, whose size its fitting bounds, for use in tasks over texts."""
    spark = SparkSession.active()
    small_batches(spark)
    return spark.sparkContext.broadcast(value)


def slices(texts: Sequence[str], chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges (start, end) of ``texts`` with about ``chars`` characters each,
    so that a batch of very long texts is not worked on all at once."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= chars:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def sampled(rows: DataFrame, key: str, wanted: float, total: float) -> DataFrame:
    """The rows whose hashed ``key`` falls below wanted / total: the same rows
    on every run, about ``wanted`` of ``total``."""
    share = 1.0 if total <= wanted else wanted / total
    return rows.where(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)))


def numbered(rows: DataFrame, group: Sequence[str], step: str, order: Sequence[str],
             out: str, cell_rows: int = 50_000) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each ``group``, ascending by ``step``.

    A plain row_number would sort a whole group in one task. Here each
    (group, step) is split by hash into cells of about ``cell_rows`` rows;
    rows are numbered inside their cell and the sizes of the cells before it
    are added. Rows of one step are numbered in no meaningful but a repeatable
    order. ``group`` and ``step`` must not be NULL, and (group, step) must take
    few values against the rows, as their counts are broadcast.
    """
    group, order = list(group), list(order)
    steps = rows.groupBy(*group, step).agg(
        F.ceil(F.count(F.lit(1)) / cell_rows).alias("_cells"))
    celled = (rows.join(F.broadcast(steps), [*group, step])
              .withColumn("_cell", F.pmod(F.xxhash64(*order), F.col("_cells"))))
    before = (Window.partitionBy(*group).orderBy(step, "_cell")
              .rowsBetween(Window.unboundedPreceding, -1))
    cells = (celled.groupBy(*group, step, "_cell").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = Window.partitionBy(*group, step, "_cell").orderBy(*order)
    return (celled.join(cells, [*group, step, "_cell"])
            .withColumn(out, F.col("_before") + F.row_number().over(inside) - 1)
            .drop("_cells", "_cell", "_before"))
