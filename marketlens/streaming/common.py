"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources import store
from marketlens.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``table`` below ``source``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def versioned_sink(spark: SparkSession, stored: str,
                   update: Callable[[DataFrame, DataFrame], DataFrame]):
    """A ``foreachBatch`` function that stores ``update(previous, batch)`` as
    the version numbered after the batch.

    ``previous`` is the newest stored version older than this batch, so a
    replayed batch recomputes its own version from the same input. Version
    numbers follow batch ids, so ``stored`` belongs to this stream and its
    checkpoint: start them together on empty folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        previous = (store.read_table(spark, stored, below=version)
                    if store.current_version(spark, stored, below=version) is not None else None)
        store.write_version(update(previous, batch), stored, version)
    return write


def looked_up(stored: DataFrame | None, arrived: DataFrame | None, lookup: DataFrame,
              total: Column) -> DataFrame:
    """Totals per group, where ``lookup`` (key, group) may get a key's row after
    the key has arrived.

    ``arrived`` has (key, value), and ``total`` combines values. The result has
    (key, group, value): one row per group with a NULL key, and one row per key
    that is still not in ``lookup``. Given back as ``stored``, those keys are
    looked up again. Rows without a key belong to no group and are left out.
    """
    key, group = lookup.columns
    waiting = arrived.where(F.col(key).isNotNull()) if arrived is not None else None
    if stored is not None:
        value = stored.columns[2]
        again = stored.where(F.col(key).isNotNull()).select(key, value)
        waiting = again if waiting is None else waiting.unionByName(again)
    value = waiting.columns[1]
    rows = (waiting.join(lookup.withColumn("_known", F.lit(True)), key, "left")
            .select(F.when(F.col("_known").isNull(), F.col(key)).alias(key), group, value))
    if stored is not None:
        rows = rows.unionByName(stored.where(F.col(key).isNull()))
    return rows.groupBy(key, group).agg(total.alias(value))


def run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a configured stream writer with its checkpoint folder."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
