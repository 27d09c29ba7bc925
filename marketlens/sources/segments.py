"""Tables that take small changes without being written anew.

A change is stored as a segment of its own below ``<table>/changes`` and merged
with the table when it is read. Once the segments have grown against the table,
they are merged into a new version of it, so that over time every row is written
a few times only. A version covers all segments up to its own number: a change
that is stored again, by a repeated or resumed run, is merged again or ignored.
Each table expects one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.sources import store

#: Takes the table and all changes since, and returns the merged rows. Merging a
#: change twice must give what merging it once does.
Merge = Callable[[DataFrame, DataFrame], DataFrame]


def waiting(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the segments that the table does not cover yet."""
    covered = store.current_version(spark, root) or 0
    return [v for v in store.versions(spark, f"{root}/changes") if v > covered]


def open_merged(spark: SparkSession, root: str, schema: StructType, merge: Merge) -> DataFrame:
    """The table with all changes so far; only the segments are compared with it."""
    table = store.read_table(spark, root, schema)
    changes = [spark.read.schema(schema).parquet(store.version_path(spark, f"{root}/changes", v))
               for v in waiting(spark, root)]
    return merge(table, reduce(DataFrame.unionByName, changes)) if changes else table


def add_change(spark: SparkSession, root: str, change: DataFrame, merge: Merge, number: int | None = None,
               share: float = 0.5, segments: int = 20) -> None:
    """Store ``change`` as segment ``number`` (by default, the next one).

    The table is written anew when the segments exceed ``share`` of its bytes or
    there are more than ``segments`` of them.
    """
    taken = store.versions(spark, root, False) + store.versions(spark, f"{root}/changes", False)
    store.write_version(change, f"{root}/changes", number or max(taken, default=0) + 1)
    left = waiting(spark, root)
    covered = store.current_version(spark, root)
    table_bytes = store.stored_bytes(spark, store.version_path(spark, root, covered)) if covered else 0
    changed = sum(store.stored_bytes(spark, store.version_path(spark, f"{root}/changes", v)) for v in left)
    if left and (len(left) > segments or changed > share * table_bytes):
        store.write_version(open_merged(spark, root, change.schema, merge), root, left[-1])
