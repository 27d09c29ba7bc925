"""Adding columns from another table when a few keys hold much of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_lookup(rows: DataFrame, lookup: DataFrame, key: str, columns: Sequence[str],
                spread_by: Sequence[str], share: float = 0.001) -> DataFrame:
    """``rows`` with ``columns`` of the ``lookup`` row that has their string ``key``,
    NULL if there is none.

    ``lookup`` must not repeat keys. A key on more than ``share`` of the rows
    would land in one task; there are at most 1 / ``share`` of them, so their
    lookup rows are broadcast, and their rows are spread by ``spread_by`` in
    the join that serves all other keys.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.select(F.count(F.lit(1))).scalar()
    frequent = counts.where(F.col("_n") > share * total).select(key)
    picked = lookup.select(F.col(key).alias("_key"), F.struct(*columns).alias("_found"))
    hot = F.broadcast(frequent.join(picked, F.col(key) == F.col("_key"), "left")
                      .select(F.col(key).alias("_hot_key"), F.col("_found").alias("_hot")))
    marked = rows.join(hot, rows[key] == F.col("_hot_key"), "left")
    # No key begins with this character, so that spread rows find nothing a second time.
    spread = F.concat(F.lit("\0"), F.xxhash64(*spread_by).cast("string"))
    keyed = marked.withColumn("_join", F.when(F.col(key).isNotNull() & F.col("_hot_key").isNull(), F.col(key))
                              .otherwise(spread))
    found = F.coalesce("_hot", "_found")
    return (keyed.join(picked, F.col("_join") == F.col("_key"), "left")
            .select(*[rows[c] for c in rows.columns], *[found[c].alias(c) for c in columns]))
