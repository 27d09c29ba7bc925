"""Top-k, first-row-per-group and dense ranks that scale past one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import nulls_last_key
from marketlens.session import written

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and opened again.

    Row numbers depend on range boundaries, which Spark samples anew whenever
    it plans an exchange; steps that must agree on them read one table.
    """
    return written(df, "row-numbers")


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a partial top-k per task."""
    return df.orderBy(*order).limit(k)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    payload: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the first by ``order`` ascending, NULLs last.

    Columns of ``payload`` are carried from the winning row; any remaining
    ties are broken by the payload values themselves. Implemented as ``min``
    over a struct, which aggregates partially before the shuffle, so a hot key
    costs no more than any other.
    """
    ordered = list(order) + [c for c in payload if c not in order]
    winner = F.min(nulls_last_key(*ordered)).alias("_first")
    out = df.groupBy(*keys).agg(winner)
    picks = [F.col("_first").getField(f"v{i}").alias(c) for i, c in enumerate(ordered)]
    return out.select(*[F.col(k) for k in keys], *picks)


def top_per_group(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column],
                  rank_col: str) -> DataFrame:
    """At most ``k`` rows per group, ties cut by the (total) ``order``.

    ``row_number <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
            .where(F.col(rank_col) <= k))


def dense_rank_desc(df: DataFrame, value: str, rank_col: str,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Dense rank of ``value``, highest first (NULL above all), within ``keys``.

    A plain ``dense_rank`` window over the whole table (or over a hot key)
    sorts everything in one task. Instead the distinct values are range
    partitioned in rank order and numbered by position inside each partition;
    the number of values in earlier partitions is added from a table with one
    row per (partition, key), which is bounded by partitions plus keys. Each
    row then finds its rank by an equi-join on (keys, value).
    """
    keys = list(keys)
    order = [F.col(k).asc_nulls_last() for k in keys] + [F.col(value).desc_nulls_first()]
    distinct_values = df.select(*keys, value).distinct()
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (distinct_values.repartitionByRange(parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("_id", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_id", _POSITION_BITS))
                .withColumn("_pos", F.col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)))
    numbered = _written(numbered)
    spans = numbered.groupBy("_part", *keys).agg(F.min("_pos").alias("_first"),
                                                  F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    spans = spans.select(F.col("_part").alias("_sp"), *[F.col(k).alias(f"_k{i}") for i, k in
                                                         enumerate(keys)], "_first", "_offset")
    on = [numbered["_part"] == spans["_sp"]] + [
        numbered[k].eqNullSafe(spans[f"_k{i}"]) for i, k in enumerate(keys)]
    # Without keys ``spans`` has one row per range partition, a bound set by the
    # shuffle partition count rather than by the data, so it is broadcast.
    ranked = (numbered.join(F.broadcast(spans) if not keys else spans, on)
              .select(*[numbered[k] for k in keys], numbered[value],
                      (F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
                      .cast("bigint").alias(rank_col)))
    cond = [df[k].eqNullSafe(ranked[k]) for k in keys] + [df[value].eqNullSafe(ranked[value])]
    return df.join(ranked, cond, "inner").select(df["*"], ranked[rank_col])


def previous_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``keys`` group in
    ascending ``order`` (NULL for a group's first row).

    This is ``lag(value)`` over ``partitionBy(keys).orderBy(order)`` without
    the window: rows are range partitioned in (keys, order) and numbered by
    position, so a group may span several tasks. Each row is joined to the
    row just before it by that number (a unique key, so no task gets more
    than its share); the first row of a partition finds its predecessor
    through a table with one row per partition. ``order`` must make rows of
    a group unique.
    """
    keys, order = list(keys), list(order)
    sort = [F.col(c).asc_nulls_last() for c in keys + order]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(parts, *sort).sortWithinPartitions(*sort)
                .withColumn("_id", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_id", _POSITION_BITS))
                .withColumn("_pos", F.col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)))
    numbered = _written(numbered)
    # Last row id of each non-empty partition, and that of the one before it.
    lasts = numbered.groupBy("_part").agg(F.max("_id").alias("_last"))
    lasts = lasts.withColumn("_prev_last", F.lag("_last").over(Window.orderBy("_part")))
    prev_id = F.when(F.col("_pos") > 0, F.col("_id") - 1).otherwise(F.col("_prev_last"))
    # ``lasts`` has one row per range partition, a bound set by the partition
    # count, so it is broadcast.
    rows = (numbered.join(F.broadcast(lasts.select("_part", "_prev_last")), "_part")
            .withColumn("_prev_id", prev_id))
    before = numbered.select(F.col("_id").alias("_b_id"),
                             *[F.col(k).alias(f"_b_{i}") for i, k in enumerate(keys)],
                             F.col(value).alias(out))
    same_group = [rows["_prev_id"] == before["_b_id"]] + [
        rows[k].eqNullSafe(before[f"_b_{i}"]) for i, k in enumerate(keys)]
    return (rows.join(before, same_group, "left")
            .select(*[rows[c] for c in df.columns], before[out]))


def quantile_cuts(df: DataFrame, value: str, parts: int) -> list:
    """For k = 1 to ``parts`` - 1 the smallest ``value`` with at least k / ``parts`` of all
    rows strictly below it, None if there is none. NULL is below every value.

    Rows are counted per distinct value first. The values are range partitioned
    and counted up inside each partition, and the rows of the partitions before
    are added, so that no task sees more than its range.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _written(counts.repartitionByRange(ranges, F.col(value).asc_nulls_first())
                      .withColumn("_part", F.spark_partition_id()))

    def before(window):
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row per range partition.
    earlier = (ranged.groupBy("_part").agg(F.sum("_n").alias("_n"))
               .select("_part", before(Window.orderBy("_part")).alias("_earlier")))
    inside = Window.partitionBy("_part").orderBy(F.col(value).asc_nulls_first())
    below = ranged.join(F.broadcast(earlier), "_part").withColumn("_below", F.col("_earlier") + before(inside))
    total = ranged.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    return list(below.agg(*[F.min(F.when(F.col("_below") * parts >= k * total, F.col(value)))
                            for k in range(1, parts)]).first())


def quantile_score(df: DataFrame, value: str, parts: int = 5) -> Column:
    """1 plus the whole part of ``parts`` * b / n, where b of the n rows of ``df`` have a
    strictly smaller ``value``: from 1 to ``parts``, equal values alike, NULL lowest."""
    kind = df.schema[value].dataType
    reached = [F.coalesce((F.col(value) >= F.lit(str(cut)).cast(kind)).cast("int"), F.lit(0))
               for cut in quantile_cuts(df, value, parts) if cut is not None]
    return sum(reached, F.lit(1))
