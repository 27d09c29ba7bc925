"""Ranking a large table by integer keys with a distributed radix sort.

The keys are cut into digits. Each pass puts the rows in order of one digit,
from the least significant to the most, and keeps the order of the pass before
among equal digits: rows are counted per digit and block, running sums of the
counts tell where each group starts, and a row's place in its group gives its
new position. After the last pass the position is the rank.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored

DIGIT_BITS = 12


def digits(key: str, low: int | None, high: int | None) -> Iterator[Column]:
    """Digits of a column with values from ``low`` to ``high``, the least
    significant first; NULL sorts after every value."""
    if low is None:
        return
    if high - low < (1 << 63) - 1:
        parts = [(F.col(key) - F.lit(low), high - low + 1)]
    else:
        parts = [(F.col(key).bitwiseAND(0xFFFFFFFF), 1 << 32), (F.shiftright(key, 32) + (1 << 31), 1 << 32)]
    for part, last in parts:
        bits = last.bit_length()
        width = -(-bits // -(-bits // DIGIT_BITS))
        for shift in range(0, bits, width):
            yield F.shiftright(F.coalesce(part, F.lit(last)), shift).bitwiseAND((1 << width) - 1).cast("int")


def sorted_positions(rows: DataFrame, keys: Sequence[str], out: str = "position",
                     block_rows: int = 1 << 20) -> DataFrame:
    """Add ``out``: each row's place from 0 when sorted ascending by the long
    columns ``keys``, the most significant first.

    NULL keys come last. Rows with equal keys take neighbouring places in no
    particular order. No task holds more than the ``block_rows`` rows of one
    digit in one block. ``rows`` should be narrow, as every pass writes them.
    """
    found = rows.agg(F.count(F.lit(1)), *[f(k) for k in keys for f in (F.min, F.max)]).first()
    blocks = max(1, -(-found[0] // block_rows))
    at = rows.select("*", F.pmod(F.xxhash64(*keys), F.lit(blocks)).alias("_block"), F.lit(0).cast("long").alias(out))
    passes = [d for i in reversed(range(len(keys))) for d in digits(keys[i], *found[2 * i + 1:2 * i + 3])]
    for digit in passes or [F.lit(0)]:
        at = at.withColumn("_digit", digit)
        counts = at.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
        before = lambda window: F.coalesce(
            F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        smaller = (counts.groupBy("_digit").agg(F.sum("_n").alias("_n"))  # at most 4,096 rows
                   .select("_digit", before(Window.orderBy("_digit")).alias("_smaller")))
        starts = (counts.withColumn("_start", before(Window.partitionBy("_digit").orderBy("_block")))
                  .join(F.broadcast(smaller), "_digit")
                  .select("_digit", "_block", (F.col("_start") + F.col("_smaller")).alias("_start")))
        place = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy(out))
        at = (at.withColumn("_place", place).join(starts, ["_digit", "_block"])
              .withColumn(out, F.col("_start") + F.col("_place") - 1)
              .withColumn("_block", F.floor(F.col(out) / block_rows))
              .select(*rows.columns, "_block", out))
        at = stored(at, "radix-pass")
    return at.drop("_block")
