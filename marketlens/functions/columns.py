"""Column expressions used across the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0
MICROS_PER_HOUR = 3_600_000_000.0
REVENUE_TYPE = "decimal(21,2)"


def col(c: "str | Column") -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price: str = "price", freight: str = "freight_value") -> Column:
    """Revenue of an item line: price plus freight, NULL if either is NULL."""
    return F.col(price) + F.col(freight)


def revenue_sum(c: "str | Column") -> Column:
    """Sum of revenues kept at the reports' decimal(21,2) type.

    Sums of per-order sums widen the decimal type; the value is the same.
    """
    return F.sum(col(c)).cast(REVENUE_TYPE)


def year_month(ts: "str | Column" = "order_purchase_timestamp") -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(col(ts), "yyyy-MM")


def elapsed_micros(start: "str | Column", end: "str | Column") -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def elapsed_days(start: "str | Column", end: "str | Column") -> Column:
    """Fractional days from ``start`` to ``end`` as a double."""
    return elapsed_micros(start, end).cast("double") / MICROS_PER_DAY


def elapsed_hours(start: "str | Column", end: "str | Column") -> Column:
    """Fractional hours from ``start`` to ``end`` as a double."""
    return elapsed_micros(start, end).cast("double") / MICROS_PER_HOUR


def ratio(numerator: "str | Column", denominator: "str | Column") -> Column:
    """Double quotient; NULL when the denominator is NULL or zero."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def nulls_last_key(*cols: str) -> Column:
    """A struct whose ascending order sorts by ``cols`` with NULLs last.

    Each column is preceded by its NULL flag, so ``min`` over the struct picks
    the row that an ``ORDER BY c1 NULLS LAST, c2 NULLS LAST, ...`` puts first.
    ``min`` is an ordinary aggregate: it combines on the map side, so a key that
    holds a large share of the rows never lands whole in one task.
    """
    parts = []
    for i, c in enumerate(cols):
        parts += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*parts)
