"""Staging raw review text for inspection.

Raw review files carry repeated ids, empty and malformed values. Staging
types them without any key, length or NOT NULL rule: a value that does not
parse becomes NULL instead of failing the job, and every row is kept so dirty
rows can be inspected, also from SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.schemas import SCHEMAS


def stage_raw_reviews(raw: DataFrame, view_name: str | None = "staged_reviews") -> DataFrame:
    """Type the seven review columns of ``raw`` (all text) leniently.

    review_score becomes an int and the two dates timestamps; text columns
    are kept unchanged. The result is registered as a temporary view named
    ``view_name`` for SQL users (pass None to skip).
    """
    typed = raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                         for f in SCHEMAS["order_reviews"].fields])
    if view_name:
        typed.createOrReplaceTempView(view_name)
    return typed
