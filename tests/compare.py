"""Comparing a Spark report with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from marketlens.sources.schemas import TABLES

_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the nine tables of ``folder`` as views."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = f"{folder}/{t}.parquet"
            if os.path.isdir(path):
                path += "/*.parquet"
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def _norm(v):
    if isinstance(v, float):
        return ("f", 0.0 if math.isnan(v) else round(v, 6))
    if isinstance(v, Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if v is None:
        return ("", "")
    return (type(v).__name__, v)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal, int)) and isinstance(b, (float, Decimal, int)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False):
    con = duck(folder)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = [tuple(r) for r in result.fetchall()]
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == names, (spark_df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=lambda r: [_norm(v) for v in r])
        expected = sorted(expected, key=lambda r: [_norm(v) for v in r])
    for g, e in zip(got, expected):
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)
    return got


def folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "odd"), os.path.join(root, "sf0.01")]
