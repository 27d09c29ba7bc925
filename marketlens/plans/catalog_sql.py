"""Reference SQL (DuckDB) for the jobs in :mod:`marketlens.plans.jobs`."""

from marketlens.operators import (customers_sql, fulfilment_sql, payments_sql, reviews_sql,
                                  sales_sql, sellers_sql)
from marketlens.plans.catalog import PUBLISHED_REPORTS
from marketlens.sources.schemas import TABLES

LOAD_MARKETPLACE_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {t}"
    for t in TABLES)

_MODULES = (sales_sql, customers_sql, sellers_sql, payments_sql, reviews_sql, fulfilment_sql)


def _report_sql(name: str) -> str:
    for module in _MODULES:
        if hasattr(module, name.upper()):
            return getattr(module, name.upper())
    raise KeyError(name)


PUBLISH_MARKETPLACE_REPORTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({_report_sql(name)})"
    for name in PUBLISHED_REPORTS)
