"""Reference SQL (DuckDB) for :mod:`marketlens.plans.quarantine`."""

from marketlens.sources.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, TABLES, max_length_columns

#: The tables with every parent before its children.
PARENTS_FIRST = ("customers", "sellers", "products", "category_translation", "geolocation", "order_headers",
                 "order_items", "order_payments", "order_reviews")


def _judged(table: str) -> str:
    broken = " OR ".join([f"{c} IS NULL" for c in NOT_NULL.get(table, ())]
                         + [f"coalesce(length({c}) > {n}, false)" for t, c, n in max_length_columns() if t == table])
    orphan = " OR ".join(f"({k.column} IS NOT NULL AND {k.column} NOT IN (SELECT {k.parent_column} FROM ok_{k.parent}))"
                         for k in FOREIGN_KEYS if k.enforced and k.child == table) or "false"
    key = next((", ".join(k.columns) for k in PRIMARY_KEYS if k.enforced and k.table == table), None)
    window = f"OVER (PARTITION BY broken, {key} ORDER BY orphan)" if key else None
    return f"""judged_{table} AS (
  SELECT *, CASE WHEN broken THEN 'column'
                 WHEN {f"row_number() {window} > 1 AND NOT first_value(orphan) {window}" if key else "false"} THEN 'duplicate'
                 WHEN orphan THEN 'orphan' ELSE 'accepted' END AS fate
  FROM (SELECT *, {broken} AS broken, {orphan} AS orphan FROM {table})),
ok_{table} AS (SELECT * FROM judged_{table} WHERE fate = 'accepted')"""


LOAD_WITH_QUARANTINE = "WITH " + ",\n".join(_judged(t) for t in PARENTS_FIRST) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE fate = 'accepted') AS rows_accepted,
       count(*) FILTER (WHERE fate = 'column') AS rejected_column,
       count(*) FILTER (WHERE fate = 'duplicate') AS rejected_duplicate,
       count(*) FILTER (WHERE fate = 'orphan') AS rejected_orphan
FROM judged_{t}""" for t in TABLES)
