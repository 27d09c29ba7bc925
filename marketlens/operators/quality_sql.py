"""Reference SQL (DuckDB) for the audits in :mod:`marketlens.operators.quality`."""

from marketlens.operators.common_sql import CLEAN_REVIEWS
from marketlens.sources.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, max_length_columns


def _pk(table: str, columns: tuple[str, ...], enforced: bool) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    keys = ", ".join(columns)
    return (f"SELECT '{table}' AS table_name, '{','.join(columns)}' AS key_columns, "
            f"{str(enforced).lower()} AS enforced, "
            f"(SELECT count(*) FROM {table} WHERE {complete}) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table} WHERE {complete})) "
            f"AS duplicate_rows, "
            f"(SELECT count(*) FROM {table} WHERE NOT ({complete})) AS null_key_rows")


PRIMARY_KEY_AUDIT = "\nUNION ALL\n".join(_pk(k.table, k.columns, k.enforced) for k in PRIMARY_KEYS)

COLUMN_CONSTRAINT_AUDIT = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
     f"CAST(NULL AS INTEGER) AS limit_value, count(*) FILTER (WHERE {c} IS NULL) AS violations "
     f"FROM {t}" for t, cols in NOT_NULL.items() for c in cols]
    + [f"SELECT '{t}', '{c}', 'max_length', {n}, count(*) FILTER (WHERE length({c}) > {n}) "
       f"FROM {t}" for t, c, n in max_length_columns()])

FOREIGN_KEY_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{k.child}' AS child_table, '{k.column}' AS child_column, "
    f"'{k.parent}' AS parent_table, {str(k.enforced).lower()} AS enforced, "
    f"(SELECT count(*) FROM {k.child} ch WHERE ch.{k.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {k.parent} pa WHERE pa.{k.parent_column} = ch.{k.column})) AS orphan_rows"
    for k in FOREIGN_KEYS)

DUPLICATE_REVIEW_IDS = """
SELECT review_id, count(*) AS row_count FROM order_reviews
GROUP BY 1 HAVING count(*) > 1"""

DEDUP_REVIEWS = f"WITH {CLEAN_REVIEWS} SELECT * FROM r"

DATA_QUALITY_REPORT = f"""
WITH pk AS ({PRIMARY_KEY_AUDIT}),
cc AS ({COLUMN_CONSTRAINT_AUDIT}),
fk AS ({FOREIGN_KEY_AUDIT})
SELECT table_name, key_columns AS column_name, 'duplicate_key' AS rule, enforced,
       duplicate_rows AS violations FROM pk
UNION ALL
SELECT table_name, key_columns, 'null_key', enforced, null_key_rows FROM pk
UNION ALL
SELECT table_name, column_name, rule, true, violations FROM cc
UNION ALL
SELECT child_table, child_column, 'orphan', enforced, orphan_rows FROM fk"""
