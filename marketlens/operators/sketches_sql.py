"""Reference SQL (DuckDB) for the exact parts of :mod:`marketlens.operators.sketches`."""

from marketlens.operators.common_sql import DISTINCT_LINES

HEAVY_HITTER_PRODUCTS = f"""
WITH {DISTINCT_LINES}
SELECT product_id, CAST(count(*) AS DOUBLE) AS lines_estimate
FROM lines GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM lines)
ORDER BY 2 DESC, 1"""
