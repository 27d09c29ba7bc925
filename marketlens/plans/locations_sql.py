"""Reference SQL (DuckDB) for :mod:`marketlens.plans.locations`."""


def _name(column: str, case: str) -> str:
    return f"nullif(trim(regexp_replace({case}(strip_accents({column})), '\\s+', ' ', 'g')), '')"


LOCATION_CLEANUP = f"""
WITH votes AS ({" UNION ALL ".join(
    f"SELECT {p}_zip_code_prefix AS zip_code_prefix, {_name(f'{p}_city', 'lower')} AS city, "
    f"{_name(f'{p}_state', 'upper')} AS state FROM {t}"
    for t, p in (("customers", "customer"), ("sellers", "seller"), ("geolocation", "geolocation")))}),
counts AS (SELECT zip_code_prefix, city, state, count(*) AS n FROM votes
           WHERE zip_code_prefix IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL GROUP BY ALL)
SELECT zip_code_prefix, city, state, n / sum(n) OVER (PARTITION BY zip_code_prefix) AS agreement FROM counts
QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY n DESC, city, state) = 1"""
