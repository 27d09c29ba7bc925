"""Reference SQL (DuckDB) for the reports in :mod:`marketlens.operators.payments`."""

from marketlens.operators.common_sql import DISTINCT_LINES, LINES_CATEGORIES, MONTH

ORDERS_BY_PAYMENT_TYPE = """
SELECT payment_type, count(DISTINCT order_id) AS count_unique_orders
FROM order_payments GROUP BY 1"""


def _person_types(name: str) -> str:
    return f"""
SELECT c.customer_unique_id, count(DISTINCT y.payment_type) AS {name}
FROM order_payments y JOIN order_headers o ON o.order_id = y.order_id
JOIN customers c ON c.customer_id = o.customer_id
GROUP BY 1 HAVING count(DISTINCT y.payment_type) > 1"""


MULTI_PAYMENT_CUSTOMERS = _person_types("number_of_distinct_payment_types")
PAYMENT_DIVERSITY = _person_types("payment_types_count")

MONTHLY_ORDERS_BY_PAYMENT_TYPE = f"""
SELECT {MONTH} AS year_month, y.payment_type, count(DISTINCT y.order_id) AS order_count
FROM order_payments y JOIN order_headers o ON o.order_id = y.order_id
GROUP BY 1, 2"""

INSTALLMENTS_PROFILE = """
SELECT payment_type, payment_installments, count(*) AS payments,
       count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
       CAST(avg(payment_value) AS DOUBLE) AS avg_value
FROM order_payments GROUP BY 1, 2"""

INSTALLMENT_UPTAKE_BY_CATEGORY = f"""
WITH {DISTINCT_LINES},
plans AS (SELECT order_id, max(payment_installments) AS installments
          FROM order_payments GROUP BY 1 HAVING max(payment_installments) IS NOT NULL),
oc AS (SELECT DISTINCT l.order_id, {MONTH} AS year_month, y.installments,
              t.product_category_name_english
       FROM {LINES_CATEGORIES}
       JOIN order_headers o ON o.order_id = l.order_id
       JOIN plans y ON y.order_id = l.order_id)
SELECT product_category_name_english, year_month, count(*) AS orders,
       count(*) FILTER (WHERE installments > 1) AS instalment_orders,
       CAST(count(*) FILTER (WHERE installments > 1) AS DOUBLE) / count(*) AS instalment_share,
       avg(installments) AS avg_installments
FROM oc GROUP BY 1, 2"""
