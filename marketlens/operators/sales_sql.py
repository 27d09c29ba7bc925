"""Reference SQL (DuckDB) for the reports in :mod:`marketlens.operators.sales`."""

from marketlens.operators.common_sql import (DISTINCT_LINES, LINES_CATEGORIES,
                                             LINES_ORDERS_CUSTOMERS, MONTH, ORDERS_CUSTOMERS,
                                             REVENUE)
from marketlens.sources.schemas import TABLES

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLES)

ORDERS_BY_STATUS = """
SELECT order_status, count(order_status) AS status_count
FROM order_headers GROUP BY order_status"""

UNIQUE_CUSTOMERS_SELLERS = """
SELECT (SELECT count(DISTINCT customer_unique_id) FROM customers) AS unique_customers,
       (SELECT count(DISTINCT seller_id) FROM sellers) AS unique_sellers"""

SALES_TOTALS = f"""
WITH {DISTINCT_LINES}
SELECT count(*) AS total_items_sold,
       CAST(sum(l.price + l.freight_value) AS DECIMAL(21,2)) AS total_revenue
FROM lines l"""

ORDERS_BY_STATE = f"""
SELECT c.customer_state, count(o.order_id) AS order_number
FROM {ORDERS_CUSTOMERS} GROUP BY c.customer_state"""

MONTHLY_REVENUE = f"""
WITH {DISTINCT_LINES}
SELECT {MONTH} AS year_month,
       CAST(sum{REVENUE} AS DECIMAL(21,2)) AS total_revenue_per_month
FROM lines l JOIN order_headers o ON o.order_id = l.order_id
GROUP BY 1 ORDER BY 1"""

MONTHLY_REVENUE_GROWTH = f"""
WITH monthly AS ({MONTHLY_REVENUE}),
g AS (SELECT year_month, total_revenue_per_month AS current_month_revenue,
             lag(total_revenue_per_month) OVER (ORDER BY year_month) AS previous_month_revenue
      FROM monthly)
SELECT year_month, current_month_revenue, previous_month_revenue,
       CASE WHEN previous_month_revenue IS NULL OR previous_month_revenue = 0 THEN NULL
            ELSE CAST(current_month_revenue - previous_month_revenue AS DOUBLE)
                 / CAST(previous_month_revenue AS DOUBLE) * 100 END AS growth_rate_percentage
FROM g ORDER BY 1"""


def _state_month(revenue: str, orders: str, with_aov: bool) -> str:
    aov = (f",\n       CAST(sum{REVENUE} AS DOUBLE) / count(DISTINCT l.order_id) AS aov"
           if with_aov else "")
    return f"""
WITH {DISTINCT_LINES}
SELECT c.customer_state, {MONTH} AS year_month,
       CAST(sum{REVENUE} AS DECIMAL(21,2)) AS {revenue},
       count(DISTINCT l.order_id) AS {orders}{aov}
FROM {LINES_ORDERS_CUSTOMERS}
GROUP BY 1, 2"""


AOV_BY_STATE_MONTH = _state_month("total_revenue_for_group", "total_orders_for_group", True)
AOV_TREND_BY_STATE = _state_month("total_revenue", "total_orders", True)
MONTHLY_SALES_BY_STATE = _state_month("total_revenue", "order_volume", False)

HIGH_AOV_CITY_MONTHS = f"""
WITH {DISTINCT_LINES}
SELECT c.customer_city, {MONTH} AS year_month,
       CAST(sum{REVENUE} AS DOUBLE) / count(DISTINCT l.order_id) AS aov
FROM {LINES_ORDERS_CUSTOMERS}
GROUP BY 1, 2
HAVING sum{REVENUE} > 150 * count(DISTINCT l.order_id)"""

MONTHLY_ORDERS_BY_STATUS = f"""
SELECT order_status, {MONTH} AS year_month, count(*) AS order_count
FROM order_headers o GROUP BY 1, 2"""

CATEGORY_MONTHLY_REVENUE = f"""
WITH {DISTINCT_LINES}
SELECT t.product_category_name_english, {MONTH} AS year_month,
       CAST(sum{REVENUE} AS DECIMAL(21,2)) AS revenue, count(*) AS lines,
       count(DISTINCT l.order_id) AS orders
FROM {LINES_CATEGORIES} JOIN order_headers o ON o.order_id = l.order_id
GROUP BY 1, 2"""

SALES_CUBE = """
WITH lines AS (
  SELECT DISTINCT order_id, order_item_id, product_id, price + freight_value AS revenue FROM order_items),
facts AS (
  SELECT l.order_id, l.revenue, c.customer_unique_id, c.customer_state,
         strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month, t.product_category_name_english
  FROM lines l JOIN order_headers o USING (order_id) JOIN customers c USING (customer_id)
  LEFT JOIN products p ON p.product_id = l.product_id
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name)
SELECT grouping(year_month) = 0 AS by_month, grouping(customer_state) = 0 AS by_state,
       grouping(product_category_name_english) = 0 AS by_category,
       year_month, customer_state, product_category_name_english, count(*) AS lines,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS persons, sum(revenue) AS revenue
FROM facts GROUP BY CUBE (year_month, customer_state, product_category_name_english)
HAVING count(*) > 0"""
