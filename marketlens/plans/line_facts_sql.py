"""Reference SQL (DuckDB) for :mod:`marketlens.plans.line_facts`."""

from marketlens.operators.common_sql import CLEAN_REVIEWS, DISTINCT_LINES, MONTH, REVENUE, days

SALES_LINE_FACTS = f"""
WITH {DISTINCT_LINES}, {CLEAN_REVIEWS},
scores AS (SELECT order_id, avg(review_score) AS avg_review_score FROM r GROUP BY 1)
SELECT l.order_id, l.order_item_id, {MONTH} AS year_month, o.order_status, c.customer_unique_id, c.customer_state,
       l.seller_id, s.seller_state, l.product_id, t.product_category_name_english, l.price, l.freight_value,
       {REVENUE} AS revenue,
       {days("o.order_purchase_timestamp", "o.order_delivered_customer_date")} AS delivery_days,
       o.order_delivered_customer_date > o.order_estimated_delivery_date AS late, avg_review_score
FROM lines l LEFT JOIN order_headers o ON o.order_id = l.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN sellers s ON s.seller_id = l.seller_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
LEFT JOIN scores ON scores.order_id = l.order_id"""
