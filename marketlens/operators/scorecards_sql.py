"""Reference SQL (DuckDB) for the reports in :mod:`marketlens.operators.scorecards`."""

from marketlens.operators.common_sql import (CLEAN_REVIEWS, DISTINCT_LINES, LINES_CATEGORIES,
                                             MONTH, ORDERS_CUSTOMERS, REVENUE, days)

D, E, P = ("o.order_delivered_customer_date", "o.order_estimated_delivery_date",
           "o.order_purchase_timestamp")

MONTHLY_KPI_DASHBOARD = f"""
WITH {DISTINCT_LINES}, {CLEAN_REVIEWS},
rev AS (SELECT order_id, sum(price + freight_value) AS revenue FROM lines GROUP BY 1),
firsts AS (SELECT c.customer_unique_id, min({P}) AS first_ts FROM {ORDERS_CUSTOMERS} GROUP BY 1),
nb AS (SELECT strftime(first_ts, '%Y-%m') AS year_month, count(*) AS new_buyers
       FROM firsts GROUP BY 1),
sc AS (SELECT {MONTH} AS year_month, avg(r.review_score) AS avg_review_score
       FROM r JOIN order_headers o ON o.order_id = r.order_id GROUP BY 1),
base AS (
  SELECT {MONTH} AS year_month, count(*) AS orders,
         CAST(sum(rev.revenue) AS DECIMAL(21,2)) AS revenue,
         CAST(sum(rev.revenue) AS DOUBLE) / NULLIF(count(rev.order_id), 0) AS aov,
         count(DISTINCT c.customer_unique_id) AS buyers,
         count(*) FILTER (WHERE o.order_status = 'canceled') AS canceled_orders,
         CAST(count(*) FILTER (WHERE {D} > {E}) AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE {D} IS NOT NULL), 0) AS late_share
  FROM order_headers o LEFT JOIN rev ON rev.order_id = o.order_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY 1)
SELECT base.year_month, orders, revenue, aov, buyers, coalesce(new_buyers, 0) AS new_buyers,
       canceled_orders, late_share, avg_review_score
FROM base LEFT JOIN nb ON nb.year_month = base.year_month
LEFT JOIN sc ON sc.year_month = base.year_month"""

SELLER_SCORECARD = f"""
WITH {DISTINCT_LINES}, {CLEAN_REVIEWS},
pairs AS (SELECT l.seller_id, l.order_id, r.review_score
          FROM lines l JOIN r ON r.order_id = l.order_id),
scores AS (SELECT seller_id, avg(review_score) AS avg_review_score FROM pairs GROUP BY 1)
SELECT l.seller_id, s.seller_state, count(*) AS lines, count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.price + l.freight_value) AS DECIMAL(21,2)) AS revenue,
       count(DISTINCT l.product_id) AS products,
       count(DISTINCT p.product_category_name) AS categories,
       CAST(count(*) FILTER (WHERE {D} > {E}) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE {D} IS NOT NULL), 0) AS late_share,
       avg({days(P, D)}) AS avg_delivery_days,
       max(scores.avg_review_score) AS avg_review_score
FROM lines l JOIN order_headers o ON o.order_id = l.order_id
LEFT JOIN sellers s ON s.seller_id = l.seller_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN scores ON scores.seller_id = l.seller_id
GROUP BY l.seller_id, s.seller_state"""

CATEGORY_PERFORMANCE_REPORT = f"""
WITH {DISTINCT_LINES}, {CLEAN_REVIEWS},
cl AS (SELECT l.*, t.product_category_name_english AS cat FROM {LINES_CATEGORIES}),
scores AS (SELECT cl.cat, avg(r.review_score) AS avg_review_score
           FROM cl JOIN r ON r.order_id = cl.order_id GROUP BY 1)
SELECT cl.cat AS product_category_name_english,
       CAST(sum(cl.price + cl.freight_value) AS DECIMAL(21,2)) AS revenue,
       count(*) AS lines, count(DISTINCT cl.order_id) AS orders,
       count(DISTINCT cl.seller_id) AS sellers, count(DISTINCT cl.product_id) AS products,
       max(scores.avg_review_score) AS avg_review_score,
       CAST(count(*) FILTER (WHERE {D} <= {E}) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE {D} IS NOT NULL), 0) AS on_time_share
FROM cl JOIN order_headers o ON o.order_id = cl.order_id
LEFT JOIN scores ON scores.cat = cl.cat
GROUP BY cl.cat"""

CUSTOMER_360 = f"""
WITH {DISTINCT_LINES},
po AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders,
              min({P}) AS first_order, max({P}) AS last_order
       FROM {ORDERS_CUSTOMERS} GROUP BY 1),
rc AS (SELECT customer_unique_id, count(*) AS records,
              count(DISTINCT customer_state) AS states FROM customers GROUP BY 1),
sp AS (SELECT c.customer_unique_id, CAST(sum{REVENUE} AS DECIMAL(21,2)) AS spending
       FROM lines l JOIN {ORDERS_CUSTOMERS} ON o.order_id = l.order_id GROUP BY 1),
pt AS (SELECT c.customer_unique_id, count(DISTINCT y.payment_type) AS payment_types
       FROM order_payments y JOIN {ORDERS_CUSTOMERS} ON o.order_id = y.order_id GROUP BY 1)
SELECT po.customer_unique_id, rc.records, po.orders, po.first_order, po.last_order,
       sp.spending, coalesce(pt.payment_types, 0) AS payment_types, rc.states,
       CASE WHEN po.orders = 1 THEN 'Bronze' WHEN po.orders = 2 THEN 'Silver'
            WHEN po.orders IN (3, 4) THEN 'Gold' ELSE 'Platinum' END AS loyalty_tier
FROM po JOIN rc ON rc.customer_unique_id = po.customer_unique_id
LEFT JOIN sp ON sp.customer_unique_id = po.customer_unique_id
LEFT JOIN pt ON pt.customer_unique_id = po.customer_unique_id"""

STATE_DELIVERY_REPORT = f"""
SELECT c.customer_state, count(*) AS orders, count({D}) AS delivered,
       avg({days(P, D)}) AS avg_delivery_days,
       avg({days(E, D)}) AS avg_vs_estimate_days,
       CAST(count(*) FILTER (WHERE {D} > {E}) AS DOUBLE) / NULLIF(count({D}), 0) AS late_share
FROM {ORDERS_CUSTOMERS} GROUP BY 1"""

COHORT_RETENTION_MATRIX = f"""
WITH po AS (SELECT c.customer_unique_id, {P} AS ts FROM {ORDERS_CUSTOMERS}),
firsts AS (SELECT customer_unique_id, min(ts) AS first_ts FROM po GROUP BY 1),
sizes AS (SELECT strftime(first_ts, '%Y-%m') AS cohort_month, count(*) AS cohort_size
          FROM firsts GROUP BY 1)
SELECT strftime(f.first_ts, '%Y-%m') AS cohort_month,
       CAST((year(po.ts) * 12 + month(po.ts)) - (year(f.first_ts) * 12 + month(f.first_ts))
            AS INTEGER) AS month_offset,
       count(DISTINCT po.customer_unique_id) AS active_persons,
       max(sizes.cohort_size) AS cohort_size
FROM po JOIN firsts f ON f.customer_unique_id = po.customer_unique_id
JOIN sizes ON sizes.cohort_month = strftime(f.first_ts, '%Y-%m')
GROUP BY 1, 2"""

PAYMENT_RECONCILIATION = f"""
WITH {DISTINCT_LINES},
it AS (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(21,2)) AS item_total
       FROM lines GROUP BY 1),
pa AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(21,2)) AS paid_total
       FROM order_payments GROUP BY 1),
j AS (SELECT o.order_id, it.item_total, pa.paid_total, it.order_id IS NOT NULL AS has_lines,
             pa.order_id IS NOT NULL AS has_payments
      FROM order_headers o LEFT JOIN it ON it.order_id = o.order_id
      LEFT JOIN pa ON pa.order_id = o.order_id)
SELECT order_id, item_total, paid_total, CAST(paid_total - item_total AS DECIMAL(22,2)) AS difference,
       CASE WHEN paid_total IS NULL THEN 'no_payment' WHEN NOT has_lines THEN 'no_items'
            WHEN paid_total - item_total = 0 THEN 'match' ELSE 'mismatch' END AS result
FROM j"""

SELLER_CUSTOMER_STATE_FLOWS = f"""
WITH {DISTINCT_LINES}
SELECT s.seller_state, c.customer_state, count(*) AS lines, count(DISTINCT l.order_id) AS orders,
       CAST(sum{REVENUE} AS DECIMAL(21,2)) AS revenue,
       CAST(avg(l.freight_value) AS DOUBLE) AS avg_freight,
       avg({days(P, D)}) AS avg_delivery_days
FROM lines l JOIN sellers s ON s.seller_id = l.seller_id
JOIN order_headers o ON o.order_id = l.order_id
JOIN customers c ON c.customer_id = o.customer_id
GROUP BY 1, 2"""
