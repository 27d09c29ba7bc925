"""Reference SQL (DuckDB) for the reports in :mod:`marketlens.operators.fulfilment`."""

from marketlens.operators.common_sql import DISTINCT_LINES, ORDERS_CUSTOMERS, days

DELIVERED = "o.order_delivered_customer_date"
ESTIMATED = "o.order_estimated_delivery_date"
PURCHASED = "o.order_purchase_timestamp"

PRODUCT_CANCELLATION_RATE = f"""
WITH {DISTINCT_LINES}
SELECT l.product_id, count(DISTINCT l.order_id) AS total_orders,
       count(*) FILTER (WHERE o.order_status = 'canceled') AS canceled_orders,
       CAST(count(*) FILTER (WHERE o.order_status = 'canceled') AS DOUBLE)
         / count(DISTINCT l.order_id) AS cancellation_rate
FROM lines l JOIN order_headers o ON o.order_id = l.order_id
GROUP BY 1 HAVING count(DISTINCT l.order_id) >= 50
ORDER BY 4 DESC, 1 LIMIT 5"""

DELIVERY_VS_ESTIMATE_BY_STATE = f"""
WITH g AS (
  SELECT c.customer_state,
         CAST(sum(epoch_us({DELIVERED}) - epoch_us({ESTIMATED})) AS HUGEINT) AS s,
         CAST(count(*) AS HUGEINT) * 86400000000 AS d
  FROM {ORDERS_CUSTOMERS} WHERE {DELIVERED} IS NOT NULL GROUP BY 1)
SELECT customer_state,
       CAST(sign(s) * ((200 * abs(s) + d) // (2 * d)) / 100.0 AS DECIMAL(10,2))
         AS average_days_between
FROM g"""

DELIVERY_TIME_BY_WEEKDAY = f"""
SELECT rpad(dayname({PURCHASED}), 9, ' ') AS weekday_of_purchase,
       avg({days(PURCHASED, DELIVERED)}) AS avg_delivery_time_days
FROM order_headers o WHERE {DELIVERED} IS NOT NULL
GROUP BY dayofweek({PURCHASED}), 1 ORDER BY dayofweek({PURCHASED})"""

SELLER_LATE_RATE = f"""
WITH {DISTINCT_LINES}
SELECT l.seller_id, count(*) AS total_orders,
       CAST(count(*) FILTER (WHERE {DELIVERED} > {ESTIMATED}) AS DOUBLE) / count(*)
         AS late_order_percentage
FROM lines l JOIN order_headers o ON o.order_id = l.order_id
GROUP BY 1 HAVING count(*) >= 50"""

DELIVERY_TIME_BY_SELLER = f"""
WITH {DISTINCT_LINES}
SELECT l.seller_id, avg({days(PURCHASED, DELIVERED)}) AS avg_delivery_time_days
FROM lines l JOIN order_headers o ON o.order_id = l.order_id
WHERE {DELIVERED} IS NOT NULL GROUP BY 1"""

FREIGHT_BY_PRODUCT_SIZE = f"""
WITH {DISTINCT_LINES},
sized AS (
  SELECT l.freight_value, p.product_weight_g AS w,
         CASE WHEN p.product_weight_g IS NULL THEN NULL WHEN p.product_weight_g < 500 THEN 0
              WHEN p.product_weight_g < 2000 THEN 1 WHEN p.product_weight_g < 10000 THEN 2
              ELSE 3 END AS weight_class
  FROM lines l LEFT JOIN products p ON p.product_id = l.product_id)
SELECT weight_class, count(*) AS lines, CAST(avg(freight_value) AS DOUBLE) AS avg_freight,
       CAST(sum(freight_value) FILTER (WHERE w > 0 AND freight_value IS NOT NULL) AS DOUBLE)
         / (sum(w) FILTER (WHERE w > 0 AND freight_value IS NOT NULL) / 1000.0)
         AS freight_per_kg
FROM sized GROUP BY 1"""

STATE_PAIR_DELIVERY_TREND = f"""
WITH {DISTINCT_LINES}
SELECT s.seller_state, c.customer_state, strftime({PURCHASED}, '%Y-%m') AS year_month,
       count(*) AS lines, avg({days(PURCHASED, DELIVERED)}) AS avg_delivery_days,
       CAST(count(*) FILTER (WHERE {DELIVERED} > {ESTIMATED}) AS DOUBLE) / count(*) AS late_share
FROM lines l JOIN sellers s ON s.seller_id = l.seller_id
JOIN order_headers o ON o.order_id = l.order_id
JOIN customers c ON c.customer_id = o.customer_id
WHERE {DELIVERED} IS NOT NULL
GROUP BY 1, 2, 3"""

SELLER_SHIPPING_LIMIT_COMPLIANCE = f"""
WITH {DISTINCT_LINES},
pairs AS (
  SELECT l.seller_id, o.order_delivered_carrier_date > l.shipping_limit_date AS late,
         (epoch_us(o.order_delivered_carrier_date) - epoch_us(l.shipping_limit_date))
           / 3600000000.0 AS hours
  FROM lines l JOIN order_headers o ON o.order_id = l.order_id
  WHERE o.order_delivered_carrier_date IS NOT NULL AND l.shipping_limit_date IS NOT NULL)
SELECT seller_id, count(*) AS lines, count(*) FILTER (WHERE late) AS late_handoffs,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_handoff_share,
       avg(hours) AS avg_hours_past_limit
FROM pairs GROUP BY 1"""

APPROVAL_DELAY_BY_PAYMENT_TYPE = f"""
WITH t AS (SELECT DISTINCT order_id, payment_type FROM order_payments),
d AS (
  SELECT strftime({PURCHASED}, '%Y-%m') AS year_month, t.payment_type,
         epoch_us(o.order_approved_at) - epoch_us({PURCHASED}) AS micros
  FROM t JOIN order_headers o ON o.order_id = t.order_id
  WHERE o.order_approved_at IS NOT NULL)
SELECT year_month, payment_type, count(*) AS approved_orders,
       avg(micros / 3600000000.0) AS avg_hours_to_approval,
       count(*) FILTER (WHERE micros > 86400000000) AS over_a_day
FROM d GROUP BY 1, 2"""


def _stage_days(start: str, end: str) -> str:
    return f"avg((epoch_us({end}) - epoch_us({start})) / 86400000000.0)"


DELIVERY_STAGE_BREAKDOWN = f"""
SELECT c.customer_state, count(*) AS orders,
       {_stage_days(PURCHASED, "o.order_approved_at")} AS avg_approval_days,
       {_stage_days("o.order_approved_at", "o.order_delivered_carrier_date")} AS avg_handoff_days,
       {_stage_days("o.order_delivered_carrier_date", DELIVERED)} AS avg_transit_days,
       {_stage_days(PURCHASED, DELIVERED)} AS avg_total_days,
       count(*) FILTER (WHERE {DELIVERED} < o.order_delivered_carrier_date)
         AS delivered_before_pickup
FROM {ORDERS_CUSTOMERS}
WHERE {PURCHASED} IS NOT NULL AND o.order_approved_at IS NOT NULL
  AND o.order_delivered_carrier_date IS NOT NULL AND {DELIVERED} IS NOT NULL
GROUP BY 1"""

SELLER_HANDOFF_TREND = f"""
WITH {DISTINCT_LINES},
pairs AS (
  SELECT s.seller_state, strftime({PURCHASED}, '%Y-%m') AS year_month,
         o.order_delivered_carrier_date > l.shipping_limit_date AS late,
         (epoch_us(o.order_delivered_carrier_date) - epoch_us(l.shipping_limit_date))
           / 3600000000.0 AS hours
  FROM lines l JOIN order_headers o ON o.order_id = l.order_id
  JOIN sellers s ON s.seller_id = l.seller_id
  WHERE o.order_delivered_carrier_date IS NOT NULL AND l.shipping_limit_date IS NOT NULL)
SELECT seller_state, year_month, count(*) AS lines,
       count(*) FILTER (WHERE late) AS late_handoffs,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_handoff_share,
       avg(hours) AS avg_hours_past_limit
FROM pairs GROUP BY 1, 2"""

DAILY_OPEN_ORDERS = """
WITH days AS (
  SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE::TIMESTAMP,
                                max(order_purchase_timestamp)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS day
  FROM order_headers),
waiting AS (
  SELECT * FROM order_headers
  WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)),
open_orders AS (
  SELECT d.day, coalesce(o.order_delivered_carrier_date < d.day + INTERVAL 1 DAY, FALSE) AS shipped,
         coalesce(o.order_approved_at < d.day + INTERVAL 1 DAY, FALSE) AS approved,
         coalesce(o.order_estimated_delivery_date < d.day + INTERVAL 1 DAY, FALSE) AS overdue
  FROM days d JOIN waiting o ON o.order_purchase_timestamp < d.day + INTERVAL 1 DAY
   AND (o.order_delivered_customer_date IS NULL OR o.order_delivered_customer_date >= d.day + INTERVAL 1 DAY))
SELECT d.day::DATE AS day, count(*) FILTER (NOT shipped AND NOT approved) AS awaiting_approval,
       count(*) FILTER (NOT shipped AND approved) AS awaiting_pickup,
       count(*) FILTER (shipped) AS in_transit, count(*) FILTER (overdue) AS overdue
FROM days d LEFT JOIN open_orders o ON o.day = d.day GROUP BY 1"""
