"""Reference SQL (DuckDB) for the reports in :mod:`marketlens.operators.sellers`."""

from marketlens.operators.common_sql import (CLEAN_REVIEWS, DISTINCT_LINES, LINES_CATEGORIES,
                                             REVENUE)

TOP_SELLERS_BY_REVENUE = f"""
WITH {DISTINCT_LINES}
SELECT l.seller_id, CAST(sum{REVENUE} AS DECIMAL(21,2)) AS total_revenue
FROM lines l GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 LIMIT 10"""

TOP_CATEGORIES_BY_REVENUE = f"""
WITH {DISTINCT_LINES}
SELECT t.product_category_name_english, CAST(sum{REVENUE} AS DECIMAL(21,2)) AS total_revenue
FROM {LINES_CATEGORIES}
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 LIMIT 5"""

TOP_SELLERS_BY_CATEGORY_COUNT = f"""
WITH {DISTINCT_LINES}
SELECT l.seller_id, count(DISTINCT p.product_category_name) AS number_of_distinct_categories
FROM lines l JOIN products p ON p.product_id = l.product_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3"""

WIDE_PORTFOLIO_SELLERS = f"""
WITH {DISTINCT_LINES}
SELECT l.seller_id, count(DISTINCT p.product_category_name) AS distinct_category_count
FROM lines l JOIN products p ON p.product_id = l.product_id
GROUP BY 1 HAVING count(DISTINCT p.product_category_name) > 5"""

TOP_SELLERS_PER_CATEGORY = f"""
WITH {DISTINCT_LINES},
revenue AS (SELECT t.product_category_name_english, l.seller_id,
                   CAST(sum{REVENUE} AS DECIMAL(21,2)) AS total_revenue
            FROM {LINES_CATEGORIES} GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_category_name_english
                                        ORDER BY total_revenue DESC NULLS FIRST, seller_id)
                     AS rank_within_category
           FROM revenue)
SELECT * FROM ranked WHERE rank_within_category <= 3"""

MULTI_PRODUCT_SELLER_ORDERS = f"""
WITH {DISTINCT_LINES}
SELECT order_id, seller_id, count(DISTINCT product_id) AS product_count
FROM lines GROUP BY 1, 2 HAVING count(DISTINCT product_id) > 1"""

PRICE_OVER_FREIGHT_ORDERS = f"""
WITH {DISTINCT_LINES},
pairs AS (SELECT order_id, seller_id, sum(price) AS p FROM lines GROUP BY 1, 2),
freight AS (SELECT order_id, sum(freight_value) AS f FROM lines GROUP BY 1)
SELECT pairs.order_id, pairs.seller_id
FROM pairs JOIN freight ON freight.order_id = pairs.order_id
WHERE pairs.p > 2 * freight.f"""

SELLER_ACTIVITY_CHURN = f"""
WITH {DISTINCT_LINES},
months AS (SELECT order_id, year(order_purchase_timestamp) * 12
                  + month(order_purchase_timestamp) - 1 AS mi FROM order_headers),
active AS (SELECT DISTINCT l.seller_id, months.mi FROM lines l
           JOIN months ON months.order_id = l.order_id),
last AS (SELECT max(mi) AS last_mi FROM months),
flags AS (
  SELECT a.mi, a.seller_id,
         NOT EXISTS (SELECT 1 FROM active b WHERE b.seller_id = a.seller_id
                     AND b.mi BETWEEN a.mi + 1 AND a.mi + 3) AS quiet
  FROM active a)
SELECT printf('%04d-%02d', mi // 12, mi % 12 + 1) AS year_month, count(*) AS active_sellers,
       CASE WHEN mi + 3 <= (SELECT last_mi FROM last) THEN count(*) FILTER (WHERE quiet) END
         AS churned_sellers,
       CASE WHEN mi + 3 <= (SELECT last_mi FROM last)
            THEN CAST(count(*) FILTER (WHERE quiet) AS DOUBLE) / count(*) END AS churn_rate
FROM flags GROUP BY mi"""

CATEGORY_PRICE_BANDS = f"""
WITH {DISTINCT_LINES}, {CLEAN_REVIEWS},
bl AS (SELECT l.*, t.product_category_name_english AS cat,
              CASE WHEN l.price >= 1000 THEN 1000 WHEN l.price >= 500 THEN 500
                   WHEN l.price >= 200 THEN 200 WHEN l.price >= 100 THEN 100
                   WHEN l.price >= 50 THEN 50 WHEN l.price >= 0 THEN 0 END AS price_band
       FROM {LINES_CATEGORIES}),
sales AS (SELECT cat, price_band, count(*) AS lines,
                 CAST(sum{REVENUE} AS DECIMAL(21,2)) AS revenue FROM bl l GROUP BY 1, 2),
scores AS (SELECT bl.cat, bl.price_band, avg(r.review_score) AS avg_review_score
           FROM bl JOIN r ON r.order_id = bl.order_id GROUP BY 1, 2)
SELECT sales.cat AS product_category_name_english, sales.price_band, lines, revenue,
       avg_review_score
FROM sales LEFT JOIN scores ON scores.cat = sales.cat
  AND scores.price_band IS NOT DISTINCT FROM sales.price_band"""

TOP_CATEGORIES_BY_STATE = f"""
WITH {DISTINCT_LINES},
oc AS (SELECT c.customer_state, t.product_category_name_english, l.order_id,
              sum{REVENUE} AS revenue
       FROM {LINES_CATEGORIES}
       JOIN order_headers o ON o.order_id = l.order_id
       JOIN customers c ON c.customer_id = o.customer_id
       GROUP BY 1, 2, 3),
totals AS (SELECT customer_state, product_category_name_english,
                  CAST(sum(revenue) AS DECIMAL(21,2)) AS total_revenue, count(*) AS orders
           FROM oc GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_state
                                        ORDER BY total_revenue DESC NULLS FIRST,
                                                 product_category_name_english)
                     AS rank_within_state
           FROM totals)
SELECT * FROM ranked WHERE rank_within_state <= 3"""
