"""Reference SQL (DuckDB) for the reports in :mod:`marketlens.operators.reviews`."""

from marketlens.operators.common_sql import CLEAN_REVIEWS, DISTINCT_LINES, LINES_CATEGORIES, MONTH

ORDERS_WITHOUT_REVIEWS = f"""
WITH {CLEAN_REVIEWS}
SELECT count(*) AS orders_without_reviews_count
FROM order_headers o WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.order_id = o.order_id)"""

TOP_RATED_PRODUCTS = f"""
WITH {DISTINCT_LINES}, {CLEAN_REVIEWS}
SELECT l.product_id, avg(r.review_score) AS average_review_per_id
FROM lines l JOIN r ON r.order_id = l.order_id
WHERE l.product_id IN (SELECT product_id FROM products)
GROUP BY 1 HAVING count(r.review_score) >= 5
ORDER BY 2 DESC NULLS FIRST, 1 LIMIT 5"""

ON_TIME_REVIEW_SCORE_BY_CATEGORY = f"""
WITH {DISTINCT_LINES}, {CLEAN_REVIEWS}
SELECT t.product_category_name_english, avg(r.review_score) AS avg_score
FROM {LINES_CATEGORIES}
JOIN order_headers o ON o.order_id = l.order_id
JOIN r ON r.order_id = l.order_id
WHERE o.order_delivered_customer_date IS NOT NULL
  AND o.order_delivered_customer_date <= o.order_estimated_delivery_date
GROUP BY 1"""

SELLER_REVIEW_RANK = f"""
WITH {DISTINCT_LINES}, {CLEAN_REVIEWS},
g AS (SELECT t.product_category_name_english, l.seller_id,
             avg(r.review_score) AS average_review_score
      FROM {LINES_CATEGORIES} JOIN r ON r.order_id = l.order_id
      GROUP BY 1, 2 HAVING count(r.review_score) >= 10)
SELECT *, dense_rank() OVER (PARTITION BY product_category_name_english
                             ORDER BY average_review_score DESC NULLS FIRST) AS seller_rank
FROM g"""

HIGH_QUALITY_PRODUCTS = f"""
WITH {DISTINCT_LINES}, {CLEAN_REVIEWS}
SELECT l.product_id, count(*) AS total_items_sold, avg(r.review_score) AS average_review_score
FROM lines l JOIN r ON r.order_id = l.order_id
GROUP BY 1 HAVING avg(r.review_score) >= 4
ORDER BY 3 DESC NULLS FIRST, 1 LIMIT 5"""

TIME_TO_FIRST_REVIEW = f"""
WITH {CLEAN_REVIEWS},
f AS (SELECT order_id, min(review_creation_date) AS first_review FROM r GROUP BY 1
      HAVING min(review_creation_date) IS NOT NULL)
SELECT avg((epoch_us(f.first_review) - epoch_us(o.order_purchase_timestamp)) / 3600000000.0)
         AS avg_review_time_hrs
FROM f JOIN order_headers o ON o.order_id = f.order_id"""

TOP_PRODUCT_PER_MONTH = f"""
WITH {DISTINCT_LINES}, {CLEAN_REVIEWS},
g AS (SELECT {MONTH} AS year_month, l.product_id, avg(r.review_score) AS average_score
      FROM lines l JOIN order_headers o ON o.order_id = l.order_id
      JOIN r ON r.order_id = l.order_id
      GROUP BY 1, 2),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY year_month
                                        ORDER BY average_score DESC NULLS FIRST) AS rk
           FROM g)
SELECT year_month, product_id, average_score FROM ranked WHERE rk = 1"""

REVIEW_ANSWER_DELAY = f"""
WITH {CLEAN_REVIEWS}
SELECT strftime(review_creation_date, '%Y-%m') AS year_month, review_score,
       count(*) AS reviews, count(review_answer_timestamp) AS answered,
       avg((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0)
         AS avg_answer_hours
FROM r GROUP BY 1, 2"""

SELLER_LATENESS_REVIEW_GAP = f"""
WITH {DISTINCT_LINES}, {CLEAN_REVIEWS},
pairs AS (
  SELECT l.seller_id, o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
         r.review_score
  FROM lines l JOIN order_headers o ON o.order_id = l.order_id
  JOIN r ON r.order_id = l.order_id
  WHERE o.order_delivered_customer_date IS NOT NULL),
g AS (SELECT seller_id,
             count(review_score) FILTER (WHERE late) AS late_pairs,
             avg(review_score) FILTER (WHERE late) AS late_avg_score,
             count(review_score) FILTER (WHERE NOT late) AS on_time_pairs,
             avg(review_score) FILTER (WHERE NOT late) AS on_time_avg_score
      FROM pairs GROUP BY 1)
SELECT *, on_time_avg_score - late_avg_score AS score_gap
FROM g WHERE late_pairs + on_time_pairs > 0"""

REVIEW_TEXT_PRESENCE = f"""
WITH {CLEAN_REVIEWS}
SELECT strftime(review_creation_date, '%Y-%m') AS year_month, review_score,
       count(*) AS reviews,
       count(*) FILTER (WHERE length(trim(review_comment_title)) > 0) AS with_title,
       count(*) FILTER (WHERE length(trim(review_comment_message)) > 0) AS with_message,
       CAST(count(*) FILTER (WHERE length(trim(review_comment_message)) > 0) AS DOUBLE)
         / count(*) AS message_share
FROM r GROUP BY 1, 2"""

SELLER_REVIEW_REPLY_SPEED = f"""
WITH {CLEAN_REVIEWS},
os AS (SELECT DISTINCT order_id, seller_id FROM order_items),
pairs AS (
  SELECT os.seller_id, r.review_score,
         (epoch_us(r.review_creation_date) - epoch_us(o.order_delivered_customer_date))
           / 3600000000.0 AS hours,
         r.review_creation_date < o.order_delivered_customer_date AS early
  FROM os JOIN order_headers o ON o.order_id = os.order_id
  JOIN r ON r.order_id = os.order_id
  WHERE o.order_delivered_customer_date IS NOT NULL AND r.review_creation_date IS NOT NULL)
SELECT seller_id, review_score, count(*) AS reviews, avg(hours) AS avg_hours_to_review,
       count(*) FILTER (WHERE early) AS before_delivery
FROM pairs GROUP BY 1, 2"""

REVIEW_RATE_BY_LATENESS = f"""
WITH {CLEAN_REVIEWS},
rv AS (SELECT DISTINCT order_id FROM r),
d AS (SELECT {MONTH} AS year_month,
             o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
             rv.order_id IS NOT NULL AS reviewed
      FROM order_headers o LEFT JOIN rv ON rv.order_id = o.order_id
      WHERE o.order_delivered_customer_date IS NOT NULL
        AND o.order_estimated_delivery_date IS NOT NULL)
SELECT year_month,
       count(*) FILTER (WHERE NOT late) AS on_time_orders,
       count(*) FILTER (WHERE NOT late AND reviewed) AS on_time_reviewed,
       CAST(count(*) FILTER (WHERE NOT late AND reviewed) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE NOT late), 0) AS on_time_review_rate,
       count(*) FILTER (WHERE late) AS late_orders,
       count(*) FILTER (WHERE late AND reviewed) AS late_reviewed,
       CAST(count(*) FILTER (WHERE late AND reviewed) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE late), 0) AS late_review_rate
FROM d GROUP BY 1"""

REVIEW_WORD_SCORES = f"""
WITH {CLEAN_REVIEWS},
used AS (SELECT review_score, unnest(list_distinct(regexp_extract_all(
           strip_accents(lower(concat_ws(' ', review_comment_title, review_comment_message))), '\\pL+'))) AS word FROM r)
SELECT word, count(*) AS reviews, avg(review_score) AS avg_review_score FROM used GROUP BY 1"""
