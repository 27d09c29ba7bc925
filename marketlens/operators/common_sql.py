"""Building blocks of the reference SQL that documents each report.

The reports' reference SQL is written for DuckDB over the raw tables
registered as views under their stored names. Tests run it next to the Spark
report and compare the results.
"""

# Item lines with exact repeated rows counted once.
DISTINCT_LINES = "lines AS (SELECT DISTINCT * FROM order_items)"

# The cleaned review table: per review_id the earliest row by creation date,
# then answer time, NULLs last; remaining ties by order_id, score, title,
# message.
CLEAN_REVIEWS = """r AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
         review_creation_date, review_answer_timestamp
  FROM (SELECT *, row_number() OVER (
          PARTITION BY review_id
          ORDER BY review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST,
                   order_id ASC NULLS LAST, review_score ASC NULLS LAST,
                   review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST) AS rn
        FROM order_reviews)
  WHERE rn = 1)"""

MONTH = "strftime(o.order_purchase_timestamp, '%Y-%m')"
REVENUE = "(l.price + l.freight_value)"
LINES_ORDERS_CUSTOMERS = ("lines l JOIN order_headers o ON o.order_id = l.order_id "
                          "JOIN customers c ON c.customer_id = o.customer_id")
ORDERS_CUSTOMERS = "order_headers o JOIN customers c ON c.customer_id = o.customer_id"
LINES_CATEGORIES = ("lines l JOIN products p ON p.product_id = l.product_id "
                    "JOIN category_translation t ON t.product_category_name = p.product_category_name")


def days(start: str, end: str) -> str:
    """SQL for the fractional days from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400000000.0)"
