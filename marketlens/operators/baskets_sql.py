"""Reference SQL (DuckDB) for :mod:`marketlens.operators.baskets`."""

PRODUCTS_BOUGHT_TOGETHER = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items),
popular AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       any_value(p.n) AS orders_a, any_value(q.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_items)
         / (any_value(p.n) * any_value(q.n)) AS lift
FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN popular p ON p.product_id = x.product_id JOIN popular q ON q.product_id = y.product_id
GROUP BY 1, 2"""

CUSTOMER_PRODUCT_RECOMMENDATIONS = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items),
pairs AS (
  SELECT x.product_id AS has, y.product_id AS other, count(*) AS n
  FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
bought AS (
  SELECT DISTINCT customer_unique_id, product_id
  FROM baskets JOIN order_headers USING (order_id) JOIN customers USING (customer_id)),
scored AS (
  SELECT b.customer_unique_id, p.other AS product_id, sum(p.n)::BIGINT AS score
  FROM bought b JOIN pairs p ON p.has = b.product_id
  WHERE NOT EXISTS (SELECT 1 FROM bought o
                    WHERE o.customer_unique_id = b.customer_unique_id AND o.product_id = p.other)
  GROUP BY 1, 2)
SELECT customer_unique_id,
       row_number() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, product_id)::INT AS rank,
       product_id, score
FROM scored QUALIFY rank <= 10"""
