"""Reference SQL (DuckDB) for the reports in :mod:`marketlens.operators.geography`."""

from marketlens.operators.common_sql import DISTINCT_LINES

ZIP_CODE_CENTROIDS = """
WITH g AS (SELECT DISTINCT * FROM geolocation)
SELECT geolocation_zip_code_prefix, count(*) AS samples,
       count(DISTINCT CASE WHEN geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
                           THEN (geolocation_lat, geolocation_lng) END) AS points,
       CAST(avg(geolocation_lat) AS DOUBLE) AS lat, CAST(avg(geolocation_lng) AS DOUBLE) AS lng
FROM g GROUP BY 1"""

ORDER_SHIPPING_DISTANCE = f"""
WITH {DISTINCT_LINES}, z AS ({ZIP_CODE_CENTROIDS}),
pairs AS (SELECT l.order_id, l.seller_id,
                 CAST(sum(l.freight_value) AS DECIMAL(21,2)) AS freight
          FROM lines l JOIN order_headers o ON o.order_id = l.order_id GROUP BY 1, 2),
pts AS (
  SELECT pairs.*, radians(cz.lat) AS p1, radians(sz.lat) AS p2,
         radians(cz.lng) AS l1, radians(sz.lng) AS l2
  FROM pairs JOIN order_headers o ON o.order_id = pairs.order_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN z cz ON cz.geolocation_zip_code_prefix = c.customer_zip_code_prefix
  LEFT JOIN sellers s ON s.seller_id = pairs.seller_id
  LEFT JOIN z sz ON sz.geolocation_zip_code_prefix = s.seller_zip_code_prefix)
SELECT order_id, seller_id,
       CASE WHEN p1 + p2 + l1 + l2 IS NOT NULL THEN
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((p2 - p1) / 2), 2)
                                          + cos(p1) * cos(p2) * pow(sin((l2 - l1) / 2), 2))))
         END AS distance_km,
       freight
FROM pts"""

FREIGHT_BY_DISTANCE_BAND = f"""
WITH {DISTINCT_LINES}, d AS ({ORDER_SHIPPING_DISTANCE}),
money AS (SELECT order_id, seller_id, sum(price) AS price FROM lines GROUP BY 1, 2),
pairs AS (
  SELECT CAST(floor(d.distance_km / 250) * 250 AS INTEGER) AS distance_band_km, d.freight,
         money.price,
         (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
           / 86400000000.0 AS delivery_days
  FROM d JOIN money ON money.order_id = d.order_id AND money.seller_id = d.seller_id
  JOIN order_headers o ON o.order_id = d.order_id)
SELECT distance_band_km, count(*) AS pairs, CAST(avg(freight) AS DOUBLE) AS avg_freight,
       CAST(sum(freight) AS DOUBLE) / CAST(sum(price + freight) AS DOUBLE) AS freight_share,
       avg(delivery_days) AS avg_delivery_days
FROM pairs GROUP BY 1"""
