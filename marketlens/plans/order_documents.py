"""Every order as one JSON record, for looking it up whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.facts import deduplicated_reviews, distinct_lines
from marketlens.session import work_path
from marketlens.sources.tables import Marketplace, marketplace

#: Unknown values are written as null and times to the microsecond, so that nothing is lost in the text.
JSON_OPTIONS = {"ignoreNullFields": "false", "lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _lists(rows: DataFrame, name: str, *fields: str) -> DataFrame:
    """Per order the ``fields`` of its ``rows`` as a list, ascending by the first field."""
    return rows.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def order_records(m: Marketplace) -> DataFrame:
    """One row per order with its buyer and the lists ``items``, ``payments`` and ``reviews``.

    Repeated item lines and reviews count once. An order without entries has an
    empty list. Each list is gathered by order before it meets the others, so
    that their rows never multiply.
    """
    lists = {"items": _lists(distinct_lines(m, "product_id", "seller_id", "price", "freight_value"), "items",
                             "order_item_id", "product_id", "seller_id", "price", "freight_value"),
             "payments": _lists(m.order_payments, "payments", "payment_sequential", "payment_type",
                                "payment_installments", "payment_value"),
             "reviews": _lists(deduplicated_reviews(m.order_reviews), "reviews", "review_id", "review_score",
                               "review_comment_title", "review_comment_message")}
    orders = m.order_headers.join(m.customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    for rows in lists.values():
        orders = orders.join(rows, "order_id", "left")
    return orders.select("order_id", "customer_unique_id", "order_status", "order_purchase_timestamp",
                         "order_delivered_customer_date", "order_estimated_delivery_date",
                         *[F.coalesce(name, F.array().cast(rows.schema[name].dataType)).alias(name)
                           for name, rows in lists.items()])


def order_documents(spark: SparkSession, tables: "str | Marketplace", output: str | None = None) -> DataFrame:
    """Write every order as one line of JSON to the new folder ``output`` and open it.

    Read back under the same types, the records equal the tables, line breaks,
    quotes and emoji in review texts included.
    """
    records = order_records(marketplace(spark, tables))
    output = output or work_path(spark, "order_documents", unique=True)
    records.write.options(**JSON_OPTIONS).json(output)
    return spark.read.schema(records.schema).options(**JSON_OPTIONS).json(output)
