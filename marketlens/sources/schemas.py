"""Declared schemas and constraints of the nine marketplace tables.

Table names are the stored names. ``order_headers`` is the orders table of the
model; ``category_translation`` maps raw (Portuguese) category names to
English ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (DecimalType, IntegerType, StringType, StructField,
                               StructType, TimestampNTZType)

S, I, TS = StringType(), IntegerType(), TimestampNTZType()
MONEY = DecimalType(10, 2)
COORD = DecimalType(9, 6)


def _schema(*cols) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S)),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", COORD),
        ("geolocation_lng", COORD), ("geolocation_city", S), ("geolocation_state", S)),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)


@dataclass(frozen=True)
class PrimaryKey:
    table: str
    columns: tuple[str, ...]
    enforced: bool = True


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str
    enforced: bool = True


# Declared primary keys. The review key was dropped after loading because the
# raw review file repeats ids, so it is reported but not enforced.
PRIMARY_KEYS: tuple[PrimaryKey, ...] = (
    PrimaryKey("customers", ("customer_id",)),
    PrimaryKey("order_items", ("order_id", "order_item_id")),
    PrimaryKey("order_payments", ("order_id", "payment_sequential")),
    PrimaryKey("order_reviews", ("review_id",), enforced=False),
    PrimaryKey("order_headers", ("order_id",)),
    PrimaryKey("products", ("product_id",)),
    PrimaryKey("sellers", ("seller_id",)),
    PrimaryKey("category_translation", ("product_category_name",)),
)

# Declared foreign keys. The product category key was dropped because two raw
# categories have no English name.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("order_items", "order_id", "order_headers", "order_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("order_payments", "order_id", "order_headers", "order_id"),
    ForeignKey("order_reviews", "order_id", "order_headers", "order_id"),
    ForeignKey("order_headers", "customer_id", "customers", "customer_id"),
    ForeignKey("products", "product_category_name", "category_translation",
               "product_category_name", enforced=False),
)

# Columns declared NOT NULL, primary-key columns included.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "order_headers": ("order_id", "customer_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
}

# Declared VARCHAR limits: 2 for states, 100 for cities and category names, 50
# for every other text column. Review titles and messages are unbounded TEXT.
UNBOUNDED_TEXT = {("order_reviews", "review_comment_title"),
                  ("order_reviews", "review_comment_message")}


def varchar_limit(table: str, column: str) -> int | None:
    """Declared maximum length of a text column, or None for unbounded text."""
    if (table, column) in UNBOUNDED_TEXT:
        return None
    if column.endswith("_state"):
        return 2
    if column.endswith("_city") or column.startswith("product_category_name"):
        return 100
    return 50


def max_length_columns() -> list[tuple[str, str, int]]:
    """Every (table, column, limit) with a declared VARCHAR limit."""
    out = []
    for table, schema in SCHEMAS.items():
        for field in schema.fields:
            if isinstance(field.dataType, StringType):
                limit = varchar_limit(table, field.name)
                if limit is not None:
                    out.append((table, field.name, limit))
    return out
