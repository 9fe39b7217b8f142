"""Declared schemas and constraints of the raw landing tables.

Parquet enforces no keys, NOT NULL columns, references or defaults, so they
are declared here and checked by ``chronomart.operators.quality``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

S = StringType()
TS = TimestampType()
NTZ = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "br_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S), ("loyalty_tier", S),
        ("marketing_segment", S), ("updated_at", TS),
    ),
    "us_customers": _schema(
        ("customer_id", S), ("customer_name", S), ("region", S), ("segment", S),
        ("state", S), ("loyalty_tier", S), ("updated_at", TS),
    ),
    "br_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "br_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", IntegerType()),
        ("list_price_brl", DecimalType(12, 2)), ("updated_at", TS),
    ),
    "us_products": _schema(
        ("product_id", S), ("category", S), ("sub_category", S),
        ("list_price_usd", DecimalType(12, 2)), ("updated_at", TS),
    ),
    "br_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_estimated_delivery_date", DateType()),
    ),
    "br_order_items": _schema(
        ("order_id", S), ("order_item_id", IntegerType()), ("product_id", S), ("seller_id", S),
        ("price", DecimalType(12, 2)), ("freight_value", DecimalType(12, 2)),
    ),
    "us_orders": _schema(
        ("order_id", S), ("customer_id", S), ("product_id", S), ("order_date", DateType()),
        ("ship_mode", S), ("quantity", IntegerType()), ("sales_usd", DecimalType(12, 2)),
        ("discount", DecimalType(12, 4)),
    ),
    "exchange_rates": _schema(("rate_date", DateType()), ("brl_per_usd", DecimalType(12, 6))),
    "customer_changes": _schema(
        ("event_id", S), ("customer_nk", S), ("source_customer_id", S), ("customer_unique_id", S),
        ("customer_zip_code_prefix", S), ("customer_city", S), ("customer_state", S),
        ("address_summary", S), ("loyalty_tier", S), ("segment_label", S),
        ("updated_at", NTZ), ("loaded_at", TS),
    ),
    "product_changes": _schema(
        ("event_id", S), ("product_nk", S), ("source_product_id", S), ("category_name", S),
        ("product_name_length", IntegerType()), ("list_price_local", DecimalType(12, 2)),
        ("local_currency", S), ("updated_at", NTZ), ("loaded_at", TS),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Primary key of each raw table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "br_customers": ("customer_id",),
    "us_customers": ("customer_id",),
    "br_sellers": ("seller_id",),
    "br_products": ("product_id",),
    "us_products": ("product_id",),
    "br_orders": ("order_id",),
    "br_order_items": ("order_id", "order_item_id"),
    "us_orders": ("order_id",),
    "exchange_rates": ("rate_date",),
    "customer_changes": ("event_id",),
    "product_changes": ("event_id",),
}

# Declared NOT NULL columns outside the primary keys.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "br_customers": ("loyalty_tier", "marketing_segment", "updated_at"),
    "us_customers": ("loyalty_tier", "updated_at"),
    "br_products": ("list_price_brl", "updated_at"),
    "us_products": ("list_price_usd", "updated_at"),
    "br_orders": ("customer_id",),
    "br_order_items": ("product_id", "seller_id", "price", "freight_value"),
    "us_orders": ("customer_id", "product_id", "order_date", "quantity", "sales_usd", "discount"),
    "exchange_rates": ("brl_per_usd",),
    "customer_changes": ("customer_nk", "updated_at", "loaded_at"),
    "product_changes": ("product_nk", "updated_at", "loaded_at"),
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("br_orders", "customer_id", "br_customers", "customer_id"),
    ("br_order_items", "order_id", "br_orders", "order_id"),
    ("br_order_items", "product_id", "br_products", "product_id"),
    ("br_order_items", "seller_id", "br_sellers", "seller_id"),
    ("us_orders", "customer_id", "us_customers", "customer_id"),
    ("us_orders", "product_id", "us_products", "product_id"),
)

# Source default stamped on master rows that omit updated_at: 2024-01-01 08:00 UTC.
DEFAULT_UPDATED_AT = dt.datetime(2024, 1, 1, 8, 0, 0, tzinfo=dt.timezone.utc)

# Defaults the source declares for columns a load may omit.  The value "now"
# stands for the load time.
DEFAULTS: dict[str, dict[str, object]] = {
    "br_customers": {"loyalty_tier": "standard", "marketing_segment": "unknown", "updated_at": DEFAULT_UPDATED_AT},
    "us_customers": {"loyalty_tier": "standard", "updated_at": DEFAULT_UPDATED_AT},
    "br_products": {"list_price_brl": Decimal("0.00"), "updated_at": DEFAULT_UPDATED_AT},
    "us_products": {"updated_at": DEFAULT_UPDATED_AT},
    "us_orders": {"discount": Decimal("0.0000")},
    "customer_changes": {"loaded_at": "now"},
    "product_changes": {"loaded_at": "now"},
}
