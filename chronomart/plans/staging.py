"""Conform the two source systems and the change logs to shared feed shapes.

Natural keys carry a system prefix (``br:``, ``us:``, ``br_seller:``) so ids
of different systems never collide; nobody is matched across systems.  Text
is copied exactly: no trimming and no case change, so dirty values stay
visible downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.columns import (
    address_label,
    instant_to_local,
    namespaced_key,
    source_id_fallback,
    source_priority,
    typed_null,
)
from chronomart.operators.conform import union_sources

BR = "br"
US = "us"
CHANGES = "changes"
STORE_PREFIX = "br_seller"

# Tie-break between rows of one key with the same change time: a change-log
# event beats the BR master, which beats the US master; anything else ranks 0.
SOURCE_PRIORITY = {CHANGES: 3, BR: 2, US: 1}

CUSTOMER_FEED = [
    "source_system", "source_customer_id", "customer_nk", "customer_unique_id",
    "customer_zip_code_prefix", "customer_city", "customer_state", "address_summary",
    "loyalty_tier", "segment_label", "updated_at",
]
PRODUCT_FEED = [
    "source_system", "source_product_id", "product_nk", "category_name",
    "product_name_length", "list_price_local", "local_currency", "updated_at",
]


def stage_br_customers(br_customers: DataFrame) -> DataFrame:
    return br_customers.select(
        F.lit(BR).alias("source_system"),
        F.col("customer_id").alias("source_customer_id"),
        namespaced_key(BR, "customer_id").alias("customer_nk"),
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        address_label("customer_city", F.lit(", "), "customer_state", F.lit(", BRA")).alias("address_summary"),
        "loyalty_tier",
        F.col("marketing_segment").alias("segment_label"),
        instant_to_local("updated_at").alias("updated_at"),
    )


def stage_us_customers(us_customers: DataFrame) -> DataFrame:
    return us_customers.select(
        F.lit(US).alias("source_system"),
        F.col("customer_id").alias("source_customer_id"),
        namespaced_key(US, "customer_id").alias("customer_nk"),
        typed_null("string").alias("customer_unique_id"),
        typed_null("string").alias("customer_zip_code_prefix"),
        typed_null("string").alias("customer_city"),
        F.col("state").alias("customer_state"),
        address_label("customer_name", F.lit(" — "), "region", F.lit(", USA")).alias("address_summary"),
        "loyalty_tier",
        F.col("segment").alias("segment_label"),
        instant_to_local("updated_at").alias("updated_at"),
    )


def stage_br_products(br_products: DataFrame) -> DataFrame:
    return br_products.select(
        F.lit(BR).alias("source_system"),
        F.col("product_id").alias("source_product_id"),
        namespaced_key(BR, "product_id").alias("product_nk"),
        F.col("product_category_name").alias("category_name"),
        "product_name_length",
        F.col("list_price_brl").alias("list_price_local"),
        F.lit("BRL").alias("local_currency"),
        instant_to_local("updated_at").alias("updated_at"),
    )


def stage_us_products(us_products: DataFrame) -> DataFrame:
    return us_products.select(
        F.lit(US).alias("source_system"),
        F.col("product_id").alias("source_product_id"),
        namespaced_key(US, "product_id").alias("product_nk"),
        F.col("category").alias("category_name"),
        typed_null("int").alias("product_name_length"),
        F.col("list_price_usd").alias("list_price_local"),
        F.lit("USD").alias("local_currency"),
        instant_to_local("updated_at").alias("updated_at"),
    )


def stage_sellers(br_sellers: DataFrame) -> DataFrame:
    return br_sellers.select(
        namespaced_key(STORE_PREFIX, "seller_id").alias("store_nk"),
        F.lit(BR).alias("source_system"),
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        address_label("seller_city", F.lit(", "), "seller_state", F.lit(", BRA")).alias("store_label"),
    )


def customer_change_rows(customer_changes: DataFrame) -> DataFrame:
    """Customer events in the feed shape, keeping ``event_id`` and ``loaded_at`` for ranking."""
    return customer_changes.select(
        F.lit(CHANGES).alias("source_system"),
        source_id_fallback("source_customer_id", "customer_nk").alias("source_customer_id"),
        "customer_nk",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "address_summary",
        "loyalty_tier",
        "segment_label",
        "updated_at",
        "event_id",
        "loaded_at",
    )


def product_change_rows(product_changes: DataFrame) -> DataFrame:
    """Product events in the feed shape, keeping ``event_id`` and ``loaded_at`` for ranking."""
    return product_changes.select(
        F.lit(CHANGES).alias("source_system"),
        source_id_fallback("source_product_id", "product_nk").alias("source_product_id"),
        "product_nk",
        "category_name",
        "product_name_length",
        "list_price_local",
        "local_currency",
        "updated_at",
        "event_id",
        "loaded_at",
    )


def stage_customer_changes(customer_changes: DataFrame) -> DataFrame:
    return customer_change_rows(customer_changes).select(*CUSTOMER_FEED)


def stage_product_changes(product_changes: DataFrame) -> DataFrame:
    return product_change_rows(product_changes).select(*PRODUCT_FEED)


def union_customers(br_customers: DataFrame, us_customers: DataFrame) -> DataFrame:
    return union_sources(stage_br_customers(br_customers), stage_us_customers(us_customers))


def union_products(br_products: DataFrame, us_products: DataFrame) -> DataFrame:
    return union_sources(stage_br_products(br_products), stage_us_products(us_products))


def with_ranking_columns(df: DataFrame) -> DataFrame:
    """Master rows in the ranking shape: no event id, no arrival time."""
    return df.withColumn("event_id", typed_null("string")).withColumn("loaded_at", typed_null("timestamp"))


def feed_order():
    """Newest change time first, then source priority, then the greatest event id.

    Only first arrivals of an event are ranked and master keys are unique, so
    this order is total; the arrival time settles logs with repeats.
    """
    return [
        F.col("updated_at"),
        source_priority("source_system", SOURCE_PRIORITY),
        F.col("event_id"),
        -F.unix_micros(F.col("loaded_at")),
    ]
