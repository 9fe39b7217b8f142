"""Order lines of both systems at one grain, in USD.

BR sales arrive as order headers plus items (one line per item, quantity 1,
revenue price plus freight in BRL); US sales arrive as flat order rows (one
line each, revenue net of discount in USD).  BR revenue is converted with the
BRL-per-USD rate in force on the order's UTC day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.columns import (
    RATE,
    convert_currency,
    date_to_utc_instant,
    gross_line_amount,
    namespaced_key,
    net_line_amount,
    order_line_key,
    pack_keys,
    typed_null,
    unpack_keys,
)
from chronomart.operators.conform import union_sources
from chronomart.operators.temporal import asof_by_day
from chronomart.plans.staging import BR, STORE_PREFIX, US

# Rate used for an order day before the first published rate (or without a time).
FALLBACK_BRL_PER_USD = Decimal("5.000000")

ORDER_LINE_COLUMNS = [
    "order_line_nk", "source_system", "ordered_at", "customer_nk", "product_nk",
    "store_nk", "revenue_usd", "quantity",
]

#: Revenue of a BR line before its conversion; tables that keep it can be converted again at other rates.
LOCAL_REVENUE = "line_revenue_brl"


def header_line_join(br_orders: DataFrame, br_order_items: DataFrame) -> DataFrame:
    """One BRL line per item whose order header exists; every status counts."""
    ids = ["order_id", "product_id", "seller_id", "customer_id"]
    items = br_order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    headers = br_orders.select("order_id", "customer_id", "order_purchase_timestamp")
    joined = unpack_keys(pack_keys(items, ids).join(pack_keys(headers, ids), "order_id", "inner"), ids)
    return joined.select(
        order_line_key(BR, "order_id", "order_item_id").alias("order_line_nk"),
        F.lit(BR).alias("source_system"),
        F.col("order_purchase_timestamp").alias("ordered_at"),
        namespaced_key(BR, "customer_id").alias("customer_nk"),
        namespaced_key(BR, "product_id").alias("product_nk"),
        namespaced_key(STORE_PREFIX, "seller_id").alias("store_nk"),
        gross_line_amount("price", "freight_value").alias("line_revenue_brl"),
        F.lit(1).cast("long").alias("quantity"),
    )


def us_order_lines(us_orders: DataFrame) -> DataFrame:
    """One USD line per flat order, placed at midnight UTC of its order day."""
    return us_orders.select(
        order_line_key(US, "order_id").alias("order_line_nk"),
        F.lit(US).alias("source_system"),
        date_to_utc_instant("order_date").alias("ordered_at"),
        namespaced_key(US, "customer_id").alias("customer_nk"),
        namespaced_key(US, "product_id").alias("product_nk"),
        typed_null("string").alias("store_nk"),
        net_line_amount("sales_usd", "discount").alias("revenue_usd"),
        F.col("quantity").cast("long").alias("quantity"),
    )


def with_fx_rate(br_lines: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """BR lines with ``rate_date`` and ``brl_per_usd`` in force on the order day."""
    return asof_by_day(
        br_lines,
        F.to_date("ordered_at"),
        exchange_rates.select("rate_date", "brl_per_usd"),
        "rate_date",
        ["brl_per_usd"],
        defaults={"brl_per_usd": FALLBACK_BRL_PER_USD},
        matched_day_alias="rate_date",
    ).withColumn("brl_per_usd", F.col("brl_per_usd").cast(RATE))


def asof_fx_rate(br_orders: DataFrame, br_order_items: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    lines = header_line_join(br_orders, br_order_items)
    return with_fx_rate(lines, exchange_rates).select("order_line_nk", "ordered_at", "rate_date", "brl_per_usd")


def in_usd(br_lines: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """BR lines with ``revenue_usd`` at the rate of their order day; a zero rate gives NULL."""
    return with_fx_rate(br_lines, exchange_rates).withColumn("revenue_usd", convert_currency(LOCAL_REVENUE, "brl_per_usd"))


def order_lines(
    br_orders: DataFrame, br_order_items: DataFrame, us_orders: DataFrame, exchange_rates: DataFrame, keep_local: bool = False
) -> DataFrame:
    """BR lines converted to USD stacked with US lines; ``keep_local`` adds the revenue before conversion, NULL for US lines."""
    br, us = in_usd(header_line_join(br_orders, br_order_items), exchange_rates), us_order_lines(us_orders)
    columns = list(ORDER_LINE_COLUMNS)
    if keep_local:
        us = us.withColumn(LOCAL_REVENUE, typed_null(br.schema[LOCAL_REVENUE].dataType))
        columns.append(LOCAL_REVENUE)
    return union_sources(br.select(*columns), us.select(*columns))


def converted_again(lines: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Order lines, or sales made from them, at other exchange rates; they must hold the revenue before conversion."""
    br = in_usd(lines.where(F.col("source_system") == BR), exchange_rates).select(*lines.columns)
    return union_sources(br, lines.where(F.col("source_system") != BR))


def paid_lines(br_orders: DataFrame, br_order_items: DataFrame, us_orders: DataFrame) -> DataFrame:
    """Order lines with what the customer paid for the goods, without freight, in the source's own currency."""
    br = br_order_items.join(br_orders.select("order_id", "customer_id", "order_purchase_timestamp"), "order_id").select(
        F.lit(BR).alias("source_system"),
        F.col("order_purchase_timestamp").alias("ordered_at"),
        namespaced_key(BR, "customer_id").alias("customer_nk"),
        namespaced_key(BR, "product_id").alias("product_nk"),
        F.lit("BRL").alias("currency"),
        F.col("price").cast("decimal(18,6)").alias("paid_local"),
        F.lit(1).cast("long").alias("quantity"),
    )
    us = us_order_lines(us_orders).select(
        "source_system", "ordered_at", "customer_nk", "product_nk", F.lit("USD").alias("currency"),
        F.col("revenue_usd").alias("paid_local"), "quantity",
    )
    return union_sources(br, us)
