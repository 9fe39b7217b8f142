"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order: in how many orders, and how far beyond chance (``lift``).

    A product counts once per order.  ``lift`` is 1 if both are bought independently of each other.
    Orders are split into several tasks by the join if they are very large, and pairs are counted before they are shuffled.
    """
    held = items.select("order_id", "product_id").distinct()
    orders = items.agg(F.count_distinct("order_id")).first()[0]
    per_product = held.groupBy("product_id").agg(F.count("*").alias("n"))
    side = lambda name: held.select("order_id", F.col("product_id").alias(f"product_{name}"))
    pairs = side("a").join(side("b"), "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("order_count"))
    for name in ("a", "b"):
        pairs = pairs.join(per_product.select(F.col("product_id").alias(f"product_{name}"), F.col("n").alias(f"orders_{name}")), f"product_{name}")
    number = lambda c: F.col(c).cast("double")
    lift = number("order_count") * F.lit(float(orders)) / (number("orders_a") * number("orders_b"))
    return pairs.select("product_a", "product_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))
