"""Erasing a person's data from the stored customer master, change log and every stored history.

A request names person ids.  It covers every customer key that ever carried one of them.
Keys, segments, tiers and validity stay, so sales reports do not change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart import storage
from chronomart.functions.columns import namespaced_key
from chronomart.plans.staging import BR

PERSONAL = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]


def covered_keys(requests: DataFrame, masters: DataFrame, changes: DataFrame) -> DataFrame:
    """``customer_nk`` of every key that has a requested ``customer_unique_id`` in a master or change row."""
    seen = masters.select(namespaced_key(BR, "customer_id").alias("customer_nk"), "customer_unique_id").union(changes.select("customer_nk", "customer_unique_id"))
    return seen.join(requests, "customer_unique_id", "left_semi").select("customer_nk").distinct()


def without_personal(df: DataFrame, keys: DataFrame, key: Column, address: Column | None = None, applies: Column | None = None) -> DataFrame:
    """``df`` with the personal columns of covered keys set to NULL, and the address text to ``address`` if the table has one."""
    marked = df.withColumn("_key", key).join(keys.select(F.col("customer_nk").alias("_key"), F.lit(True).alias("_hit")), "_key", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & (F.lit(True) if applies is None else applies)
    new = {c: F.when(~hit, F.col(c)) for c in PERSONAL}
    if address is not None:
        new["address_summary"] = F.when(hit, address).otherwise(F.col("address_summary"))
    return marked.withColumns(new).select(*df.columns)


def replace_stored(df: DataFrame, path: str) -> None:
    """Overwrite the table that ``df`` was read from; a complete copy beside it outlives a stop on the way."""
    staged = storage.write_version(df, f"{path}.erased")
    storage.write_version(staged, path)
    fs, copy = storage._fs_path(df.sparkSession, f"{path}.erased")
    fs.delete(copy, True)  # made above


def recover(spark: SparkSession, path: str) -> None:
    """Finish an overwrite that was stopped after its copy had been completed."""
    if not storage.exists(spark, f"{path}/_SUCCESS") and storage.exists(spark, f"{path}.erased/_SUCCESS"):
        storage.write_version(spark.read.parquet(f"{path}.erased"), path)


def erase_people(spark: SparkSession, requests: DataFrame, masters: str, changes: str, histories: Sequence[str], work: str) -> None:
    """Erase the people of ``requests(customer_unique_id)`` from the stored tables at the given paths.

    The covered keys are stored in ``work`` first, since the ids that lead to them vanish on the way.  Start a stopped call
    again with the same ``work``: it erases what is left, and repeating it changes nothing.  US
    masters hold no data of this kind; their versions stay.
    """
    for path in (masters, changes, *histories):
        recover(spark, path)
    if not storage.exists(spark, f"{work}/covered/_SUCCESS"):
        storage.write_version(covered_keys(requests, spark.read.parquet(masters), spark.read.parquet(changes)), f"{work}/covered")
    keys = spark.read.parquet(f"{work}/covered")
    none, system = F.lit(None).cast("string"), F.col("source_system")
    replace_stored(without_personal(spark.read.parquet(masters), keys, namespaced_key(BR, "customer_id")), masters)
    replace_stored(without_personal(spark.read.parquet(changes), keys, F.col("customer_nk"), none), changes)
    for path in histories:
        address = F.when(system == BR, ", , BRA").otherwise(none)  # what the master's empty fields give
        replace_stored(without_personal(spark.read.parquet(path), keys, F.col("customer_nk"), address, system.isin(BR, "changes")), path)
