"""Data checks.  Each returns the offending rows (or counts); empty or zero passes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.columns import packed


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their row count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is NULL."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(cond)


def key_text(keys: Sequence[str]):
    """Key parts as text joined by '|', NULL written as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key values that repeat or have a NULL part, as (key_value, n)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | any_null)
        .select(key_text(keys).alias("key_value"), "n")
    )


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row."""
    parents = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    return child.where(F.col(child_col).isNotNull()).join(
        parents, F.col(child_col) == F.col("_parent_key"), "left_anti"
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: number of distinct non-NULL values occurring more than once."""
    return repeated_values(df, column).agg(F.count(F.lit(1)).alias("failures"))


def key_failures(df: DataFrame, column: str) -> DataFrame:
    """One row for a text column, from one grouping: ``unique`` as ``unique_failures`` counts it, and ``not_null``, its NULL rows."""
    values = df.groupBy(packed(column).alias("_value")).agg(F.count(F.lit(1)).alias("n"))
    null = F.col("_value").isNull()
    return values.agg(
        F.count_if(~null & (F.col("n") > 1)).alias("unique"), F.coalesce(F.sum(F.when(null, F.col("n"))), F.lit(0)).alias("not_null")
    )


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: number of rows where ``column`` is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))


def history_defects(history: DataFrame, key: str, name: str) -> DataFrame:
    """Keys with several open versions, overlapping windows, or empty or reversed windows.

    Pairs are only formed for keys already caught by a linear sweep (open
    count above one, or a version starting before the previous one ends), so
    a healthy history is checked without pairing any versions.
    """
    h = history.select(F.col(key).alias("nk"), "scd_id", "valid_from", "valid_to")
    w = Window.partitionBy("nk").orderBy("valid_from", "scd_id")
    prev_end_max = F.max(F.coalesce(F.col("valid_to"), F.lit("9999-12-31 23:59:59").cast("timestamp_ntz"))).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    swept = h.withColumn("_clash", F.col("valid_from") < prev_end_max)
    suspects = (
        swept.groupBy("nk")
        .agg(
            F.count_if(F.col("valid_to").isNull()).alias("_open"),
            F.count_if(F.col("_clash")).alias("_clash"),
        )
        .where((F.col("_open") > 1) | (F.col("_clash") > 0))
        .select("nk")
    )
    cand = h.join(suspects, "nk", "left_semi")
    a, b = cand.alias("a"), cand.alias("b")
    pairs = a.join(b, (F.col("a.nk") == F.col("b.nk")) & (F.col("a.scd_id") < F.col("b.scd_id")), "inner")
    open_pairs = pairs.where(F.col("a.valid_to").isNull() & F.col("b.valid_to").isNull()).select(
        F.col("a.nk").alias("nk"), F.lit("open").alias("problem"),
        F.col("a.scd_id").alias("scd_id"), F.col("b.scd_id").alias("other_scd_id"),
    )
    overlaps = pairs.where(
        (F.col("a.valid_to").isNull() | (F.col("b.valid_from") < F.col("a.valid_to")))
        & (F.col("b.valid_to").isNull() | (F.col("a.valid_from") < F.col("b.valid_to")))
        & ((F.col("a.valid_to").isNull()) | (F.col("a.valid_to") > F.col("a.valid_from")))
        & ((F.col("b.valid_to").isNull()) | (F.col("b.valid_to") > F.col("b.valid_from")))
    ).select(
        F.col("a.nk").alias("nk"), F.lit("overlap").alias("problem"),
        F.col("a.scd_id").alias("scd_id"), F.col("b.scd_id").alias("other_scd_id"),
    )
    windows = h.where(F.col("valid_to") <= F.col("valid_from")).select(
        "nk", F.lit("window").alias("problem"), "scd_id", F.lit(None).cast("string").alias("other_scd_id")
    )
    return open_pairs.unionByName(overlaps).unionByName(windows).select(
        F.lit(name).alias("history"), "nk", "problem", "scd_id", "other_scd_id"
    )
