"""Records of CSV files, found by many tasks in one file.

Spark reads a CSV file that may hold line breaks within quotes in one task.  Here files are read as
lines, which Spark deals out in blocks.  A line break belongs to a value if an odd number of quotes
stands before it in the file, so counting the lines with an odd number of quotes is enough to tell
where records begin.  Only blocks that hold such lines are put in order; all others pass as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.storage import write_version


def csv_records(spark: SparkSession, files: Sequence[str], work: str) -> DataFrame:
    """``(_file, record, unclosed)`` for every record of the files but their headers.

    A record keeps the line breaks within its quotes.  One whose last quote never closes is
    ``unclosed`` and has only its first line.  Quotes may stand only around values and, doubled, within
    them; a single one elsewhere counts as an opening quote.  Empty lines are no records.  The lines are stored below
    ``work`` once, so that their numbers stay the same if a task is repeated.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = write_version(
        spark.read.text(list(files), lineSep="\n").select(
            F.expr("parse_url(_metadata.file_path, 'PATH')").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_line"),
            "value",
            (quotes % 2).alias("_odd"),
        ),
        f"{work}/lines",
    )
    file = Window.partitionBy("_file")
    earlier = file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("_file", "_block").agg(F.sum("_odd").alias("_odds"), F.min("_line").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_odds").over(earlier), F.lit(0)))
        .withColumn("_total", F.sum("_odds").over(file))
    )
    header = (F.col("_block") == 0) & (F.col("_line") == F.col("_first"))
    placed = lines.join(blocks, ["_file", "_block"]).withColumn("_header", header)
    ordered = (F.col("_odds") > 0) | (F.col("_before") % 2 == 1)
    above = Window.partitionBy("_file", "_block").orderBy("_line").rowsBetween(Window.unboundedPreceding, -1)
    mixed = placed.where(ordered).withColumn("_before", F.col("_before") + F.coalesce(F.sum("_odd").over(above), F.lit(0)))
    # The n-th odd line of a file opens a record if n is odd; the lines up to the next odd one have n of them before.
    alone = (F.col("_before") % 2 == 0) & (F.col("_odd") == 0)
    opening = F.when(F.col("_before") % 2 == 0, F.col("_before") + 1).otherwise(F.col("_before"))
    unclosed = (F.col("_record") == F.col("_total")) & (F.col("_total") % 2 == 1)
    parts = mixed.where(~alone).withColumn("_record", opening).withColumn("unclosed", unclosed)
    joined = (
        parts.where(~F.col("unclosed") | (F.col("_before") % 2 == 0))
        .groupBy("_file", "_record", "unclosed")
        .agg(F.sort_array(F.collect_list(F.struct("_block", "_line", "value"))).alias("_lines"), F.bool_or("_header").alias("_header"))
        .select("_file", F.array_join("_lines.value", "\n").alias("value"), "unclosed", "_header")
    )
    single = placed.where(~ordered).unionByName(mixed.where(alone)).select("_file", "value", F.lit(False).alias("unclosed"), "_header")
    return (
        single.unionByName(joined).where(~F.col("_header"))
        .select("_file", F.regexp_replace("value", "\r$", "").alias("record"), "unclosed")
        .where("record <> ''")
    )
