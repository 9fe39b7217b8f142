"""CSV loads: daily change-log drops appended whole or not at all, and small seed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chronomart import storage
from chronomart.sources.records import csv_records

# A token no drop contains; with it, a bare empty field reads as NULL and a
# quoted empty field as the empty string.
_UNUSED_NULL_TOKEN = "\u0001"
CORRUPT = "_corrupt_record"


def csv_options() -> dict:
    """How change files are read: a header, quotes doubled, line breaks within quotes, bad records kept in ``CORRUPT``."""
    return dict(
        header=True, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT, multiLine=True,
        escape='"', nullValue=_UNUSED_NULL_TOKEN, enforceSchema=True,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )


def read_drops(spark: SparkSession, files: Sequence[str], schema: StructType, work: str, time_format: str | None = None) -> DataFrame:
    """All drop files in one scan, each row tagged with its file and a corruption flag.

    Columns bind by position; a row with too few or too many fields, or a
    time that does not parse, is flagged as corrupt, and so is one whose quote
    never closes.  A large file is shared by many tasks; ``work`` keeps its lines.
    """
    scan_schema = StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])
    options = csv_options() | ({"timestampNTZFormat": time_format, "timestampFormat": time_format} if time_format else {})
    parsed = F.from_csv("record", scan_schema.simpleString(), {k: str(v) for k, v in options.items()})
    rows = (
        csv_records(spark, files, work)
        .select("_file", parsed.alias("row"), F.when(F.col("unclosed"), F.col("record")).alias("open"))
        .select("_file", *(f"row.{c}" for c in schema.fieldNames()), F.coalesce("open", f"row.{CORRUPT}").alias(CORRUPT))
    )
    # Files are matched by the path part of their URI.
    qualified = [_qualify(spark, f) for f in files]
    order = spark.createDataFrame(
        [(q, i) for i, q in enumerate(qualified)], "_file string, _file_idx int"
    )
    return rows.join(order, "_file", "inner")


def _qualify(spark: SparkSession, path: str) -> str:
    fs, p = storage._fs_path(spark, path)
    return str(fs.makeQualified(p).toUri().getRawPath())


def resolve_drops(rows: DataFrame, stored_ids: DataFrame, n_files: int, work: str) -> DataFrame:
    """Decide which drops load, as if they were loaded one by one in file order.

    A file fails when a row is corrupt, an ``event_id`` repeats inside it, or
    an ``event_id`` is already stored -- by the log before the load or by an
    earlier file of this load that was accepted.  The last rule chains files
    together; it is resolved in rounds over the (event, file) pairs of events
    seen in more than one file: a file whose clashing earlier files are all
    decided is decided next.  Returns (file_idx, accepted, reason).
    """
    spark = rows.sparkSession
    per_file = rows.groupBy("_file_idx").agg(
        F.count_if(F.col(CORRUPT).isNotNull()).alias("corrupt"),
        (F.count("event_id") - F.countDistinct("event_id")).alias("repeated"),
    )
    ids = rows.where(F.col(CORRUPT).isNull()).select("_file_idx", "event_id").distinct()
    stored_hit = ids.join(stored_ids.select("event_id").distinct(), "event_id", "left_semi").groupBy("_file_idx").agg(
        F.count(F.lit(1)).alias("stored")
    )
    all_files = spark.range(n_files).select(F.col("id").cast("int").alias("_file_idx"))
    status = (
        all_files.join(per_file, "_file_idx", "left").join(stored_hit, "_file_idx", "left")
        .select(
            "_file_idx",
            F.when(F.coalesce("corrupt", F.lit(0)) > 0, F.lit("bad row"))
            .when(F.coalesce("repeated", F.lit(0)) > 0, F.lit("event_id repeated in file"))
            .when(F.coalesce("stored", F.lit(0)) > 0, F.lit("event_id already stored"))
            .alias("reason"),
        )
    )
    # Events carried by more than one file link those files.
    multi = ids.groupBy("event_id").agg(F.count(F.lit(1)).alias("_nf")).where(F.col("_nf") > 1).select("event_id")
    links = storage.write_version(ids.join(multi, "event_id", "left_semi"), f"{work}/links")
    linked = links.select("_file_idx").distinct()
    status = status.join(linked.withColumn("_linked", F.lit(True)), "_file_idx", "left").select(
        "_file_idx",
        "reason",
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(F.col("_linked").isNull(), F.lit("accepted"))
        .otherwise(F.lit("undecided")).alias("state"),
    )
    status = storage.write_version(status, f"{work}/status/round=0")
    rnd = 0
    while status.where(F.col("state") == "undecided").limit(1).count() > 0:
        rnd += 1
        per_event = links.join(status, "_file_idx").groupBy("event_id").agg(
            F.min(F.when(F.col("state") == "accepted", F.col("_file_idx"))).alias("_first_acc"),
            F.min(F.when(F.col("state") == "undecided", F.col("_file_idx"))).alias("_first_und"),
        )
        verdict = links.join(per_event, "event_id").groupBy("_file_idx").agg(
            F.max((F.col("_first_acc") < F.col("_file_idx")).cast("int")).alias("_after_acc"),
            F.max((F.col("_first_und") < F.col("_file_idx")).cast("int")).alias("_after_und"),
        )
        status = storage.write_version(
            status.join(verdict, "_file_idx", "left").select(
                "_file_idx",
                F.when((F.col("state") == "undecided") & (F.col("_after_acc") == 1), F.lit("event_id already stored"))
                .otherwise(F.col("reason")).alias("reason"),
                F.when(F.col("state") != "undecided", F.col("state"))
                .when(F.col("_after_acc") == 1, F.lit("rejected"))
                .when(F.coalesce(F.col("_after_und"), F.lit(0)) == 0, F.lit("accepted"))
                .otherwise(F.lit("undecided")).alias("state"),
            ),
            f"{work}/status/round={rnd}",
        )
    return status.select("_file_idx", (F.col("state") == "accepted").alias("accepted"), "reason")


def check_drops(
    spark: SparkSession,
    files: Sequence[str],
    schema: StructType,
    stored: DataFrame,
    work: str,
    time_format: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rows of the drops that may join a change log, and a report on every drop.

    ``schema`` is the log's schema; a drop carries every column but the last,
    ``loaded_at``, which is stamped with the load time.  Times may carry a
    fraction of a second unless ``time_format`` says otherwise.  Files are
    considered in the given order; a missing file fails.  The report has one
    row ``(file, accepted, reason)`` per file.
    """
    drop_schema = StructType(schema.fields[:-1])
    found = [storage.exists(spark, f) for f in files]
    present = [f for f, ok in zip(files, found) if ok]
    report = spark.createDataFrame(
        [(f, False, "file missing") for f, ok in zip(files, found) if not ok], "file string, accepted boolean, reason string"
    )
    if not present:
        return spark.createDataFrame([], schema), report
    rows = storage.write_version(read_drops(spark, present, drop_schema, work, time_format), f"{work}/rows")
    decided = resolve_drops(rows, stored, len(present), work)
    accepted = rows.join(decided.where("accepted"), "_file_idx", "left_semi").select(*drop_schema.fieldNames())
    names = spark.createDataFrame([(i, f) for i, f in enumerate(present)], "_file_idx int, file string")
    report = report.unionByName(decided.join(names, "_file_idx").select("file", "accepted", "reason"))
    return accepted.withColumn("loaded_at", F.current_timestamp()), report


def load_csv_drops(
    spark: SparkSession,
    files: Sequence[str],
    schema: StructType,
    log_path: str,
    report_path: str,
    work: str,
    time_format: str | None = None,
) -> DataFrame:
    """Append CSV drops (header, columns by position) to a change log, each file whole or not at all.

    See ``check_drops`` for the rules; its report is written to ``report_path``.  Returns the log.
    """
    accepted, report = check_drops(spark, files, schema, storage.read_or_empty(spark, log_path, schema), work, time_format)
    accepted.write.mode("append").parquet(log_path)
    report.write.mode("overwrite").parquet(report_path)
    return storage.read_or_empty(spark, log_path, schema)


def load_seed(spark: SparkSession, path: str) -> DataFrame:
    """A small CSV with a header, column types inferred from the text."""
    return spark.read.options(header=True, inferSchema=True, nullValue="").csv(path)
