"""CSV change files as a stream: good new events are loaded, repeats skipped, bad rows set aside, every row accounted for.

Unlike a drop that loads whole or not at all (``sources.csv``), a file here loses only its bad
rows.  Each micro-batch writes folders of its own and reads those of earlier ones, so a batch that
is replayed after a stop rewrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from chronomart import storage
from chronomart.session import configure
from chronomart.sources.csv import CORRUPT, csv_options

ACCOUNT = "file string, rows_read bigint, rows_loaded bigint, rows_repeated bigint, rows_rejected bigint"


def reject_reason(original, fields: StructType):
    """Why a record could not be read: its text is split again without types, which succeeds if only a value is wrong."""
    untyped = StructType([*[StructField(f.name, StringType()) for f in fields], StructField(CORRUPT, StringType())])
    split = F.from_csv(original, untyped.simpleString()[7:-1].replace(":", " "), {k: str(v).lower() if isinstance(v, bool) else v for k, v in csv_options().items()})
    return F.when(split[CORRUPT].isNotNull(), "wrong number of fields").otherwise("unreadable number or time")


def land_files(rows: DataFrame, path: str, batch_id: int, schema: StructType) -> None:
    """Store one micro-batch of parsed rows (``_file`` names their file) below ``path``: log, rejected rows, accounts.

    An event counts as loaded from the first file, by name, that holds a good row of it.
    """
    spark, fields = rows.sparkSession, StructType(schema.fields[:-1])
    rows = storage.write_version(rows, f"{path}/rows/batch={batch_id}")
    bad = rows.where(F.col(CORRUPT).isNotNull())
    good = rows.where(F.col(CORRUPT).isNull())
    earlier = storage.read_or_empty(spark, f"{path}/log", StructType([*schema.fields, StructField("_file", StringType()), StructField("batch", IntegerType())]))
    new = good.join(earlier.where(F.col("batch") < batch_id).select("event_id"), "event_id", "left_anti")
    by_file = Window.partitionBy("event_id").orderBy("_file", F.xxhash64(*fields.fieldNames()))
    first = new.withColumn("_n", F.row_number().over(by_file)).where("_n = 1").select(*fields.fieldNames(), "_file")
    loaded = storage.write_version(first.withColumn("loaded_at", F.current_timestamp()), f"{path}/log/batch={batch_id}")
    rejected = bad.select("_file", F.col(CORRUPT).alias("original"), reject_reason(F.col(CORRUPT), fields).alias("reason"))
    storage.write_version(rejected, f"{path}/rejected/batch={batch_id}")
    count = lambda df, name: df.groupBy("_file").agg(F.count("*").alias(name))
    per_file = count(rows, "rows_read").join(count(loaded, "rows_loaded"), "_file", "left").join(count(bad, "rows_rejected"), "_file", "left").fillna(0)
    repeated = F.col("rows_read") - F.col("rows_loaded") - F.col("rows_rejected")
    storage.write_version(
        per_file.select(F.col("_file").alias("file"), "rows_read", "rows_loaded", repeated.alias("rows_repeated"), "rows_rejected"), f"{path}/files/batch={batch_id}"
    )


def land_change_files(
    spark: SparkSession, location: str, schema: StructType, path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land all CSV files that have arrived below ``location`` in a change log below ``path``; returns the account of every file so far.

    ``schema`` is the log's; a file has a header and the log's columns but the last, ``loaded_at``, bound by position.
    Quoted fields may hold line breaks.  Resumable by its ``checkpoint``.  Below ``path`` are the
    log (``log``), the rejected rows with file, text and reason (``rejected``) and the accounts (``files``).
    """
    configure(spark)
    reader = spark.readStream.schema(StructType([*schema.fields[:-1], StructField(CORRUPT, StringType())])).options(**csv_options(), recursiveFileLookup=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(location).withColumn("_file", F.expr("parse_url(_metadata.file_path, 'PATH')"))
    query = (
        rows.writeStream.foreachBatch(lambda batch, batch_id: land_files(batch, path, batch_id, schema))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    accounts = StructType.fromDDL(ACCOUNT)
    return storage.read_or_empty(spark, f"{path}/files", accounts).select(*accounts.fieldNames())
