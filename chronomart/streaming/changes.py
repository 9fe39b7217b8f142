"""Structured Streaming over the append-only change logs.

* ``read_change_stream``  a file stream of one log with its declared schema
* ``land_batch``          store each ``event_id`` at most once (first arrival wins)
* ``ingest_changes``      land a log stream into an append-only log table
* ``change_winners``      keep the newest event per key across batches

All jobs run with ``trigger(availableNow=True)`` and a checkpoint, so a
scheduled re-run picks up exactly the files that arrived since the last one,
and a run stopped half-way resumes without losing or repeating events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from chronomart import storage
from chronomart.operators.conform import first_arrivals, latest_per_key
from chronomart.session import configure
from chronomart.sources.raw import table_path
from chronomart.sources.schemas import RAW_SCHEMAS

LOG_KEYS = {"customer_changes": "customer_nk", "product_changes": "product_nk"}


def read_change_stream(
    spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of a change log: ``<location>/<table>.parquet`` as a folder of
    arrival files, or as a single file inside ``location``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(location, table)
    fs, p = storage._fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(location)


def newest_event(events: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The newest event of every key: by change time, then by event id."""
    return latest_per_key(events, [key], [F.col("updated_at"), F.col("event_id")], columns)


def land_batch(batch: DataFrame, log_path: str, batch_id: int, schema: StructType) -> DataFrame:
    """Append the batch's new events to the log table and return them.

    Events already stored by an earlier batch are skipped, so repeated
    arrivals and replayed files add nothing.  The batch is written to its own
    folder ``batch=<id>``; a replay of the same batch rewrites that folder
    from the same input, so a retry after a failure is harmless.
    """
    spark = batch.sparkSession
    fresh = first_arrivals(batch.select(*schema.fieldNames()))
    # A stopped first write leaves the folder without data, so the log is read with its schema.
    earlier = storage.read_or_empty(spark, log_path, StructType([*schema.fields, StructField("batch", IntegerType())]))
    fresh = fresh.join(earlier.where(F.col("batch") < batch_id).select("event_id"), "event_id", "left_anti")
    out = f"{log_path}/batch={batch_id}"
    fresh.write.mode("overwrite").parquet(out)
    return spark.read.schema(schema).parquet(out)


def read_log(spark: SparkSession, log_path: str, schema: StructType) -> DataFrame:
    """The landed log: every stored event once, in the declared columns."""
    if not storage.exists(spark, log_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log_path).select(*schema.fieldNames())


def ingest_changes(
    spark: SparkSession,
    location: str,
    table: str,
    log_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land a change-log stream into an append-only log table; returns the landed log."""
    configure(spark)
    schema = RAW_SCHEMAS[table]

    def sink(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, log_path, batch_id, schema)

    query = (
        read_change_stream(spark, location, table, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_log(spark, log_path, schema)


def change_winners(
    spark: SparkSession,
    location: str,
    table: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Newest event per key over a change-log stream, kept from batch to batch.

    Only the first arrival of an event counts, so each micro-batch first lands its
    new events (see ``land_batch``) and then stores the newest of them per key in a
    folder of its own.  Event time decides, with no watermark: an event older than its
    key's winner changes nothing whenever it arrives.  A batch replayed after a stop
    rewrites its own folders.  The current winners are the newest row per key
    across the folders, of which each holds at most one row per key.
    """
    configure(spark)
    schema = RAW_SCHEMAS[table]
    key = LOG_KEYS[table]
    ordered = [key, "event_id", *[c for c in schema.fieldNames() if c not in (key, "event_id", "loaded_at")]]

    def sink(batch: DataFrame, batch_id: int) -> None:
        landed = land_batch(batch, f"{out_path}/log", batch_id, schema)
        newest_event(landed, key, ordered).write.mode("overwrite").parquet(f"{out_path}/winners/batch={batch_id}")

    query = (
        read_change_stream(spark, location, table, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_winners(spark, f"{out_path}/winners", key, StructType([schema[c] for c in ordered]))


def current_winners(spark: SparkSession, out_path: str, key: str, schema: StructType) -> DataFrame:
    """The newest stored row per key across the per-batch folders."""
    if not storage.batch_ids(spark, out_path):
        return spark.createDataFrame([], schema)
    return newest_event(spark.read.parquet(out_path), key, schema.fieldNames())
