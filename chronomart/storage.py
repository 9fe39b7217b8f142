"""Small helpers for versioned folders on the cluster's file system.

Stateful jobs write every micro-batch or run to its own folder
(``<table>/batch=<id>``).  A replayed batch rewrites only its own folder, and
readers pick folders by id, so a stop at any point leaves a consistent state.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def batch_ids(spark: SparkSession, path: str, column: str = "batch") -> list[int]:
    """Ids of the ``column=<id>`` folders below ``path`` that hold a committed write."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(column + "="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def stored(df: DataFrame) -> DataFrameWriter:
    """A writer for stored tables.  Much of them is digests as text, which zstd halves and Spark's default leaves as they are."""
    return df.write.option("compression", "zstd")


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Replace the folder at ``path`` with ``df`` and read it back."""
    stored(df).mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_together(*jobs):
    """Run independent Spark jobs from separate threads and return their results in order.

    Spark schedules jobs submitted from different threads side by side, so
    small jobs that cannot fill the cluster on their own overlap instead of
    queueing.  The first failure is raised after every job has finished.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
