"""Session settings and the shared storage folder the jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session settings the warehouse semantics depend on.

    Source instants are stored in UTC and validity bounds are UTC wall-clock
    times, so every conversion between the two must happen in a UTC session.
    Adaptive execution is left on (Spark's default) so skewed join partitions
    are split and small shuffles are coalesced at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state between runs write below this
    folder, which a cluster points at shared storage reachable by every
    executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or call sparkContext.setCheckpointDir) before running jobs that persist state"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run below the shared storage root."""
    return f"{storage_root(spark)}/chronomart/{name}-{uuid.uuid4().hex[:12]}"


def cache_dir(spark: SparkSession, name: str) -> str:
    """A folder below the shared storage root that later runs find again."""
    return f"{storage_root(spark)}/chronomart/{name}"
