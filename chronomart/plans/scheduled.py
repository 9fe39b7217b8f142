"""The scheduled job: load change drops, snapshot the masters, rebuild the warehouse.

Each run has a folder ``run=<time>`` for the events it loads, its two histories and
its marts, and reads only the folders of earlier runs.  A run that is repeated,
or started again after a stop, therefore rewrites its own output and nothing is
lost or loaded twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chronomart import storage
from chronomart.operators.conform import union_sources
from chronomart.operators.history import initial_load, scd2_merge
from chronomart.session import configure
from chronomart.sources.csv import check_drops
from chronomart.sources.raw import RawTables
from chronomart.sources.schemas import RAW_SCHEMAS
from chronomart.streaming.refresh import CUSTOMERS, PRODUCTS, Tracked, build_marts


class DropsRejected(ValueError):
    """A change drop is missing or faulty; the run has stored nothing."""


def _earlier_runs(spark: SparkSession, path: str, run: int) -> list[str]:
    return [f"{path}/run={r}" for r in storage.batch_ids(spark, path, "run") if r < run]


def scheduled_run(
    spark: SparkSession, raw: RawTables, drops: Mapping[str, Sequence[str]], warehouse_path: str, run_at: dt.datetime
) -> str:
    """Run the job once at ``run_at`` (UTC) and return the folder of its marts.

    ``drops`` names the CSV files that have arrived per change log
    (``customer_changes``, ``product_changes``); one missing or faulty file stops the run
    before anything is stored.  Both histories start as the initial load of
    the masters.  Every run merges the latest row per key of the masters as they now
    stand and all loaded events, closes keys that are gone at ``run_at``, and
    rebuilds calendar, dimensions, fact and rollup on the current orders, with or without new drops.
    """
    configure(spark)
    run = int(f"{run_at:%Y%m%d%H%M%S}")

    def log_rows(t: Tracked, folders: list[str]) -> DataFrame:
        schema = RAW_SCHEMAS[t.table]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    checked, faults = {}, []
    for t in (CUSTOMERS, PRODUCTS):
        stored = log_rows(t, _earlier_runs(spark, f"{warehouse_path}/logs/{t.table}", run))
        work = f"{warehouse_path}/drops/{t.table}/run={run}"
        checked[t.name], report = check_drops(spark, drops.get(t.table, ()), RAW_SCHEMAS[t.table], stored, work)
        faults += [f"{r.file}: {r.reason}" for r in storage.write_version(report, f"{work}/report").where("NOT accepted").collect()]
    if faults:
        raise DropsRejected("; ".join(sorted(faults)))

    def advance(t: Tracked) -> DataFrame:
        log, path = f"{warehouse_path}/logs/{t.table}", f"{warehouse_path}/history/{t.name}"
        storage.write_version(checked[t.name], f"{log}/run={run}")
        feed = t.entity.latest(
            union_sources(t.masters(raw), t.events(log_rows(t, [*_earlier_runs(spark, log, run), f"{log}/run={run}"])))
        )
        earlier = _earlier_runs(spark, path, run)
        history = spark.read.parquet(earlier[-1]) if earlier else initial_load(t.entity.latest(t.masters(raw)), t.entity.key)
        return storage.write_version(scd2_merge(history, feed, t.entity.key, run_at), f"{path}/run={run}")

    customers, products = storage.run_together(lambda: advance(CUSTOMERS), lambda: advance(PRODUCTS))
    marts = f"{warehouse_path}/marts/run={run}"
    build_marts(spark, raw, {CUSTOMERS.name: customers, PRODUCTS.name: products}, marts)
    return marts
