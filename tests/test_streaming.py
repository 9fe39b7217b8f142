"""Streaming ingest, per-key winners and the recurring refresh over daily arrival files."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pytest
import pyarrow.parquet as pq

from chronomart.plans import duckdb_sql as sql
from chronomart.sources.raw import RawTables
from chronomart.streaming import changes as C
from tests.conftest import assert_same_rows


def stage_days(src: str, table: str, landing: str, first: int = 0, last: int | None = None) -> list[str]:
    """Write one file per UTC arrival day into ``<landing>/<table>.parquet/``, oldest first."""
    data = pq.read_table(f"{src}/{table}.parquet")
    days = pc.strftime(data["loaded_at"], format="%Y-%m-%d")
    keys = sorted(set(days.to_pylist()))[first:last]
    out = f"{landing}/{table}.parquet"
    os.makedirs(out, exist_ok=True)
    written = []
    for i, day in enumerate(keys):
        path = f"{out}/day-{day}.parquet"
        pq.write_table(data.filter(pc.equal(days, day)), path)
        stamp = 1_600_000_000 + (first + i) * 60
        os.utime(path, (stamp, stamp))
        written.append(path)
    return written


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_resumes_and_ignores_replays(spark, sf0001):
    landing, work = folder(), folder()
    stage_days(sf0001, "customer_changes", landing, 0, 60)
    args = (spark, landing, "customer_changes", f"{work}/log", f"{work}/ck")
    first = C.ingest_changes(*args, max_files_per_trigger=25).count()
    stage_days(sf0001, "customer_changes", landing, 60)
    C.ingest_changes(*args, max_files_per_trigger=25)
    # A file delivered again under another name adds nothing.
    files = sorted(os.listdir(f"{landing}/customer_changes.parquet"))
    shutil.copy(f"{landing}/customer_changes.parquet/{files[0]}", f"{landing}/customer_changes.parquet/zz-again.parquet")
    log = C.ingest_changes(*args, max_files_per_trigger=25)
    assert 0 < first < log.count()
    assert_same_rows(log, sql.CUSTOMER_CHANGE_INGEST_SQL, sf0001)


def test_winners_across_batches(spark, sf0001):
    landing, work = folder(), folder()
    stage_days(sf0001, "product_changes", landing)
    out = C.change_winners(spark, landing, "product_changes", f"{work}/w", f"{work}/ck", max_files_per_trigger=10)
    assert_same_rows(out, sql.PRODUCT_CHANGE_WINNERS_SQL, sf0001)


def test_scheduled_runs_stop_on_a_faulty_drop_and_can_be_repeated(spark, sf0001):
    import datetime as dt

    from chronomart.plans.scheduled import DropsRejected, scheduled_run

    raw, work = RawTables(spark, sf0001), folder()
    header = "event_id,customer_nk,source_customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state,address_summary,loyalty_tier,segment_label,updated_at"
    for name, rows in {"good": ["e1,br:made-up,,,,,,,gold,Premium,2024-01-01 00:00:00"], "bad": ["e2,br:made-up"]}.items():
        with open(f"{work}/{name}.csv", "w") as f:  # events made up for the test
            f.write("\n".join([header, *rows]) + "\n")
    run = lambda at, *files: scheduled_run(spark, raw, {"customer_changes": [f"{work}/{f}.csv" for f in files]}, f"{work}/wh", at)
    versions = lambda marts: sorted(map(str, spark.read.parquet(f"{marts}/dim_customers").collect()))
    for files in (["good", "bad"], ["good", "missing"]):
        with pytest.raises(DropsRejected, match=files[1]):
            run(dt.datetime(2025, 1, 1), *files)
    first = versions(run(dt.datetime(2025, 1, 1), "good"))
    assert sum("br:made-up" in v for v in first) == 1
    assert versions(run(dt.datetime(2025, 1, 1), "good")) == first
    assert versions(run(dt.datetime(2025, 2, 1))) == first
    with pytest.raises(DropsRejected, match="already stored"):
        run(dt.datetime(2025, 3, 1), "good")


def test_only_the_first_arrival_of_an_event_counts(spark):
    import datetime as dt

    from chronomart.sources.schemas import RAW_SCHEMAS

    def event(nk, segment, updated, loaded):  # made up for the test
        return ("e1", nk, *[None] * 7, segment, dt.datetime(2024, 1, updated), dt.datetime(2024, 2, loaded))

    landing, work = folder(), folder()
    rows = [event("br:a", "first", 1, 1), event("br:a", "again", 9, 2), event("br:b", "moved", 5, 3)]
    spark.createDataFrame(rows, RAW_SCHEMAS["customer_changes"]).coalesce(1).write.parquet(f"{landing}/customer_changes.parquet")
    won = C.change_winners(spark, landing, "customer_changes", f"{work}/w", f"{work}/ck").collect()
    assert [(r.customer_nk, r.segment_label) for r in won] == [("br:a", "first")]
