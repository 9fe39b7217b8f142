"""CSV change files as a stream, with bad rows, repeats and a stop; all events are made up for the test."""

from __future__ import annotations

import os

import pytest

from chronomart import storage
from chronomart.sources.schemas import RAW_SCHEMAS
from chronomart.streaming import files

SCHEMA = RAW_SCHEMAS["product_changes"]
HEADER = ",".join(SCHEMA.fieldNames()[:-1])
ROWS = {
    "a": ["e1,br:p,,Toys,3,1.50,BRL,2024-01-01 00:00:00", 'e2,br:q,,"Two\nlines, ""quoted""",,,BRL,2024-01-01 00:00:00.25', "e3,br:r,,Toys,3,1.50,BRL,01/02/2024", "e1,br:p,,Toys,3,1.50,BRL,2024-01-01 00:00:00"],
    "b": ["e3,br:r,,Toys,3,1.50,BRL,2024-02-01 00:00:00", "e2,br:q,,again,,,BRL,2024-02-01 00:00:00", "e4,br:s,,Toys,x,1.50,BRL,2024-01-01 00:00:00", "e5,br:t,,Toys,3,1.50,BRL"],
}


def arrive(folder: str, name: str, age: int) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *ROWS[name]]) + "\n")
    os.utime(f"{folder}/{name}.csv", (1_600_000_000 + age, 1_600_000_000 + age))


@pytest.mark.parametrize("at_once", [True, False])
def test_every_row_is_accounted_for_once(spark, tmp_path, monkeypatch, at_once):
    landing, path = f"{tmp_path}/in", f"{tmp_path}/out"
    run = lambda: files.land_change_files(spark, landing, SCHEMA, path, f"{tmp_path}/checkpoint", max_files_per_trigger=None if at_once else 1)
    real, stops = storage.write_version, []

    def stopped(df, to):
        if "/log/" in to and not stops:
            stops.append(to)
            raise RuntimeError("stopped")
        return real(df, to)

    arrive(landing, "a", 0)
    if at_once:
        arrive(landing, "b", 60)
    monkeypatch.setattr(storage, "write_version", stopped)
    with pytest.raises(Exception, match="stopped"):
        run()
    run()
    if not at_once:
        arrive(landing, "b", 60)
    for _ in range(2):
        found = {os.path.basename(r.file): (r.rows_read, r.rows_loaded, r.rows_repeated, r.rows_rejected) for r in run().collect()}
        assert found == {"a.csv": (4, 2, 1, 1), "b.csv": (4, 1, 1, 2)}
    log = {r.event_id: r.category_name for r in spark.read.parquet(f"{path}/log").collect()}
    assert log == {"e1": "Toys", "e2": 'Two\nlines, "quoted"', "e3": "Toys"}
    rejected = {r.original.strip().split(",")[0]: r.reason for r in spark.read.parquet(f"{path}/rejected").collect()}
    assert rejected == {"e3": "unreadable number or time", "e4": "unreadable number or time", "e5": "wrong number of fields"}
