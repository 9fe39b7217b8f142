"""Validated reads, defaults, checked appends, inserts, updates and CSV loads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chronomart.sources import csv as CSV
from chronomart.sources.raw import SchemaMismatch, read_source
from chronomart.sources.schemas import RAW_SCHEMAS

LOG_SCHEMA = RAW_SCHEMAS["customer_changes"]


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_read_source_rejects_missing_and_mistyped_columns(spark, sf0001):
    good = read_source(spark, sf0001, "br_sellers")
    assert good.count() > 0
    root = folder()
    good.drop("seller_city").write.parquet(f"{root}/br_sellers.parquet")
    with pytest.raises(SchemaMismatch, match="missing column seller_city"):
        read_source(spark, root, "br_sellers")
    other = folder()
    good.withColumn("seller_city", F.lit(1)).write.parquet(f"{other}/br_sellers.parquet")
    with pytest.raises(SchemaMismatch, match="seller_city is int"):
        read_source(spark, other, "br_sellers")


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id string, customer_id string")


def _drop(path: str, lines: list[str]) -> str:
    header = ",".join(LOG_SCHEMA.fieldNames()[:-1])
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, *lines]) + "\n")
    return path


def _event(eid: str, key: str = "br:c1", city: str = "", when: str = "2024-01-01 10:00:00") -> str:
    return f'{eid},{key},,,01310,{city},SP,"X, SP, BRA",gold,vip,{when}'


def test_csv_drops_load_whole_files_in_order(spark):
    d = folder()
    files = [
        _drop(f"{d}/1.csv", [_event("e1", city='""'), _event("e2")]),
        _drop(f"{d}/2.csv", [_event("e3"), _event("e3")]),            # repeated inside the file
        _drop(f"{d}/3.csv", [_event("e3"), _event("e4")]),            # e3 never stored, so this loads
        _drop(f"{d}/4.csv", [_event("e4"), _event("e5")]),            # e4 stored by file 3
        _drop(f"{d}/5.csv", [_event("e6"), "e7,br:c1,too,few"]),       # bad field count
        _drop(f"{d}/6.csv", [_event("e8", when="yesterday")]),         # unparsable time
        f"{d}/missing.csv",
    ]
    log = CSV.load_csv_drops(spark, files, LOG_SCHEMA, f"{d}/log", f"{d}/report", f"{d}/work")
    assert sorted(r["event_id"] for r in log.collect()) == ["e1", "e2", "e3", "e4"]
    e1 = log.where("event_id = 'e1'").first()
    assert e1["customer_city"] == "" and e1["source_customer_id"] is None and e1["customer_zip_code_prefix"] == "01310"
    assert e1["address_summary"] == "X, SP, BRA"
    report = {os.path.basename(r["file"]): (r["accepted"], r["reason"]) for r in spark.read.parquet(f"{d}/report").collect()}
    assert report == {
        "1.csv": (True, None),
        "2.csv": (False, "event_id repeated in file"),
        "3.csv": (True, None),
        "4.csv": (False, "event_id already stored"),
        "5.csv": (False, "bad row"),
        "6.csv": (False, "bad row"),
        "missing.csv": (False, "file missing"),
    }
    # Loading the same drops again adds nothing: every id is now stored.
    again = CSV.load_csv_drops(spark, files[:1], LOG_SCHEMA, f"{d}/log", f"{d}/report2", f"{d}/work2")
    assert again.count() == 4


def test_seed_types_are_inferred(spark):
    d = folder()
    with open(f"{d}/seed.csv", "w") as fh:
        fh.write("order_id,customer_id,order_status,order_purchase_timestamp,order_estimated_delivery_date\n")
        fh.write("f1,c1,delivered,2024-01-15 10:00:00+00,2024-02-01\n")
        fh.write("f2,c2,created,,\n")
    df = CSV.load_seed(spark, f"{d}/seed.csv")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {
        "order_id": "string", "customer_id": "string", "order_status": "string",
        "order_purchase_timestamp": "timestamp", "order_estimated_delivery_date": "date",
    }
    first = df.where("order_id = 'f1'").first()
    assert first["order_purchase_timestamp"] == dt.datetime(2024, 1, 15, 10, 0)
    assert first["order_estimated_delivery_date"] == dt.date(2024, 2, 1)


def test_money_types_survive_the_read(spark, sf0001):
    items = read_source(spark, sf0001, "br_order_items")
    assert items.schema["price"].dataType.simpleString() == "decimal(12,2)"
    assert isinstance(items.first()["price"], Decimal)


def test_every_file_of_a_table_is_checked(spark, tmp_path):
    import pytest

    from chronomart.sources.raw import SchemaMismatch, read_source
    from chronomart.sources.schemas import RAW_SCHEMAS

    folder = f"{tmp_path}/br_sellers.parquet"
    sellers = spark.createDataFrame([("s1", "01000", "Betim", "MG")], RAW_SCHEMAS["br_sellers"])
    sellers.coalesce(1).write.parquet(folder)
    assert read_source(spark, str(tmp_path), "br_sellers").count() == 1
    sellers.drop("seller_city").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="seller_city"):
        read_source(spark, str(tmp_path), "br_sellers")
