"""CSV files whose records many tasks find; all rows are made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql.types import StructType

from chronomart.sources.csv import CORRUPT, read_drops
from chronomart.sources.records import csv_records

SCHEMA = StructType().add("id", "string").add("note", "string").add("n", "integer")


@pytest.fixture
def small_blocks(spark):
    """Files are dealt out in blocks of 700 bytes."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def write(path, rows, end="\n") -> str:
    with open(path, "w", newline="", encoding="utf-8") as fh:
        csv.writer(fh, lineterminator=end).writerows([("id", 'no"te\nof the row', "n"), *rows])
    return str(path)


def test_one_file_is_read_by_many_tasks(spark, small_blocks, tmp_path):
    rng = random.Random(4)
    notes = ["plain", 'say "so"', "two\nlines", 'a "\n\n" b', "comma, \n", "é\r\nü", '"', "\n" * 900, '""\n"']
    rows = [(f"r{i}", notes[0] if 300 < i < 500 else rng.choice(notes), i) for i in range(800)]
    files = [write(tmp_path / "a.csv", rows), write(tmp_path / "b.csv", rows[:50], "\r\n"), write(tmp_path / "c.csv", [])]
    got = read_drops(spark, files, SCHEMA, f"{tmp_path}/work").collect()
    assert spark.read.parquet(f"{tmp_path}/work/lines").where("_file like '%a.csv'").select("_block").distinct().count() > 20
    assert all(r[CORRUPT] is None for r in got)
    assert sorted((r["_file_idx"], r["n"], r["id"], r["note"]) for r in got) == [(0, n, i, t) for i, t, n in rows] + [(1, n, i, t) for i, t, n in rows[:50]]


def test_broken_records_are_marked(spark, small_blocks, tmp_path):
    path = tmp_path / "d.csv"
    path.write_text('id,note,n\na,x,1\n\nb,x\nc,x,1,2\nd,x,one\ne,"open,1\n' + "f,x,2\n" * 500)
    got = read_drops(spark, [str(path)], SCHEMA, f"{tmp_path}/work").collect()
    assert sorted((r["id"], r[CORRUPT] is None) for r in got) == [("a", True), ("b", False), ("c", False), ("d", False), ("e", False)]
    records = csv_records(spark, [str(path)], f"{tmp_path}/again").where("unclosed").collect()
    assert [r["record"] for r in records] == ['e,"open,1']
