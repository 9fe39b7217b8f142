"""Shared fixtures: one local Spark session, the test data folders, a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

from chronomart.sources.schemas import RAW_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps are rendered in the process zone; pin it to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[8]")
        .appName("chronomart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same_rows(df, sql: str, root: str) -> None:
    """The Spark result and the DuckDB statement hold the same multiset of rows."""
    got = rows_of(df.collect())
    want = rows_of(duck(root).execute(sql).fetchall())
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from DuckDB; missing {missing}; unexpected {extra}"
        )
