"""Validated reads of the raw landing tables.

Each raw table lives at ``<root>/<name>.parquet`` (a file or a folder of
files).  A read checks the stored schema against the declared one from the
Parquet footers alone, then scans with the declared schema so Catalyst can
prune columns and push filters into the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronomart.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from chronomart.storage import run_together


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema; fail on a missing or mistyped column."""
    declared = schema or RAW_SCHEMAS[name]
    stored = spark.read.parquet(table_path(root, name))
    check_schema(name, stored.schema, declared)
    files = stored.inputFiles()
    if len(files) > 1:  # Spark takes the schema from one file and reads a column that others lack as NULL
        with ThreadPoolExecutor(max_workers=16) as pool:
            list(pool.map(lambda f: check_schema(f"{name} ({f})", spark.read.parquet(f).schema, declared), files))
    return stored.select(*declared.fieldNames())


class RawTables:
    """The eleven raw tables of one landing folder, read lazily and validated once."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.root, name)
        return self._frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def load(self, *names: str) -> "RawTables":
        """Validate several tables at once; their footers are read side by side."""
        todo = [n for n in names if n not in self._frames]
        frames = run_together(*[(lambda n=n: read_source(self.spark, self.root, n)) for n in todo])
        self._frames.update(zip(todo, frames))
        return self

    def replace(self, **frames: DataFrame) -> "RawTables":
        """A view of the same landing folder with some tables swapped for edited copies."""
        merged = dict(self._frames)
        merged.update(frames)
        return RawTables(self.spark, self.root, merged)


def source_scan(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every raw table, each read with its declared schema."""
    raw = RawTables(spark, root)
    counts = [
        raw.table(name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)
