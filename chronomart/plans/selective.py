"""A warehouse build that leaves relations alone whose inputs have not changed.

Every build fingerprints its raw tables and what it builds, and compares the inputs of each
relation with those of the build before.  A relation that comes out the same spares all that depends
on it.  Row order does not count, repeated rows do.

The same holds for the joins within a relation.  Order lines and sales are stored with their revenue before
conversion, so a build that finds all that they join as it was when they were last stored, whatever else was
edited, makes them from that copy and the exchange rates, and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart import storage
from chronomart.functions.columns import row_hashes
from chronomart.plans import lines as L
from chronomart.plans import marts as M
from chronomart.plans import staging as S
from chronomart.plans.publishing import publish
from chronomart.plans.warehouse import Warehouse
from chronomart.session import configure
from chronomart.sources.raw import RawTables
from chronomart.sources.schemas import RAW_TABLES

LINE_TABLES = ("br_orders", "br_order_items", "us_orders", "exchange_rates")

#: Relations in the order they are built: direct inputs, and how to build one from a warehouse over the raw tables and the stored relations.
RELATIONS: dict[str, tuple[tuple[str, ...], Callable[[Warehouse, dict[str, DataFrame]], DataFrame]]] = {
    "dim_customers": (("br_customers", "us_customers", "customer_changes"), lambda wh, _: wh.dim_customers),
    "dim_products": (("br_products", "us_products", "product_changes"), lambda wh, _: wh.dim_products),
    "dim_stores": (("br_sellers",), lambda wh, _: S.stage_sellers(wh.raw.br_sellers)),
    "order_lines": (LINE_TABLES, lambda wh, _: L.order_lines(*map(wh.raw.table, LINE_TABLES), keep_local=True)),
    "dim_date": (("order_lines",), lambda wh, built: M.dim_date(wh.spark, built["order_lines"])),
    "fact_sales": (
        ("order_lines", "dim_date", "dim_customers", "dim_products"),
        lambda _, built: M.fact_sales(built["order_lines"], built["dim_customers"], built["dim_products"], extra=[L.LOCAL_REVENUE]),
    ),
    "sales_by_segment": (("fact_sales",), lambda _, built: M.sales_by_segment(built["fact_sales"])),
}

#: The columns of order headers that order lines are made from, fingerprinted on their own.
HEADERS, HEADER_COLUMNS = "order_headers", ("order_id", "customer_id", "order_purchase_timestamp")

#: Relations in USD, and what they join.
JOINED = {
    "order_lines": (HEADERS, "br_order_items", "us_orders"),
    "fact_sales": (HEADERS, "br_order_items", "us_orders", "dim_customers", "dim_products"),
}

STATE = "build_no int, relation string, row_count bigint, fingerprint string, folder string, rebuilt boolean, changed boolean, joined string"


def fingerprint(df: DataFrame) -> tuple[int, str]:
    """Number of rows and a digest of the rows as a multiset: sums of two hashes per row, null positions included."""
    total = lambda h: F.coalesce(F.sum(h.cast("decimal(20,0)")), F.lit(0)).cast("string")
    n, one, two = df.agg(F.count("*"), *map(total, row_hashes(df.columns))).first()
    return n, f"{n} {one} {two}"


def rebuild(spark: SparkSession, raw: RawTables, path: str, build_no: int, views: str = "warehouse_") -> DataFrame:
    """Build what has changed since the last finished build below ``path``; returns one row per relation.

    Relations are published as catalog views named ``views`` and the relation, so readers get the old or
    the new copy of each.  A build that was stopped is simply run again.
    """
    configure(spark)
    earlier = [b for b in storage.batch_ids(spark, path, "build") if b < build_no]
    old = {r.relation: r for r in spark.read.schema(STATE).parquet(f"{path}/build={earlier[-1]}").collect()} if earlier else {}
    tables = {**{t: raw.table(t) for t in RAW_TABLES}, HEADERS: raw.br_orders.select(*HEADER_COLUMNS)}
    found = dict(zip(tables, storage.run_together(*[(lambda df=df: fingerprint(df)) for df in tables.values()])))
    same = lambda names: all(n in old and old[n].fingerprint == found[n][1] for n in names)
    rows = [(build_no, t, *found[t], None, False, not same([t]), None) for t in RAW_TABLES]
    wh, built = Warehouse(spark, raw, work=f"{path}/joins-{build_no}"), {}
    for relation, (inputs, build) in RELATIONS.items():
        before = old.get(relation)
        rebuilt = before is None or not same(inputs)
        if rebuilt:
            joined = ", ".join(found[i][1] for i in JOINED.get(relation, ())) or None
            if before is not None and joined is not None and before.joined == joined:
                new = L.converted_again(spark.read.parquet(before.folder), raw.exchange_rates)
            else:
                new = build(wh, built)
            folder = publish(new, f"{path}/{relation}", f"{views}{relation}", hidden=[L.LOCAL_REVENUE])
            built[relation] = spark.read.parquet(folder)
            found[relation] = fingerprint(built[relation].drop(L.LOCAL_REVENUE))
        else:
            # A table may change without changing this relation, so what the copy was joined from stays on record.
            folder, joined = before.folder, before.joined
            built[relation], found[relation] = spark.read.parquet(folder), (before.row_count, before.fingerprint)
        rows.append((build_no, relation, *found[relation], folder, rebuilt, not same([relation]), joined))
    state = storage.write_version(spark.createDataFrame(rows, STATE).coalesce(1), f"{path}/build={build_no}")
    return state.where(F.col("relation").isin(*RELATIONS)).select("build_no", "relation", "rebuilt", "changed", "row_count")
