"""Runnable warehouse jobs.

Each job takes a Spark session and the folder of raw landing tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Jobs that keep state
(histories written run by run, landed logs, published tables) write below
``spark.checkpoint.dir`` in a fresh folder per call.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart import storage
from chronomart.functions.columns import convert_currency
from chronomart.operators import quality as Q
from chronomart.operators.conform import union_sources
from chronomart.operators.history import initial_load, scd2_merge
from chronomart.plans import lines as L
from chronomart.plans import marts as M
from chronomart.plans import staging as S
from chronomart.plans.baskets import bought_together
from chronomart.plans.erasure import erase_people
from chronomart.plans.publishing import publish
from chronomart.plans.upkeep import restatements
from chronomart.plans.warehouse import (
    CUSTOMER,
    PRODUCT,
    STANDARD_SCHEDULE,
    Entity,
    Warehouse,
    customer_events,
    customer_masters,
    history_from_runs,
    materialize,
    product_events,
    product_masters,
    replay_history,
    run_schedule,
    stored_run,
    stored_schedule,
    versions_by_run,
)
from chronomart.session import configure, work_dir
from chronomart.sources.raw import RawTables
from chronomart.sources.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, RAW_TABLES
from chronomart.streaming import changes as C
from chronomart.streaming import refresh as R


def _raw(spark: SparkSession, root: str) -> RawTables:
    configure(spark)
    return RawTables(spark, root)


# --- staging -----------------------------------------------------------------

def br_customer_feed(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_br_customers(_raw(spark, root).br_customers)


def us_customer_feed(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_us_customers(_raw(spark, root).us_customers)


def br_product_feed(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_br_products(_raw(spark, root).br_products)


def us_product_feed(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_us_products(_raw(spark, root).us_products)


def stores(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_sellers(_raw(spark, root).br_sellers)


def br_order_headers(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).br_orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date"
    )


def br_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).br_order_items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )


def us_flat_orders(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).us_orders.select(
        "order_id", "customer_id", "product_id", "order_date", "ship_mode", "quantity", "sales_usd", "discount"
    )


def customer_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_customer_changes(_raw(spark, root).customer_changes)


def product_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_product_changes(_raw(spark, root).product_changes)


# --- unions and latest row per key --------------------------------------------

def all_customers(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return S.union_customers(r.br_customers, r.us_customers)


def all_products(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return S.union_products(r.br_products, r.us_products)


def customer_candidates(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return union_sources(S.union_customers(r.br_customers, r.us_customers), S.stage_customer_changes(r.customer_changes))


def product_candidates(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return union_sources(S.union_products(r.br_products, r.us_products), S.stage_product_changes(r.product_changes))


def customer_feed(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return CUSTOMER.latest(union_sources(customer_masters(r), customer_events(r)))


def product_feed(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return PRODUCT.latest(union_sources(product_masters(r), product_events(r)))


# --- order lines ---------------------------------------------------------------

def br_order_lines(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return L.header_line_join(r.br_orders, r.br_order_items)


def us_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.us_order_lines(_raw(spark, root).us_orders)


def fx_rate_per_line(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return L.asof_fx_rate(r.br_orders, r.br_order_items, r.exchange_rates)


def usd_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, _raw(spark, root)).order_lines


def order_day_bounds(spark: SparkSession, root: str) -> DataFrame:
    return M.order_date_bounds(Warehouse(spark, _raw(spark, root)).order_lines)


def calendar(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, _raw(spark, root)).dim_date


def order_date_keys(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, _raw(spark, root))
    return M.date_key_join(wh.order_lines, wh.dim_date).select("order_line_nk", "order_date_id")


# --- histories and dimensions --------------------------------------------------

def initial_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return initial_load(CUSTOMER.latest(customer_masters(_raw(spark, root))), CUSTOMER.key)


def customer_history_by_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Customer history from the standard schedule, every run stored as its own version."""
    r = _raw(spark, root)
    return stored_schedule(
        CUSTOMER, customer_masters(r), customer_events(r), STANDARD_SCHEDULE, work_dir(spark, "customer-history")
    )


def product_history_by_schedule(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return stored_schedule(
        PRODUCT, product_masters(r), product_events(r), STANDARD_SCHEDULE, work_dir(spark, "product-history")
    )


def customer_history_run_by_run(spark: SparkSession, root: str) -> DataFrame:
    """The same history, merging one stored run after another as a live schedule would."""
    r = _raw(spark, root)
    return run_schedule(
        CUSTOMER, customer_masters(r), customer_events(r), STANDARD_SCHEDULE, work_dir(spark, "customer-runs")
    )


def product_history_run_by_run(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return run_schedule(
        PRODUCT, product_masters(r), product_events(r), STANDARD_SCHEDULE, work_dir(spark, "product-runs")
    )


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, _raw(spark, root)).dim_customers


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, _raw(spark, root)).dim_products


def customer_versions_report(spark: SparkSession, root: str) -> DataFrame:
    return M.customer_history_report(Warehouse(spark, _raw(spark, root)).dim_customers)


def history_defects(spark: SparkSession, root: str) -> DataFrame:
    """Defects of both stored schedule histories; healthy histories give no rows."""
    return Q.history_defects(customer_history_by_schedule(spark, root), "customer_nk", "customer").unionByName(
        Q.history_defects(product_history_by_schedule(spark, root), "product_nk", "product")
    )


# --- point-in-time joins, fact and reports ---------------------------------------

def customer_at_sale(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, _raw(spark, root))
    return M.pit_customers(wh.order_lines, wh.stored_dim_customers).select(
        "order_line_nk", "customer_sk", "customer_segment_at_sale", "customer_loyalty_tier_at_sale"
    )


def product_at_sale(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, _raw(spark, root))
    return M.pit_products(wh.order_lines, wh.stored_dim_products).select(
        "order_line_nk", "product_sk", "product_category_at_sale", "catalog_list_price_local_at_sale",
        "catalog_price_currency_at_sale",
    )


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, _raw(spark, root)).fact_sales


def monthly_segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, _raw(spark, root)).sales_by_segment


def monthly_current_segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rollup by current segment; the customer dimension feeds three joins, so it is stored once."""
    wh = Warehouse(spark, _raw(spark, root))
    dim_c, fact = wh.stored_dim_customers, wh.fact_sales
    return M.sales_by_current_segment(fact, dim_c)


def revenue_in_time_order(spark: SparkSession, root: str) -> DataFrame:
    return M.revenue_at_purchase(Warehouse(spark, _raw(spark, root)).fact_sales)


def daily_sales_detail(spark: SparkSession, root: str) -> DataFrame:
    return M.sales_detail(Warehouse(spark, _raw(spark, root)).fact_sales)


def segment_report(spark: SparkSession, root: str) -> DataFrame:
    return M.segment_report(Warehouse(spark, _raw(spark, root)).sales_by_segment)


def fact_preview(spark: SparkSession, root: str) -> DataFrame:
    return M.sales_preview(Warehouse(spark, _raw(spark, root)).fact_sales)


def unmatched_lines(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, _raw(spark, root))
    return M.pit_unmatched_lines(wh.order_lines, wh.stored_dim_customers, wh.stored_dim_products)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, _raw(spark, root))
    return M.reconcile(wh.classified_lines)


def product_versions_report(spark: SparkSession, root: str) -> DataFrame:
    return M.product_history_report(Warehouse(spark, _raw(spark, root)).dim_products)


def segment_moves(spark: SparkSession, root: str) -> DataFrame:
    return M.segment_migration(Warehouse(spark, _raw(spark, root)).dim_customers)


def monthly_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, _raw(spark, root))
    return M.sales_by_store(wh.fact_sales, wh.dim_stores)


def rate_basis_report(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    rated = L.with_fx_rate(L.header_line_join(r.br_orders, r.br_order_items), r.exchange_rates)
    rated = rated.withColumn("revenue_usd", convert_currency("line_revenue_brl", "brl_per_usd"))
    return M.fx_rate_basis(rated)


def cohort_report(spark: SparkSession, root: str) -> DataFrame:
    return M.customer_cohorts(Warehouse(spark, _raw(spark, root)).lines_at_sale())


def catalog_price_report(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return M.price_vs_catalog(Warehouse(spark, r).lines_at_sale(L.paid_lines(r.br_orders, r.br_order_items, r.us_orders)))


def segment_report_as_published(spark: SparkSession, root: str) -> DataFrame:
    """The monthly segment report after every snapshot run, which shows how months already reported changed later."""
    r = _raw(spark, root)
    wh, runs = Warehouse(spark, r), STANDARD_SCHEDULE.runs
    customers, products = storage.run_together(
        lambda: versions_by_run(CUSTOMER, customer_masters(r), customer_events(r), runs, f"{wh.work}/customers"),
        lambda: versions_by_run(PRODUCT, product_masters(r), product_events(r), runs, f"{wh.work}/products"),
    )
    return M.segment_report_by_run(wh.order_lines, customers, products, runs)


def attribution_gap(spark: SparkSession, root: str) -> DataFrame:
    """Revenue that snapshots credit to another segment than the complete change log does."""
    r = _raw(spark, root)
    wh = Warehouse(spark, r)
    segments = M.complete_segments(union_sources(customer_masters(r), customer_events(r)), S.feed_order())
    return M.snapshot_attribution_gap(wh.lines_at_sale(), materialize(segments, f"{wh.work}/segments"))


# --- data checks ---------------------------------------------------------------

def repeated_event_ids(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return union_sources(*[
        Q.repeated_values(r.table(t), "event_id").select(F.lit(t).alias("table_name"), "event_id", "n")
        for t in ("customer_changes", "product_changes")
    ])


def lines_without_revenue(spark: SparkSession, root: str) -> DataFrame:
    lines = Warehouse(spark, _raw(spark, root)).order_lines
    return Q.null_rows(lines, ["revenue_usd"]).select("order_line_nk", "source_system", "ordered_at")


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return union_sources(*[
        Q.primary_key_violations(r.table(t), PRIMARY_KEYS[t]).select(F.lit(t).alias("table_name"), "key_value", "n")
        for t in ("br_order_items", "customer_changes", "product_changes")
    ])


def events_without_master(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    cust = Q.orphans(
        r.customer_changes, S.union_customers(r.br_customers, r.us_customers), "customer_nk", "customer_nk"
    ).select(F.lit("customer_changes").alias("table_name"), "event_id", F.col("customer_nk").alias("nk"), "loaded_at")
    prod = Q.orphans(
        r.product_changes, S.union_products(r.br_products, r.us_products), "product_nk", "product_nk"
    ).select(F.lit("product_changes").alias("table_name"), "event_id", F.col("product_nk").alias("nk"), "loaded_at")
    return cust.unionByName(prod)


DECLARED_CHECKS = (
    ("customer_feed", ("customer_nk",), ("customer_nk",)),
    ("product_feed", ("product_nk",), ("product_nk",)),
    ("order_lines", ("order_line_nk",), ("order_line_nk", "revenue_usd")),
    ("fact_sales", ("sales_fact_sk", "order_line_nk"), ("sales_fact_sk", "order_line_nk", "customer_sk", "product_sk")),
)


def declared_check_counts(
    customer_feed_df: DataFrame, product_feed_df: DataFrame, lines: DataFrame, fact: DataFrame
) -> DataFrame:
    """The warehouse's 13 declared checks with their failure counts (0 passes).

    Every uniqueness check is one grouping, which counts the column's NULLs too; the other NOT NULL
    checks of a relation share one aggregate.  Pass stored relations where several columns are
    checked, so each is scanned rather than recomputed.
    """
    frames = {"customer_feed": customer_feed_df, "product_feed": product_feed_df, "order_lines": lines, "fact_sales": fact}
    rows = []
    for relation, unique_cols, not_null_cols in DECLARED_CHECKS:
        df = frames[relation]
        for column in unique_cols:
            checks = ("unique", "not_null") if column in not_null_cols else ("unique",)
            stacked = ", ".join(f"'{c}', `{c}`" for c in checks)
            rows.append(Q.key_failures(df, column).selectExpr(
                f"'{relation}' AS relation", f"'{column}' AS column_name", f"stack({len(checks)}, {stacked}) AS (check, failures)"
            ))
        others = [c for c in not_null_cols if c not in unique_cols]
        if others:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in others])
            stacked = ", ".join(f"'{c}', `{c}`" for c in others)
            rows.append(counts.selectExpr(
                f"'{relation}' AS relation", f"stack({len(others)}, {stacked}) AS (column_name, failures)"
            ).select("relation", "column_name", F.lit("not_null").alias("check"), F.col("failures").cast("long")))
    return union_sources(*rows)


def declared_checks(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, _raw(spark, root))
    lines = wh.stored_order_lines
    fact = materialize(M.fact_sales(lines, wh.stored_dim_customers, wh.stored_dim_products), f"{wh.work}/fact_sales")
    return declared_check_counts(customer_feed(spark, root), product_feed(spark, root), lines, fact)


def raw_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the raw tables' declared keys, NOT NULL columns and references."""
    r = _raw(spark, root)
    parts = []
    for t in RAW_TABLES:
        keys = PRIMARY_KEYS[t]
        pk = Q.primary_key_violations(r.table(t), keys).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))
        parts.append(pk.select(F.lit(t).alias("table_name"), F.lit("pk").alias("constraint_name"), "violations"))
        cols = NOT_NULL.get(t, ())
        if cols:
            counts = r.table(t).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
            stack = ", ".join(f"'not_null:{c}', `{c}`" for c in cols)
            parts.append(counts.selectExpr(
                f"'{t}' AS table_name", f"stack({len(cols)}, {stack}) AS (constraint_name, violations)"
            ).select("table_name", "constraint_name", F.col("violations").cast("long")))
    for child, col, parent, pcol in FOREIGN_KEYS:
        n = Q.orphans(r.table(child), r.table(parent), col, pcol).agg(F.count(F.lit(1)).cast("long").alias("violations"))
        parts.append(n.select(F.lit(child).alias("table_name"), F.lit(f"fk:{col}").alias("constraint_name"), "violations"))
    return union_sources(*parts)


# --- build, publish, streams ------------------------------------------------------

def build_warehouse(
    spark: SparkSession, root: str, out: str | None = None, run_times: Sequence[dt.datetime] | None = None
) -> DataFrame:
    """Build and check every history and mart; returns the stored segment rollup.

    Histories follow the standing schedule, or start empty and are built by runs at
    ``run_times`` (UTC); only events that arrived before the last run are seen.

    Writes ``history/customers``, ``history/products`` (every schedule run),
    the four dimensions, the fact (partitioned by order month), the rollup and
    the declared check counts below ``out``.
    """
    r = _raw(spark, root)
    out = out or work_dir(spark, "warehouse-build")

    def history(entity: Entity, masters: DataFrame, events: DataFrame, path: str) -> DataFrame:
        if run_times:
            return storage.write_version(history_from_runs(entity, masters, events, run_times), f"{path}/history")
        return stored_schedule(entity, masters, events, STANDARD_SCHEDULE, path)

    ch, ph, _ = storage.run_together(
        lambda: history(CUSTOMER, customer_masters(r), customer_events(r), f"{out}/customers"),
        lambda: history(PRODUCT, product_masters(r), product_events(r), f"{out}/products"),
        lambda: storage.write_version(S.stage_sellers(r.br_sellers), f"{out}/dim_stores"),
    )
    wh = Warehouse(spark, r, work=out, customer_history=ch, product_history=ph)
    lines = wh.stored_order_lines
    _, dim_c, dim_p = storage.run_together(
        lambda: storage.write_version(M.dim_date(spark, lines), f"{out}/dim_date"),
        lambda: storage.write_version(wh.dim_customers, f"{out}/dim_customers"),
        lambda: storage.write_version(wh.dim_products, f"{out}/dim_products"),
    )
    fact = M.by_month(M.fact_sales(lines, dim_c, dim_p))
    fact = materialize(fact, f"{out}/fact_sales", ["order_month"]).select(*M.FACT_COLUMNS)
    rollup = storage.write_version(M.sales_by_segment(fact), f"{out}/sales_by_segment")
    feeds_c = CUSTOMER.latest(union_sources(customer_masters(r), customer_events(r)))
    feeds_p = PRODUCT.latest(union_sources(product_masters(r), product_events(r)))
    storage.write_version(declared_check_counts(feeds_c, feeds_p, lines, fact), f"{out}/declared_checks")
    return rollup


def build_at_chosen_times(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse from two runs: one in mid 2023, and one after everything has arrived."""
    r = _raw(spark, root)
    arrived = r.customer_changes.select("loaded_at").union(r.product_changes.select("loaded_at"))
    last = arrived.agg(F.date_format(F.max("loaded_at") + F.expr("INTERVAL 1 DAY"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    first = dt.datetime(2023, 7, 1)
    times = [first, max(dt.datetime.fromisoformat(last), first + dt.timedelta(days=1)) if last else first + dt.timedelta(days=1)]
    return build_warehouse(spark, root, run_times=times)


def published_fact(spark: SparkSession, root: str) -> DataFrame:
    """Publish the sales fact twice at one location; readers see one full copy."""
    path = f"{work_dir(spark, 'published')}/fact_sales"
    publish(Warehouse(spark, _raw(spark, root)).fact_sales, path, "fact_sales")
    publish(spark.table("fact_sales"), path, "fact_sales")
    return spark.table("fact_sales")


def landed_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    w = work_dir(spark, "customer-ingest")
    return C.ingest_changes(spark, root, "customer_changes", f"{w}/log", f"{w}/checkpoint")


def landed_product_changes(spark: SparkSession, root: str) -> DataFrame:
    w = work_dir(spark, "product-ingest")
    return C.ingest_changes(spark, root, "product_changes", f"{w}/log", f"{w}/checkpoint")


def customer_event_winners(spark: SparkSession, root: str) -> DataFrame:
    w = work_dir(spark, "customer-winners")
    return C.change_winners(spark, root, "customer_changes", f"{w}/winners", f"{w}/checkpoint")


def product_event_winners(spark: SparkSession, root: str) -> DataFrame:
    w = work_dir(spark, "product-winners")
    return C.change_winners(spark, root, "product_changes", f"{w}/winners", f"{w}/checkpoint")


def refreshed_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Run the recurring refresh over both change logs; returns the final rollup."""
    w = work_dir(spark, "refresh")
    R.refresh(spark, root, f"{w}/warehouse", f"{w}/checkpoint")
    return R.latest_output(spark, f"{w}/warehouse/marts", "sales_by_segment")


def customer_history_from_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Customer history advanced by daily arrival cycles; late events stay in the log."""
    w = work_dir(spark, "late-events")
    R.refresh(spark, root, f"{w}/warehouse", f"{w}/checkpoint", tracked=(R.CUSTOMERS,), rebuild_marts=False)
    return R.latest_output(spark, f"{w}/warehouse/history/customers")


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace products bought in the same order; US orders hold one product each."""
    return bought_together(_raw(spark, root).br_order_items)


def history_after_erasure(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """The stored customer history after erasing ``requests(customer_unique_id)`` from it, the master and the change log."""
    r, w = _raw(spark, root), work_dir(spark, "erasure")
    masters, changes, runs = f"{w}/br_customers", f"{w}/customer_changes", f"{w}/history"
    storage.run_together(
        lambda: storage.write_version(r.br_customers, masters),
        lambda: storage.write_version(r.customer_changes, changes),
        lambda: stored_schedule(CUSTOMER, customer_masters(r), customer_events(r), STANDARD_SCHEDULE, w),
    )
    erase_people(spark, requests, masters, changes, [runs], w)
    return stored_run(spark.read.parquet(runs), len(STANDARD_SCHEDULE.runs))


def restated_rollup(
    spark: SparkSession, before: RawTables, after: RawTables, customer_run_at: dt.datetime
) -> DataFrame:
    """One more customer snapshot run after a change to the masters, then the rebuilt rollup.

    The customer history of the standard schedule is built from ``before``;
    a further run at ``customer_run_at`` takes as feed the latest row per key
    of the changed masters in ``after`` plus the whole log.  The fact and the
    rollup are then rebuilt on ``after`` and stored in full.
    """
    base = replay_history(CUSTOMER, customer_masters(before), customer_events(before), STANDARD_SCHEDULE.runs)
    feed = CUSTOMER.latest(union_sources(customer_masters(after), customer_events(after)))
    w = work_dir(spark, "restatement")
    history = materialize(scd2_merge(materialize(base, f"{w}/history/before"), feed, CUSTOMER.key, customer_run_at), f"{w}/history/customers")
    wh = Warehouse(spark, after, work=w, customer_history=history)
    fact = storage.write_version(wh.fact_sales, f"{w}/fact_sales")
    return storage.write_version(M.sales_by_segment(fact), f"{w}/sales_by_segment")


def restated_sales(spark: SparkSession, before: RawTables, after: RawTables, runs_before: Sequence[dt.datetime]) -> DataFrame:
    """Every sale that an update of the stored marts adds, removes or restates.

    The marts are built from ``before`` with both histories as the snapshot runs ``runs_before`` left them.  The update
    brings them to ``after`` and the standard schedule by changing only what differs.
    """
    w = f"{work_dir(spark, 'restated-sales')}/marts"
    histories = {
        "customers": replay_history(CUSTOMER, customer_masters(before), customer_events(before), runs_before),
        "products": replay_history(PRODUCT, product_masters(before), product_events(before), runs_before),
    }
    R.build_marts(spark, before, histories, f"{w}/update=0")
    R.build_marts(spark, after, {}, f"{w}/update=1", before=f"{w}/update=0")
    return restatements(spark.read.parquet(f"{w}/update=1/fact_changes"))


def history_after_deletes(
    spark: SparkSession, before: RawTables, after: RawTables, run_at: dt.datetime
) -> DataFrame:
    """Initial customer history of ``before``, then one run at ``run_at`` over the masters
    of ``after`` plus the whole log; keys gone from the feed are closed at ``run_at``."""
    h0 = initial_load(CUSTOMER.latest(customer_masters(before)), CUSTOMER.key)
    feed = CUSTOMER.latest(union_sources(customer_masters(after), customer_events(after)))
    return scd2_merge(h0, feed, CUSTOMER.key, run_at)
