"""Dimensions, the sales fact, rollups and the reports read from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chronomart.functions.columns import calendar_columns, date_id, month_bucket, pack_keys, surrogate_key, unpack_keys
from chronomart.operators.conform import best_per_group
from chronomart.operators.history import cycle_of
from chronomart.operators.temporal import date_bounds, point_in_time_join

REVENUE_SUM = DecimalType(28, 6)

#: Keys with more versions than this have them dealt out by month where histories follow every day or change.
LONG_HISTORY = 50

# A calendar of at most this many days is broadcast to the fact join; its
# size is set by the order span, never by the number of lines.
MAX_BROADCAST_CALENDAR_DAYS = 200_000

FACT_COLUMNS = [
    "sales_fact_sk", "order_line_nk", "source_system", "ordered_at", "order_date_id",
    "customer_sk", "product_sk", "store_nk", "revenue_usd", "quantity",
    "customer_segment_at_sale", "customer_loyalty_tier_at_sale", "product_category_at_sale",
    "catalog_list_price_local_at_sale", "catalog_price_currency_at_sale",
]

#: Keys that order lines, dimensions and the fact carry through shuffles.
KEYS = ["order_line_nk", "customer_nk", "product_nk", "store_nk", "customer_sk", "product_sk"]

CUSTOMER_AT_SALE = {
    "customer_sk": "customer_sk",
    "segment_label": "customer_segment_at_sale",
    "loyalty_tier": "customer_loyalty_tier_at_sale",
}
PRODUCT_AT_SALE = {
    "product_sk": "product_sk",
    "category_name": "product_category_at_sale",
    "list_price_local": "catalog_list_price_local_at_sale",
    "local_currency": "catalog_price_currency_at_sale",
}


def dim_customers(history: DataFrame) -> DataFrame:
    """Every customer version, current and closed; the version id is the surrogate key."""
    return history.select(
        F.col("scd_id").alias("customer_sk"), "customer_nk", "source_system", "source_customer_id",
        "segment_label", "loyalty_tier", "address_summary", "customer_city", "customer_state",
        "valid_from", "valid_to",
    )


def dim_products(history: DataFrame) -> DataFrame:
    """Every product version; the list price stays in its local currency."""
    return history.select(
        F.col("scd_id").alias("product_sk"), "product_nk", "source_system", "source_product_id",
        "category_name", "list_price_local", "local_currency", "valid_from", "valid_to",
    )


def order_date_bounds(lines: DataFrame) -> DataFrame:
    return date_bounds(lines, "ordered_at")


def calendar_between(spark: SparkSession, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Gap-free calendar from ``first`` to ``last``; empty when a bound is missing.

    Generated from a range, so its size is known before it is joined.
    """
    n = 0 if first is None or last is None else (last - first).days + 1
    days = spark.range(max(n, 0)).select(
        F.date_add(F.lit(first if first else dt.date(1970, 1, 1)), F.col("id").cast("int")).alias("date_day")
    )
    return days.select("date_day", *[c.alias(name) for name, c in calendar_columns("date_day").items()])


def dim_date(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Calendar covering every day from the first to the last order day.

    The bounds are one aggregate that reads only keys and order times.
    """
    b = order_date_bounds(lines).first()
    return calendar_between(spark, b["min_day"], b["max_day"])


def _calendar_side(calendar: DataFrame) -> DataFrame:
    side = calendar.select("date_day", F.col("date_id").alias("order_date_id"))
    # One row per day of the order span: count it (cheap for a generated
    # range) and broadcast only a calendar of checked size.
    return F.broadcast(side) if calendar.count() <= MAX_BROADCAST_CALENDAR_DAYS else side


def date_key_join(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner match of each line's UTC order day to the calendar; lines without a time drop out."""
    return lines.join(_calendar_side(calendar), F.to_date("ordered_at") == F.col("date_day"), "inner").drop("date_day")


def wall_clock(col: str = "ordered_at"):
    """An order instant as UTC wall-clock time, comparable with validity bounds."""
    return F.col(col).cast("timestamp_ntz")


def pit_customers(lines: DataFrame, dim_c: DataFrame, how: str = "inner", long_history: int | None = None) -> DataFrame:
    return point_in_time_join(lines, dim_c, "customer_nk", wall_clock(), CUSTOMER_AT_SALE, how, long_history=long_history)


def pit_products(lines: DataFrame, dim_p: DataFrame, how: str = "inner", long_history: int | None = None) -> DataFrame:
    return point_in_time_join(lines, dim_p, "product_nk", wall_clock(), PRODUCT_AT_SALE, how, long_history=long_history)


def lines_at_sale(lines: DataFrame, dim_c: DataFrame, dim_p: DataFrame, long_history: int | None = None) -> DataFrame:
    """Order lines that match a customer version and a product version, with both versions' attributes."""
    lines, dim_c, dim_p = (pack_keys(df, KEYS) for df in (lines, dim_c, dim_p))
    return unpack_keys(pit_products(pit_customers(lines, dim_c, long_history=long_history), dim_p, long_history=long_history), KEYS)


def fact_sales(
    lines: DataFrame, dim_c: DataFrame, dim_p: DataFrame, long_history: int | None = None, extra: Sequence[str] = ()
) -> DataFrame:
    """One row per order line that matches a customer version and a product version.

    The calendar covers every order day, so the day's key is computed rather than
    looked up; lines without a time match no version.  Store keys are carried,
    not checked.  A NULL revenue stays NULL.  Pass stored dimensions: a join whose sides both come
    straight from a shuffle lets Spark split a best-selling product's lines.  ``extra`` names further
    columns of the lines to keep.
    """
    matched = lines_at_sale(lines, dim_c, dim_p, long_history).withColumn("order_date_id", date_id(F.to_date("ordered_at")))
    return matched.select(surrogate_key("order_line_nk").alias("sales_fact_sk"), *FACT_COLUMNS[1:], *extra)


def by_month(fact: DataFrame) -> DataFrame:
    """The fact with ``order_month``, a month's rows gathered in as many tasks as its size needs: few files, no hot task."""
    months = fact.drop("sales_fact_sk").withColumn("order_month", F.trunc(F.to_date("ordered_at"), "month"))
    gathered = unpack_keys(pack_keys(months, KEYS).hint("rebalance", "order_month"), KEYS)
    return gathered.select(surrogate_key("order_line_nk").alias("sales_fact_sk"), *FACT_COLUMNS[1:], "order_month")


def classify_lines(lines: DataFrame, dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Order lines with the reason the inner point-in-time joins would drop them (NULL if kept)."""
    joined = pit_products(pit_customers(lines, dim_c, "left"), dim_p, "left")
    reason = (
        F.when(F.col("ordered_at").isNull(), F.lit("no_time"))
        .when(F.col("customer_sk").isNull(), F.lit("customer"))
        .when(F.col("product_sk").isNull(), F.lit("product"))
    )
    return joined.withColumn("reason", reason)


def pit_unmatched_lines(lines: DataFrame, dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    return classify_lines(lines, dim_c, dim_p).where(F.col("reason").isNotNull()).select(
        "order_line_nk", "reason", "source_system", "ordered_at", "customer_nk", "product_nk",
        "revenue_usd", "quantity",
    )


def sales_by_segment(fact: DataFrame) -> DataFrame:
    """Monthly revenue and units by at-sale segment and tier; NULL is a group of its own."""
    return (
        fact.groupBy(
            "customer_segment_at_sale", "customer_loyalty_tier_at_sale",
            month_bucket("ordered_at").alias("order_month"),
        )
        .agg(F.sum("revenue_usd").cast(REVENUE_SUM).alias("revenue_usd"), F.sum("quantity").alias("units_sold"))
    )


def sales_by_current_segment(fact: DataFrame, dim_c: DataFrame) -> DataFrame:
    """The monthly rollup by each customer's current (open) segment and tier.

    The fact is first combined per version and month, so only the combined
    rows meet the small version-to-current-attributes mapping.
    """
    per_version = fact.groupBy("customer_sk", month_bucket("ordered_at").alias("order_month")).agg(
        F.sum("revenue_usd").alias("revenue_usd"), F.sum("quantity").alias("units_sold")
    )
    current = dim_c.where(F.col("valid_to").isNull()).select(
        "customer_nk", F.col("segment_label").alias("current_segment"),
        F.col("loyalty_tier").alias("current_loyalty_tier"),
    )
    version_to_current = dim_c.select("customer_sk", "customer_nk").join(current, "customer_nk", "inner")
    return (
        per_version.join(version_to_current, "customer_sk", "inner")
        .groupBy("current_segment", "current_loyalty_tier", "order_month")
        .agg(F.sum("revenue_usd").cast(REVENUE_SUM).alias("revenue_usd"), F.sum("units_sold").alias("units_sold"))
    )


def revenue_at_purchase(fact: DataFrame) -> DataFrame:
    return fact.select(
        "order_line_nk", "ordered_at", "customer_segment_at_sale", "customer_loyalty_tier_at_sale", "revenue_usd"
    ).orderBy("ordered_at", "order_line_nk")


def customer_history_report(dim_c: DataFrame) -> DataFrame:
    return dim_c.select(
        "customer_nk", "valid_from", "valid_to", "loyalty_tier", "segment_label", "address_summary"
    ).orderBy("customer_nk", "valid_from")


def sales_detail(fact: DataFrame) -> DataFrame:
    return fact.select(
        "order_line_nk", "source_system", F.to_date("ordered_at").alias("ordered_day"), "revenue_usd",
        "quantity", "customer_segment_at_sale", "customer_loyalty_tier_at_sale",
        "product_category_at_sale", "catalog_list_price_local_at_sale",
    ).orderBy("ordered_day", "order_line_nk")


def segment_report(rollup: DataFrame) -> DataFrame:
    return rollup.orderBy(F.col("order_month").asc(), F.col("customer_segment_at_sale").asc_nulls_last())


def sales_preview(fact: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` fact rows, all different because line keys are unique; the limit is the point of a preview."""
    return fact.limit(n)


def kept_lines(classified: DataFrame) -> DataFrame:
    """The fact rows of classified lines: those every point-in-time join matched.

    A line with a time always finds its day, since the calendar spans every
    order day, so these are exactly the rows of ``fact_sales``.
    """
    return classified.where(F.col("reason").isNull()).select(
        surrogate_key("order_line_nk").alias("sales_fact_sk"), "order_line_nk", "source_system", "ordered_at",
        "customer_sk", "product_sk", "store_nk", "revenue_usd", "quantity",
        "customer_segment_at_sale", "customer_loyalty_tier_at_sale", "product_category_at_sale",
        "catalog_list_price_local_at_sale", "catalog_price_currency_at_sale",
    )


def reconcile(classified: DataFrame) -> DataFrame:
    """Revenue and units per stage and system; fact plus unmatched must equal the lines.

    ``classified`` should be stored: the stage totals come from one aggregate
    over it per system and kept flag (a handful of rows), and the rollup stage
    sums the segment rollup built from its kept lines.
    """
    totals = classified.groupBy("source_system", F.col("reason").isNull().alias("_kept")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("revenue_usd").isNull()).alias("null_revenue_count"),
        F.sum("revenue_usd").alias("revenue_usd"),
        F.sum("quantity").alias("units"),
    )

    def stage(name: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy("source_system").agg(
            F.sum("line_count").cast("long").alias("line_count"),
            F.sum("null_revenue_count").cast("long").alias("null_revenue_count"),
            F.sum("revenue_usd").cast(REVENUE_SUM).alias("revenue_usd"),
            F.sum("units").cast("long").alias("units"),
        ).select(F.lit(name).alias("stage"), "*")

    rollup_row = sales_by_segment(kept_lines(classified)).agg(
        F.sum("revenue_usd").cast(REVENUE_SUM).alias("revenue_usd"), F.sum("units_sold").alias("units")
    ).select(
        F.lit("rollup").alias("stage"), F.lit("all").alias("source_system"),
        F.lit(None).cast("long").alias("line_count"), F.lit(None).cast("long").alias("null_revenue_count"),
        "revenue_usd", "units",
    )
    return (
        stage("order_lines", totals)
        .unionByName(stage("fact", totals.where(F.col("_kept"))))
        .unionByName(stage("unmatched", totals.where(~F.col("_kept"))))
        .unionByName(rollup_row)
    )


def product_history_report(dim_p: DataFrame) -> DataFrame:
    """Every product version with its window, category and list price, by key then start."""
    return dim_p.select(
        "product_nk", "valid_from", "valid_to", "category_name", "list_price_local", "local_currency"
    ).orderBy("product_nk", "valid_from")


def sales_by_store(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly revenue, lines and units per store, with the store's label.

    The fact carries store keys without checking them, so a key may name no
    store: it is kept with a NULL label and ``known_store`` false.  The fact
    is combined per store and month before it meets the store dimension.
    """
    per_store = (
        fact.where(F.col("store_nk").isNotNull())
        .groupBy("store_nk", month_bucket("ordered_at").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("revenue_usd").cast(REVENUE_SUM).alias("revenue_usd"),
            F.sum("quantity").alias("units_sold"),
        )
    )
    labels = stores.select("store_nk", "store_label", F.lit(True).alias("_known"))
    return per_store.join(labels, "store_nk", "left").select(
        "store_nk", "store_label", F.coalesce(F.col("_known"), F.lit(False)).alias("known_store"),
        "order_month", "line_count", "revenue_usd", "units_sold",
    )


def fx_rate_basis(rated_lines: DataFrame) -> DataFrame:
    """BR lines per order month by how their rate was found: published, fallback or zero.

    ``rated_lines`` are BR lines with ``rate_date``, ``brl_per_usd`` and the
    BRL amount.  Fallback lines had no rate on or before their day (or no
    time); zero-rate lines have NULL USD revenue.
    """
    basis = (
        F.when(F.col("rate_date").isNull(), F.lit("fallback"))
        .when(F.col("brl_per_usd") == 0, F.lit("zero_rate"))
        .otherwise(F.lit("published"))
    )
    return rated_lines.groupBy(month_bucket("ordered_at").alias("order_month"), basis.alias("rate_basis")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_revenue_brl").cast(DecimalType(28, 2)).alias("revenue_brl"),
        F.sum("revenue_usd").cast(REVENUE_SUM).alias("revenue_usd"),
    )


def segment_migration(dim_c: DataFrame) -> DataFrame:
    """Customers moving between segments, per month of the move.

    Consecutive versions of one key whose segment differs (NULL-safe) form a
    move from the earlier segment to the later one, dated by the later
    version's start.  The window runs per key over its versions only.
    """
    w = Window.partitionBy("customer_nk").orderBy("valid_from")
    moves = dim_c.select(
        "customer_nk", "valid_from", "segment_label",
        F.lag("segment_label").over(w).alias("from_segment"),
        F.row_number().over(w).alias("_n"),
    ).where((F.col("_n") > 1) & ~F.col("from_segment").eqNullSafe(F.col("segment_label")))
    return moves.groupBy(
        F.trunc(F.to_date("valid_from"), "month").alias("change_month"),
        "from_segment",
        F.col("segment_label").alias("to_segment"),
    ).agg(F.countDistinct("customer_nk").alias("customers"), F.count(F.lit(1)).alias("changes"))


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Customers by month and segment of their first purchase: how many buy in each later month, and for how much.

    ``sales`` are lines matched to their versions (see ``lines_at_sale``).  They are
    combined per customer and month first, so the window that finds a customer's first
    purchase holds one row per month of activity, however many lines a customer has.
    """
    monthly = sales.groupBy("customer_nk", month_bucket("ordered_at").alias("_month")).agg(
        F.sum("revenue_usd").alias("_revenue"),
        F.min(F.struct("ordered_at", "order_line_nk", F.col("customer_segment_at_sale").alias("segment"))).alias("_first"),
    )
    monthly = monthly.withColumn("_first", F.min("_first").over(Window.partitionBy("customer_nk")))
    started = month_bucket("_first.ordered_at")
    cohorts = monthly.groupBy(
        started.alias("cohort_month"),
        F.col("_first.segment").alias("cohort_segment"),
        F.months_between("_month", started).cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_revenue").cast(REVENUE_SUM).alias("revenue_usd"))
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month", "cohort_segment"))
    return cohorts.select(
        "cohort_month", "cohort_segment", "months_since", size.alias("cohort_size"), "active_customers", "revenue_usd"
    )


def price_vs_catalog(sales: DataFrame) -> DataFrame:
    """Paid against catalog amounts per system, product category and month.

    ``sales`` are ``paid_lines`` matched to their versions.  A line is comparable if
    its catalog price is positive and in the currency it was paid in; others are only counted.
    """
    price = F.col("catalog_list_price_local_at_sale")
    comparable = (price > 0) & (F.upper("catalog_price_currency_at_sale") == F.col("currency"))
    compared = sales.groupBy(
        "source_system", "product_category_at_sale", month_bucket("ordered_at").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(comparable).alias("comparable_count"),
        F.sum(F.when(comparable, F.col("paid_local"))).cast(REVENUE_SUM).alias("paid_local"),
        F.sum(F.when(comparable, price * F.col("quantity"))).cast(DecimalType(28, 2)).alias("catalog_local"),
    )
    return compared.withColumn("paid_share", F.try_divide(F.col("paid_local").cast("double"), F.col("catalog_local").cast("double")))


def complete_segments(candidates: DataFrame, order_by) -> DataFrame:
    """Every segment a customer ever had, with its validity window, from all recorded changes.

    Unlike a snapshot history it keeps changes that fell between two runs or arrived
    late.  ``order_by`` settles which of several rows with one change time counts.
    """
    rows = best_per_group(candidates, [F.col("customer_nk"), F.col("updated_at")], order_by, ["segment_label"])
    return rows.select(
        "customer_nk",
        F.col("segment_label").alias("log_segment"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(Window.partitionBy("customer_nk").orderBy("updated_at")).alias("valid_to"),
    )


def snapshot_attribution_gap(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines and revenue per month by the segment the snapshot history gives and the one the complete record gives."""
    both = point_in_time_join(sales, segments, "customer_nk", wall_clock(), {"log_segment": "log_segment"}, "left", long_history=LONG_HISTORY)
    return both.groupBy(
        F.col("customer_segment_at_sale").alias("snapshot_segment"), "log_segment", month_bucket("ordered_at").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("line_count"), F.sum("revenue_usd").cast(REVENUE_SUM).alias("revenue_usd"))


def segment_report_by_run(lines: DataFrame, customers: DataFrame, products: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """The monthly segment rollup as it stood after every snapshot run, over the orders placed by then.

    ``customers`` and ``products`` are histories with the runs that opened and closed each version (see
    ``warehouse.versions_by_run``); run numbers start at 1 and the last run sees every order.  A version
    holds a line from the run that opened it on, and a line after its end only until the run that
    closed it.  So each line is matched once with the range of runs it counts for, and only
    rollup groups are repeated per run.
    """
    first = F.coalesce(cycle_of(F.col("ordered_at"), runs[:-1]), F.lit(len(runs)))

    def held(df: DataFrame, history: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
        v = history.select(
            F.col(key).alias("_key"), "valid_from", "valid_to", F.coalesce("opened", F.lit(0)).alias("_opened"), F.col("closed").alias("_closed"),
            *[F.col(c).alias(name) for c, name in columns.items()],
        )
        at = wall_clock()
        ends = F.when(v["valid_to"].isNull() | (at < v["valid_to"]), F.lit(len(runs))).otherwise(v["_closed"] - 1)
        joined = df.join(v, (df[key] == v["_key"]) & (v["valid_from"] <= at) & (ends >= df["_first"]) & (v["_opened"] <= df["_last"]))
        joined = joined.withColumns({"_first": F.greatest("_first", "_opened"), "_last": F.least("_last", ends)}).where("_first <= _last")
        return joined.drop("_key", "valid_from", "valid_to", "_opened", "_closed")

    segment = {"segment_label": "customer_segment_at_sale", "loyalty_tier": "customer_loyalty_tier_at_sale"}
    ranged = lines.withColumns({"_first": first, "_last": F.lit(len(runs))})
    matched = held(held(ranged, customers, "customer_nk", segment), products, "product_nk", {})
    groups = [*segment.values(), month_bucket("ordered_at").alias("order_month")]
    ranges = matched.groupBy(*groups, "_first", "_last").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("revenue_usd").alias("revenue_usd"), F.sum("quantity").alias("units_sold")
    )
    days = F.array(*[F.lit(t.date()) for t in runs])
    per_run = ranges.withColumn("run_day", F.explode(F.slice(days, F.col("_first"), F.col("_last") - F.col("_first") + 1)))
    return per_run.groupBy("run_day", *segment.values(), "order_month").agg(
        F.sum("line_count").alias("line_count"), F.sum("revenue_usd").cast(REVENUE_SUM).alias("revenue_usd"), F.sum("units_sold").alias("units_sold")
    )


def sales_per_version(dim_c: DataFrame, fact: DataFrame) -> DataFrame:
    """Every customer version with the number and revenue of its sales; versions without sales count 0 lines."""
    sold = fact.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("revenue_usd").cast(REVENUE_SUM).alias("revenue_usd")
    )
    return dim_c.join(sold, "customer_sk", "left").select(
        "customer_sk", "customer_nk", "segment_label", "loyalty_tier", "valid_from", "valid_to",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"), "revenue_usd",
    )
