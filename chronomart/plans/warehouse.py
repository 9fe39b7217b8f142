"""The retail warehouse composed from the generic operators.

``Warehouse`` wires raw tables to order lines, histories, dimensions, the
sales fact and the monthly rollup.  Intermediate relations that feed more
than one consumer (the order lines feed both the calendar and the fact) are
written once to the job's work folder and read back, which also keeps plans
short.  Histories come from a snapshot schedule: a first run over the masters
alone, then runs at fixed times whose feed is the masters plus the change
events that had arrived by then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.conform import first_arrivals, latest_per_key, union_sources
from chronomart.operators.history import advance_cycles, cycle_of, initial_load, scd2_merge
from chronomart.plans import lines as L
from chronomart.plans import marts as M
from chronomart.plans import staging as S
from chronomart.session import configure, work_dir
from chronomart.sources.raw import RawTables
from chronomart.storage import run_together, stored


def quarter_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnight of the first day of every quarter from ``first`` to ``last``, both included."""
    out = []
    y, m = first.year, first.month
    while dt.date(y, m, 1) <= last:
        out.append(dt.datetime(y, m, 1))
        m += 3
        if m > 12:
            y, m = y + 1, m - 12
    return out


@dataclass(frozen=True)
class Schedule:
    """Snapshot run times, as UTC wall-clock instants."""

    initial: dt.datetime
    runs: tuple[dt.datetime, ...]


# The warehouse's standing schedule: a first run on 2022-01-01 over the masters
# alone, a run at the start of every quarter from 2022-04-01 to 2025-01-01,
# and a catch-up run on 2026-06-01 that sees every event.
STANDARD_SCHEDULE = Schedule(
    initial=dt.datetime(2022, 1, 1),
    runs=tuple(quarter_starts(dt.date(2022, 4, 1), dt.date(2025, 1, 1))) + (dt.datetime(2026, 6, 1),),
)


@dataclass(frozen=True)
class Entity:
    """How one history is fed: key, feed columns, and those of them that mostly hold digests and are packed for shuffles."""

    key: str
    feed: tuple[str, ...]
    digests: tuple[str, ...]

    def latest(self, candidates: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
        return latest_per_key(candidates, [self.key], S.feed_order(), [*self.feed, *extra])


CUSTOMER = Entity("customer_nk", tuple(S.CUSTOMER_FEED), ("customer_nk", "source_customer_id", "customer_unique_id"))
PRODUCT = Entity("product_nk", tuple(S.PRODUCT_FEED), ("product_nk", "source_product_id"))


def customer_masters(raw: RawTables) -> DataFrame:
    return S.with_ranking_columns(S.union_customers(raw.br_customers, raw.us_customers))


def product_masters(raw: RawTables) -> DataFrame:
    return S.with_ranking_columns(S.union_products(raw.br_products, raw.us_products))


def customer_events(raw: RawTables) -> DataFrame:
    return S.customer_change_rows(first_arrivals(raw.customer_changes, CUSTOMER.digests))


def product_events(raw: RawTables) -> DataFrame:
    return S.product_change_rows(first_arrivals(raw.product_changes, PRODUCT.digests))


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, cutting its lineage."""
    writer = stored(df).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def replay_history(
    entity: Entity,
    masters: DataFrame,
    events: DataFrame,
    run_times: Sequence[dt.datetime],
    run_columns: tuple[str, str] | None = None,
) -> DataFrame:
    """History after a schedule of runs, computed in one pass.

    Masters are fixed and the log only grows, so no key ever leaves the feed;
    ``advance_cycles`` then gives exactly what the runs give one by one.  Each
    event joins the first run whose time is after its arrival; events that
    arrive after the last run are not seen.  ``run_columns`` names columns for
    the run that opened and the run that closed each version (see
    ``advance_cycles``).
    """
    h0 = initial_load(entity.latest(masters), entity.key)
    arrivals = events.withColumn("_cycle", cycle_of(F.col("loaded_at"), run_times)).where(
        F.col("_cycle").isNotNull()
    )
    return advance_cycles(
        h0, arrivals, entity.key, "_cycle", S.feed_order(), has_closed_versions=False, run_columns=run_columns,
        digests=entity.digests,
    )


def history_from_runs(entity: Entity, masters: DataFrame, events: DataFrame, run_times: Sequence[dt.datetime]) -> DataFrame:
    """History built from nothing by runs at chosen times.

    The first run opens one version per key of the masters and the events that
    had arrived by then; later runs apply what arrived between.  Events that
    arrive after the last run are not seen.
    """
    run_times = sorted(run_times)
    cycle = F.coalesce(cycle_of(F.col("loaded_at"), run_times), F.lit(len(run_times) + 1))
    first = initial_load(entity.latest(union_sources(masters, events.where(cycle == 1))), entity.key)
    later = events.withColumn("_cycle", cycle).where((F.col("_cycle") > 1) & (F.col("_cycle") <= len(run_times)))
    return advance_cycles(first, later, entity.key, "_cycle", S.feed_order(), has_closed_versions=False, digests=entity.digests)


def versions_by_run(entity: Entity, masters: DataFrame, events: DataFrame, run_times: Sequence[dt.datetime], path: str) -> DataFrame:
    """The history of a schedule with the runs that ``opened`` (NULL: the first load) and ``closed`` each version, stored once.

    It holds every run's history (see ``history_after``), yet grows only with the versions.
    """
    return materialize(replay_history(entity, masters, events, run_times, run_columns=("opened", "closed")), path)


def history_after(versions: DataFrame, run: int) -> DataFrame:
    """The history as it stood right after a run: later versions are unknown, and what they closed is open."""
    known = versions.where(F.coalesce("opened", F.lit(0)) <= run)
    return known.withColumn("valid_to", F.when(F.col("closed") <= run, F.col("valid_to"))).drop("opened", "closed")


def stored_schedule(
    entity: Entity,
    masters: DataFrame,
    events: DataFrame,
    schedule: Schedule,
    out_dir: str,
) -> DataFrame:
    """Every run's history of a schedule, stored in full in ``history`` under its ``run``, from one pass.

    Each version is written to every run from the one that opened it to the
    last, open until the run that closed it.  Each run's rows equal what
    ``run_schedule`` writes run by run, but one shuffle by key replaces a job
    per run.  The runs' copies of a version stand side by side in one file, where
    Parquet stores what they share once: storage grows with the versions, not
    with the runs.  Returns the last run's history.
    """
    n = len(schedule.runs)
    history = replay_history(entity, masters, events, schedule.runs, run_columns=("_opened", "_closed"))
    per_run = (
        history.withColumn("run", F.explode(F.sequence(F.coalesce(F.col("_opened"), F.lit(0)), F.lit(n))))
        .withColumn(
            "valid_to",
            F.when(F.col("_closed").isNotNull() & (F.col("_closed") <= F.col("run")), F.col("valid_to")),
        )
        .drop("_opened", "_closed")
    )
    return stored_run(materialize(per_run, f"{out_dir}/history"), n)


def stored_run(histories: DataFrame, run: int) -> DataFrame:
    """One run's history out of those that ``stored_schedule`` keeps."""
    return histories.where(F.col("run") == run).drop("run")


def run_schedule(
    entity: Entity,
    masters: DataFrame,
    events: DataFrame,
    schedule: Schedule,
    out_dir: str,
) -> DataFrame:
    """Apply a snapshot schedule run by run, storing every run's history.

    Run ``i`` writes ``history/run=i`` and the feed winners ``winners/run=i``
    (the latest row per key so far).  The next run ranks the stored winners
    with the newly arrived events only, which equals ranking the whole log,
    because the log is append-only.  A re-run of a run reads the previous
    run's stored folders and rewrites its own, so it changes nothing.
    """
    extra = ["event_id", "loaded_at"]
    winners = materialize(entity.latest(masters, extra), f"{out_dir}/winners/run=0")
    history = materialize(
        initial_load(winners.select(*entity.feed), entity.key), f"{out_dir}/history/run=0"
    )
    previous: dt.datetime | None = None
    for i, t in enumerate(schedule.runs, start=1):
        t_lit = F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
        arrived = F.col("loaded_at") < t_lit
        if previous is not None:
            arrived = arrived & (F.col("loaded_at") >= F.lit(previous.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"))
        new = events.where(arrived).select(*entity.feed, *extra)
        winners = materialize(
            entity.latest(winners.unionByName(new), extra), f"{out_dir}/winners/run={i}"
        )
        history = materialize(
            scd2_merge(history, winners.select(*entity.feed), entity.key, t), f"{out_dir}/history/run={i}"
        )
        previous = t
    return history


class Warehouse:
    """Marts over one set of raw tables; each relation is built at most once per instance."""

    def __init__(
        self,
        spark: SparkSession,
        raw: RawTables,
        schedule: Schedule = STANDARD_SCHEDULE,
        work: str | None = None,
        customer_history: DataFrame | None = None,
        product_history: DataFrame | None = None,
    ):
        self.spark = configure(spark)
        self.raw = raw
        self.schedule = schedule
        self._work = work
        self._customer_history = customer_history
        self._product_history = product_history

    @property
    def work(self) -> str:
        if self._work is None:
            self._work = work_dir(self.spark, "warehouse")
        return self._work

    @cached_property
    def order_lines(self) -> DataFrame:
        r = self.raw.load("br_orders", "br_order_items", "us_orders", "exchange_rates")
        return L.order_lines(r.br_orders, r.br_order_items, r.us_orders, r.exchange_rates)

    @cached_property
    def stored_order_lines(self) -> DataFrame:
        return materialize(self.order_lines, self.order_lines_path)

    @property
    def order_lines_path(self) -> str:
        """Where the order lines are once they are stored."""
        return f"{self.work}/order_lines"

    @cached_property
    def customer_history(self) -> DataFrame:
        if self._customer_history is not None:
            return self._customer_history
        self.raw.load("br_customers", "us_customers", "customer_changes")
        return replay_history(CUSTOMER, customer_masters(self.raw), customer_events(self.raw), self.schedule.runs)

    @cached_property
    def product_history(self) -> DataFrame:
        if self._product_history is not None:
            return self._product_history
        self.raw.load("br_products", "us_products", "product_changes")
        return replay_history(PRODUCT, product_masters(self.raw), product_events(self.raw), self.schedule.runs)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return M.dim_customers(self.customer_history)

    @cached_property
    def dim_products(self) -> DataFrame:
        return M.dim_products(self.product_history)

    @cached_property
    def stored_dim_customers(self) -> DataFrame:
        """The dimension as point-in-time joins need it: read from storage, so that hot keys can be split."""
        return materialize(self.dim_customers, f"{self.work}/join_customers")

    @cached_property
    def stored_dim_products(self) -> DataFrame:
        return materialize(self.dim_products, f"{self.work}/join_products")

    def _store_dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Both stored dimensions, written side by side."""
        return tuple(run_together(lambda: self.stored_dim_customers, lambda: self.stored_dim_products))

    @cached_property
    def dim_stores(self) -> DataFrame:
        return S.stage_sellers(self.raw.br_sellers)

    @cached_property
    def dim_date(self) -> DataFrame:
        return M.dim_date(self.spark, self.order_lines)

    def lines_at_sale(self, lines: DataFrame | None = None) -> DataFrame:
        """Order lines (or other lines with their keys) with the versions that held at the time of sale."""
        return M.lines_at_sale(self.order_lines if lines is None else lines, *self._store_dimensions())

    @cached_property
    def fact_sales(self) -> DataFrame:
        return M.fact_sales(self.order_lines, *self._store_dimensions())

    @cached_property
    def sales_by_segment(self) -> DataFrame:
        return M.sales_by_segment(self.fact_sales)

    @cached_property
    def classified_lines(self) -> DataFrame:
        """Order lines with their at-sale attributes and drop reason, stored once."""
        return materialize(
            M.classify_lines(self.order_lines, *self._store_dimensions()),
            f"{self.work}/classified_lines",
        )
