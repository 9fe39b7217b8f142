"""Type 2 slowly changing dimension history.

A history holds one row per version of a key: the feed columns, a version id
``scd_id``, and the half-open validity window ``[valid_from, valid_to)``
where a NULL ``valid_to`` marks the open version.

Transition rules of one snapshot run, per key, with O the open version and F
the key's feed row:

* no O, F present  -> open F from ``F.updated_at``, or from the key's latest
                      ``valid_to`` when that is later (a key that returns after
                      being closed never overlaps its old versions)
* O and F, ``F.updated_at > O.valid_from`` -> close O at ``F.updated_at`` and
                      open F, even when no attribute differs
* O and F otherwise -> nothing, even when attributes differ
* O, no F           -> close O at the run time (hard delete), no new row

Closed versions never change, and a repeated run on the same feed changes
nothing.  ``scd_id`` is the MD5 of ``key|valid_from`` as text.

Two ways to apply runs are provided:

* ``scd2_merge`` applies one run with a full feed (deletes included).
* ``advance_cycles`` applies many consecutive runs at once when keys never
  leave the feed (masters are fixed and a change log only adds rows), from
  the arrivals of each run alone.  It needs one shuffle by key instead of one
  job per run, and gives exactly the history the runs would give one by one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.columns import pack_keys, unpack_keys, version_id
from chronomart.operators.conform import best_per_group

VERSION_COLUMNS = ("scd_id", "valid_from", "valid_to")


def ntz_literal(value: dt.datetime | str) -> Column:
    """A zone-free timestamp literal, independent of the session zone."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def feed_columns(history: DataFrame) -> list[str]:
    return [c for c in history.columns if c not in VERSION_COLUMNS]


def initial_load(feed: DataFrame, key: str, updated_at: str = "updated_at") -> DataFrame:
    """First run: every feed row becomes one open version starting at its change time."""
    return feed.select(
        version_id(key, updated_at).alias("scd_id"),
        *[F.col(c) for c in feed.columns],
        F.col(updated_at).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def scd2_merge(
    history: DataFrame,
    feed: DataFrame,
    key: str,
    run_at: dt.datetime | str,
    close_missing: bool = True,
    updated_at: str = "updated_at",
) -> DataFrame:
    """Apply one snapshot run of a full feed (one row per key) to a history.

    Only open versions meet the feed in a full outer join; closed versions
    pass through without a shuffle, except for a per-key maximum of their
    ``valid_to`` (combined map-side) used to reopen returning keys.
    """
    cols = history.columns
    fcols = feed_columns(history)
    open_rows = history.where(F.col("valid_to").isNull())
    closed_rows = history.where(F.col("valid_to").isNotNull())
    last_to = closed_rows.groupBy(F.col(key).alias("_k")).agg(F.max("valid_to").alias("_last_to"))

    o = open_rows.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("_o"))
    f = feed.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in fcols]).alias("_f"))
    j = o.join(f, "_k", "full_outer").join(last_to, "_k", "left")

    has_o = F.col("_o").isNotNull()
    has_f = F.col("_f").isNotNull()
    f_upd = F.col(f"_f.{updated_at}")
    newer = has_o & has_f & (f_upd > F.col("_o.valid_from"))
    opens = has_f & (~has_o | newer)
    close_at = F.when(newer, f_upd)
    if close_missing:
        close_at = close_at.when(has_o & ~has_f, ntz_literal(run_at))
    new_from = F.when(has_o, f_upd).otherwise(F.greatest(f_upd, F.col("_last_to")))

    kept = F.when(
        has_o,
        F.struct(
            *[F.col(f"_o.{c}").alias(c) for c in cols if c != "valid_to"],
            close_at.alias("valid_to"),
        ),
    )
    opened = F.when(
        opens,
        F.struct(
            version_id(F.col(f"_f.{key}"), new_from).alias("scd_id"),
            *[F.col(f"_f.{c}").alias(c) for c in fcols],
            new_from.alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        ),
    )
    touched = (
        j.select(F.explode(F.array(kept, opened)).alias("_v"))
        .where(F.col("_v").isNotNull())
        .select(*[F.col(f"_v.{c}").alias(c) for c in cols])
    )
    return closed_rows.unionByName(touched)


def advance_cycles(
    history: DataFrame,
    arrivals: DataFrame,
    key: str,
    cycle: str,
    order_by: Sequence[Column],
    updated_at: str = "updated_at",
    has_closed_versions: bool = True,
    run_columns: tuple[str, str] | None = None,
    digests: Sequence[str] = (),
) -> DataFrame:
    """Apply a sequence of snapshot runs whose feeds only ever gain rows.

    ``arrivals`` holds feed-shaped rows plus a ``cycle`` column naming the
    first run that sees them; ``order_by`` ranks rows of one key (newest
    first by ``updated_at``, then tie-breakers).  Because every earlier row
    stays in the feed, each run's feed row is the running best, and a run
    opens a version exactly when the best arrival of that run is newer than
    everything the key has seen.  Per key and run, the best arrival is picked
    with a top-1 per group trimmed map-side; the survivors (at most one per key and
    run) are stacked after the key's open version and ranked in one window.
    Closed versions pass through untouched.  Columns stay flat all the way, so
    Catalyst drops the ones no consumer reads before the shuffle.

    With ``run_columns=(opened, closed)`` the result also names, for every
    version this call touches, the cycle that opened it (NULL for versions
    opened earlier) and the cycle that closed it (NULL while open).

    ``digests`` names text columns that mostly hold hex digests; they are packed for the shuffles.
    Without closed versions the history is an initial load, whose version ids follow from key and start, so they
    are not shuffled but computed again.
    """
    cols = history.columns
    fcols = feed_columns(history)
    others = [c for c in fcols if c != key]
    best = best_per_group(pack_keys(arrivals, digests), [F.col(key), F.col(cycle).alias("_cycle")], order_by, others)
    cycle_type = best.schema["_cycle"].dataType
    candidates = best.select(
        F.lit(None).cast("string").alias("scd_id"),
        *[F.col(c) for c in fcols],
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(1).alias("_kind"),
        "_cycle",
        F.col(updated_at).alias("_mark"),
    )
    open_rows = history.where(F.col("valid_to").isNull())
    closed_rows = history.where(F.col("valid_to").isNotNull())
    current = pack_keys(open_rows, digests).select(
        *[F.col(c) for c in cols],
        F.lit(0).alias("_kind"),
        F.lit(None).cast(cycle_type).alias("_cycle"),
        F.col("valid_from").alias("_mark"),
    )
    stacked = current.unionByName(candidates)
    if has_closed_versions:
        last_to = pack_keys(closed_rows.select(key, "valid_to"), digests).groupBy(key).agg(F.max("valid_to").alias("_last_to"))
        stacked = stacked.join(last_to, key, "left")
    else:
        stacked = stacked.withColumn("_last_to", F.lit(None).cast("timestamp_ntz"))

    w = Window.partitionBy(key).orderBy(F.col("_kind"), F.col("_cycle").asc_nulls_first())
    prev_mark = F.max("_mark").over(w.rowsBetween(Window.unboundedPreceding, -1))
    first_row = F.row_number().over(w) == 1
    accepted = (F.col("_kind") == 0) | first_row | (F.col("_mark") > F.greatest(prev_mark, F.col("_last_to")))
    start = F.when(F.col("_kind") == 0, F.col("valid_from")).otherwise(F.greatest(F.col("_mark"), F.col("_last_to")))
    kept = (
        stacked.withColumn("_accepted", accepted)
        .where(F.col("_accepted"))
        .withColumn("valid_from", start)
    )
    windows = kept.withColumns({"valid_to": F.lead("valid_from").over(w), "_closed": F.lead("_cycle").over(w)})
    new_id = version_id(F.col(key), F.col("valid_from"))
    out = unpack_keys(windows, digests).select(
        (F.when(F.col("_kind") == 0, F.col("scd_id")).otherwise(new_id) if has_closed_versions else new_id).alias("scd_id"),
        *[F.col(c) for c in fcols],
        "valid_from",
        "valid_to",
        F.col("_cycle").alias("_opened"),
        "_closed",
    )
    if run_columns is None:
        return closed_rows.unionByName(out.select(*cols))
    opened, closed = run_columns
    untouched = closed_rows.select(
        *cols, F.lit(None).cast(cycle_type).alias(opened), F.lit(None).cast(cycle_type).alias(closed)
    )
    return untouched.unionByName(out.select(*cols, F.col("_opened").alias(opened), F.col("_closed").alias(closed)))


def cycle_of(loaded_at: Column, run_times: Sequence[dt.datetime]) -> Column:
    """Index (1-based) of the first run whose time is after ``loaded_at``; NULL when none is."""
    expr = None
    for i, t in enumerate(run_times, start=1):
        cond = loaded_at < F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr if expr is not None else F.lit(None).cast("int")
