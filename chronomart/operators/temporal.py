"""Time-aware joins and the calendar.

* ``asof_by_day``         backward as-of lookup of a dated series (at most one
                          row per day), e.g. the exchange rate in force on a day
* ``asof_join``           backward as-of lookup by key on a large keyed series
* ``point_in_time_join``  attach the version of a Type 2 dimension that was
                          valid at a fact's time
* ``date_bounds``, ``date_spine``, ``calendar``  the gap-free date dimension
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.columns import calendar_columns

# A dated series covering at most this many days is expanded to one row per
# day and broadcast.  The expansion grows with the covered span, never with
# the number of facts: 200,000 days is more than 500 years.
MAX_BROADCAST_DAYS = 200_000

# Keys with long histories are sent to every task up to this number.
MAX_BROADCAST_KEYS = 200_000


def asof_by_day(
    left: DataFrame,
    left_day: Column,
    series: DataFrame,
    series_day: str,
    values: Sequence[str],
    defaults: Mapping[str, object] | None = None,
    matched_day_alias: str | None = None,
    max_broadcast_days: int = MAX_BROADCAST_DAYS,
) -> DataFrame:
    """Give each left row the newest series row dated on or before its day.

    There is no limit on age: a day after the last series row takes the last
    row.  A NULL day, or a day before the first series row, finds no row and
    takes ``defaults`` (the matched day stays NULL).  Every left row is kept
    exactly once; no row is added or dropped.

    The series is expanded to one row per covered day (each row holds until
    the next dated row), so the lookup becomes an equi-join on the day.  Its
    size is bounded by the covered span, which is measured first: a span up
    to ``max_broadcast_days`` is broadcast, a longer one falls back to a
    shuffled equi-join.
    """
    defaults = dict(defaults or {})
    bounds = series.agg(
        F.min(series_day).alias("lo"), F.max(series_day).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    day_col = "_asof_day"
    out = left.withColumn(day_col, left_day)
    matched = matched_day_alias or "_asof_matched_day"
    if bounds is None or bounds["n"] == 0 or bounds["lo"] is None:
        filled = out.withColumn(matched, F.lit(None).cast("date"))
        for v in values:
            filled = filled.withColumn(v, F.lit(defaults.get(v)).cast(series.schema[v].dataType))
        return filled.drop(day_col) if matched_day_alias else filled.drop(day_col, matched)

    lo, hi = bounds["lo"], bounds["hi"]
    span_days = (hi - lo).days + 1
    # One row per series date, valid until the day before the next one.  The
    # window holds at most one row per day of the span (checked above).
    nxt = F.lead(series_day).over(Window.orderBy(series_day))
    daily = (
        series.select(series_day, *values)
        .withColumn("_until", F.coalesce(F.date_sub(nxt, 1), F.col(series_day)))
        .select(
            F.explode(F.sequence(F.col(series_day), F.col("_until"))).alias("_lookup_day"),
            F.col(series_day).alias(matched),
            *values,
        )
    )
    if span_days <= max_broadcast_days:
        daily = F.broadcast(daily)
    # Days after the last dated row take the last row: clamp before the lookup.
    probe = F.when(F.col(day_col) > F.lit(hi), F.lit(hi)).otherwise(F.col(day_col))
    joined = out.withColumn("_probe_day", probe).join(
        daily, F.col("_probe_day") == F.col("_lookup_day"), "left"
    )
    result = joined.drop("_probe_day", "_lookup_day", day_col)
    for v in values:
        if v in defaults:
            result = result.withColumn(
                v, F.coalesce(F.col(v), F.lit(defaults[v]).cast(series.schema[v].dataType))
            )
    return result if matched_day_alias else result.drop(matched)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    by: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Backward as-of join by key for large keyed series.

    Both sides are stacked and, per key, each left row takes the last right
    row at or before its time (a right row sorts before a left row on equal
    times).  Work is partitioned by ``by``; it must not be empty, since an
    unpartitioned window would put every fact in one task.
    """
    if not by:
        raise ValueError("asof_join needs partition keys; use asof_by_day for a keyless dated series")
    lcols = left.columns
    l_side = left.select(
        *[F.col(c) for c in lcols],
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast("struct<" + ",".join(f"{v}:{right.schema[v].dataType.simpleString()}" for v in values) + ">").alias("_val"),
    )
    # Pad the right side with the left's other columns so the frames stack.
    pad = [c for c in lcols if c not in by]
    r_side = right.select(
        *[F.col(b) for b in by],
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in pad],
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_side"),
        F.struct(*values).alias("_val"),
    ).select(*[c for c in lcols], "_t", "_side", "_val")
    stacked = l_side.unionByName(r_side)
    w = (
        Window.partitionBy(*by)
        .orderBy(F.col("_t").asc_nulls_first(), F.col("_side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = stacked.withColumn("_match", F.last("_val", ignorenulls=True).over(w))
    return filled.where(F.col("_side") == 1).select(
        *lcols, *[F.col(f"_match.{v}").alias(v) for v in values]
    )


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: Column,
    columns: Mapping[str, str],
    how: str = "inner",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    long_history: int | None = None,
) -> DataFrame:
    """Attach the version valid at each fact's time: ``valid_from <= at < valid_to``.

    A NULL ``valid_to`` is open-ended.  The key equality is always part of the
    join so Spark plans a hash or sort-merge join on the key, with the range
    as a residual condition; a skewed fact key is split by adaptive skew-join
    handling while its (few) versions are replicated.  ``columns`` maps
    version columns to output names.  ``how`` is ``inner`` (unmatched facts
    dropped) or ``left`` (kept with NULLs).

    Every fact of a key is compared with all of the key's versions.  Where both can be many, pass
    ``long_history``: versions of keys that have more of them are dealt out over the months they
    cover, and a fact meets only those of its month.
    """
    v = versions.select(
        F.col(key).alias("_pit_key"),
        F.col(valid_from).alias("_pit_from"),
        F.col(valid_to).alias("_pit_to"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    f = facts.withColumn("_pit_at", at)
    if long_history is not None:
        month = lambda c: F.year(c) * 12 + F.month(c)
        # The last version of a key is open-ended, so later facts look it up in the month it began.
        long_keys = v.groupBy("_pit_key").agg(F.count("*").alias("_pit_n"), F.max(month("_pit_from")).alias("_pit_last"))
        long_keys = long_keys.where((F.col("_pit_n") > long_history) & F.col("_pit_key").isNotNull()).select("_pit_key", "_pit_last")
        # Few keys have long histories: counted first, they spare facts and versions a shuffle of their own.
        n_long = long_keys.count()
        if n_long == 0:
            long_history = None
    if long_history is not None:
        if n_long <= MAX_BROADCAST_KEYS:
            long_keys = F.broadcast(long_keys)
        until = F.greatest(month("_pit_from"), F.least(month("_pit_to"), F.col("_pit_last")))
        months = F.when(F.col("_pit_last").isNotNull(), F.sequence(month("_pit_from"), until)).otherwise(F.array(F.lit(0)))
        v = v.join(long_keys, "_pit_key", "left").withColumn("_pit_month", F.explode(months)).drop("_pit_last")
        probe = F.when(F.col("_pit_last").isNotNull(), F.least(month("_pit_at"), F.col("_pit_last"))).otherwise(0)
        f = f.join(long_keys.withColumnRenamed("_pit_key", key), key, "left").withColumn("_pit_probe", probe).drop("_pit_last")
        f = f.select(*facts.columns, "_pit_at", "_pit_probe")
    cond = (
        (f[key] == v["_pit_key"])
        & (v["_pit_from"] <= f["_pit_at"])
        & (v["_pit_to"].isNull() | (f["_pit_at"] < v["_pit_to"]))
    )
    if long_history is not None:
        cond = cond & (f["_pit_probe"] == v["_pit_month"])
    return f.join(v, cond, how).drop("_pit_key", "_pit_from", "_pit_to", "_pit_at", "_pit_month", "_pit_probe")


def date_bounds(df: DataFrame, ts: Column | str, min_name: str = "min_day", max_name: str = "max_day") -> DataFrame:
    """One row: the first and last session-zone day of a timestamp column; NULLs ignored."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return df.agg(F.min(F.to_date(t)).alias(min_name), F.max(F.to_date(t)).alias(max_name))


def date_spine(bounds: DataFrame, min_col: str = "min_day", max_col: str = "max_day") -> DataFrame:
    """One row per day from the lower to the upper bound, both included; NULL bounds give none."""
    return bounds.select(
        F.explode(F.sequence(F.col(min_col), F.col(max_col), F.expr("interval 1 day"))).alias("date_day")
    )


def calendar(bounds: DataFrame) -> DataFrame:
    """The date dimension over a pair of day bounds."""
    days = date_spine(bounds)
    parts = calendar_columns("date_day")
    return days.select("date_day", *[c.alias(n) for n, c in parts.items()])
