"""Stacking conformed sources, keeping the newest row per key and the first arrival per event."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.columns import pack_keys, unpack_keys


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL of frames with the same columns, matched by name.

    Nothing is merged or removed; Catalyst flattens nested unions.
    """
    if not frames:
        raise ValueError("union_sources needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_ordering(order_by: Sequence[Column], columns: Sequence[str], tie_break_on_row: bool = False) -> list[Column]:
    """Descending sort keys that rank rows by ``order_by`` left to right (NULL lowest).

    With ``tie_break_on_row`` a hash of the row follows, separating rows that
    tie on every ordering field yet differ.  It reads every column, so it is
    only worth it when the ordering is not unique up to identical rows.
    """
    keys = [o.desc_nulls_last() for o in order_by]
    if tie_break_on_row:
        keys.append(F.xxhash64(*[F.col(c) for c in columns]).desc())
    return keys


def best_per_group(
    df: DataFrame,
    groups: Sequence[Column],
    order_by: Sequence[Column],
    columns: Sequence[str],
    tie_break_on_row: bool = False,
) -> DataFrame:
    """One row per group: the values of ``columns`` from the group's greatest row.

    A top-1 ``row_number`` per group.  Spark plans it with a partial
    ``WindowGroupLimit`` before the shuffle, so each map task sends at most
    one row per group: a group holding a third of all rows never travels
    whole.  Columns stay flat, so Catalyst drops those no consumer reads,
    down to the scan.  The ordering must be unique within a group up to
    identical rows (else pass ``tie_break_on_row``) for the pick to be
    deterministic.
    """
    group_cols = [g if isinstance(g, Column) else F.col(g) for g in groups]
    names = [df.select(g).columns[0] for g in group_cols]
    tagged = df.select(*[g.alias(f"_g{i}") for i, g in enumerate(group_cols)], *[F.col(c) for c in df.columns])
    w = Window.partitionBy(*[F.col(f"_g{i}") for i in range(len(group_cols))]).orderBy(
        *row_ordering(order_by, columns, tie_break_on_row)
    )
    top = tagged.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return top.select(
        *[F.col(f"_g{i}").alias(n) for i, n in enumerate(names)], *[F.col(c) for c in columns if c not in names]
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    columns: Sequence[str] | None = None,
    tie_break_on_row: bool = False,
) -> DataFrame:
    """Keep one whole row per key: the greatest by ``order_by``, compared left to right."""
    cols = list(columns) if columns is not None else list(df.columns)
    others = [c for c in cols if c not in keys]
    best = best_per_group(df, [F.col(k) for k in keys], order_by, others, tie_break_on_row)
    return best.select(*cols)


def first_arrivals(log: DataFrame, digests: Sequence[str] = ()) -> DataFrame:
    """The earliest arrival of every ``event_id``; later ones count for nothing, even if their values differ.

    ``digests`` names text columns that mostly hold hex digests; they are packed for the shuffle.
    """
    return unpack_keys(latest_per_key(pack_keys(log, digests), ["event_id"], [-F.unix_micros(F.col("loaded_at"))]), digests)
