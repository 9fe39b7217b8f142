"""Properties of history merges on generated feeds (Hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronomart.operators.history import advance_cycles, initial_load, scd2_merge
from chronomart.operators.quality import history_defects

SCHEMA = "k string, attr string, updated_at timestamp_ntz"
BASE = dt.datetime(2024, 1, 1)

# Made-up feeds: a handful of keys, coarse times so ties are common, and keys that come and go.
feed_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["x", "y", "z"]), st.integers(0, 6)),
    max_size=6,
)


def as_feed(spark, rows):
    latest = {}
    for k, attr, day in rows:
        latest[k] = (k, attr, BASE + dt.timedelta(days=day))
    return spark.createDataFrame(list(latest.values()), SCHEMA)


def frozen(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(runs=st.lists(feed_rows, min_size=1, max_size=3))
def test_merged_histories_stay_consistent(spark, runs):
    history = initial_load(as_feed(spark, runs[0]), "k")
    for i, rows in enumerate(runs[1:], start=1):
        feed = as_feed(spark, rows)
        history = frozen(spark, scd2_merge(history, feed, "k", BASE + dt.timedelta(days=30 * i)))
        again = frozen(spark, scd2_merge(history, feed, "k", BASE + dt.timedelta(days=30 * i)))
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, history.collect()))
    assert history_defects(history, "k", "t").count() == 0
    open_per_key = history.where(F.col("valid_to").isNull()).groupBy("k").count().where("count > 1")
    assert open_per_key.count() == 0
    assert history.select("scd_id").distinct().count() == history.count()


arrivals = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 9), st.integers(1, 4)),
    min_size=1,
    max_size=10,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=arrivals)
def test_advance_equals_one_run_at_a_time(spark, events):
    masters = spark.createDataFrame([("a", "m", BASE), ("b", "m", BASE + dt.timedelta(days=2))], SCHEMA)
    rows = [(k, f"e{i}", BASE + dt.timedelta(days=d), f"e{i:02d}", c) for i, (k, d, c) in enumerate(events)]
    ev = spark.createDataFrame(rows, "k string, attr string, updated_at timestamp_ntz, event_id string, cycle int")
    h0 = initial_load(masters, "k")
    order = [F.col("updated_at"), F.col("event_id")]
    fast = advance_cycles(h0, ev, "k", "cycle", order)

    slow = h0
    seen = masters.withColumn("event_id", F.lit(None).cast("string"))
    for c in range(1, 5):
        seen = seen.unionByName(ev.where(F.col("cycle") == c).drop("cycle"))
        best = seen.groupBy("k").agg(F.max(F.struct("updated_at", "event_id", "attr")).alias("b"))
        feed = best.select("k", F.col("b.attr").alias("attr"), F.col("b.updated_at").alias("updated_at"))
        slow = frozen(spark, scd2_merge(slow, feed, "k", BASE + dt.timedelta(days=100 + c), close_missing=False))
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))
