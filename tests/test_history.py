"""SCD2 transitions, multi-cycle advance versus run-by-run merges, stored schedules."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from chronomart.functions.columns import version_id
from chronomart.operators.history import advance_cycles, initial_load, scd2_merge
from chronomart.operators.quality import history_defects
from chronomart.plans import jobs
from chronomart.plans.warehouse import CUSTOMER, PRODUCT, STANDARD_SCHEDULE, customer_events, customer_masters, product_events, product_masters, run_schedule
from chronomart.plans.warehouse import stored_run, stored_schedule
from chronomart.session import work_dir
from chronomart.sources.raw import RawTables

FEED_SCHEMA = "k string, attr string, updated_at timestamp_ntz"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def feed(spark, rows):
    # Made-up keys and attributes, small enough to reason about by hand.
    return spark.createDataFrame([(k, a, ts(u)) for k, a, u in rows], FEED_SCHEMA)


def versions(df):
    return sorted(
        (r["k"], r["attr"], r["valid_from"], r["valid_to"]) for r in df.select("k", "attr", "valid_from", "valid_to").collect()
    )


def test_transitions_of_one_run(spark):
    h0 = initial_load(feed(spark, [
        ("same", "a", "2024-01-01 00:00:00"),
        ("newer", "a", "2024-01-01 00:00:00"),
        ("older", "a", "2024-01-05 00:00:00"),
        ("gone", "a", "2024-01-01 00:00:00"),
    ]), "k")
    f = feed(spark, [
        ("same", "b", "2024-01-01 00:00:00"),   # same time, new attributes: nothing
        ("newer", "a", "2024-02-01 00:00:00"),  # newer time, same attributes: new version
        ("older", "b", "2024-01-02 00:00:00"),  # older time: nothing
        ("fresh", "x", "2024-03-01 00:00:00"),  # new key: opened at its time
    ])
    h1 = scd2_merge(h0, f, "k", "2024-06-01 00:00:00")
    assert versions(h1) == [
        ("fresh", "x", ts("2024-03-01 00:00:00"), None),
        ("gone", "a", ts("2024-01-01 00:00:00"), ts("2024-06-01 00:00:00")),
        ("newer", "a", ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00")),
        ("newer", "a", ts("2024-02-01 00:00:00"), None),
        ("older", "a", ts("2024-01-05 00:00:00"), None),
        ("same", "a", ts("2024-01-01 00:00:00"), None),
    ]
    # A second run on the same feed changes nothing.
    h2 = scd2_merge(h1, f, "k", "2024-07-01 00:00:00")
    assert sorted(map(tuple, h2.collect())) == sorted(map(tuple, h1.collect()))


def test_returning_key_reopens_after_its_close(spark):
    h0 = initial_load(feed(spark, [("k1", "a", "2024-01-01 00:00:00")]), "k")
    closed = scd2_merge(h0, feed(spark, []), "k", "2024-06-01 00:00:00")
    back = scd2_merge(closed, feed(spark, [("k1", "a", "2024-01-01 00:00:00")]), "k", "2024-07-01 00:00:00")
    got = versions(back)
    assert got == [
        ("k1", "a", ts("2024-01-01 00:00:00"), ts("2024-06-01 00:00:00")),
        ("k1", "a", ts("2024-06-01 00:00:00"), None),
    ]
    ids = {r["scd_id"] for r in back.collect()}
    assert len(ids) == 2
    expected = back.select(version_id(F.lit("k1"), F.lit("2024-06-01 00:00:00").cast("timestamp_ntz"))).first()[0]
    assert expected in ids


def test_version_id_text_drops_zero_fraction(spark):
    row = spark.createDataFrame(
        [(ts("2024-01-01 08:00:00"), ts("2024-01-01 08:00:00.120000"))], "a timestamp_ntz, b timestamp_ntz"
    ).select(version_id(F.lit("br:x"), "a").alias("a"), version_id(F.lit("br:x"), "b").alias("b")).first()
    import hashlib

    assert row["a"] == hashlib.md5(b"br:x|2024-01-01 08:00:00").hexdigest()
    assert row["b"] == hashlib.md5(b"br:x|2024-01-01 08:00:00.12").hexdigest()


def _random_case(seed: int):
    rnd = random.Random(seed)
    keys = [f"k{i}" for i in range(5)]
    base = dt.datetime(2024, 1, 1)
    masters = [(k, "m", base + dt.timedelta(days=rnd.randint(0, 3))) for k in keys[:3]]
    events = []
    for n in range(40):
        k = rnd.choice(keys)
        upd = base + dt.timedelta(days=rnd.randint(0, 12))
        cyc = rnd.randint(1, 6)
        events.append((k, f"e{n:02d}", upd, cyc, f"ev{n:02d}"))
    return masters, events


def test_advance_cycles_equals_run_by_run_merges(spark):
    order = [F.col("updated_at"), F.col("event_id")]
    for seed in range(4):
        masters, events = _random_case(seed)
        m = spark.createDataFrame(
            [(k, a, u, None) for k, a, u in masters], "k string, attr string, updated_at timestamp_ntz, event_id string"
        )
        ev = spark.createDataFrame(
            [(k, a, u, e, c) for k, e, u, c, a in events],
            "k string, attr string, updated_at timestamp_ntz, event_id string, cycle int",
        )
        h0 = initial_load(m.select("k", "attr", "updated_at"), "k")
        fast = advance_cycles(h0, ev, "k", "cycle", order)

        def latest(df):
            best = df.groupBy("k").agg(F.max(F.struct("updated_at", "event_id", "attr")).alias("b"))
            return best.select("k", F.col("b.attr").alias("attr"), F.col("b.updated_at").alias("updated_at"))

        slow = h0
        seen = m
        for c in range(1, 7):
            seen = seen.unionByName(ev.where(F.col("cycle") == c).drop("cycle"))
            slow = scd2_merge(slow, latest(seen), "k", f"2030-01-0{c} 00:00:00", close_missing=False)
            slow = spark.createDataFrame(slow.collect(), slow.schema)
        assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect())), seed


def test_stored_runs_equal_run_by_run(spark, sf0001):
    raw = RawTables(spark, sf0001)
    a = work_dir(spark, "test-stored")
    b = work_dir(spark, "test-runs")
    stored_schedule(CUSTOMER, customer_masters(raw), customer_events(raw), STANDARD_SCHEDULE, a)
    run_schedule(CUSTOMER, customer_masters(raw), customer_events(raw), STANDARD_SCHEDULE, b)
    for i in range(len(STANDARD_SCHEDULE.runs) + 1):
        one = sorted(map(tuple, stored_run(spark.read.parquet(f"{a}/history"), i).collect()), key=repr)
        two = sorted(map(tuple, spark.read.parquet(f"{b}/history/run={i}").collect()), key=repr)
        assert one == two, f"run {i}"


@pytest.mark.parametrize("entity", ["customer", "product"])
def test_storage_grows_with_versions_not_with_runs(spark, sf001, tmp_path, entity):
    raw = RawTables(spark, sf001)
    args = (CUSTOMER, customer_masters(raw), customer_events(raw)) if entity == "customer" else (PRODUCT, product_masters(raw), product_events(raw))
    last = stored_schedule(*args, STANDARD_SCHEDULE, str(tmp_path))
    last.coalesce(1).write.parquet(f"{tmp_path}/last")
    size = lambda name: sum(f.stat().st_size for f in (tmp_path / name).rglob("*.parquet"))
    assert spark.read.parquet(f"{tmp_path}/history").count() > 5 * last.count()
    assert size("history") < 2 * size("last")


def test_histories_have_no_defects(spark, sf001):
    assert jobs.history_defects(spark, sf001).count() == 0


def test_defect_finder_catches_planted_faults(spark):
    rows = [
        # Made-up versions: two open versions of k1, an overlap on k2, a reversed window on k3.
        ("s1", "k1", ts("2024-01-01 00:00:00"), None),
        ("s2", "k1", ts("2024-02-01 00:00:00"), None),
        ("s3", "k2", ts("2024-01-01 00:00:00"), ts("2024-03-01 00:00:00")),
        ("s4", "k2", ts("2024-02-01 00:00:00"), ts("2024-04-01 00:00:00")),
        ("s5", "k3", ts("2024-05-01 00:00:00"), ts("2024-04-01 00:00:00")),
        ("s6", "k4", ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00")),
        ("s7", "k4", ts("2024-02-01 00:00:00"), None),
    ]
    h = spark.createDataFrame(rows, "scd_id string, k string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = sorted((r["problem"], r["scd_id"], r["other_scd_id"]) for r in history_defects(h, "k", "t").collect())
    assert found == [
        ("open", "s1", "s2"),
        ("overlap", "s1", "s2"),
        ("overlap", "s3", "s4"),
        ("window", "s5", None),
    ]


def test_packed_digests_give_the_same_history_in_narrower_shuffles(spark):
    """Keys and events made up for the test."""
    day = lambda n: dt.datetime(2024, 1, n)
    keys = ["br:" + f"{n:032x}" for n in range(5)] + ["us:KD-01", None]
    m = spark.createDataFrame([(k, "m", day(1)) for k in keys[:4]], "k string, attr string, updated_at timestamp_ntz")
    ev = spark.createDataFrame([(k, f"e{c}", day(c * 3), c) for k in keys for c in (1, 2)], "k string, attr string, updated_at timestamp_ntz, cycle int")
    history = lambda **options: advance_cycles(initial_load(m, "k"), ev, "k", "cycle", [F.col("updated_at")], **options)
    plain, packed = history(), history(has_closed_versions=False, digests=["k"])
    assert sorted(map(str, packed.collect())) == sorted(map(str, plain.collect()))
    assert dict(packed.dtypes) == dict(plain.dtypes)
