"""As-of rate lookup, point-in-time joins, calendar and column builders on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from chronomart.functions.columns import (
    address_label,
    convert_currency,
    net_line_amount,
    source_id_fallback,
    surrogate_key,
)
from chronomart.operators.temporal import asof_by_day, asof_join, calendar, point_in_time_join
from chronomart.plans.marts import calendar_between

D = dt.date
T = dt.datetime


def rates(spark, rows):
    return spark.createDataFrame(rows, "rate_date date, brl_per_usd decimal(12,6)")


def test_asof_by_day_edges(spark):
    # Made-up rates: a zero rate on the 12th (a bad feed day), then a gap until the 15th.
    r = rates(spark, [(D(2024, 1, 10), Decimal("5.1")), (D(2024, 1, 12), Decimal("0")), (D(2024, 1, 15), Decimal("5.3"))])
    lines = spark.createDataFrame(
        [("before", D(2024, 1, 5)), ("on", D(2024, 1, 10)), ("gap", D(2024, 1, 11)), ("zero", D(2024, 1, 13)),
         ("after", D(2025, 6, 1)), ("none", None)],
        "id string, day date",
    )
    out = asof_by_day(lines, F.col("day"), r, "rate_date", ["brl_per_usd"],
                      defaults={"brl_per_usd": Decimal("5.000000")}, matched_day_alias="rate_date")
    got = {row["id"]: (row["rate_date"], row["brl_per_usd"]) for row in out.collect()}
    assert got == {
        "before": (None, Decimal("5.000000")),
        "on": (D(2024, 1, 10), Decimal("5.100000")),
        "gap": (D(2024, 1, 10), Decimal("5.100000")),
        "zero": (D(2024, 1, 12), Decimal("0E-6")),
        "after": (D(2024, 1, 15), Decimal("5.300000")),
        "none": (None, Decimal("5.000000")),
    }
    assert out.count() == lines.count()


def test_asof_by_day_without_rates_takes_fallback(spark):
    lines = spark.createDataFrame([("a", D(2024, 1, 5))], "id string, day date")
    out = asof_by_day(lines, F.col("day"), rates(spark, []), "rate_date", ["brl_per_usd"],
                      defaults={"brl_per_usd": Decimal("5")}, matched_day_alias="rate_date")
    assert [(r["rate_date"], r["brl_per_usd"]) for r in out.collect()] == [(None, Decimal("5.000000"))]


def test_keyed_asof_join(spark):
    left = spark.createDataFrame([("a", 5), ("a", 10), ("b", 1), ("c", 3)], "k string, t int")
    right = spark.createDataFrame([("a", 4, "x"), ("a", 10, "y"), ("b", 2, "z")], "k string, t int, v string")
    got = sorted(tuple(r) for r in asof_join(left, right, "t", "t", ["k"], ["v"]).collect())
    assert got == [("a", 5, "x"), ("a", 10, "y"), ("b", 1, None), ("c", 3, None)]


def test_conversion_rounds_half_up_and_zero_rate_is_null(spark):
    row = spark.createDataFrame(
        [(Decimal("127.50"), Decimal("4.950000"), Decimal("0"))],
        "amount decimal(13,2), rate decimal(12,6), zero decimal(12,6)",
    ).select(
        convert_currency("amount", "rate").alias("usd"), convert_currency("amount", "zero").alias("none")
    ).first()
    assert row["usd"] == Decimal("25.757576")
    assert row["none"] is None


def test_net_amount_is_exact(spark):
    row = spark.createDataFrame([(Decimal("759.99"), Decimal("0.0500"))], "s decimal(12,2), d decimal(12,4)").select(
        net_line_amount("s", "d").alias("v")
    ).first()
    assert row["v"] == Decimal("721.990500")


def test_point_in_time_boundaries(spark):
    versions = spark.createDataFrame(
        [("c1", "v1", T(2024, 1, 1), T(2024, 3, 15, 10, 30)), ("c1", "v2", T(2024, 3, 15, 10, 30), None)],
        "nk string, sk string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    facts = spark.createDataFrame(
        [("boundary", "c1", T(2024, 3, 15, 10, 30)), ("midnight", "c1", T(2024, 3, 15)),
         ("early", "c1", T(2023, 12, 31)), ("nokey", "c9", T(2024, 5, 1)), ("notime", "c1", None)],
        "id string, nk string, at timestamp_ntz",
    )
    inner = {r["id"]: r["sk"] for r in point_in_time_join(facts, versions, "nk", F.col("at"), {"sk": "sk"}).collect()}
    assert inner == {"boundary": "v2", "midnight": "v1"}
    left = {r["id"]: r["sk"] for r in point_in_time_join(facts, versions, "nk", F.col("at"), {"sk": "sk"}, "left").collect()}
    assert left == {"boundary": "v2", "midnight": "v1", "early": None, "nokey": None, "notime": None}


def test_calendar_sunday_is_zero_and_empty_bounds_give_no_days(spark):
    cal = calendar_between(spark, D(2024, 1, 13), D(2024, 1, 15))
    got = [(r["date_day"], r["day_of_week"], r["date_id"]) for r in cal.orderBy("date_day").collect()]
    assert got == [(D(2024, 1, 13), 6, 20240113), (D(2024, 1, 14), 0, 20240114), (D(2024, 1, 15), 1, 20240115)]
    assert calendar_between(spark, None, None).count() == 0
    nulls = spark.createDataFrame([(None, None)], "min_day date, max_day date")
    assert calendar(nulls).count() == 0


def test_labels_keys_and_fallback_ids(spark):
    row = spark.createDataFrame(
        [(None, "SP", None, "abc", None, "a:b:c", "br:x")],
        "city string, state string, id1 string, nk1 string, id2 string, nk2 string, nk3 string",
    ).select(
        address_label("city", F.lit(", "), "state", F.lit(", BRA")).alias("label"),
        source_id_fallback("id1", "nk1").alias("f1"),
        source_id_fallback("id2", "nk2").alias("f2"),
        source_id_fallback(F.lit(None).cast("string"), "nk3").alias("f3"),
        surrogate_key(F.lit("br:o1:1")).alias("sk"),
    ).first()
    import hashlib

    assert row["label"] == ", SP, BRA"
    assert (row["f1"], row["f2"], row["f3"]) == ("", "b", "x")
    assert row["sk"] == hashlib.md5(b"br:o1:1").hexdigest()
