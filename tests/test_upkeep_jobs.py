"""Selective builds, erasure, publishing, and histories as they stood after earlier runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chronomart.operators.temporal import point_in_time_join
from chronomart.plans import erasure, lines, marts
from chronomart.plans.publishing import publish
from chronomart.plans.selective import fingerprint, rebuild
from chronomart.plans.warehouse import CUSTOMER, STANDARD_SCHEDULE, customer_events, customer_masters, history_after, replay_history, versions_by_run
from chronomart.sources.raw import RawTables


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_only_what_depends_on_an_edit_is_rebuilt(spark, sf0001, tmp_path):
    raw, path = RawTables(spark, sf0001), f"{tmp_path}/warehouse"
    edited = raw.replace(us_orders=raw.us_orders.withColumn("quantity", F.col("quantity") + 1))
    done = {}
    for n, tables in ((1, raw), (2, raw), (3, edited)):
        done[n] = {r.relation: (r.rebuilt, r.changed) for r in rebuild(spark, tables, path, n, views="kept_").collect()}
    assert set(done[1].values()) == {(True, True)} and set(done[2].values()) == {(False, False)}
    assert {r for r, state in done[3].items() if state == (True, True)} == {"order_lines", "fact_sales", "sales_by_segment"}
    assert done[3]["dim_date"] == (True, False) and done[3]["dim_products"] == (False, False)
    rebuild(spark, edited, f"{tmp_path}/full", 1, views="full_")
    for relation in done[1]:
        assert rows(spark.newSession().table(f"kept_{relation}")) == rows(spark.table(f"full_{relation}"))


def test_edits_outside_the_joins_are_applied_without_joining_again(spark, sf0001, tmp_path, monkeypatch):
    raw, path = RawTables(spark, sf0001), f"{tmp_path}/warehouse"
    rate = (F.col("brl_per_usd") + 1).cast(raw.exchange_rates.schema["brl_per_usd"].dataType)
    edited = raw.replace(br_orders=raw.br_orders.withColumn("order_status", F.lit("moved")), exchange_rates=raw.exchange_rates.withColumn("brl_per_usd", rate))
    rebuild(spark, raw, path, 1, views="joined_")

    def joined(*args, **kwargs):
        raise AssertionError("joined again")

    with monkeypatch.context() as m:
        m.setattr(lines, "header_line_join", joined)
        m.setattr(marts, "lines_at_sale", joined)
        done = {r.relation for r in rebuild(spark, edited, path, 2, views="joined_").where("rebuilt AND changed").collect()}
    assert done == {"order_lines", "fact_sales", "sales_by_segment"}
    rebuild(spark, edited, f"{tmp_path}/full", 1, views="anew_")
    for relation, columns in (("order_lines", lines.ORDER_LINE_COLUMNS), ("fact_sales", marts.FACT_COLUMNS), ("sales_by_segment", None)):
        found, anew = spark.table(f"joined_{relation}"), spark.table(f"anew_{relation}")
        assert rows(found) == rows(anew) and found.columns == (columns or anew.columns)


def test_prices_that_no_rate_showed_yet_are_not_lost(spark, sf0001, tmp_path):
    """While the only rate is 0 no revenue shows, so a new price changes no sale before there is another rate.  Rates are made up for the test."""
    raw, path = RawTables(spark, sf0001), f"{tmp_path}/warehouse"
    rate = lambda value: spark.createDataFrame([(dt.date(2000, 1, 1), Decimal(value))], raw.exchange_rates.schema)
    hidden = raw.replace(exchange_rates=rate(0), br_orders=raw.br_orders.where("order_purchase_timestamp IS NOT NULL"))
    price = (F.col("price") + 1).cast(raw.br_order_items.schema["price"].dataType)
    dearer = hidden.replace(br_order_items=raw.br_order_items.withColumn("price", price))
    rated = dearer.replace(exchange_rates=rate(5))
    done = [{r.relation: (r.rebuilt, r.changed) for r in rebuild(spark, t, path, n, views="priced_").collect()} for n, t in enumerate((hidden, dearer, rated), start=1)]
    assert done[1]["order_lines"] == (True, False) and done[1]["fact_sales"] == (False, False) and done[2]["fact_sales"] == (True, True)
    rebuild(spark, rated, f"{tmp_path}/full", 1, views="priced_anew_")
    assert rows(spark.table("priced_fact_sales")) == rows(spark.table("priced_anew_fact_sales"))


def test_fingerprints_tell_rows_but_not_their_order(spark):
    df = lambda *r: spark.createDataFrame(r, "a string, b string")
    one = fingerprint(df(("x", None), ("y", "z"), ("y", "z")))
    assert one == fingerprint(df(("y", "z"), ("x", None), ("y", "z")))
    for other in (df((None, "x"), ("y", "z"), ("y", "z")), df(("x", None), ("y", "z")), df(("x", None), ("x", None), ("y", "z"))):
        assert fingerprint(other) != one
    assert fingerprint(df().limit(0))[0] == 0


def test_published_copies_replace_each_other(spark, tmp_path):
    first = publish(spark.range(5), f"{tmp_path}/numbers", "published_numbers")
    second = publish(spark.table("published_numbers"), f"{tmp_path}/numbers", "published_numbers")
    assert first != second and spark.read.parquet(second).count() == 5
    assert spark.newSession().table("published_numbers").count() == 5


def test_erasure_survives_a_stop(spark, tmp_path, monkeypatch):
    """People made up for the test: p1 holds two keys, one of them only by an old change."""
    person = "customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
    paths = {name: f"{tmp_path}/{name}" for name in ("masters", "changes", "history")}
    spark.createDataFrame([("a", "p1", "1", "x", "SP"), ("b", "p2", "2", "y", "RJ"), ("c", None, "3", "z", "RJ")], f"customer_id string, {person}").write.parquet(paths["masters"])
    spark.createDataFrame([("br:b", "p1", "2", "y", "RJ", "y, RJ"), ("br:c", None, "3", "z", "RJ", "z")], f"customer_nk string, {person}, address_summary string").write.parquet(paths["changes"])
    versions = [("br:a", "br"), ("br:b", "changes"), ("br:c", "br"), ("us:a", "us")]
    spark.createDataFrame([(k, s, "u", "1", "x", "SP", "text", "seg") for k, s in versions], f"customer_nk string, source_system string, {person}, address_summary string, segment_label string").write.parquet(paths["history"])
    requests = spark.createDataFrame([("p1",)], "customer_unique_id string")
    run = lambda: erasure.erase_people(spark, requests, paths["masters"], paths["changes"], [paths["history"]], f"{tmp_path}/work")
    real, calls = erasure.replace_stored, []

    def stopped(df, path):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        real(df, path)

    monkeypatch.setattr(erasure, "replace_stored", stopped)
    with pytest.raises(RuntimeError):
        run()
    for _ in range(2):
        run()
        found = {r.customer_nk: (r.customer_city, r.address_summary, r.segment_label) for r in spark.read.parquet(paths["history"]).collect()}
        assert found == {"br:a": (None, ", , BRA", "seg"), "br:b": (None, None, "seg"), "br:c": ("x", "text", "seg"), "us:a": ("x", "text", "seg")}
        assert {r.customer_id for r in spark.read.parquet(paths["masters"]).where("customer_city IS NULL").collect()} == {"a", "b"}
        assert spark.read.parquet(paths["changes"]).where("address_summary IS NULL").count() == 1


def test_any_run_can_be_read_back_from_one_stored_history(spark, sf0001, tmp_path):
    raw, runs = RawTables(spark, sf0001), STANDARD_SCHEDULE.runs
    versions = versions_by_run(CUSTOMER, customer_masters(raw), customer_events(raw), runs, f"{tmp_path}/versions")
    for run in (1, 6, len(runs)):
        assert rows(history_after(versions, run)) == rows(replay_history(CUSTOMER, customer_masters(raw), customer_events(raw), runs[:run]))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_long_histories_by_month_give_the_same_versions(spark, how):
    """A busy key with a version every few days beside one with a single version; all made up for the test."""
    start = dt.datetime(2022, 1, 20)
    starts = [start + dt.timedelta(days=3 * i) for i in range(200)]
    versions = [("busy", a, b, i) for i, (a, b) in enumerate(zip(starts, [*starts[1:], None]))] + [("calm", start, None, -1), ("gone", start, start + dt.timedelta(days=70), -2)]
    facts = [(key, start + dt.timedelta(days=d, hours=h), 5) for key in ("busy", "calm", "gone", "unknown", None) for d, h in ((-9, 0), (0, 0), (2, 23), (3, 0), (77, 5), (598, 0), (2000, 1))]
    v = spark.createDataFrame(versions, "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, n int")
    f = spark.createDataFrame([*facts, ("busy", None, 5)], "key string, at timestamp_ntz, other int")
    join = lambda long: point_in_time_join(f, v, "key", F.col("at"), {"n": "found"}, how, long_history=long)
    assert rows(join(10)) == rows(join(None)) and join(10).columns == join(None).columns
