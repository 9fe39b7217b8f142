"""A small warehouse with round figures: four BR and three US orders, two rates, one day of changes.

All rows are made up for the test.  Their amounts divide evenly, so every
expected figure can be checked in one's head: BR revenue is price plus freight
over the day's rate (5 before the first one), US revenue is sales net of discount.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from chronomart.plans import marts as M
from chronomart.plans.warehouse import  Warehouse
from chronomart.sources.raw import RawTables
from chronomart.sources.schemas import RAW_SCHEMAS

START = dt.datetime(2024, 1, 1, 8, 0)


def at(month: int, day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, month, day, hour)


def small_raw(spark) -> RawTables:
    rows = {
        "br_customers": [("ana", "p1", "20000", "Niteroi", "RJ", "t1", "basic", START), ("bia", "p2", "30000", "Betim", "MG", "t2", "plus", START)],
        "us_customers": [("ula", "Ula", "North", "Retail", "Maine", "t1", START), ("vic", "Vic", "North", "Trade", "Ohio", "t2", START)],
        "br_sellers": [("shop", "20000", "Niteroi", "RJ")],
        "br_products": [("lamp", "luz", 4, D(60), START), ("rug", "casa", 3, D(90), START)],
        "us_products": [("pen", "Office", "Pens", D(25), START), ("ink", "Office", "Ink", D(10), START)],
        "br_orders": [
            ("b1", "ana", "delivered", at(2, 1), None), ("b2", "bia", "delivered", at(2, 10), None),
            ("b3", "bia", "shipped", at(3, 4), None), ("b4", "ana", "canceled", at(3, 20), None),
        ],
        "br_order_items": [
            ("b1", 1, "lamp", "shop", D("45.00"), D("5.00")),  # 50 / 5 (no rate yet) = 10
            ("b2", 1, "rug", "shop", D("70.00"), D("10.00")),  # 80 / 4 = 20
            ("b3", 1, "lamp", "shop", D("100.00"), D("0.00")),  # 100 / 5 = 20
            ("b4", 1, "lamp", "shop", D("33.33"), D("1.67")),  # 35 / 5 = 7
        ],
        "us_orders": [
            ("u1", "ula", "pen", at(2, 29).date(), "Standard", 2, D("200.00"), D("0.25")),  # 150
            ("u2", "vic", "ink", at(3, 15).date(), "Standard", 1, D("80.00"), D("0")),  # 80
            ("u3", "ula", "pen", at(3, 25).date(), "Standard", 3, D("10.00"), D("0.5")),  # 5
        ],
        "exchange_rates": [(at(2, 5).date(), D(4)), (at(3, 4).date(), D(5))],
        "customer_changes": [],
        "product_changes": [],
    }
    return RawTables(spark, "/nonexistent", {name: spark.createDataFrame(found, RAW_SCHEMAS[name]) for name, found in rows.items()})


def new_work() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def warehouse(spark):
    raw = small_raw(spark)
    return raw, Warehouse(spark, raw, work=new_work())


def test_first_build(spark, warehouse):
    _, wh = warehouse
    fact = {r["order_line_nk"]: r for r in wh.fact_sales.collect()}
    assert {k: r["revenue_usd"] for k, r in fact.items()} == {
        "br:b1:1": 10, "br:b2:1": 20, "br:b3:1": 20, "br:b4:1": 7, "us:u1": 150, "us:u2": 80, "us:u3": 5,
    }
    assert fact["br:b1:1"]["order_date_id"] == 20240201 and fact["us:u1"]["order_date_id"] == 20240229
    by_month = wh.sales_by_segment.groupBy("order_month").agg(F.sum("revenue_usd"), F.sum("units_sold"), F.count("*")).collect()
    assert {r[0].month: tuple(r)[1:] for r in by_month} == {2: (180, 4, 3), 3: (112, 6, 4)}
    assert (wh.dim_customers.count(), wh.dim_products.count(), wh.dim_stores.count()) == (4, 4, 1)
    days = wh.dim_date.orderBy("date_day").collect()
    assert len(days) == 29 + 25 and days[0]["date_day"] == dt.date(2024, 2, 1) and days[0]["day_of_week"] == 4
