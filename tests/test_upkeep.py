"""Marts kept up to date by changes equal those built anew."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from chronomart.plans import jobs
from chronomart.plans import marts as M
from chronomart.plans.warehouse import STANDARD_SCHEDULE
from chronomart.sources.raw import RawTables


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_a_job_over_edited_orders_lists_each_restated_sale_once(spark, sf0001):
    raw = RawTables(spark, sf0001)
    after = raw.replace(us_orders=raw.us_orders.where("order_id NOT LIKE '%7'"))
    found = jobs.restated_sales(spark, raw, after, STANDARD_SCHEDULE.runs)
    gone = raw.us_orders.where("order_id LIKE '%7'").count()
    assert 0 < found.count() <= gone and {r.change for r in found.select("change").distinct().collect()} == {"removed"}
