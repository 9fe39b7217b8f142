"""Jobs against independent DuckDB statements over the same raw tables."""

from __future__ import annotations

import pytest

from chronomart.plans import duckdb_sql as sql
from chronomart.plans import jobs
from chronomart.sources.raw import source_scan
from tests.conftest import assert_same_rows

CASES = [
    ("bought_together", jobs.product_pairs, sql.BOUGHT_TOGETHER_SQL),
    ("report_as_published", jobs.segment_report_as_published, sql.REPORT_AS_PUBLISHED_SQL),
    ("order_lines", jobs.usd_order_lines, sql.ORDER_LINES_SQL),
    ("header_line_join", jobs.br_order_lines, sql.HEADER_LINE_JOIN_SQL),
    ("asof_fx_rate", jobs.fx_rate_per_line, sql.ASOF_FX_RATE_SQL),
    ("order_date_bounds", jobs.order_day_bounds, sql.ORDER_DATE_BOUNDS_SQL),
    ("dim_date", jobs.calendar, sql.DIM_DATE_SQL),
    ("date_key_join", jobs.order_date_keys, sql.DATE_KEY_JOIN_SQL),
    ("check_not_null", jobs.lines_without_revenue, sql.CHECK_NOT_NULL_SQL),
    ("latest_customer_per_key", jobs.customer_feed, sql.LATEST_CUSTOMER_PER_KEY_SQL),
    ("latest_product_per_key", jobs.product_feed, sql.LATEST_PRODUCT_PER_KEY_SQL),
    ("scd2_initial_load", jobs.initial_customer_history, sql.SCD2_INITIAL_LOAD_SQL),
    ("dim_customers", jobs.customer_dimension, sql.DIM_CUSTOMERS_SQL),
    ("dim_products", jobs.product_dimension, sql.DIM_PRODUCTS_SQL),
    ("pit_join_customers", jobs.customer_at_sale, sql.PIT_JOIN_CUSTOMERS_SQL),
    ("pit_join_products", jobs.product_at_sale, sql.PIT_JOIN_PRODUCTS_SQL),
    ("fact_sales", jobs.sales_fact, sql.FACT_SALES_SQL),
    ("sales_by_segment", jobs.monthly_segment_revenue, sql.SALES_BY_SEGMENT_SQL),
    ("sales_by_current_segment", jobs.monthly_current_segment_revenue, sql.SALES_BY_CURRENT_SEGMENT_SQL),
    ("pit_unmatched_lines", jobs.unmatched_lines, sql.PIT_UNMATCHED_LINES_SQL),
    ("reconcile_rollup", jobs.revenue_reconciliation, sql.RECONCILE_ROLLUP_SQL),
    ("check_unique", jobs.repeated_event_ids, sql.CHECK_UNIQUE_SQL),
    ("check_primary_key", jobs.key_violations, sql.CHECK_PRIMARY_KEY_SQL),
    ("check_foreign_key", jobs.events_without_master, sql.CHECK_FOREIGN_KEY_SQL),
    ("source_scan", source_scan, sql.SOURCE_SCAN_SQL),
    ("stage_sellers", jobs.stores, sql.STAGE_SELLERS_SQL),
    ("union_customers", jobs.all_customers, sql.UNION_CUSTOMERS_SQL),
    ("union_products", jobs.all_products, sql.UNION_PRODUCTS_SQL),
    ("union_customer_changes", jobs.customer_candidates, sql.UNION_CUSTOMER_CHANGES_SQL),
    ("union_product_changes", jobs.product_candidates, sql.UNION_PRODUCT_CHANGES_SQL),
    ("customer_change_ingest", jobs.landed_customer_changes, sql.CUSTOMER_CHANGE_INGEST_SQL),
    ("product_change_ingest", jobs.landed_product_changes, sql.PRODUCT_CHANGE_INGEST_SQL),
    ("customer_change_winners", jobs.customer_event_winners, sql.CUSTOMER_CHANGE_WINNERS_SQL),
    ("product_change_winners", jobs.product_event_winners, sql.PRODUCT_CHANGE_WINNERS_SQL),
    ("late_change_events", jobs.customer_history_from_arrivals, sql.LATE_CHANGE_EVENTS_SQL),
    ("recurring_refresh", jobs.refreshed_rollup, sql.RECURRING_REFRESH_SQL),
    ("stage_br_customers", jobs.br_customer_feed, sql.STAGE_BR_CUSTOMERS_SQL),
    ("stage_us_customers", jobs.us_customer_feed, sql.STAGE_US_CUSTOMERS_SQL),
    ("stage_customer_changes", jobs.customer_change_feed, sql.STAGE_CUSTOMER_CHANGES_SQL),
    ("stage_br_products", jobs.br_product_feed, sql.STAGE_BR_PRODUCTS_SQL),
    ("stage_us_products", jobs.us_product_feed, sql.STAGE_US_PRODUCTS_SQL),
    ("stage_product_changes", jobs.product_change_feed, sql.STAGE_PRODUCT_CHANGES_SQL),
    ("stage_br_orders", jobs.br_order_headers, sql.STAGE_BR_ORDERS_SQL),
    ("stage_br_order_items", jobs.br_order_items, sql.STAGE_BR_ORDER_ITEMS_SQL),
    ("stage_us_orders", jobs.us_flat_orders, sql.STAGE_US_ORDERS_SQL),
    ("us_order_lines", jobs.us_lines, sql.US_ORDER_LINES_SQL),
    ("customer_history", jobs.customer_versions_report, sql.CUSTOMER_HISTORY_REPORT_SQL),
    ("revenue_at_purchase", jobs.revenue_in_time_order, sql.REVENUE_AT_PURCHASE_SQL),
    ("sales_detail", jobs.daily_sales_detail, sql.SALES_DETAIL_SQL),
    ("declared_checks", jobs.declared_checks, sql.DECLARED_CHECKS_SQL),
    ("raw_constraints_report", jobs.raw_constraint_violations, sql.RAW_CONSTRAINTS_REPORT_SQL),
    ("product_history", jobs.product_versions_report, sql.PRODUCT_HISTORY_REPORT_SQL),
    ("sales_by_store", jobs.monthly_store_revenue, sql.SALES_BY_STORE_SQL),
    ("fx_rate_basis", jobs.rate_basis_report, sql.FX_RATE_BASIS_SQL),
    ("segment_migration", jobs.segment_moves, sql.SEGMENT_MIGRATION_SQL),
    ("customer_cohorts", jobs.cohort_report, sql.CUSTOMER_COHORTS_SQL),
    ("price_vs_catalog", jobs.catalog_price_report, sql.PRICE_VS_CATALOG_SQL),
    ("snapshot_attribution_gap", jobs.attribution_gap, sql.SNAPSHOT_ATTRIBUTION_GAP_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_oracle(spark, sf001, name, job, statement):
    assert_same_rows(job(spark, sf001), statement, sf001)


ODD_CASES = [
    ("order_lines", jobs.usd_order_lines, sql.ORDER_LINES_SQL),
    ("latest_customer_per_key", jobs.customer_feed, sql.LATEST_CUSTOMER_PER_KEY_SQL),
    ("latest_product_per_key", jobs.product_feed, sql.LATEST_PRODUCT_PER_KEY_SQL),
    ("fact_sales", jobs.sales_fact, sql.FACT_SALES_SQL),
    ("sales_by_segment", jobs.monthly_segment_revenue, sql.SALES_BY_SEGMENT_SQL),
    ("check_primary_key", jobs.key_violations, sql.CHECK_PRIMARY_KEY_SQL),
    ("late_change_events", jobs.customer_history_from_arrivals, sql.LATE_CHANGE_EVENTS_SQL),
    ("raw_constraints_report", jobs.raw_constraint_violations, sql.RAW_CONSTRAINTS_REPORT_SQL),
    ("declared_checks", jobs.declared_checks, sql.DECLARED_CHECKS_SQL),
    ("check_unique", jobs.repeated_event_ids, sql.CHECK_UNIQUE_SQL),
    ("check_foreign_key", jobs.events_without_master, sql.CHECK_FOREIGN_KEY_SQL),
    ("reconcile_rollup", jobs.revenue_reconciliation, sql.RECONCILE_ROLLUP_SQL),
    ("customer_change_ingest", jobs.landed_customer_changes, sql.CUSTOMER_CHANGE_INGEST_SQL),
    ("product_change_winners", jobs.product_event_winners, sql.PRODUCT_CHANGE_WINNERS_SQL),
    ("recurring_refresh", jobs.refreshed_rollup, sql.RECURRING_REFRESH_SQL),
    ("pit_unmatched_lines", jobs.unmatched_lines, sql.PIT_UNMATCHED_LINES_SQL),
    ("dim_date", jobs.calendar, sql.DIM_DATE_SQL),
    ("sales_by_current_segment", jobs.monthly_current_segment_revenue, sql.SALES_BY_CURRENT_SEGMENT_SQL),
    ("asof_fx_rate", jobs.fx_rate_per_line, sql.ASOF_FX_RATE_SQL),
    ("customer_cohorts", jobs.cohort_report, sql.CUSTOMER_COHORTS_SQL),
    ("price_vs_catalog", jobs.catalog_price_report, sql.PRICE_VS_CATALOG_SQL),
    ("snapshot_attribution_gap", jobs.attribution_gap, sql.SNAPSHOT_ATTRIBUTION_GAP_SQL),
]


@pytest.mark.parametrize("name,job,statement", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_job_matches_oracle_on_odd_rows(spark, odd, name, job, statement):
    assert_same_rows(job(spark, odd), statement, odd)


def test_schedule_histories_equal_oracle(spark, sf001):
    assert_same_rows(jobs.customer_history_by_schedule(spark, sf001), sql.CUSTOMER_HISTORY_SQL, sf001)
    assert_same_rows(jobs.product_history_by_schedule(spark, sf001), sql.PRODUCT_HISTORY_SQL, sf001)


def test_run_by_run_schedule_equals_oracle(spark, sf0001):
    assert_same_rows(jobs.customer_history_run_by_run(spark, sf0001), sql.CUSTOMER_HISTORY_SQL, sf0001)
    assert_same_rows(jobs.product_history_run_by_run(spark, sf0001), sql.PRODUCT_HISTORY_SQL, sf0001)
