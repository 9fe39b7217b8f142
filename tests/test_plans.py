"""Plan shape of the main jobs: built-in expressions only, pruned scans, no pairing joins."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from chronomart.operators.temporal import point_in_time_join
from chronomart.plans import jobs


def explain(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_has_no_python_and_no_pairing_joins(spark, sf001):
    plan = explain(jobs.monthly_segment_revenue(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "HashAggregate" in plan


def test_rollup_reads_only_the_columns_it_needs(spark, sf001):
    plan = explain(jobs.monthly_segment_revenue(spark, sf001))
    scans = re.findall(r"ReadSchema: struct<([^\n]*)>", plan)
    assert len(scans) >= 6
    for schema in scans:
        for wide in ("address_summary", "customer_city", "customer_unique_id", "category_name"):
            assert wide not in schema, schema


def test_fact_joins_keep_key_equality(spark, sf001):
    plan = explain(jobs.sales_fact(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Join condition" in plan


def test_preview_rows_come_from_the_fact(spark, sf001):
    preview = jobs.fact_preview(spark, sf001).collect()
    fact = {tuple(r) for r in jobs.sales_fact(spark, sf001).collect()}
    assert len(preview) == 20 and len({tuple(r) for r in preview}) == 20
    assert all(tuple(r) in fact for r in preview)


def test_reports_are_ordered(spark, sf001):
    rows = jobs.revenue_in_time_order(spark, sf001).collect()
    assert [(r["ordered_at"], r["order_line_nk"]) for r in rows] == sorted(
        (r["ordered_at"], r["order_line_nk"]) for r in rows
    )
    detail = jobs.daily_sales_detail(spark, sf001).collect()
    assert [(r["ordered_day"], r["order_line_nk"]) for r in detail] == sorted(
        (r["ordered_day"], r["order_line_nk"]) for r in detail
    )
    history = jobs.customer_versions_report(spark, sf001).collect()
    assert [(r["customer_nk"], r["valid_from"]) for r in history] == sorted(
        (r["customer_nk"], r["valid_from"]) for r in history
    )
    report = jobs.segment_report(spark, sf001).collect()
    keys = [(r["order_month"], r["customer_segment_at_sale"] is None, r["customer_segment_at_sale"] or "") for r in report]
    assert keys == sorted(keys)


def test_publishing_twice_keeps_one_copy(spark, sf001):
    published = jobs.published_fact(spark, sf001)
    assert published.count() == jobs.sales_fact(spark, sf001).count()
    assert spark.table("fact_sales").count() == published.count()


def test_hot_key_in_point_in_time_join_is_split(spark):
    from pyspark.sql import functions as F

    from chronomart.operators.temporal import point_in_time_join

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Made-up facts: a third of them carry one key, as a best-selling product would.
        facts = spark.range(300_000).select(
            F.when(F.col("id") % 3 == 0, F.lit("hot"))
            .otherwise(F.concat(F.lit("k"), (F.col("id") % 5000).cast("string"))).alias("nk"),
            (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.col("id") % 300)).alias("at"),
        )
        versions = spark.range(5001).select(
            F.when(F.col("id") == 5000, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("nk"),
            F.lit("2023-01-01").cast("timestamp_ntz").alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
            F.col("id").alias("sk"),
        )
        joined = point_in_time_join(facts, versions, "nk", F.col("at"), {"sk": "sk"})
        qe = joined._jdf.queryExecution()
        assert qe.toRdd().count() == 300_000
        assert "SortMergeJoin(skew=true)" in spark._jvm.PythonSQLUtils.explainString(qe, "formatted")
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_validated_reads_keep_filter_pushdown(spark, sf001):
    from pyspark.sql import functions as F

    from chronomart.sources.raw import read_source

    orders = read_source(spark, sf001, "br_orders")
    filtered = orders.where(F.col("order_purchase_timestamp") >= F.lit("2024-01-01").cast("timestamp")).select("order_id")
    plan = explain(filtered)
    assert re.search(r"PushedFilters: \[[^\]]*order_purchase_timestamp", plan)
    assert re.search(r"ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp>", plan)


def test_hot_product_is_split_in_the_registered_joins(spark, sf001):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for job in (jobs.product_at_sale, jobs.sales_fact):
            qe = job(spark, sf001)._jdf.queryExecution()
            qe.toRdd().count()
            assert "SortMergeJoin(skew=true)" in spark._jvm.PythonSQLUtils.explainString(qe, "formatted")
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_build_can_be_repeated_and_all_its_tables_read(spark, sf0001, tmp_path):
    import datetime as dt

    out = str(tmp_path / "warehouse")
    times = [dt.datetime(2023, 7, 1), dt.datetime(2030, 1, 1)]
    first = {tuple(r) for r in jobs.build_warehouse(spark, sf0001, out, times).collect()}
    again = {tuple(r) for r in jobs.build_warehouse(spark, sf0001, out, times).collect()}
    assert first == again and first
    for name in ("dim_customers", "dim_products", "dim_stores", "dim_date", "fact_sales", "declared_checks", "customers/history"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    months = spark.read.parquet(f"{out}/fact_sales").select("order_month").distinct().count()
    assert len(spark.read.parquet(f"{out}/fact_sales").inputFiles()) <= 2 * months


def test_facts_are_not_shuffled_to_find_long_histories(spark):
    """Keys made up for the test: one with many versions, one with a single version."""
    v = spark.range(30).selectExpr("if(id < 29, 'long', 'short') AS k", "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, id) AS valid_from", "timestamp_ntz'2024-01-02' + make_interval(0, 0, 0, id) AS valid_to")
    f = spark.range(9).selectExpr("'long' AS k", "timestamp_ntz'2024-01-05' AS at", "id AS fact")
    for most in (10, 100):
        joined = point_in_time_join(f.hint("merge"), v, "k", F.col("at"), {"valid_from": "since"}, long_history=most)
        assert joined.count() == 9
        assert explain(joined).count("Arguments: hashpartitioning(k#") <= 1


def test_declared_checks_read_a_feed_once(spark, tmp_path):
    """Rows made up for the test: one key repeated, one missing."""
    columns = ["customer_nk", "product_nk", "order_line_nk", "revenue_usd", "sales_fact_sk", "customer_sk", "product_sk"]
    values = [("a",) * 7, ("a",) * 7, ("b",) * 7, (None,) * 7]
    spark.createDataFrame(values, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{tmp_path}/rows")
    counts = jobs.declared_check_counts(*[spark.read.parquet(f"{tmp_path}/rows")] * 4)
    assert [r["failures"] for r in counts.collect()] == [1] * 13
    assert len(re.findall(r"ReadSchema: struct<customer_nk:string>", explain(counts))) == 1


def test_build_reads_the_calendar_from_stored_lines(spark, sf001, tmp_path, monkeypatch):
    read, dim_date = [], jobs.M.dim_date
    monkeypatch.setattr("chronomart.plans.marts.dim_date", lambda spark, lines: read.extend(lines.inputFiles()) or dim_date(spark, lines))
    jobs.build_warehouse(spark, sf001, f"{tmp_path}/build")
    assert read and all("/build/order_lines/" in f for f in read)
