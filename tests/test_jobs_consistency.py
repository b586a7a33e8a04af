"""Cross-job invariants on the sample data: merges, totals and plan shapes."""

from __future__ import annotations

from pyspark.sql import functions as F

from commerce_lakehouse import jobs
from commerce_lakehouse.plans.silver import CUSTOMER_VALUES
from commerce_lakehouse.plans.warehouse import SILVER_SOURCES


def test_daily_merge_keeps_conformed_values(spark, mid_dir):
    merged = jobs.upsert_silver_customers(spark, mid_dir)
    conformed = jobs.conform_customers(spark, mid_dir)
    assert merged.select(*CUSTOMER_VALUES).exceptAll(conformed.select(*CUSTOMER_VALUES)).count() == 0
    assert merged.count() == conformed.count()
    assert merged.where(F.col("created_timestamp") > F.col("updated_timestamp")).count() == 0


def test_report_totals_reconcile_with_kpis(spark, mid_dir):
    kpis = jobs.sales_kpis(spark, mid_dir).first()
    revenue = kpis["gross_amount"] - kpis["discount_amount"]
    geo = jobs.sales_by_geography(spark, mid_dir)
    assert geo.where("level = 'all'").first()["revenue"] == revenue
    for level in ("country", "state", "city", "postal"):
        assert geo.where(F.col("level") == level).agg(F.sum("revenue")).first()[0] == revenue
    assert jobs.sales_by_customer(spark, mid_dir).agg(F.sum("revenue")).first()[0] == revenue
    assert jobs.department_margin(spark, mid_dir).agg(F.sum("revenue")).first()[0] == revenue
    channel = jobs.sales_by_channel(spark, mid_dir)
    assert channel.where("level = 'all'").first()["revenue"] == revenue
    periods = jobs.sales_by_period(spark, mid_dir)
    for grain in ("day", "week", "month", "quarter", "year"):
        assert periods.where(F.col("grain") == grain).agg(F.sum("gross_amount")).first()[0] == kpis["gross_amount"]


def test_rejects_reconcile(spark, mid_dir):
    found = jobs.reconcile_rejects(spark, mid_dir).collect()
    for feed in SILVER_SOURCES.values():
        delivered = spark.read.parquet(f"{mid_dir}/{feed}.parquet").count()
        read = next(r["rows_read"] for r in found if r["feed"] == feed)
        assert read > delivered if feed == "web_event_docs" else read == delivered  # a session holds several events
    for row in found:
        assert row["rows_read"] == row["rows_kept"] + row["rows_rejected"] + row["rows_superseded"]
        assert row["rows_superseded"] >= 0


def test_build_is_sound_and_rerun_changes_nothing(spark, small_dir):
    first = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, small_dir).collect()}
    again = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, small_dir).collect()}
    assert first == again and len(first) == 18
    assert jobs.check_primary_keys(spark, small_dir).count() == 0
    assert all(r["null_rows"] == 0 for r in jobs.check_not_null(spark, small_dir).collect())


def test_reports_have_no_cross_products(spark, small_dir):
    for job in (jobs.promotion_uplift, jobs.customer_360, jobs.supplier_performance, jobs.check_foreign_keys,
                jobs.shipping_efficiency, jobs.escalation_queue):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
