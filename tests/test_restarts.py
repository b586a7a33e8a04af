"""Builds that stop, run again later or see odd input keep their rows and keys."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from commerce_lakehouse import jobs
from commerce_lakehouse.plans.facts import daily_channel_totals
from commerce_lakehouse.plans.silver import CUSTOMER_VALUES, conform_customers, conform_orders, parse_documents
from commerce_lakehouse.functions.calendar import date_key, key_to_date
from commerce_lakehouse.plans.warehouse import WarehouseBuild
from commerce_lakehouse.schemas import ALL_FEEDS, ddl
from commerce_lakehouse.sources.storage import Warehouse
from commerce_lakehouse.streaming.loads import sales_totals, stream_sales_totals, stream_silver_changes

LATER = dt.datetime(2026, 7, 1)


def test_a_stopped_or_later_run_lands_nothing_twice(spark, odd_dir, tmp_path, monkeypatch):
    def build(now):
        return WarehouseBuild(spark, odd_dir, Warehouse(spark, str(tmp_path)), now)

    feeds = ["review_docs", "channel_feed", "customer_feed"]
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "mark_step", lambda *_: None)  # as if each step ended before its marker
        first = {f: build(dt.datetime(2026, 6, 1)).land(f).count() for f in feeds}
    assert first == {f: build(dt.datetime(2026, 6, 1)).land(f).count() for f in feeds}
    assert first == {f: build(LATER).land(f).count() for f in feeds}


def test_customer_keys_survive_a_second_run(spark, odd_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    columns = ["customer_key", "customer_id", "effective_from", "effective_to", "email"]
    first, second = (sorted(map(tuple, WarehouseBuild(spark, odd_dir, wh, now).gold("dim_customer").select(*columns).collect()), key=repr)
                     for now in (dt.datetime(2026, 6, 1), LATER))
    assert first == second and len({r[0] for r in second}) == len(second)


def test_versions_go_on_after_six_digits(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    layout = [("n", "bigint")]
    spark.range(1).withColumnRenamed("id", "n").write.parquet(f"{tmp_path}/silver/t/v999999")
    wh.replace("silver", "t", spark.range(5).withColumnRenamed("id", "n"), layout)
    assert wh.read("silver", "t", layout).count() == 5


def test_calendar_range_is_a_parameter(spark, odd_dir, tmp_path):
    days = (dt.date(2021, 12, 30), dt.date(2025, 1, 2))
    assert WarehouseBuild(spark, odd_dir, Warehouse(spark, str(tmp_path)), calendar=days).gold("dim_date").count() == 1100


@pytest.mark.parametrize(("text", "valid"), [
    ('{"a":1}\n', True), ('\t{"a":1}', True), ('{"a":1,"a":2}', True), ("{}", True), ('{"a":"}"}', True),
    ('{"a":1} {"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}]', False), ('{"a":1', False), ("[1]", False), ("7", False), ("", False), (None, False),
])
def test_only_one_complete_json_object_is_valid(spark, text, valid):
    assert parse_documents(spark.createDataFrame([(text,)], "raw_data string")).first()["doc_ok"] is valid


def test_keys_of_early_years_read_back(spark):
    days = [dt.date(224, 1, 5), dt.date(2024, 2, 29), None]
    rows = spark.createDataFrame([(d,) for d in days], "day date").select(key_to_date(date_key("day")))
    assert [r[0] for r in rows.collect()] == days


def test_reports_take_a_day_of_an_early_year(spark, small_dir, tmp_path):
    for feed in ALL_FEEDS:
        rows = spark.read.parquet(f"{small_dir}/{feed}.parquet")
        for column, name in (("order_date", "order_feed"), ("shipment_date", "shipment_feed"), ("snapshot_date", "inventory_feed")):
            if feed == name:  # one mistyped year, made up for the test
                good = rows.filter(F.col(column).rlike("^202[0-9]-[0-9]{2}-[0-9]{2}$")).limit(1)
                rows = rows.unionByName(good.withColumn(column, F.lit("0224-01-05")).withColumn("product_id", F.lit("P-OLD")))
        rows.write.parquet(f"{tmp_path}/{feed}.parquet")
    for job in (jobs.sales_by_period, jobs.sales_by_customer, jobs.market_expansion, jobs.promotion_uplift, jobs.shipments_by_geography,
                jobs.inventory_position, jobs.stock_risk, jobs.review_sentiment_trend):
        assert job(spark, str(tmp_path)).collect()


def test_customer_changes_in_any_order_end_alike(spark, odd_dir, tmp_path):
    feed = spark.read.parquet(f"{odd_dir}/customer_feed.parquet").select(*[n for n, _ in ALL_FEEDS["customer_feed"]])
    few = feed.filter("substring(trim(customer_id), -1) in ('1', '7')").orderBy(F.desc("load_time")).collect()
    third = len(few) // 3 + 1
    for part in itertools.batched(few, third):  # newest first, so equal load times are split too
        spark.createDataFrame(part, ddl(ALL_FEEDS["customer_feed"])).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    wh = Warehouse(spark, f"{tmp_path}/wh")
    stream_silver_changes(spark, f"{tmp_path}/in", wh, f"{tmp_path}/offsets").awaitTermination()
    expected = conform_customers(spark.createDataFrame(few, ddl(ALL_FEEDS["customer_feed"])), LATER).kept.select(*CUSTOMER_VALUES)
    found = wh.read("silver", "customers_stream").select(*CUSTOMER_VALUES)
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0 < found.count()


def test_streamed_totals_equal_those_of_all_lines(spark, odd_dir, tmp_path, monkeypatch):
    layout = ALL_FEEDS["order_feed"]
    feed = spark.read.parquet(f"{odd_dir}/order_feed.parquet").select(*[n for n, _ in layout])
    some = feed.orderBy("load_time").collect()
    for part in itertools.batched(some, len(some) // 3 + 1):
        spark.createDataFrame(part, ddl(layout)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    wh = Warehouse(spark, f"{tmp_path}/wh")

    def drain():
        stream_sales_totals(spark, f"{tmp_path}/in", wh, f"{tmp_path}/offsets").awaitTermination()

    with monkeypatch.context() as stopped:  # the first batch stops after its lines are merged
        stopped.setattr("commerce_lakehouse.plans.facts.daily_channel_totals", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            drain()
    drain()
    drain()
    expected = daily_channel_totals(conform_orders(spark.createDataFrame(some, ddl(layout)), LATER).kept)
    found = sales_totals(wh).select(*expected.columns)
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0 < found.count()
