"""Status messages that arrive after their sales lines rewrite only the months of those lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from commerce_lakehouse.plans.warehouse import WarehouseBuild
from commerce_lakehouse.schemas import FEED_LAYOUTS, ddl
from commerce_lakehouse.sources.storage import Warehouse

NOW = dt.datetime(2026, 6, 1)


def test_only_months_with_new_messages_are_rewritten(spark, odd_dir, tmp_path):
    for feed, layout in FEED_LAYOUTS.items():
        spark.read.parquet(f"{odd_dir}/{feed}.parquet").select(*[c for c, _ in layout]).write.parquet(f"{tmp_path}/in/{feed}.parquet")
    wh = Warehouse(spark, f"{tmp_path}/wh")
    copy = Warehouse(spark, f"{tmp_path}/wh/updated").parted("gold", "fact_sales")

    def updated():
        return WarehouseBuild(spark, f"{tmp_path}/in", wh, NOW).updated("fact_sales")

    def send(*messages):  # made up for the test
        rows = [(order, line, status, flag, "test", dt.datetime(2026, 1, 1)) for order, line, status, flag in messages]
        spark.createDataFrame(rows, ddl(FEED_LAYOUTS["order_status_feed"])).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/order_status_feed.parquet")

    key = ["order_id", "order_line_nk"]
    before = {(r.order_id, r.order_line_nk): (r.order_status, r.return_flag) for r in updated().collect()}
    first = copy.state()["folders"]
    line = wh.read("gold", "fact_sales").where("order_month IS NOT NULL AND order_line_nk IS NOT NULL").orderBy(*key).first()
    send((line.order_id, line.order_line_nk, "lost at sea", "yes"), ("no such order", "1", "PLACED", "no"))
    after = {(r.order_id, r.order_line_nk): (r.order_status, r.return_flag) for r in updated().collect()}
    second = copy.state()["folders"]
    assert after == before | {(line.order_id, line.order_line_nk): ("LOST AT SEA", True)}
    assert {m for m in first if first[m] != second[m]} == {str(line.order_month)} and first.keys() == second.keys()
    send(("no such order", "2", "PLACED", "no"))
    assert updated().count() == len(before) and copy.state()["folders"] == second
    assert spark.table("gold.fact_sales_updated").where(F.col("order_status") == "LOST AT SEA").count() == 1
