"""Files that keep arriving are landed once each; the rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from commerce_lakehouse.plans.warehouse import WarehouseBuild
from commerce_lakehouse.schemas import FEED_LAYOUTS, ddl
from commerce_lakehouse.sources.storage import Warehouse
from commerce_lakehouse.sources.tables import create_namespace, point_parts

NOW = dt.datetime(2026, 6, 1)


@pytest.fixture
def place(tmp_path):
    (tmp_path / "in" / "ship_method_feed.csv").mkdir(parents=True)
    (tmp_path / "in" / "review_docs.jsonl").mkdir()
    return tmp_path


def deliver(place, name, codes):
    lines = [f'"{c}","by {c}","road","s",2024-01-01T00:00:00.000000' for c in codes]
    header = "shipping_method_code,shipping_method_name,shipping_type,source_system,load_time"
    (place / "in" / "ship_method_feed.csv" / name).write_text("\n".join([header, *lines]))


def landed(spark, place, feed="ship_method_feed", now=NOW):
    return WarehouseBuild(spark, str(place / "in"), Warehouse(spark, str(place / "wh")), now).land(feed)


def test_only_new_files_are_landed(spark, place):
    deliver(place, "a.csv", "ABC")
    assert landed(spark, place).count() == 3
    deliver(place, "b b%.csv", "AD")
    assert landed(spark, place).count() == 5
    shutil.copy(place / "in/ship_method_feed.csv/a.csv", place / "again.csv")
    shutil.copy(place / "again.csv", place / "in/ship_method_feed.csv/a.csv")  # the same file, delivered again
    assert landed(spark, place).count() == landed(spark, place, now=dt.datetime(2026, 7, 1)).count() == 5
    deliver(place, "a.csv", "ABCX")  # a known name with other content
    assert landed(spark, place).count() == 9


def test_a_stop_between_files_neither_loses_nor_doubles_rows(spark, place, monkeypatch):
    deliver(place, "a.csv", "ABC")
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "deliver", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            landed(spark, place)
    deliver(place, "b.csv", "DE")
    assert sorted(r[0] for r in landed(spark, place).collect()) == list("ABCDE")
    assert landed(spark, place).count() == 5


def test_rejects_of_a_delivery_are_kept_once(spark, place):
    docs = place / "in/review_docs.jsonl"
    line = '{"raw_data": "%s", "source_system": "s", "load_ts": "2024-01-01T00:00:00.000000"}\n'
    (docs / "a.jsonl").write_text(line % "{}" + line % "broken" + "not a record\n")
    assert landed(spark, place, "review_docs").count() == 1
    (docs / "b.jsonl").write_text(line % "[]")
    assert landed(spark, place, "review_docs").count() == 1
    wh = Warehouse(spark, str(place / "wh"))
    assert wh.read("rejects", "bronze_review_docs").count() == 2 and wh.read("rejects", "malformed_review_docs").count() == 1


def test_one_part_is_replaced_without_the_others(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, 202301), (2, 202302), (3, None)], "n long, month long")
    wh.replace("gold", "t", rows, part="month")
    table = wh.parted("gold", "t")
    before = table.state()["folders"]
    table.commit(spark.createDataFrame([(9, 202301), (8, 202303)], rows.schema), "month", replaced=[202301], notes={"most": 9})
    after = table.state()["folders"]
    assert sorted(map(tuple, wh.read("gold", "t").collect()), key=str) == [(2, 202302), (3, None), (8, 202303), (9, 202301)]
    assert {p for p in before if before[p] == after[p]} == {"202302", "__HIVE_DEFAULT_PARTITION__"} and table.note("most") == 9
    assert [tuple(r) for r in table.read([None]).collect()] == [(3, None)] and table.read([7]).count() == 0


def test_feeds_missing_altogether_are_empty(spark, tmp_path):
    (tmp_path / "in" / "promo_feed.csv").mkdir(parents=True)
    assert landed(spark, tmp_path, "promo_feed").columns == spark.createDataFrame([], ddl(FEED_LAYOUTS["promo_feed"])).columns


def test_a_table_in_parts_is_read_by_name_at_its_newest_state(spark, tmp_path):
    create_namespace(spark, "parts_by_name")
    rows = spark.createDataFrame([(1, 202301), (2, 202302), (3, None)], "n long, month long")
    for place, new in (("one", 9), ("two", 8)):  # the second warehouse takes over the name
        wh = Warehouse(spark, f"{tmp_path}/{place}")
        wh.replace("gold", "t", rows, part="month")
        point_parts(spark, "parts_by_name", "t", wh.parted("gold", "t"))
        wh.parted("gold", "t").commit(spark.createDataFrame([(new, 202301)], rows.schema), "month", replaced=[202301])
        point_parts(spark, "parts_by_name", "t", wh.parted("gold", "t"))
        assert sorted(r.n for r in spark.table("parts_by_name.t").collect()) == [2, 3, new]
