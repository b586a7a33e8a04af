"""Reports on a few made-up rows whose results can be worked out by hand, nulls and ties included."""

from __future__ import annotations

import datetime as dt
import json

from commerce_lakehouse.operators.keys import assign_surrogate_keys
from commerce_lakehouse.plans import dimensions as D
from commerce_lakehouse.plans import silver as S
from commerce_lakehouse.plans.operations import feed_freshness, reconcile_rejects
from commerce_lakehouse.schemas import ALL_FEEDS, SILVER, conform_to, ddl

NOON = dt.datetime(2024, 3, 1, 12)
NEXT = dt.datetime(2024, 3, 2)
EVENTS = "event_id string, event_ts timestamp_ntz, customer_id string, event_type string, product_id string"


def rows(frame):
    return {tuple(r) for r in frame.collect()}


def made(spark, layout, *records):
    """Rows with the given columns; all others are null."""
    names = list(dict.fromkeys(c for r in records for c in r))
    types = dict(layout)
    frame = spark.createDataFrame([tuple(r.get(c) for c in names) for r in records], ddl([(c, types[c]) for c in names]))
    return conform_to(frame, layout)


def test_arrival_lags(spark):
    def feed(name, *records):
        return made(spark, ALL_FEEDS[name], *records)

    orders = feed("order_feed", {"order_date": "2024-02-22", "load_time": NOON}, {"order_date": "2024-02-22", "load_time": NOON},
                  {"order_date": "2024-02-23", "load_time": NOON}, {"order_date": "never", "load_time": NOON})
    shipments = feed("shipment_feed", {"shipment_date": " 2024-03-01", "load_time": NOON})
    stock = feed("inventory_feed", {"snapshot_date": "2023-13-01", "load_time": NOON})
    reviews = feed("review_docs", {"raw_data": '{"review_date": "2024-03-02"}', "load_ts": NOON}, {"raw_data": '{"review_date": "2024-03-02"', "load_ts": NOON})
    sessions = feed("web_event_docs", {"raw_data": json.dumps({"events": [{"ts": "2024-01-31T23:59:59"}, {"ts": "2024-01-01T00:00:00"}, {"ts": None}]}), "load_ts": NOON})
    found = rows(feed_freshness(orders, shipments, stock, reviews, sessions).select("feed", "month_start", "rows", "late_rows", "max_lag_days"))
    assert found == {("order_feed", dt.date(2024, 2, 1), 3, 2, 8), ("shipment_feed", dt.date(2024, 3, 1), 1, 0, 0),
                     ("review_docs", dt.date(2024, 3, 1), 1, 0, -1), ("web_event_docs", dt.date(2024, 1, 1), 2, 2, 60)}


def test_category_takes_the_latest_values_that_are_there(spark):
    products = made(
        spark, SILVER["products"],
        {"product_id": "1", "category_id": "b", "category_name": "Old", "department_id": "d", "bronze_load_time": NOON},
        {"product_id": "2", "category_id": "b", "category_name": "New", "department_id": None, "bronze_load_time": NEXT},
        {"product_id": "3", "category_id": "a", "category_name": "X", "department_id": "gone", "bronze_load_time": NOON},
        {"product_id": "4", "category_id": "a", "category_name": "Y", "department_id": "gone", "bronze_load_time": NOON},
        {"product_id": "5", "category_id": None, "category_name": "None", "department_id": "d", "bronze_load_time": NEXT})
    departments = spark.createDataFrame([(4, "d")], "department_key bigint, department_id string")
    found = D.dim_category(products, departments, None).select("category_key", "category_id", "category_name", "department_key")
    assert rows(found) == {(1, "a", "Y", None), (2, "b", "New", 4)}


def test_new_members_are_numbered_after_the_known_ones(spark):
    known = spark.createDataFrame([("m", 1), ("x", 2)], "product_id string, product_key bigint")
    now = spark.createDataFrame([(c,) for c in "xamz"], "product_id string")
    assert rows(assign_surrogate_keys(now, ["product_id"], "product_key", known).select("product_id", "product_key")) == {("m", 1), ("x", 2), ("a", 3), ("z", 4)}


def test_copies_of_a_key_are_counted_and_losses_show(spark):
    feed = made(spark, ALL_FEEDS["channel_feed"], *[{"channel_code": c, "load_time": NOON} for c in ("web", " WEB", "WEB", "shop", "", None)])
    done = S.conform_channels(feed, NOON)
    assert rows(done.kept.select("channel_code", "copies")) == {("WEB", 3), ("SHOP", 1)}
    parts = {"read": feed.selectExpr("1 AS n"), "kept": done.kept.selectExpr("1 AS n"), "superseded": done.kept.selectExpr("copies - 1 AS n"),
             "rejected": done.rejected.selectExpr("1 AS n")}
    lost = parts | {"kept": parts["kept"].limit(1)}
    assert rows(reconcile_rejects({"channel_feed": parts, "lossy": lost})) == {("channel_feed", 6, 2, 2, 2), ("lossy", 6, 1, 2, 2)}
