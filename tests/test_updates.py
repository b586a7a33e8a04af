"""Late values and forecasts on small made-up rows: ties, resent sessions, unknown customers, later demand."""

from __future__ import annotations

import datetime as dt
import json

from commerce_lakehouse.plans import updates as U
from commerce_lakehouse.plans.insights import monthly_state_demand, regional_demand_forecast
from commerce_lakehouse.plans.silver import conform_order_status, conform_product_details, flatten_web_events
from commerce_lakehouse.schemas import UPDATE_FEEDS, ddl

NOW = dt.datetime(2025, 1, 1)
DAY = dt.datetime(2024, 5, 1)


def test_latest_message_counts_whole_and_ties_are_settled(spark):
    rows = [("1", " 1 ", "shipped", "no", None, DAY), ("1", "1", "", "maybe", None, NOW), ("2", "1", "placed", "Y", None, DAY),
            ("2", "1", "PLACED", "0", None, DAY), ("2", "1", None, "Y", None, DAY), (None, "1", "PLACED", "Y", None, DAY), ("3", " ", "PLACED", "Y", None, DAY)]
    done = conform_order_status(spark.createDataFrame(rows, ddl(UPDATE_FEEDS["order_status_feed"])), NOW)
    assert {(r.order_id, r.order_line_id, r.order_status, r.return_flag) for r in done.kept.collect()} == {
        ("1", "1", None, None), ("2", "1", "PLACED", True)}
    assert sorted(r.reason for r in done.rejected.collect()) == ["missing order_id", "missing order_line_id"]


def test_product_weights_are_plain_decimals(spark):
    weights = {"0.805": "0.81", "-0.5": "-0.50", "0,80": None, "0.80 kg": None, "123456789": None, "heavy": None, "": None}
    rows = [(w + "!", "a\nb", w, "Red", None, None, DAY) for w in weights]
    done = conform_product_details(spark.createDataFrame(rows, ddl(UPDATE_FEEDS["product_detail_feed"])), NOW).kept.collect()
    assert {r.product_id[:-1]: r.product_weight and str(r.product_weight) for r in done} == weights


def test_only_missing_customer_keys_are_filled(spark):
    fact = spark.createDataFrame([("x", 5), ("y", None), ("z", None)], "event_id string, customer_key bigint")
    ids = spark.createDataFrame([("x", "A"), ("y", "A"), ("z", None)], "event_id string, customer_id string")
    customers = spark.createDataFrame([("A", 5, False), ("A", 6, True)], "customer_id string, customer_key bigint, is_current boolean")
    found = U.missing_customer_keys(fact, ids, customers, ["event_id"])
    assert {tuple(r) for r in U.fill_customer_keys(fact, found, ["event_id"]).collect()} == {("x", 5), ("y", 6), ("z", None)}


def test_forecast_ignores_later_demand(spark):
    cutoff = dt.date(2024, 7, 1)
    months = [f"{2022 + m // 12}-{m % 12 + 1:02d}-15" for m in range(36)]
    lines = [("A", day, str(10 + 4 * (i % 2))) for i, day in enumerate(months)] + [("B", "2024-08-02", "3"), (None, "0224-01-05", None)]
    customers = spark.createDataFrame([("A", "US", None), ("B", "US", "WA")], "customer_id string, country_code string, state_code string")

    def forecast(rows):
        orders = spark.createDataFrame(rows, "customer_id string, order_date string, quantity string")
        return regional_demand_forecast(monthly_state_demand(orders, customers, cutoff), cutoff)

    rows, errors = forecast(lines)
    found = {(r.country_code, r.state_code, r.month): (r.forecast, float(r.actual)) for r in rows.collect()}
    assert len(found) == 12 and found["US", None, dt.date(2024, 8, 1)] == (12.0, 14.0) and found[None, None, cutoff] == (0.0, 0.0)
    assert errors.first().total_error == 12.0 == errors.first().repeated_month_error
    doubled, _ = forecast(lines + [("A", "2024-09-01", "1000")])
    assert {(r.country_code, r.month): r.forecast for r in doubled.collect()} == {(k[0], k[2]): v[0] for k, v in found.items()}
