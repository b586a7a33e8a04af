"""Corrected and rejected order records against plain Python, and record numbers of files read in splits."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from commerce_lakehouse.plans.silver import failed_order_columns, valid_rows
from commerce_lakehouse.plans.updates import CORRECTED, sales_corrections
from commerce_lakehouse.sources.files import with_file_row_number

AMOUNTS = ["quantity", "unit_price", "gross_amount", "discount_amount", "tax_amount", "net_amount"]
UPPER = ["channel_code", "promo_code", "payment_status"]


def cleaned(row):
    row = {c: (v.strip(" ") or None) if isinstance(v, str) else v for c, v in row.asDict().items()}
    return row | {c: row[c] and row[c].upper() for c in UPPER}


def is_day(text):
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text or "") and dt.date.fromisoformat(text))
    except ValueError:
        return False


def failed(row):
    missing = [c for c in ("order_id", "order_line_id") if row[c] is None] + ["order_date"] * (not is_day(row["order_date"]))
    return missing + [c for c in AMOUNTS if row[c] is not None and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", row[c])]


def rank(row):
    return row["load_time"], *[(v is not None, (v or "").encode()) for c, v in row.items() if c != "load_time"]


def typed(row, column):
    value = row[column]
    return str(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)) if value and column in AMOUNTS else value


@pytest.fixture(scope="module")
def orders(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/order_feed.parquet")


def test_corrections_equal_those_of_loading_month_by_month(spark, orders):
    months = defaultdict(list)
    for row in map(cleaned, orders.collect()):
        if not failed(row):
            months[row["load_time"].date().replace(day=1)].append(row)
    held, expected = {}, set()
    for month in sorted(months):
        before = dict(held)
        for row in months[month]:
            line = row["order_id"], row["order_line_id"]
            held[line] = max(held.get(line, row), row, key=rank)
        expected |= {(month, *line, c, typed(old, c), typed(held[line], c)) for line, old in before.items() for c in CORRECTED if typed(old, c) != typed(held[line], c)}
    found = sales_corrections(valid_rows("order_feed", orders, dt.datetime(2026, 6, 1)).valid).collect()
    assert expected and sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_every_failed_column_is_named(spark, orders):
    wrong = [(r, failed(cleaned(r))) for r in orders.collect()]
    expected = sorted(((r.order_id, r.order_line_id, ", ".join(columns)) for r, columns in wrong if columns), key=repr)
    assert expected == sorted(map(tuple, failed_order_columns(orders, ["order_id", "order_line_id"]).collect()), key=repr)


def test_files_read_in_splits_are_numbered_through(spark, tmp_path):
    for name, n in (("a b.csv", 3000), ("b.csv", 1), ("c.csv", 700)):
        (tmp_path / name).write_text("n\n" + "".join(f"{i}\n" for i in range(1, n + 1)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        read = spark.read.option("header", True).schema("n long").csv(str(tmp_path))
        assert read.rdd.getNumPartitions() > 3
        rows = with_file_row_number(read).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == 3701 and all(r.n == r.file_row_number for r in rows) and "b.csv" in {r.file_name for r in rows}
