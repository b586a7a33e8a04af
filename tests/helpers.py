"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEEDS = ["promo_feed", "channel_feed", "ship_method_feed", "product_feed", "customer_feed", "order_feed",
         "shipment_feed", "inventory_feed", "review_docs", "web_event_docs"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{data_dir}/{feed}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]
