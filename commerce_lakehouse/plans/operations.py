"""Operational reports on the feeds themselves: arrival lag and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.functions.cleaning import clean_text, to_date_strict
from commerce_lakehouse.plans import silver as S

LATE_AFTER_DAYS = 7


def _lags(feed: str, business_date, landed) -> callable:
    def shape(df: DataFrame) -> DataFrame:
        return (df.select(F.lit(feed).alias("feed"), business_date.alias("_day"), F.to_date(landed).alias("_landed"))
                .where(F.col("_day").isNotNull())
                .select("feed", F.trunc("_day", "month").alias("month_start"),
                        F.datediff("_landed", "_day").cast("bigint").alias("lag_days")))
    return shape


def feed_freshness(orders: DataFrame, shipments: DataFrame, inventory: DataFrame, reviews: DataFrame,
                   web_docs: DataFrame) -> DataFrame:
    """Per feed and business month: rows, rows landing more than a week late, worst lag.

    Every landed row counts, repeats included; rows whose business date does
    not parse are skipped. Web sessions count once per event.
    """
    review_rows = S.document_review_dates(reviews)
    web_rows = S.document_events(web_docs)
    parts = [
        _lags("order_feed", to_date_strict(clean_text("order_date")), F.col("load_time"))(orders),
        _lags("shipment_feed", to_date_strict(clean_text("shipment_date")), F.col("load_time"))(shipments),
        _lags("inventory_feed", to_date_strict(clean_text("snapshot_date")), F.col("load_time"))(inventory),
        _lags("review_docs", F.col("review_date"), F.col("load_ts"))(review_rows),
        _lags("web_event_docs", F.to_date("event_ts"), F.col("load_ts"))(web_rows),
    ]
    all_rows = parts[0]
    for p in parts[1:]:
        all_rows = all_rows.unionByName(p)
    return all_rows.groupBy("feed", "month_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lag_days") > LATE_AFTER_DAYS).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"))


def reconcile_rejects(accounts: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Per feed, the rows read, kept, rejected and superseded.

    ``accounts`` holds, per feed, a frame of numbers ``n`` for each of these parts. Each part is
    counted where it was stored, so a row that got lost or doubled on the way shows as a difference.
    """
    rows = None
    for feed, parts in accounts.items():
        for part, numbers in parts.items():
            one = numbers.select(F.lit(feed).alias("feed"), F.lit(part).alias("_part"), F.col("n").cast("bigint").alias("n"))
            rows = one if rows is None else rows.unionByName(one)
    return rows.groupBy("feed").agg(*[
        F.coalesce(F.sum(F.when(F.col("_part") == part, F.col("n"))), F.lit(0)).alias(f"rows_{part}")
        for part in ("read", "kept", "rejected", "superseded")])
