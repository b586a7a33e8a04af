"""Gold fact loads: sales, shipments, inventory, reviews and web events.

Each ``*_rows`` function turns conformed silver rows into fact rows that are
not yet in the fact table (an anti-join on the business key, so a rerun loads
nothing twice) and gives them surrogate keys after the current maximum. The
facts are appended, partitioned by the month of their date key, by the
warehouse job.

Keys are assigned first, on the cheap typed rows: the range partitioning
behind the keys samples its input, which would otherwise run text enrichment
and lookups twice. Enrichment and lookups then read the checkpointed rows.

Lookups are left joins: an unknown or NULL id keeps its row with a NULL key.
Customer lookups use the customer's *current* version. Joins carry no
broadcast hint; adaptive execution broadcasts a dimension when its measured
size allows and otherwise splits skewed keys (the hot reseller account, Zipf
products) across tasks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.functions.calendar import date_key, month_of_key
from commerce_lakehouse.functions.cleaning import to_date_strict, to_decimal
from commerce_lakehouse.functions.text import enrich_reviews, enrich_reviews_with_model
from commerce_lakehouse.operators.keys import assign_surrogate_keys, number_rows
from commerce_lakehouse.schemas import GOLD, TS, conform_to

SALES_EXTRA = [("order_month", "bigint")]
SHIPMENT_EXTRA = [("product_id", "string"), ("shipment_month", "bigint")]
INVENTORY_EXTRA = [("product_id", "string"), ("snapshot_month", "bigint")]
REVIEW_EXTRA = [("review_month", "bigint")]
WEB_EXTRA = [("event_month", "bigint")]


def _current_customer_keys(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.where(F.col("is_current")).select("customer_id", "customer_key")


def _new_only(rows: DataFrame, existing: DataFrame | None, key: list[str], probe: bool = False) -> DataFrame:
    """Rows whose business key is not in ``existing`` yet.

    With ``probe`` (a small batch against a large fact), the fact is first
    semi-joined with the batch's own keys: that side is small and measured at
    run time, so the fact's key columns are scanned but not shuffled.
    """
    if existing is None:
        return rows
    seen = existing.select(*key)
    if probe:
        seen = seen.join(rows.select(*key).distinct(), key, "left_semi")
    return rows.join(seen.distinct(), key, "left_anti")


@dataclass
class Loaded:
    """What a fact holds of the rows at hand: ``keys`` has their business and surrogate keys, ``last`` is the fact's largest."""

    keys: DataFrame
    last: int


def _numbered(rows: DataFrame, key: list[str], key_col: str, existing: DataFrame | Loaded | None, probe: bool = False) -> DataFrame:
    """Rows with their surrogate key: those that ``existing`` lacks or, with :class:`Loaded`, all, of which known ones keep theirs."""
    if isinstance(existing, Loaded):
        return assign_surrogate_keys(rows, key, key_col, existing.keys, after=existing.last)
    return number_rows(_new_only(rows, existing, key, probe), key, key_col, _key_after(existing, key_col))


def _key_after(existing: DataFrame | None, key_col: str) -> int:
    if existing is None:
        return 0
    return int(existing.agg(F.max(key_col)).first()[0] or 0)


def sales_rows(orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_channel: DataFrame,
               dim_promotion: DataFrame, existing: DataFrame | Loaded | None = None) -> DataFrame:
    """New order lines as fact_sales rows (plus ``order_month`` for partitioning)."""
    lines = orders.select(
        "order_id", F.col("order_line_id").alias("order_line_nk"),
        date_key(to_date_strict("order_date")).alias("order_date_key"),
        "customer_id", "product_id", "channel_code", "promo_code", "payment_status",
        *[to_decimal(c, 18, 2).alias(c) for c in
          ("quantity", "unit_price", "gross_amount", "discount_amount", "tax_amount", "net_amount")])
    keyed = _numbered(lines, ["order_id", "order_line_nk"], "sales_key", existing)
    joined = (keyed
              .join(_current_customer_keys(dim_customer), "customer_id", "left")
              .join(dim_product.select("product_id", "product_key", "unit_cost"), "product_id", "left")
              .join(dim_channel.select("channel_code", "channel_key"), "channel_code", "left")
              .join(dim_promotion.select("promo_code", "promotion_key"), "promo_code", "left")
              .withColumn("order_status", F.lit(None).cast("string"))
              .withColumn("return_flag", F.lit(None).cast("boolean"))
              .withColumn("order_month", month_of_key("order_date_key")))
    return conform_to(joined, GOLD["fact_sales"] + SALES_EXTRA)


def daily_channel_totals(orders: DataFrame, *groups: str) -> DataFrame:
    """Lines, distinct orders, quantity and revenue of conformed order lines per order date and channel (and ``groups``)."""
    quantity, gross, discount = (F.coalesce(to_decimal(c, 18, 2), F.lit(0)) for c in ("quantity", "gross_amount", "discount_amount"))
    return orders.groupBy(*groups, to_date_strict("order_date").alias("order_date"), "channel_code").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
        F.sum(quantity).cast("decimal(38,2)").alias("quantity"), F.sum(gross - discount).cast("decimal(38,2)").alias("revenue"))


def shipment_rows(shipments: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                  dim_shipping_method: DataFrame, existing: DataFrame | Loaded | None = None) -> DataFrame:
    """New shipment lines as fact_shipment rows (plus product_id and month)."""
    lines = shipments.select(
        "shipment_id", "order_id", date_key("shipment_date").alias("shipment_date_key"), "customer_id",
        "product_id", "shipping_method_code",
        F.col("shipped_qty").cast("decimal(18,2)").alias("shipped_qty"),
        F.col("shipping_cost").cast("decimal(18,2)").alias("shipping_cost"),
        F.col("delivery_days").cast("bigint").alias("delivery_days"))
    keyed = _numbered(lines, ["shipment_id", "product_id"], "shipment_key", existing)
    joined = (keyed
              .join(_current_customer_keys(dim_customer), "customer_id", "left")
              .join(dim_product.select("product_id", "product_key"), "product_id", "left")
              .join(dim_shipping_method.select("shipping_method_code", "shipping_method_key"),
                    "shipping_method_code", "left")
              .withColumn("shipment_month", month_of_key("shipment_date_key")))
    return conform_to(joined, GOLD["fact_shipment"] + SHIPMENT_EXTRA)


def inventory_rows(inventory: DataFrame, dim_product: DataFrame, existing: DataFrame | Loaded | None = None) -> DataFrame:
    """New stock snapshots as fact_inventory rows (plus product_id and month)."""
    snaps = inventory.select(
        date_key(to_date_strict("snapshot_date")).alias("snapshot_date_key"), "snapshot_date", "product_id",
        *[to_decimal(c, 18, 2).alias(c) for c in
          ("on_hand_qty", "reserved_qty", "available_qty", "unit_cost", "inventory_value")])
    keyed = _numbered(snaps, ["snapshot_date_key", "product_id"], "inventory_key", existing)
    joined = (keyed.join(dim_product.select("product_id", "product_key"), "product_id", "left")
              .withColumn("snapshot_month", month_of_key("snapshot_date_key")))
    return conform_to(joined, GOLD["fact_inventory"] + INVENTORY_EXTRA)


def review_rows(reviews: DataFrame, dim_customer: DataFrame, dim_sentiment: DataFrame, now: dt.datetime,
                existing: DataFrame | Loaded | None = None, probe: bool = False, models=None) -> DataFrame:
    """New conformed reviews, enriched once, as fact_customer_review rows.

    Reviews already in the fact are dropped *before* enrichment, so a rerun
    scores nothing twice. The sentiment lookup is a three-row table.
    ``models`` (a text-model factory and a scorer factory) replaces the
    default rules.
    """
    keyed = _numbered(reviews, ["review_id"], "review_key", existing, probe)
    enriched = enrich_reviews(keyed) if models is None else enrich_reviews_with_model(keyed, *models)
    joined = (enriched
              .join(_current_customer_keys(dim_customer), "customer_id", "left")
              .join(F.broadcast(dim_sentiment.select("sentiment_label", "sentiment_key")), "sentiment_label", "left")
              .withColumn("review_date_key", date_key("review_date"))
              .withColumn("ai_processed_timestamp", F.lit(now).cast(TS))
              .withColumn("review_month", month_of_key("review_date_key")))
    return conform_to(joined, GOLD["fact_customer_review"] + REVIEW_EXTRA)


def web_event_rows(events: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                   existing: DataFrame | Loaded | None = None, probe: bool = False) -> DataFrame:
    """New web events as fact_web_events rows; late events keep their own date."""
    keyed = _numbered(events, ["event_id"], "web_event_key", existing, probe)
    joined = (keyed
              .join(_current_customer_keys(dim_customer), "customer_id", "left")
              .join(dim_product.select("product_id", "product_key"), "product_id", "left")
              .withColumn("event_date_key", date_key("event_ts"))
              .withColumn("event_month", month_of_key("event_date_key")))
    return conform_to(joined, GOLD["fact_web_events"] + WEB_EXTRA)


# Per fact: its business key, its surrogate key and the column of its parts.
FACT_KEYS = {
    "fact_sales": (["order_id", "order_line_nk"], "sales_key", "order_month"),
    "fact_shipment": (["shipment_id", "product_id"], "shipment_key", "shipment_month"),
    "fact_inventory": (["snapshot_date_key", "product_id"], "inventory_key", "snapshot_month"),
    "fact_customer_review": (["review_id"], "review_key", "review_month"),
    "fact_web_events": (["event_id"], "web_event_key", "event_month"),
}
