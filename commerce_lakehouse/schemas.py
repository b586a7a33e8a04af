"""Declared layouts of every warehouse table, bronze to gold.

Each layout is an ordered list of ``(column, spark_type)`` pairs. Jobs select
their output through :func:`conform_to`, so names, order and types always match
the declaration no matter how the plan computed them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TS = "timestamp_ntz"

# ---------------------------------------------------------------- bronze feeds
# Flat feeds land every business value as text, plus lineage columns.
FLAT_FEEDS: dict[str, list[tuple[str, str]]] = {
    "promo_feed": [
        ("promo_code", "string"), ("promo_name", "string"), ("discount_type", "string"),
        ("discount_value", "string"), ("start_date", "string"), ("end_date", "string"),
        ("is_active", "string"), ("source_system", "string"), ("load_time", TS),
    ],
    "channel_feed": [
        ("channel_code", "string"), ("channel_name", "string"), ("channel_type", "string"),
        ("source_system", "string"), ("file_row_number", "bigint"), ("load_time", TS),
    ],
    "customer_feed": [
        ("customer_id", "string"), ("first_name", "string"), ("last_name", "string"),
        ("email", "string"), ("phone", "string"), ("gender", "string"),
        ("date_of_birth", "string"), ("customer_status", "string"), ("city", "string"),
        ("state_code", "string"), ("state_name", "string"), ("country_code", "string"),
        ("country_name", "string"), ("postal_code", "string"), ("signup_date", "string"),
        ("source_system", "string"), ("load_time", TS),
    ],
    "inventory_feed": [
        ("snapshot_date", "string"), ("product_id", "string"), ("on_hand_qty", "string"),
        ("reserved_qty", "string"), ("available_qty", "string"), ("unit_cost", "string"),
        ("inventory_value", "string"), ("source_system", "string"), ("load_time", TS),
    ],
    "order_feed": [
        ("order_id", "string"), ("order_line_id", "string"), ("order_date", "string"),
        ("customer_id", "string"), ("product_id", "string"), ("channel_code", "string"),
        ("promo_code", "string"), ("quantity", "string"), ("unit_price", "string"),
        ("gross_amount", "string"), ("discount_amount", "string"), ("tax_amount", "string"),
        ("net_amount", "string"), ("payment_status", "string"), ("source_system", "string"),
        ("load_time", TS),
    ],
    "product_feed": [
        ("product_id", "string"), ("sku", "string"), ("product_name", "string"),
        ("brand", "string"), ("department_id", "string"), ("department_name", "string"),
        ("category_id", "string"), ("category_name", "string"), ("supplier_id", "string"),
        ("supplier_name", "string"), ("unit_cost", "string"), ("unit_price", "string"),
        ("is_active", "string"), ("source_system", "string"), ("load_time", TS),
    ],
    "shipment_feed": [
        ("shipment_id", "string"), ("order_id", "string"), ("shipment_date", "string"),
        ("customer_id", "string"), ("product_id", "string"), ("shipping_method_code", "string"),
        ("shipped_qty", "string"), ("shipping_cost", "string"), ("delivery_days", "string"),
        ("source_system", "string"), ("load_time", TS),
    ],
    "ship_method_feed": [
        ("shipping_method_code", "string"), ("shipping_method_name", "string"),
        ("shipping_type", "string"), ("source_system", "string"), ("load_time", TS),
    ],
}

# Document feeds carry one JSON document per row.
DOCUMENT_FEEDS: dict[str, list[tuple[str, str]]] = {
    "review_docs": [("raw_data", "string"), ("source_system", "string"), ("load_ts", TS)],
    "web_event_docs": [("raw_data", "string"), ("source_system", "string"), ("load_ts", TS)],
}

# What every build lands.
ALL_FEEDS = {**FLAT_FEEDS, **DOCUMENT_FEEDS}

# Flat feeds that add values to rows loaded before: read only by the jobs that need them.
UPDATE_FEEDS: dict[str, list[tuple[str, str]]] = {
    "product_detail_feed": [
        ("product_id", "string"), ("product_description", "string"), ("product_weight", "string"),
        ("product_color", "string"), ("product_size", "string"), ("source_system", "string"),
        ("load_time", TS),
    ],
    "order_status_feed": [
        ("order_id", "string"), ("order_line_id", "string"), ("order_status", "string"),
        ("return_flag", "string"), ("source_system", "string"), ("load_time", TS),
    ],
}

FEED_LAYOUTS = {**ALL_FEEDS, **UPDATE_FEEDS}

# ---------------------------------------------------------------- silver
SILVER: dict[str, list[tuple[str, str]]] = {
    "channels": [
        ("channel_code", "string"), ("channel_name", "string"), ("channel_type", "string"),
        ("is_active", "boolean"), ("source_system", "string"), ("file_row_number", "bigint"),
        ("created_timestamp", TS), ("updated_timestamp", TS),
    ],
    "shipping_methods": [
        ("shipping_method_code", "string"), ("shipping_method_name", "string"),
        ("shipping_type", "string"), ("source_system", "string"),
        ("bronze_load_time", TS), ("silver_load_time", TS),
    ],
    "promotions": [
        ("promo_code", "string"), ("promo_name", "string"), ("discount_type", "string"),
        ("discount_value", "decimal(10,2)"), ("start_date", "date"), ("end_date", "date"),
        ("is_active", "boolean"), ("source_system", "string"),
        ("bronze_load_time", TS), ("silver_load_time", TS),
    ],
    "products": [
        ("product_id", "string"), ("sku", "string"), ("product_name", "string"),
        ("brand", "string"), ("department_id", "string"), ("department_name", "string"),
        ("category_id", "string"), ("category_name", "string"), ("supplier_id", "string"),
        ("supplier_name", "string"), ("unit_cost", "decimal(10,2)"),
        ("unit_price", "decimal(10,2)"), ("is_active", "boolean"), ("source_system", "string"),
        ("bronze_load_time", TS), ("silver_load_time", TS),
    ],
    "customers": [
        ("customer_id", "string"), ("first_name", "string"), ("last_name", "string"),
        ("email", "string"), ("phone", "string"), ("gender", "string"),
        ("date_of_birth", "date"), ("customer_status", "string"), ("city", "string"),
        ("state_code", "string"), ("state_name", "string"), ("country_code", "string"),
        ("country_name", "string"), ("postal_code", "string"), ("signup_date", "date"),
        ("source_system", "string"), ("created_timestamp", TS), ("updated_timestamp", TS),
    ],
    "orders": [
        ("order_id", "string"), ("order_line_id", "string"), ("order_date", "string"),
        ("customer_id", "string"), ("product_id", "string"), ("channel_code", "string"),
        ("promo_code", "string"), ("quantity", "string"), ("unit_price", "string"),
        ("gross_amount", "string"), ("discount_amount", "string"), ("tax_amount", "string"),
        ("net_amount", "string"), ("payment_status", "string"), ("source_system", "string"),
        ("created_timestamp", TS), ("updated_timestamp", TS),
    ],
    "inventory": [
        ("snapshot_date", "string"), ("product_id", "string"), ("on_hand_qty", "string"),
        ("reserved_qty", "string"), ("available_qty", "string"), ("unit_cost", "string"),
        ("inventory_value", "string"), ("source_system", "string"),
        ("created_timestamp", TS), ("updated_timestamp", TS),
    ],
    "shipments": [
        ("shipment_id", "string"), ("order_id", "string"), ("shipment_date", "date"),
        ("customer_id", "string"), ("product_id", "string"), ("shipping_method_code", "string"),
        ("shipped_qty", "decimal(10,0)"), ("shipping_cost", "decimal(10,2)"),
        ("delivery_days", "decimal(10,0)"), ("source_system", "string"),
        ("bronze_load_time", TS), ("silver_load_time", TS),
    ],
    "reviews": [
        ("review_id", "string"), ("order_id", "decimal(38,0)"), ("customer_id", "string"),
        ("review_date", "date"), ("rating", "bigint"), ("review_text", "string"),
        ("source_system", "string"), ("created_timestamp", TS), ("updated_timestamp", TS),
    ],
    "web_events": [
        ("event_id", "string"), ("event_ts", TS), ("customer_id", "string"), ("city", "string"),
        ("event_type", "string"), ("product_id", "string"), ("order_id", "decimal(38,0)"),
        ("source_system", "string"), ("created_ts", TS), ("updated_ts", TS),
    ],
    "order_status": [
        ("order_id", "string"), ("order_line_id", "string"), ("order_status", "string"),
        ("return_flag", "boolean"), ("source_system", "string"),
        ("bronze_load_time", TS), ("silver_load_time", TS),
    ],
    "product_details": [
        ("product_id", "string"), ("product_description", "string"), ("product_weight", "decimal(10,2)"),
        ("product_color", "string"), ("product_size", "string"), ("source_system", "string"),
        ("bronze_load_time", TS), ("silver_load_time", TS),
    ],
}
SILVER["raw_reviews"] = SILVER["reviews"]

# ---------------------------------------------------------------- gold
GOLD: dict[str, list[tuple[str, str]]] = {
    "dim_date": [
        ("date_key", "bigint"), ("full_date", "date"), ("day_of_week", "bigint"),
        ("day_name", "string"), ("day_of_month", "bigint"), ("day_of_year", "bigint"),
        ("week_of_year", "bigint"), ("month_number", "bigint"), ("month_name", "string"),
        ("quarter_number", "bigint"), ("year_number", "bigint"), ("is_weekend", "boolean"),
    ],
    "dim_country": [("country_key", "bigint"), ("country_code", "string"), ("country_name", "string")],
    "dim_state": [
        ("state_key", "bigint"), ("state_code", "string"), ("state_name", "string"),
        ("country_key", "bigint"),
    ],
    "dim_geography": [
        ("geography_key", "bigint"), ("city", "string"), ("postal_code", "string"),
        ("state_key", "bigint"),
    ],
    "dim_customer": [
        ("customer_key", "bigint"), ("customer_id", "string"), ("customer_nk", "string"),
        ("first_name", "string"), ("last_name", "string"), ("full_name", "string"),
        ("email", "string"), ("phone", "string"), ("gender", "string"),
        ("date_of_birth", "date"), ("customer_status", "string"), ("geography_key", "bigint"),
        ("effective_from", TS), ("effective_to", TS), ("is_current", "boolean"),
    ],
    "dim_department": [
        ("department_key", "bigint"), ("department_id", "string"), ("department_name", "string"),
    ],
    "dim_category": [
        ("category_key", "bigint"), ("category_id", "string"), ("category_name", "string"),
        ("department_key", "bigint"),
    ],
    "dim_supplier": [("supplier_key", "bigint"), ("supplier_id", "string"), ("supplier_name", "string")],
    "dim_product": [
        ("product_key", "bigint"), ("product_id", "string"), ("product_nk", "string"),
        ("sku", "string"), ("product_name", "string"), ("brand", "string"),
        ("category_key", "bigint"), ("supplier_key", "bigint"),
        ("unit_cost", "decimal(18,2)"), ("unit_price", "decimal(18,2)"), ("is_active", "boolean"),
        ("product_description", "string"), ("product_weight", "decimal(10,2)"),
        ("product_color", "string"), ("product_size", "string"),
    ],
    "dim_channel": [
        ("channel_key", "bigint"), ("channel_code", "string"), ("channel_name", "string"),
        ("channel_type", "string"),
    ],
    "dim_promotion": [
        ("promotion_key", "bigint"), ("promo_code", "string"), ("promo_name", "string"),
        ("discount_type", "string"), ("discount_value", "decimal(18,2)"), ("start_date", "date"),
        ("end_date", "date"), ("is_active", "boolean"),
    ],
    "dim_shipping_method": [
        ("shipping_method_key", "bigint"), ("shipping_method_code", "string"),
        ("shipping_method_name", "string"), ("shipping_type", "string"),
    ],
    "dim_sentiment": [
        ("sentiment_key", "bigint"), ("sentiment_label", "string"), ("sentiment_range", "string"),
    ],
    "fact_sales": [
        ("sales_key", "bigint"), ("order_id", "string"), ("order_line_nk", "string"),
        ("order_date_key", "bigint"), ("customer_key", "bigint"), ("product_key", "bigint"),
        ("channel_key", "bigint"), ("promotion_key", "bigint"), ("quantity", "decimal(18,2)"),
        ("unit_price", "decimal(18,2)"), ("unit_cost", "decimal(18,2)"),
        ("gross_amount", "decimal(18,2)"), ("discount_amount", "decimal(18,2)"),
        ("tax_amount", "decimal(18,2)"), ("net_amount", "decimal(18,2)"),
        ("order_status", "string"), ("payment_status", "string"), ("return_flag", "boolean"),
    ],
    "fact_shipment": [
        ("shipment_key", "bigint"), ("shipment_id", "string"), ("order_id", "string"),
        ("shipment_date_key", "bigint"), ("customer_key", "bigint"), ("product_key", "bigint"),
        ("shipping_method_key", "bigint"), ("shipped_qty", "decimal(18,2)"),
        ("shipping_cost", "decimal(18,2)"), ("delivery_days", "bigint"),
    ],
    "fact_inventory": [
        ("inventory_key", "bigint"), ("snapshot_date_key", "bigint"), ("product_key", "bigint"),
        ("on_hand_qty", "decimal(18,2)"), ("reserved_qty", "decimal(18,2)"),
        ("available_qty", "decimal(18,2)"), ("unit_cost", "decimal(18,2)"),
        ("inventory_value", "decimal(18,2)"),
    ],
    "fact_customer_review": [
        ("review_key", "bigint"), ("review_id", "string"), ("order_id", "decimal(38,0)"),
        ("review_date_key", "bigint"), ("customer_key", "bigint"), ("sentiment_key", "bigint"),
        ("rating", "bigint"), ("sentiment_score", "double"), ("sentiment_label", "string"),
        ("review_category", "string"), ("review_summary", "string"),
        ("review_emotion", "string"), ("review_keywords", "string"),
        ("escalation_required", "boolean"), ("source_system", "string"),
        ("created_timestamp", TS), ("updated_timestamp", TS), ("ai_processed_timestamp", TS),
    ],
    "fact_web_events": [
        ("web_event_key", "bigint"), ("event_id", "string"), ("event_date_key", "bigint"),
        ("customer_key", "bigint"), ("product_key", "bigint"), ("event_type", "string"),
        ("city", "string"), ("order_id", "decimal(38,0)"), ("source_system", "string"),
        ("created_ts", TS), ("updated_ts", TS),
    ],
}

# Columns added to existing gold tables after their first release.
LATE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "dim_product": [
        ("product_description", "string"), ("product_weight", "decimal(10,2)"),
        ("product_color", "string"), ("product_size", "string"),
    ],
    "fact_sales": [("order_status", "string"), ("payment_status", "string"), ("return_flag", "boolean")],
}


def ddl(layout: list[tuple[str, str]]) -> str:
    """Spark DDL string for a layout, usable as a reader schema."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in layout)


def column_names(layout: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in layout]


def conform_to(df: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """Select exactly the declared columns, in order, cast to the declared types.

    A declared column the frame lacks becomes a typed NULL, which is how columns
    with no source (such as late product attributes) are filled.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for name, dtype in layout:
        src = F.col(name) if name in present else F.lit(None)
        cols.append(src.cast(dtype).alias(name))
    return df.select(*cols)
