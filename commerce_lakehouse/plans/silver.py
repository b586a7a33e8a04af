"""Bronze to silver: clean, type, validate and deduplicate each feed.

Every ``conform_*`` function is a pure plan from a landed feed to a
:class:`Conformed` result: the kept silver rows (one per business key), the
rejected rows with their reason, and the valid rows before deduplication that
some dimensions are built from. Writing is left to the caller.

Shared rules: text is trimmed and empty text becomes NULL; casts never fail
the job; a row missing its business key, or holding a value that fails its
check, is rejected with the first failing reason; among the valid rows the one
with the latest load time wins per key (see :func:`latest_per_key`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.functions.cleaning import (
    clean_code, clean_text, is_plain_decimal, is_valid_date, to_date_strict, to_decimal, to_flag,
    to_timestamp_iso,
)
from commerce_lakehouse.operators.dedup import latest_per_key
from commerce_lakehouse.schemas import SILVER, TS, conform_to

# Stored beside each silver row: how many valid rows its business key had.
COPIES = [("copies", "bigint")]
REJECTS = [("feed", "string"), ("reason", "string"), ("record", "string"), ("load_time", TS)]


@dataclass
class Conformed:
    """Outcome of conforming one feed."""

    feed: str
    kept: DataFrame       # one row per business key, silver layout and copies
    rejected: DataFrame   # feed, reason, record, load_time
    valid: DataFrame      # cleaned rows that passed validation, before deduplication
    read: DataFrame       # the rows counted as read (for reconciliation)


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    return F.coalesce(*[F.when(bad, F.lit(reason)) for reason, bad in checks], F.lit(None).cast("string"))


def _split(feed: str, raw: DataFrame, cleaned: DataFrame, checks: list[tuple[str, Column]],
           time_col: str = "load_time") -> tuple[DataFrame, DataFrame]:
    """Tag each cleaned row with its first failing check; return (valid, rejected)."""
    record = F.to_json(F.struct(*[F.col(f"_raw.{c}") for c in raw.columns]))
    tagged = cleaned.withColumn("_reason", _first_reason(checks)).withColumn("_record", record)
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason", "_record", "_raw")
    rejected = tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(feed).alias("feed"), F.col("_reason").alias("reason"), F.col("_record").alias("record"),
        F.col(time_col).cast(TS).alias("load_time"))
    return valid, rejected


def _with_raw(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_raw", F.struct(*[F.col(c) for c in raw.columns]))


def _now(now: dt.datetime) -> Column:
    return F.lit(now).cast(TS)


def _decimal_check(columns: list[str]) -> list[tuple[str, Column]]:
    return [(f"invalid {c}", F.col(c).isNotNull() & ~is_plain_decimal(F.col(c))) for c in columns]


# ------------------------------------------------------------------ catalog feeds
def conform_channels(bronze: DataFrame, now: dt.datetime) -> Conformed:
    """Sales channels: one row per upper-cased channel code, flagged active."""
    src = _with_raw(bronze)
    cleaned = src.select(
        clean_code("channel_code").alias("channel_code"), clean_text("channel_name").alias("channel_name"),
        clean_code("channel_type").alias("channel_type"), clean_text("source_system").alias("source_system"),
        F.col("file_row_number").cast("bigint").alias("file_row_number"), F.col("load_time"), F.col("_raw"))
    valid, rejected = _split("channel_feed", bronze, cleaned,
                             [("missing channel_code", F.col("channel_code").isNull())])
    latest = latest_rows("channels", valid)
    kept = latest.withColumn("is_active", F.lit(True)).withColumn(
        "created_timestamp", _now(now)).withColumn("updated_timestamp", _now(now))
    return Conformed("channel_feed", conform_to(kept, SILVER["channels"] + COPIES), rejected, valid, bronze)


def conform_shipping_methods(bronze: DataFrame, now: dt.datetime) -> Conformed:
    """Shipping methods: one row per upper-cased method code with both load times."""
    src = _with_raw(bronze)
    cleaned = src.select(
        clean_code("shipping_method_code").alias("shipping_method_code"),
        clean_text("shipping_method_name").alias("shipping_method_name"),
        clean_code("shipping_type").alias("shipping_type"), clean_text("source_system").alias("source_system"),
        F.col("load_time"), F.col("_raw"))
    valid, rejected = _split("ship_method_feed", bronze, cleaned,
                             [("missing shipping_method_code", F.col("shipping_method_code").isNull())])
    latest = latest_rows("shipping_methods", valid)
    kept = latest.withColumn("bronze_load_time", F.col("load_time")).withColumn("silver_load_time", _now(now))
    return Conformed("ship_method_feed", conform_to(kept, SILVER["shipping_methods"] + COPIES), rejected, valid, bronze)


def conform_promotions(bronze: DataFrame, now: dt.datetime) -> Conformed:
    """Promotions: typed value, dates and flag; an end before its start is kept as given."""
    src = _with_raw(bronze)
    cleaned = src.select(
        clean_code("promo_code").alias("promo_code"), clean_text("promo_name").alias("promo_name"),
        clean_code("discount_type").alias("discount_type"),
        to_decimal(clean_text("discount_value"), 10, 2).alias("discount_value"),
        to_date_strict(clean_text("start_date")).alias("start_date"),
        to_date_strict(clean_text("end_date")).alias("end_date"),
        to_flag("is_active").alias("is_active"), clean_text("source_system").alias("source_system"),
        F.col("load_time"), F.col("_raw"))
    valid, rejected = _split("promo_feed", bronze, cleaned, [("missing promo_code", F.col("promo_code").isNull())])
    latest = latest_rows("promotions", valid)
    kept = latest.withColumn("bronze_load_time", F.col("load_time")).withColumn("silver_load_time", _now(now))
    return Conformed("promo_feed", conform_to(kept, SILVER["promotions"] + COPIES), rejected, valid, bronze)


PRODUCT_TEXT = ["product_id", "sku", "product_name", "brand", "department_id", "department_name",
                "category_id", "category_name", "supplier_id", "supplier_name"]


def conform_products(bronze: DataFrame, now: dt.datetime) -> Conformed:
    """Product catalog: typed cost, price and active flag, case kept."""
    src = _with_raw(bronze)
    cleaned = src.select(
        *[clean_text(c).alias(c) for c in PRODUCT_TEXT],
        to_decimal(clean_text("unit_cost"), 10, 2).alias("unit_cost"),
        to_decimal(clean_text("unit_price"), 10, 2).alias("unit_price"),
        to_flag("is_active").alias("is_active"), clean_text("source_system").alias("source_system"),
        F.col("load_time"), F.col("_raw"))
    valid, rejected = _split("product_feed", bronze, cleaned, [("missing product_id", F.col("product_id").isNull())])
    latest = latest_rows("products", valid)
    kept = latest.withColumn("bronze_load_time", F.col("load_time")).withColumn("silver_load_time", _now(now))
    return Conformed("product_feed", conform_to(kept, SILVER["products"] + COPIES), rejected, valid, bronze)


# ------------------------------------------------------------------ customers
CUSTOMER_UPPER = {"gender", "customer_status", "state_code", "country_code"}
CUSTOMER_VALUES = ["customer_id", "first_name", "last_name", "email", "phone", "gender", "date_of_birth",
                   "customer_status", "city", "state_code", "state_name", "country_code", "country_name",
                   "postal_code", "signup_date", "source_system"]


def clean_customers(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned, typed customer rows with their load time: (valid, rejected)."""
    src = _with_raw(bronze)
    cols = []
    for c in CUSTOMER_VALUES:
        if c in ("date_of_birth", "signup_date"):
            cols.append(to_date_strict(clean_text(c)).alias(c))
        elif c in CUSTOMER_UPPER:
            cols.append(clean_code(c).alias(c))
        else:
            cols.append(clean_text(c).alias(c))
    cleaned = src.select(*cols, F.col("load_time"), F.col("_raw"))
    return _split("customer_feed", bronze, cleaned, [("missing customer_id", F.col("customer_id").isNull())])


def conform_customers(bronze: DataFrame, now: dt.datetime) -> Conformed:
    """Customers: typed birth and signup dates, codes upper-cased, latest row per id."""
    valid, rejected = clean_customers(bronze)
    latest = latest_rows("customers", valid)
    kept = latest.withColumn("created_timestamp", _now(now)).withColumn("updated_timestamp", _now(now))
    return Conformed("customer_feed", conform_to(kept, SILVER["customers"] + COPIES), rejected, valid, bronze)


# ------------------------------------------------------------------ transactions
ORDER_AMOUNTS = ["quantity", "unit_price", "gross_amount", "discount_amount", "tax_amount", "net_amount"]
ORDER_VALUES = ["order_id", "order_line_id", "order_date", "customer_id", "product_id", "channel_code",
                "promo_code", "quantity", "unit_price", "gross_amount", "discount_amount", "tax_amount",
                "net_amount", "payment_status", "source_system"]


def _order_columns() -> list[Column]:
    upper = {"channel_code", "promo_code", "payment_status"}
    return [(clean_code(c) if c in upper else clean_text(c)).alias(c) for c in ORDER_VALUES]


def _order_checks() -> list[tuple[str, Column]]:
    checks = [("missing order_id", F.col("order_id").isNull()),
              ("missing order_line_id", F.col("order_line_id").isNull()),
              ("invalid order_date", ~F.coalesce(is_valid_date("order_date"), F.lit(False)))]
    return checks + _decimal_check(ORDER_AMOUNTS)


def failed_order_columns(records: DataFrame, names: list[str]) -> DataFrame:
    """Order records that fail validation: the columns in ``names`` as given, and ``failed_columns``, in table order."""
    cleaned = records.select(F.struct(*names).alias("_given"), *_order_columns())
    failed = F.array_compact(F.array(*[F.when(bad, reason.split()[-1]) for reason, bad in _order_checks()]))
    return cleaned.select("_given.*", F.array_join(failed, ", ").alias("failed_columns")).where("failed_columns != ''")


def conform_orders(bronze: DataFrame, now: dt.datetime) -> Conformed:
    """Order lines: validated and deduplicated, values kept as trimmed text."""
    cleaned = _with_raw(bronze).select(*_order_columns(), F.col("load_time"), F.col("_raw"))
    checks = _order_checks()
    valid, rejected = _split("order_feed", bronze, cleaned, checks)
    latest = latest_rows("orders", valid)
    kept = latest.withColumn("created_timestamp", _now(now)).withColumn("updated_timestamp", _now(now))
    return Conformed("order_feed", conform_to(kept, SILVER["orders"] + COPIES), rejected, valid, bronze)


INVENTORY_MEASURES = ["on_hand_qty", "reserved_qty", "available_qty", "unit_cost", "inventory_value"]
INVENTORY_VALUES = ["snapshot_date", "product_id"] + INVENTORY_MEASURES + ["source_system"]


def conform_inventory(bronze: DataFrame, now: dt.datetime) -> Conformed:
    """Stock snapshots: one row per product and day, values kept as text."""
    src = _with_raw(bronze)
    cleaned = src.select(*[clean_text(c).alias(c) for c in INVENTORY_VALUES], F.col("load_time"), F.col("_raw"))
    checks = [("invalid snapshot_date", ~F.coalesce(is_valid_date("snapshot_date"), F.lit(False))),
              ("missing product_id", F.col("product_id").isNull())]
    checks += _decimal_check(INVENTORY_MEASURES)
    valid, rejected = _split("inventory_feed", bronze, cleaned, checks)
    latest = latest_rows("inventory", valid)
    kept = latest.withColumn("created_timestamp", _now(now)).withColumn("updated_timestamp", _now(now))
    return Conformed("inventory_feed", conform_to(kept, SILVER["inventory"] + COPIES), rejected, valid, bronze)


SHIPMENT_VALUES = ["shipment_id", "order_id", "shipment_date", "customer_id", "product_id",
                   "shipping_method_code", "shipped_qty", "shipping_cost", "delivery_days", "source_system"]


def conform_shipments(bronze: DataFrame, now: dt.datetime) -> Conformed:
    """Shipment lines: typed date, whole quantity and days, cost to the cent."""
    src = _with_raw(bronze)
    text = src.select(*[(clean_code(c) if c == "shipping_method_code" else clean_text(c)).alias(c)
                        for c in SHIPMENT_VALUES], F.col("load_time"), F.col("_raw"))
    checks = [("missing shipment_id", F.col("shipment_id").isNull()),
              ("missing product_id", F.col("product_id").isNull()),
              ("invalid shipment_date",
               F.col("shipment_date").isNotNull() & ~F.coalesce(is_valid_date("shipment_date"), F.lit(False)))]
    checks += _decimal_check(["shipped_qty", "shipping_cost", "delivery_days"])
    valid_text, rejected = _split("shipment_feed", bronze, text, checks)
    valid = (valid_text
             .withColumn("shipment_date", to_date_strict("shipment_date"))
             .withColumn("shipped_qty", to_decimal("shipped_qty", 10, 0))
             .withColumn("shipping_cost", to_decimal("shipping_cost", 10, 2))
             .withColumn("delivery_days", to_decimal("delivery_days", 10, 0)))
    latest = latest_rows("shipments", valid)
    kept = latest.withColumn("bronze_load_time", F.col("load_time")).withColumn("silver_load_time", _now(now))
    return Conformed("shipment_feed", conform_to(kept, SILVER["shipments"] + COPIES), rejected, valid, bronze)


# ------------------------------------------------------------------ updates
def conform_order_status(bronze: DataFrame, now: dt.datetime) -> Conformed:
    """Status messages: the latest per order line, also for lines that are not loaded yet."""
    src = _with_raw(bronze)
    cleaned = src.select(
        clean_text("order_id").alias("order_id"), clean_text("order_line_id").alias("order_line_id"),
        clean_code("order_status").alias("order_status"), to_flag("return_flag").alias("return_flag"),
        clean_text("source_system").alias("source_system"), F.col("load_time"), F.col("_raw"))
    valid, rejected = _split("order_status_feed", bronze, cleaned,
                             [("missing order_id", F.col("order_id").isNull()),
                              ("missing order_line_id", F.col("order_line_id").isNull())])
    latest = latest_per_key(valid, ["order_id", "order_line_id"], ["load_time", "order_status", "return_flag"],
                            ["source_system"], copies="copies")
    kept = latest.withColumn("bronze_load_time", F.col("load_time")).withColumn("silver_load_time", _now(now))
    return Conformed("order_status_feed", conform_to(kept, SILVER["order_status"] + COPIES), rejected, valid, bronze)


PRODUCT_DETAILS = ["product_description", "product_weight", "product_color", "product_size"]


def conform_product_details(bronze: DataFrame, now: dt.datetime) -> Conformed:
    """Product descriptions, weights, colours and sizes: the latest row per product, as a whole."""
    src = _with_raw(bronze)
    cleaned = src.select(
        clean_text("product_id").alias("product_id"), clean_text("product_description").alias("product_description"),
        to_decimal(clean_text("product_weight"), 10, 2).alias("product_weight"),
        clean_text("product_color").alias("product_color"), clean_text("product_size").alias("product_size"),
        clean_text("source_system").alias("source_system"), F.col("load_time"), F.col("_raw"))
    valid, rejected = _split("product_detail_feed", bronze, cleaned,
                             [("missing product_id", F.col("product_id").isNull())])
    latest = latest_per_key(valid, ["product_id"], ["load_time", *PRODUCT_DETAILS], ["source_system"], copies="copies")
    kept = latest.withColumn("bronze_load_time", F.col("load_time")).withColumn("silver_load_time", _now(now))
    return Conformed("product_detail_feed", conform_to(kept, SILVER["product_details"] + COPIES), rejected, valid, bronze)


# ------------------------------------------------------------------ documents
# A number that no document holds right after its object.
_AFTER = 7203685477580703


def parse_documents(docs: DataFrame) -> DataFrame:
    """Adds ``doc`` (a variant) and ``doc_ok``: the text is one complete JSON object.

    The parser stops after the first complete value, so the text is parsed as the
    first of two array elements; anything after the object displaces the second.
    Of a repeated key the last value counts. A filter on what was parsed would be
    moved below it and parse each text again for every mention, but not below an explode.
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.try_parse_json(F.concat(F.lit("["), F.col("raw_data"), F.lit(f",{_AFTER}]")))
    parsed = docs.select("*", F.explode(F.array(both)).alias("_both")).withColumn("doc", F.variant_get("_both", "$[0]", "variant"))
    # Of values that parse, only an object begins with a brace.
    ok = F.ltrim("raw_data", F.lit(" \t\r\n")).startswith("{") & (F.try_variant_get("_both", "$[1]", "bigint") == _AFTER)
    return parsed.withColumn("doc_ok", F.coalesce(ok, F.lit(False))).drop("_both")


def _variant_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def json_integer(v: Column, path: str, to_type: str = "decimal(38,0)") -> Column:
    """The value at ``path`` when it is a JSON integer, else NULL."""
    t = _variant_type(v, path)
    is_int = (t == "BIGINT") | t.rlike(r"^DECIMAL\((19|[2-3][0-9]),0\)$")
    return F.when(is_int, F.try_variant_get(v, path, to_type))


def json_text(v: Column, path: str) -> Column:
    """The value at ``path`` as trimmed text (empty becomes NULL)."""
    return clean_text(F.try_variant_get(v, path, "string"))


REVIEW_VALUES = ["review_id", "order_id", "customer_id", "review_date", "rating", "review_text", "source_system"]


def extract_reviews(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every review extracted from valid documents, and the rejected documents."""
    parsed = parse_documents(docs)
    v = F.col("doc")
    rating_type = _variant_type(v, "$.rating")
    rating_text = F.trim(F.try_variant_get(v, "$.rating", "string"))
    rating = (F.when(rating_type == "BIGINT", F.try_variant_get(v, "$.rating", "bigint"))
              .when((rating_type == "STRING") & rating_text.rlike("^[0-9]+$"), rating_text.try_cast("bigint")))
    rows = parsed.select(
        F.when(F.col("doc_ok"), json_text(v, "$.review_id")).alias("review_id"),
        F.when(F.col("doc_ok"), json_integer(v, "$.order_id")).alias("order_id"),
        F.when(F.col("doc_ok"), json_text(v, "$.customer_id")).alias("customer_id"),
        F.when(F.col("doc_ok"), to_date_strict(json_text(v, "$.review_date"))).alias("review_date"),
        F.when(F.col("doc_ok"), rating).alias("rating"),
        F.when(F.col("doc_ok"), json_text(v, "$.review_text")).alias("review_text"),
        clean_text("source_system").alias("source_system"),
        F.col("load_ts"), F.col("doc_ok"), F.col("raw_data"))
    reason = (F.when(~F.col("doc_ok"), F.lit("invalid json document"))
              .when(F.col("review_id").isNull(), F.lit("missing review_id")))
    tagged = rows.withColumn("_reason", reason)
    rejected = tagged.where(F.col("_reason").isNotNull()).select(
        F.lit("review_docs").alias("feed"), F.col("_reason").alias("reason"),
        F.col("raw_data").alias("record"), F.col("load_ts").alias("load_time"))
    extracted = tagged.where(F.col("_reason").isNull()).drop("_reason", "doc_ok", "raw_data")
    return extracted, rejected


def conform_reviews(docs: DataFrame, now: dt.datetime) -> tuple[Conformed, DataFrame]:
    """Reviews from raw documents: (latest per review id, every extracted row)."""
    extracted, rejected = extract_reviews(docs)
    stamped = extracted.withColumn("created_timestamp", _now(now)).withColumn("updated_timestamp", _now(now))
    latest = latest_rows("reviews", stamped)
    conformed = Conformed("review_docs", conform_to(latest, SILVER["reviews"] + COPIES), rejected, extracted, docs)
    return conformed, conform_to(stamped, SILVER["raw_reviews"])


# Kept beside the silver events: the session that an event's copy came from.
WEB_EVENT_EXTRA = [("session_id", "string")]
WEB_VALUES = ["event_id", "event_ts", "customer_id", "city", "event_type", "product_id", "order_id", "source_system"]


def extract_web_events(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flatten sessions: (events from valid documents, rejected rows, rows read).

    Each element of a session's ``events`` array is one event; the session's
    customer and city are copied onto each. Rows read are the extracted events
    plus the invalid documents.
    """
    parsed = parse_documents(docs)
    v = F.col("doc")
    good = parsed.where(F.col("doc_ok"))
    bad = parsed.where(~F.col("doc_ok"))
    sessions = good.select(
        json_text(v, "$.customer.id").alias("customer_id"),
        json_text(v, "$.customer.location.city").alias("city"),
        json_text(v, "$.session_id").alias("session_id"),
        F.try_variant_get(v, "$.events", "array<variant>").alias("_events"),
        clean_text("source_system").alias("source_system"), F.col("load_ts"))
    exploded = sessions.select("*", F.explode("_events").alias("e")).drop("_events")
    e = F.col("e")
    events = exploded.select(
        json_text(e, "$.id").alias("event_id"),
        to_timestamp_iso(F.trim(F.try_variant_get(e, "$.ts", "string"))).alias("event_ts"),
        "customer_id", "city",
        F.lower(json_text(e, "$.type")).alias("event_type"),
        json_text(e, "$.product_id").alias("product_id"),
        json_integer(e, "$.order_id").alias("order_id"),
        "source_system", "load_ts", "session_id",
        F.to_json(e).alias("_record"))
    rejected_docs = bad.select(F.lit("web_event_docs").alias("feed"), F.lit("invalid json document").alias("reason"),
                               F.col("raw_data").alias("record"), F.col("load_ts").alias("load_time"))
    rejected_events = events.where(F.col("event_id").isNull()).select(
        F.lit("web_event_docs").alias("feed"), F.lit("missing event id").alias("reason"),
        F.col("_record").alias("record"), F.col("load_ts").alias("load_time"))
    valid = events.where(F.col("event_id").isNotNull()).drop("_record")
    read = events.select(F.lit(1).alias("one")).unionByName(bad.select(F.lit(1).alias("one")))
    return valid, rejected_docs.unionByName(rejected_events), read


def document_events(docs: DataFrame) -> DataFrame:
    """Every event element of every valid session document, with its event time and landing time."""
    parsed = parse_documents(docs).where(F.col("doc_ok"))
    events = parsed.select(F.explode(F.try_variant_get(F.col("doc"), "$.events", "array<variant>")).alias("e"),
                           "load_ts")
    return events.select(to_timestamp_iso(F.trim(F.try_variant_get(F.col("e"), "$.ts", "string"))).alias("event_ts"),
                         "load_ts")


def document_event_counts(docs: DataFrame) -> DataFrame:
    """``n``: how many event elements each valid session document holds."""
    events = F.try_variant_get(F.col("doc"), "$.events", "array<variant>")
    return parse_documents(docs).where(F.col("doc_ok")).select(F.coalesce(F.array_size(events), F.lit(0)).cast("bigint").alias("n"))


def document_review_dates(docs: DataFrame) -> DataFrame:
    """The review date of every valid review document, with its landing time."""
    parsed = parse_documents(docs).where(F.col("doc_ok"))
    return parsed.select(to_date_strict(json_text(F.col("doc"), "$.review_date")).alias("review_date"), "load_ts")


def flatten_web_events(docs: DataFrame, now: dt.datetime) -> Conformed:
    """One silver row per web event id: the copy with the latest landing time."""
    valid, rejected, read = extract_web_events(docs)
    latest = latest_rows("web_events", valid)
    kept = latest.withColumn("created_ts", _now(now)).withColumn("updated_ts", _now(now))
    return Conformed("web_event_docs", conform_to(kept, SILVER["web_events"] + WEB_EVENT_EXTRA + COPIES), rejected, valid, read)


CONFORMERS = {
    "channel_feed": conform_channels,
    "ship_method_feed": conform_shipping_methods,
    "promo_feed": conform_promotions,
    "product_feed": conform_products,
    "customer_feed": conform_customers,
    "order_feed": conform_orders,
    "inventory_feed": conform_inventory,
    "shipment_feed": conform_shipments,
    "order_status_feed": conform_order_status,
    "product_detail_feed": conform_product_details,
}

# Per silver table: its business key, what tells the latest row of a key, and the columns that settle ties as text.
LATEST = {
    "channels": (["channel_code"], ["load_time", "file_row_number"],
                 ["channel_code", "channel_name", "channel_type", "source_system", "file_row_number"]),
    "shipping_methods": (["shipping_method_code"], ["load_time"],
                         ["shipping_method_code", "shipping_method_name", "shipping_type", "source_system"]),
    "promotions": (["promo_code"], ["load_time"], ["promo_code", "promo_name", "discount_type", "discount_value",
                                                   "start_date", "end_date", "is_active", "source_system"]),
    "products": (["product_id"], ["load_time"], PRODUCT_TEXT + ["unit_cost", "unit_price", "is_active", "source_system"]),
    "customers": (["customer_id"], ["load_time"], CUSTOMER_VALUES),
    "orders": (["order_id", "order_line_id"], ["load_time"], ORDER_VALUES),
    "inventory": (["snapshot_date", "product_id"], ["load_time"], INVENTORY_VALUES),
    "shipments": (["shipment_id", "product_id"], ["load_time"], SHIPMENT_VALUES),
    "reviews": (["review_id"], ["load_ts"], REVIEW_VALUES),
    "web_events": (["event_id"], ["load_ts"], WEB_VALUES + ["session_id"]),
}


def latest_rows(table: str, valid: DataFrame) -> DataFrame:
    """The latest valid row of each business key of a silver table."""
    return latest_per_key(valid, *LATEST[table], copies="copies")


def valid_rows(feed: str, bronze: DataFrame, now: dt.datetime) -> Conformed:
    """A feed's landed rows, cleaned and checked; ``valid`` holds all that passed."""
    if feed == "review_docs":
        return conform_reviews(bronze, now)[0]
    return flatten_web_events(bronze, now) if feed == "web_event_docs" else CONFORMERS[feed](bronze, now)
