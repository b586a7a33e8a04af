"""Declared constraints as data-quality jobs that return their violations.

Parquet tables enforce no primary or foreign keys, so the warehouse checks them
after each build: duplicate or NULL primary keys, orphan and NULL references,
and NULLs in required columns. Each check is one aggregate per table (or one
anti-join per link) and the results are unioned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Tables = Callable[[str], DataFrame]

# Child table, child column, parent table, parent column: every declared and
# undeclared link of the star schema.
LINKS = [
    ("fact_sales", "order_date_key", "dim_date", "date_key"),
    ("fact_sales", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales", "product_key", "dim_product", "product_key"),
    ("fact_sales", "channel_key", "dim_channel", "channel_key"),
    ("fact_sales", "promotion_key", "dim_promotion", "promotion_key"),
    ("fact_shipment", "shipment_date_key", "dim_date", "date_key"),
    ("fact_shipment", "customer_key", "dim_customer", "customer_key"),
    ("fact_shipment", "product_key", "dim_product", "product_key"),
    ("fact_shipment", "shipping_method_key", "dim_shipping_method", "shipping_method_key"),
    ("fact_inventory", "snapshot_date_key", "dim_date", "date_key"),
    ("fact_inventory", "product_key", "dim_product", "product_key"),
    ("fact_customer_review", "review_date_key", "dim_date", "date_key"),
    ("fact_customer_review", "customer_key", "dim_customer", "customer_key"),
    ("fact_customer_review", "sentiment_key", "dim_sentiment", "sentiment_key"),
    ("fact_web_events", "event_date_key", "dim_date", "date_key"),
    ("fact_web_events", "customer_key", "dim_customer", "customer_key"),
    ("fact_web_events", "product_key", "dim_product", "product_key"),
    ("dim_state", "country_key", "dim_country", "country_key"),
    ("dim_geography", "state_key", "dim_state", "state_key"),
    ("dim_customer", "geography_key", "dim_geography", "geography_key"),
    ("dim_category", "department_key", "dim_department", "department_key"),
    ("dim_product", "category_key", "dim_category", "category_key"),
    ("dim_product", "supplier_key", "dim_supplier", "supplier_key"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_primary_keys(tables: Tables, names: list[str]) -> DataFrame:
    """One row per table and key value held by NULL or by more than one row."""
    found = []
    for name in names:
        df = tables(name)
        key = df.columns[0]
        counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        bad = counted.where(F.col(key).isNull() | (F.col("rows") > 1))
        found.append(bad.select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
            F.when(F.col(key).isNull(), F.lit("NULL")).otherwise(F.lit("DUPLICATE")).alias("problem"),
            F.col("rows").cast("bigint")))
    return _union(found)


def check_foreign_keys(tables: Tables, links=LINKS, names: dict[str, str] | None = None) -> DataFrame:
    """Per link: child rows, NULL references and orphans (non-NULL keys missing from the parent).

    Each child is scanned once and reduced to a count per link and key; those
    counts, not the rows, are joined with the parents' keys.
    """
    names = names or {}
    children: dict[str, list[int]] = {}
    for i, link in enumerate(links):
        children.setdefault(link[0], []).append(i)
    refs = _union([
        tables(child).select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("link"), F.col(links[i][1]).alias("ref")) for i in own])).alias("r"))
        .groupBy("r").agg(F.count(F.lit(1)).alias("n")).select("r.link", "r.ref", "n")
        for child, own in children.items()])
    parents = {(parent, column) for _, _, parent, column in links}
    keys = _union([
        tables(parent).select(F.col(column).alias("ref")).distinct().select(
            F.explode(F.array(*[F.lit(i) for i, link in enumerate(links) if link[2:] == (parent, column)])).alias("link"),
            "ref", F.lit(True).alias("_hit"))
        for parent, column in sorted(parents)])
    counted = refs.join(keys, ["link", "ref"], "left").groupBy("link").agg(
        F.sum("n").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col("ref").isNotNull() & F.col("_hit").isNull(), F.col("n"))), F.lit(0)).alias("orphans"))
    spark = counted.sparkSession
    labels = spark.createDataFrame(
        [(i, names.get(c, c), column, names.get(p, p)) for i, (c, column, p, _) in enumerate(links)],
        "link int, child_table string, child_column string, parent_table string")
    zero = F.lit(0).cast("bigint")
    return labels.join(counted, "link", "left").select(  # an empty child has a row too
        "child_table", "child_column", "parent_table",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("child_rows", "null_refs", "orphans")])


def check_not_null(tables: Tables, required: list[tuple[str, str]], names: dict[str, str] | None = None) -> DataFrame:
    """Per required column: how many rows hold NULL there (0 included)."""
    names = names or {}
    found = []
    for table, column in required:
        found.append(tables(table).agg(F.count_if(F.col(column).isNull()).alias("null_rows")).select(
            F.lit(names.get(table, table)).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("null_rows").cast("bigint")))
    return _union(found)
