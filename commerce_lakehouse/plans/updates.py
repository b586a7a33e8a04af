"""Values that reach the warehouse after the rows they belong to: order statuses, product details, customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lakehouse.functions.cleaning import to_date_strict, to_decimal
from commerce_lakehouse.operators.dedup import latest_per_key
from commerce_lakehouse.plans.silver import LATEST, PRODUCT_DETAILS

# Facts that refer to customers: the silver table that names a row's customer, and the key they share.
CUSTOMER_FACTS = {
    "fact_sales": ("orders", ["order_id", "order_line_nk"]),
    "fact_shipment": ("shipments", ["shipment_id", "product_id"]),
    "fact_customer_review": ("reviews", ["review_id"]),
    "fact_web_events": ("web_events", ["event_id"]),
}


def with_order_status(sales: DataFrame, statuses: DataFrame) -> DataFrame:
    """Sales lines with the status and return flag of their latest message, NULL without one."""
    latest = statuses.select("order_id", F.col("order_line_id").alias("order_line_nk"), "order_status", "return_flag")
    return sales.drop("order_status", "return_flag").join(latest, ["order_id", "order_line_nk"], "left")


def months_of_messages(sales: DataFrame, messages: DataFrame, month: str) -> list:
    """The months of the sales lines that the status messages are about."""
    lines = messages.select("order_id", F.col("order_line_id").alias("order_line_nk"))
    found = sales.select("order_id", "order_line_nk", month).join(lines, ["order_id", "order_line_nk"], "left_semi")
    return [r[0] for r in found.select(month).distinct().collect()]


def with_product_details(products: DataFrame, details: DataFrame) -> DataFrame:
    """Products with their description, weight, colour and size, all NULL without a details row."""
    return products.drop(*PRODUCT_DETAILS).join(details.select("product_id", *PRODUCT_DETAILS), "product_id", "left")


def missing_customer_keys(fact: DataFrame, ids: DataFrame, customers: DataFrame, key: list[str]) -> DataFrame:
    """The customer key of every fact row that lacks one and whose customer is known by now.

    ``ids`` holds the customer id of each business key.
    """
    current = customers.where(F.col("is_current")).select("customer_id", "customer_key")
    lacking = fact.where(F.col("customer_key").isNull()).select(*key)
    return lacking.join(ids, key).join(current, "customer_id").select(*key, "customer_key")


def fill_customer_keys(fact: DataFrame, found: DataFrame, key: list[str]) -> DataFrame:
    """The fact with the keys of ``found``; rows that have a key keep it and take no part in the join."""
    lacking = fact.where(F.col("customer_key").isNull()).drop("customer_key").join(found, key, "left")
    return fact.where(F.col("customer_key").isNotNull()).unionByName(lacking)


#: Values of a sales line that may be corrected, each as the fact has it, and as text.
_DATE, _AMOUNTS = "order_date", ["quantity", "unit_price", "gross_amount", "discount_amount", "tax_amount", "net_amount"]
CORRECTED = [_DATE, "customer_id", "product_id", "channel_code", "promo_code", *_AMOUNTS, "payment_status"]


def sales_corrections(valid: DataFrame) -> DataFrame:
    """Every value that a later monthly batch changed on an order line loaded before.

    ``valid`` holds all valid order rows with their load time. A batch is a month of load
    times, and its latest row of a line takes effect. So instead of one load per month,
    each line's batches are compared with the one before, all at once; repeats of a row
    within a month are collapsed before the shuffle.
    """
    key, order, ties = LATEST["orders"]
    monthly = latest_per_key(valid.withColumn("batch_month", F.trunc("load_time", "month")), [*key, "batch_month"], order, ties)
    typed = {_DATE: to_date_strict(_DATE).cast("string")} | {c: to_decimal(c, 18, 2).cast("string") for c in _AMOUNTS}
    batches = Window.partitionBy(*key).orderBy("batch_month")
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lag(typed.get(c, F.col(c))).over(batches).alias("old_value"), typed.get(c, F.col(c)).alias("new_value"))
        for c in CORRECTED])
    rows = monthly.select("batch_month", "order_id", F.col("order_line_id").alias("order_line_nk"), F.row_number().over(batches).alias("_nth"), changes.alias("_all"))
    rows = rows.withColumn("c", F.explode("_all"))
    return rows.where((F.col("_nth") > 1) & ~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))).select("batch_month", "order_id", "order_line_nk", "c.*")
