"""Business reports over the gold star schema.

Every report takes ``gold``, a function from a gold table name to its
DataFrame, and returns a DataFrame. Shared rules:

* dimensions are joined with left joins and unmatched keys stay as a NULL
  group, so every report's totals reconcile with :func:`sales_kpis`;
* revenue is gross minus discount, a NULL part counting as 0;
* cost is quantity times unit cost, a line without a cost adding none;
* ratios are doubles and NULL when the divisor is 0 or NULL;
* facts are aggregated on their own before being combined with each other,
  never joined row to row; stock is never summed across dates of a product.

Subtotals use ``rollup``/``cube`` with ``grouping_id`` so a rolled-up column is
told apart from a NULL group. Windows used here run over already aggregated,
small results (one row per group), never over a fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_lakehouse.functions.calendar import key_to_date, period_start
from commerce_lakehouse.functions.cleaning import ratio
from commerce_lakehouse.operators.keys import number_rows
from commerce_lakehouse.session import ensure_checkpoint_dir

Gold = Callable[..., DataFrame]

MONEY = "decimal(38,2)"
COST = "decimal(38,4)"


def line_revenue() -> Column:
    return F.coalesce(F.col("gross_amount"), F.lit(0)) - F.coalesce(F.col("discount_amount"), F.lit(0))


def line_cost() -> Column:
    return F.coalesce(F.col("quantity") * F.col("unit_cost"), F.lit(0))


def sum_money(c: Column, name: str) -> Column:
    return F.sum(c).cast(MONEY).alias(name)


# ------------------------------------------------------------------ shared lookups
def customer_places(gold: Gold) -> DataFrame:
    """Every customer version with its city, postal, state and country codes.

    The codes follow the geography chain (geography -> state -> country); a
    missing link leaves the codes after it NULL.
    """
    geo = gold("dim_geography").select("geography_key", "city", "postal_code", "state_key")
    states = gold("dim_state").select("state_key", "state_code", "country_key")
    countries = gold("dim_country").select("country_key", "country_code")
    return (gold("dim_customer")
            .join(geo, "geography_key", "left")
            .join(states, "state_key", "left")
            .join(countries, "country_key", "left"))


def sales_with_customers(gold: Gold, places: bool = False) -> DataFrame:
    """fact_sales lines with the attributes of their customer version, and its place codes if asked for."""
    columns = ["customer_key", "customer_id", "gender", "date_of_birth", "customer_status"]
    if places:
        versions = customer_places(gold).select(*columns, "country_code", "state_code", "city", "postal_code")
    else:
        versions = gold("dim_customer").select(*columns)
    return gold("fact_sales").join(versions, "customer_key", "left")


def _current_places(gold: Gold) -> DataFrame:
    return customer_places(gold).where(F.col("is_current"))


# ------------------------------------------------------------------ headline and period
def sales_kpis(gold: Gold) -> DataFrame:
    """One row of headline totals over every sales line."""
    totals = gold("fact_sales").agg(
        sum_money(F.col("gross_amount"), "gross_amount"), sum_money(F.col("net_amount"), "net_amount"),
        sum_money(F.col("quantity"), "quantity"), sum_money(F.col("discount_amount"), "discount_amount"),
        sum_money(F.col("tax_amount"), "tax_amount"), F.countDistinct("order_id").alias("orders"))
    return totals.select(
        "*", ratio("discount_amount", "gross_amount").alias("discount_rate"),
        ratio("tax_amount", F.col("gross_amount") - F.col("discount_amount")).alias("tax_rate"))


def sales_by_period(gold: Gold) -> DataFrame:
    """Totals per day, ISO week (Monday start), month, quarter and year of the order date.

    Amounts are summed by day before they are summed by longer periods. An order
    counts once in each period that any of its lines falls in.
    """
    def periods(day: Column) -> Column:
        return F.array(*[F.struct(F.lit(g).alias("grain"), period_start(day, g).alias("period_start"))
                         for g in ("day", "week", "month", "quarter", "year")])

    amounts = ["gross_amount", "net_amount", "quantity", "discount_amount", "tax_amount"]
    lines = gold("fact_sales").where(F.col("order_date_key").isNotNull()).withColumn("day", key_to_date("order_date_key"))
    daily = lines.groupBy("day").agg(*[F.sum(c).alias(c) for c in amounts])
    totals = daily.withColumn("_p", F.explode(periods(F.col("day")))).groupBy("_p").agg(
        *[sum_money(F.col(c), c) for c in amounts])
    days = lines.groupBy("order_id").agg(F.collect_set("day").alias("days"))
    within = F.array_distinct(F.flatten(F.transform("days", periods)))
    orders = days.select(F.explode(within).alias("_p")).groupBy("_p").agg(F.count(F.lit(1)).alias("orders"))
    return totals.join(orders, "_p").select("_p.grain", "_p.period_start", *amounts, "orders")


# ------------------------------------------------------------------ customers and places
GEO_LEVELS = {15: "all", 7: "country", 3: "state", 1: "city", 0: "postal"}


def _level(gid: Column, names: dict[int, str]) -> Column:
    out = F.lit(None).cast("string")
    for value, name in names.items():
        out = F.when(gid == value, F.lit(name)).otherwise(out)
    return out


def sales_by_geography(gold: Gold) -> DataFrame:
    """Revenue and quantity by country, state, city and postal code, with subtotals."""
    lines = sales_with_customers(gold, places=True).withColumn("_rev", line_revenue())
    cube = lines.rollup("country_code", "state_code", "city", "postal_code").agg(
        F.grouping_id().alias("_gid"), sum_money(F.col("_rev"), "revenue"), sum_money(F.col("quantity"), "quantity"))
    return cube.select(_level(F.col("_gid"), GEO_LEVELS).alias("level"), "country_code", "state_code", "city",
                       "postal_code", "revenue", "quantity")


def market_expansion(gold: Gold) -> DataFrame:
    """First-time buyers per country and year, with a running total per country."""
    lines = sales_with_customers(gold).where(F.col("customer_id").isNotNull())
    first = lines.groupBy("customer_id").agg(F.min(key_to_date("order_date_key")).alias("_first"))
    home = _current_places(gold).select("customer_id", "country_code")
    buyers = first.join(home, "customer_id", "left").withColumn("first_year", F.year("_first").cast("bigint"))
    per_year = buyers.groupBy("country_code", "first_year").agg(F.count(F.lit(1)).alias("new_buyers"))
    w = Window.partitionBy("country_code").orderBy("first_year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.withColumn("cumulative_buyers", F.sum("new_buyers").over(w).cast("bigint"))


def customer_density(gold: Gold) -> DataFrame:
    """Current customers per country, state, city and postal code, and their share of the country."""
    current = _current_places(gold)
    cube = current.rollup("country_code", "state_code", "city", "postal_code").agg(
        F.grouping_id().alias("_gid"), F.countDistinct("customer_id").alias("customers")).where("_gid < 15")
    # Country totals are one row per country, joined back NULL-safely (no window over a hot country).
    totals = cube.where("_gid = 7").select(F.col("country_code").alias("_cc"), F.col("customers").alias("_total"))
    joined = cube.join(totals, F.col("country_code").eqNullSafe(F.col("_cc")), "left")
    return joined.select(_level(F.col("_gid"), GEO_LEVELS).alias("level"), "country_code", "state_code", "city",
                         "postal_code", "customers", ratio(F.col("customers"), F.col("_total")).alias("share_of_country"))


def sales_by_customer(gold: Gold) -> DataFrame:
    """Orders, revenue and first and last order date per customer id."""
    lines = sales_with_customers(gold)
    return lines.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"), sum_money(line_revenue(), "revenue"),
        F.min(key_to_date("order_date_key")).alias("first_order_date"),
        F.max(key_to_date("order_date_key")).alias("last_order_date"))


def _years_completed(born: Column, as_of: dt.date) -> Column:
    on = F.lit(as_of)
    before_birthday = (F.month(on) < F.month(born)) | ((F.month(on) == F.month(born))
                                                      & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def sales_by_segment(gold: Gold, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Revenue by gender and ten-year age band, ranked by revenue."""
    lines = sales_with_customers(gold)
    band = (F.floor(_years_completed(F.col("date_of_birth"), as_of) / 10) * 10).cast("bigint")
    grouped = lines.withColumn("age_band", band).groupBy("gender", "age_band").agg(
        F.countDistinct("customer_id").alias("customers"), sum_money(line_revenue(), "revenue"))
    return grouped.withColumn("revenue_rank", F.dense_rank().over(Window.orderBy(F.desc("revenue"))).cast("bigint"))


def high_value_geographies(gold: Gold, threshold: float = 1000.00, k: int = 10) -> DataFrame:
    """The k states with the most customers whose revenue reaches ``threshold``."""
    revenue = sales_by_customer(gold).where(F.col("customer_id").isNotNull())
    high = revenue.where(F.col("revenue") >= F.lit(threshold).cast("decimal(38,2)"))
    placed = high.join(_current_places(gold).select("customer_id", "country_code", "state_code"), "customer_id", "left")
    counts = placed.groupBy("country_code", "state_code").agg(F.count(F.lit(1)).alias("high_value_customers"))
    order = [F.desc("high_value_customers"), F.asc_nulls_last("country_code"), F.asc_nulls_last("state_code")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "country_code", "state_code", F.col("high_value_customers").cast("bigint"))


def sales_by_customer_status(gold: Gold) -> DataFrame:
    """Buyers, revenue and average order value per customer status."""
    lines = sales_with_customers(gold)
    grouped = lines.groupBy("customer_status").agg(
        F.countDistinct("customer_id").alias("buyers"), sum_money(line_revenue(), "revenue"),
        F.countDistinct("order_id").alias("_orders"))
    return grouped.select("customer_status", "buyers", "revenue",
                          ratio("revenue", "_orders").alias("avg_order_value"))


# ------------------------------------------------------------------ products
def _sales_with_products(gold: Gold) -> DataFrame:
    products = gold("dim_product").select("product_key", "product_id", "brand", "category_key", "supplier_key")
    categories = gold("dim_category").select("category_key", "category_id", "category_name", "department_key")
    departments = gold("dim_department").select("department_key", "department_id", "department_name")
    return (gold("fact_sales").join(products, "product_key", "left")
            .join(categories, "category_key", "left").join(departments, "department_key", "left"))


def department_margin(gold: Gold) -> DataFrame:
    """Revenue, cost, margin and margin rate per department."""
    grouped = _sales_with_products(gold).groupBy("department_id").agg(
        F.max("department_name").alias("department_name"), sum_money(line_revenue(), "revenue"),
        F.sum(line_cost()).cast(COST).alias("cost"))
    margin = (F.col("revenue") - F.col("cost")).cast(COST)
    return grouped.select("department_id", "department_name", "revenue", "cost", margin.alias("margin"),
                          ratio(margin, F.col("revenue")).alias("margin_rate"))


def category_mix(gold: Gold) -> DataFrame:
    """Each category's share of its department's revenue, price and discount rate."""
    grouped = _sales_with_products(gold).groupBy("category_id").agg(
        F.max("category_name").alias("category_name"), F.max("department_id").alias("department_id"),
        sum_money(line_revenue(), "revenue"), F.sum("quantity").alias("_qty"),
        F.sum("discount_amount").alias("_disc"), F.sum("gross_amount").alias("_gross"))
    totals = grouped.groupBy(F.col("department_id").alias("_dept")).agg(F.sum("revenue").alias("_dept_revenue"))
    joined = grouped.join(totals, F.col("department_id").eqNullSafe(F.col("_dept")), "left")
    return joined.select("department_id", "category_id", "category_name", "revenue",
                         ratio(F.col("revenue"), F.col("_dept_revenue")).alias("share_of_department"),
                         ratio("revenue", "_qty").alias("avg_selling_price"),
                         ratio("_disc", "_gross").alias("discount_rate"))


def product_profitability(gold: Gold) -> DataFrame:
    """Quantity, revenue and margin per brand and product, with brand subtotals and ranks.

    ``rank_in_brand`` is SQL ``RANK`` by revenue within the brand, computed
    without a window per brand: product rows are numbered over a range-
    partitioned sort by (brand, revenue descending), and a row's rank is the
    first position of its revenue in the brand minus the brand's first
    position, plus one. A brand holding a third of all products therefore
    spans many tasks.
    """
    lines = _sales_with_products(gold).withColumn("_rev", line_revenue()).withColumn("_cost", line_cost())
    cube = lines.rollup("brand", "product_id").agg(
        F.grouping_id().alias("_gid"), sum_money(F.col("quantity"), "quantity"), sum_money(F.col("_rev"), "revenue"),
        F.sum("_cost").alias("_cost")).where("_gid < 3")
    ensure_checkpoint_dir(lines.sparkSession)
    cube = cube.checkpoint()  # a row per brand and product, read several times below
    margin = (F.col("revenue") - F.col("_cost")).cast(COST).alias("margin")
    products = cube.where("_gid = 0")
    order = [F.col("brand").asc_nulls_first(), F.col("revenue").desc(), F.col("product_id").asc_nulls_first()]
    placed = number_rows(products, order, "_place")
    brand_start = placed.groupBy(F.col("brand").alias("_b")).agg(F.min("_place").alias("_brand_start"))
    tie_start = placed.groupBy(F.col("brand").alias("_b2"), F.col("revenue").alias("_r2")).agg(
        F.min("_place").alias("_tie_start"))
    ranked = (placed.join(brand_start, F.col("brand").eqNullSafe(F.col("_b")), "left")
              .join(tie_start, F.col("brand").eqNullSafe(F.col("_b2")) & (F.col("revenue") == F.col("_r2")), "left"))
    product_rows = ranked.select(
        F.lit("product").alias("level"), "brand", "product_id", "quantity", "revenue", margin,
        (F.col("_tie_start") - F.col("_brand_start") + 1).cast("bigint").alias("rank_in_brand"))
    brand_rows = cube.where("_gid = 1").select(
        F.lit("brand").alias("level"), "brand", "product_id", "quantity", "revenue", margin,
        F.lit(None).cast("bigint").alias("rank_in_brand"))
    return product_rows.unionByName(brand_rows)


def supplier_performance(gold: Gold) -> DataFrame:
    """Per supplier: products, revenue, cost of goods, margin and share of current stock value."""
    products = gold("dim_product").select("product_key", "supplier_key")
    suppliers = gold("dim_supplier").select("supplier_key", "supplier_id", "supplier_name")
    per_product = products.join(suppliers, "supplier_key", "left")
    sales = gold("fact_sales").where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum(line_revenue()).alias("_rev"), F.sum(line_cost()).alias("_cogs"))
    latest = gold("fact_inventory").where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.max_by("inventory_value", "snapshot_date_key").alias("_stock"))
    combined = per_product.join(sales, "product_key", "left").join(latest, "product_key", "left")
    grouped = combined.groupBy("supplier_id").agg(
        F.max("supplier_name").alias("supplier_name"), F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("_cogs"), F.lit(0)).cast(COST).alias("cogs"),
        F.sum("_stock").alias("_stock"))
    # One scalar (the stock value over all products) is all that reaches the driver.
    total_stock = latest.agg(F.sum("_stock")).first()[0]
    return grouped.select("supplier_id", "supplier_name", "products", "revenue", "cogs",
                          (F.col("revenue") - F.col("cogs")).cast(COST).alias("margin"),
                          ratio(F.col("_stock"), F.lit(total_stock).cast("decimal(38,2)")).alias("stock_share"))


# ------------------------------------------------------------------ channels and promotions
def sales_by_channel(gold: Gold) -> DataFrame:
    """Revenue, orders and average order value by channel type and channel, with subtotals."""
    channels = gold("dim_channel").select("channel_key", "channel_type", "channel_code")
    lines = gold("fact_sales").join(channels, "channel_key", "left")
    cube = lines.rollup("channel_type", "channel_code").agg(
        F.grouping_id().alias("_gid"), sum_money(line_revenue(), "revenue"), F.countDistinct("order_id").alias("orders"))
    level = _level(F.col("_gid"), {0: "channel", 1: "type", 3: "all"})
    return cube.select(level.alias("level"), "channel_type", "channel_code", "revenue", "orders",
                       ratio("revenue", "orders").alias("avg_order_value"))


def promotion_effectiveness(gold: Gold) -> DataFrame:
    """Per promotion (and for lines with none): lines, revenue, discount, revenue per discount."""
    promos = gold("dim_promotion").select("promotion_key", "promo_code")
    lines = gold("fact_sales").join(promos, "promotion_key", "left")
    grouped = lines.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("lines"), sum_money(line_revenue(), "revenue"),
        sum_money(F.col("discount_amount"), "discount"))
    return grouped.withColumn("revenue_per_discount", ratio("revenue", "discount"))


def promotion_uplift(gold: Gold) -> DataFrame:
    """Revenue during each campaign against the same number of days just before it.

    Sales are first reduced to one total per day. A campaign asks the running
    total for three days only (its last, the one before its first, and the one
    before its baseline), so a mistyped end year costs nothing.
    """
    daily = gold("fact_sales").groupBy(key_to_date("order_date_key").alias("day")).agg(
        F.sum(line_revenue()).alias("_rev")).where(F.col("day").isNotNull())
    promos = (gold("dim_promotion")
              .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                     & (F.col("end_date") >= F.col("start_date")))
              .withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("bigint")))
    before = F.date_sub("start_date", 1)
    asked = {"_end": F.col("end_date"), "_start": before, "_base": F.date_sub(before, F.col("days").cast("int"))}
    points = promos.select("promo_code", "days", F.explode(F.array(*[
        F.struct(F.lit(name).alias("which"), day.alias("day")) for name, day in asked.items()])).alias("p"))
    timeline = daily.select("day", "_rev", *[F.lit(None).cast(t).alias(c) for c, t in
                                             (("promo_code", "string"), ("days", "bigint"), ("which", "string"))])
    timeline = timeline.unionByName(points.select("promo_code", "days", "p.*"), allowMissingColumns=True)
    # One row per day and three per campaign: few enough for one ordered window.
    running = F.coalesce(F.sum("_rev").over(Window.orderBy("day").rangeBetween(Window.unboundedPreceding, 0)), F.lit(0))
    ends = timeline.withColumn("_sum", running).where(F.col("which").isNotNull()).groupBy("promo_code", "days").agg(
        *[F.max(F.when(F.col("which") == name, F.col("_sum"))).alias(name) for name in asked])
    grouped = ends.select("promo_code", "days", (F.col("_end") - F.col("_start")).cast(MONEY).alias("campaign_revenue"),
                          (F.col("_start") - F.col("_base")).cast(MONEY).alias("baseline_revenue"))
    uplift = (F.col("campaign_revenue") - F.col("baseline_revenue")).cast(MONEY)
    return grouped.select("promo_code", "days", "campaign_revenue", "baseline_revenue", uplift.alias("uplift"),
                          ratio(uplift, F.col("baseline_revenue")).alias("uplift_rate"))


# ------------------------------------------------------------------ shipping
def _shipments(gold: Gold) -> DataFrame:
    methods = gold("dim_shipping_method").select("shipping_method_key", "shipping_method_code")
    products = gold("dim_product").select("product_key", "product_id")
    return (gold("fact_shipment").join(methods, "shipping_method_key", "left")
            .join(products, "product_key", "left"))


def shipping_efficiency(gold: Gold) -> DataFrame:
    """Shipments, customers, quantity, cost per unit and delivery days by method and product."""
    cube = _shipments(gold).cube("shipping_method_code", "product_id").agg(
        F.grouping_id().alias("_gid"), F.countDistinct("shipment_id").alias("shipments"),
        F.countDistinct("customer_key").alias("customers"), sum_money(F.col("shipped_qty"), "quantity"),
        F.sum("shipping_cost").alias("_cost"), F.avg("delivery_days").alias("mean_delivery_days"))
    level = _level(F.col("_gid"), {0: "method_product", 1: "method", 2: "product", 3: "all"})
    return cube.select(level.alias("level"), "shipping_method_code", "product_id", "shipments", "customers",
                       "quantity", ratio("_cost", "quantity").alias("cost_per_unit"),
                       F.col("mean_delivery_days").cast("double"))


def shipments_by_geography(gold: Gold, grain: str = "month") -> DataFrame:
    """Shipped quantity, cost and delivery days per period, country and state of the customer."""
    places = customer_places(gold).select("customer_key", "country_code", "state_code")
    lines = (gold("fact_shipment").join(places, "customer_key", "left")
             .withColumn("period_start", period_start(key_to_date("shipment_date_key"), grain)))
    cube = lines.rollup("period_start", "country_code", "state_code").agg(
        F.grouping_id().alias("_gid"), sum_money(F.col("shipped_qty"), "quantity"),
        sum_money(F.col("shipping_cost"), "cost"), F.avg("delivery_days").alias("mean_delivery_days"))
    kept = cube.where(F.col("_gid").isin(0, 1))
    level = F.when(F.col("_gid") == 0, F.lit("state")).otherwise(F.lit("country"))
    return kept.select("period_start", level.alias("level"), "country_code", "state_code", "quantity", "cost",
                       F.col("mean_delivery_days").cast("double"))


def customer_fulfillment(gold: Gold) -> DataFrame:
    """Per buying customer: shipped over ordered quantity, mean and worst delivery days."""
    versions = gold("dim_customer").select("customer_key", "customer_id")
    ordered = gold("fact_sales").join(versions, "customer_key").groupBy("customer_id").agg(
        F.sum("quantity").alias("ordered_qty"))
    shipped = gold("fact_shipment").join(versions, "customer_key").groupBy("customer_id").agg(
        F.sum("shipped_qty").alias("_shipped"), F.avg("delivery_days").alias("mean_delivery_days"),
        F.max("delivery_days").alias("max_delivery_days"))
    out = ordered.join(shipped, "customer_id", "left")
    shipped_qty = F.coalesce(F.col("_shipped"), F.lit(0)).cast(MONEY)
    return out.select("customer_id", F.col("ordered_qty").cast(MONEY).alias("ordered_qty"),
                      shipped_qty.alias("shipped_qty"), ratio(shipped_qty, F.col("ordered_qty")).alias("fill_rate"),
                      F.col("mean_delivery_days").cast("double"), F.col("max_delivery_days").cast("bigint"))


# ------------------------------------------------------------------ inventory
def inventory_position(gold: Gold, grain: str = "month") -> DataFrame:
    """Stock per period from each product's last snapshot in that period."""
    snaps = (gold("fact_inventory").where(F.col("product_key").isNotNull())
             .withColumn("period_start", period_start(key_to_date("snapshot_date_key"), grain)))
    last = snaps.groupBy("product_key", "period_start").agg(F.max_by(
        F.struct("on_hand_qty", "reserved_qty", "available_qty", "inventory_value"), "snapshot_date_key").alias("s"))
    return last.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("products"), sum_money(F.col("s.on_hand_qty"), "on_hand_qty"),
        sum_money(F.col("s.reserved_qty"), "reserved_qty"), sum_money(F.col("s.available_qty"), "available_qty"),
        sum_money(F.col("s.inventory_value"), "inventory_value"))


def stock_risk(gold: Gold, as_of: dt.date = dt.date(2024, 12, 31), days: int = 28,
               max_cover: int = 90) -> DataFrame:
    """Stockout and overstock flags from the latest snapshot and the trailing sales rate."""
    as_of_key = int(as_of.strftime("%Y%m%d"))
    since = as_of - dt.timedelta(days=days)
    since_key = int(since.strftime("%Y%m%d"))
    # The month partition columns let the scans skip every month outside the windows.
    latest = (gold("fact_inventory", True)
              .where((F.col("snapshot_month") <= as_of_key // 100) & (F.col("snapshot_date_key") <= as_of_key)
                     & F.col("product_key").isNotNull())
              .groupBy("product_key").agg(F.max_by(F.struct("snapshot_date_key", "available_qty"),
                                                   "snapshot_date_key").alias("s")))
    sold = (gold("fact_sales", True)
            .where(F.col("order_month").between(since_key // 100, as_of_key // 100)
                   & (F.col("order_date_key") > since_key) & (F.col("order_date_key") <= as_of_key)
                   & F.col("product_key").isNotNull())
            .groupBy("product_key").agg(F.sum("quantity").alias("_sold")))
    products = gold("dim_product").select("product_key", "product_id")
    rate = F.coalesce(F.col("_sold"), F.lit(0)).cast("double") / F.lit(float(days))
    joined = latest.join(sold, "product_key", "left").join(products, "product_key", "left").withColumn("daily_rate", rate)
    avail = F.col("s.available_qty")
    status = (F.when(avail.isNull() | (avail <= 0), F.lit("stockout"))
              .when((F.col("daily_rate") == 0) | (avail.cast("double") > F.lit(max_cover) * F.col("daily_rate")),
                    F.lit("overstock"))
              .otherwise(F.lit("ok")))
    return joined.select("product_id", key_to_date("s.snapshot_date_key").alias("snapshot_date"),
                         avail.cast("decimal(18,2)").alias("available_qty"), "daily_rate",
                         ratio(avail, F.col("daily_rate")).alias("cover_days"), status.alias("status"))
