"""Customer segments, channel and basket insights over the gold star schema.

Like the reports, these take ``gold``, a function from a gold table name to its
DataFrame; revenue and ratios follow the same rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.functions.calendar import key_to_date
from commerce_lakehouse.functions.cleaning import ratio, to_date_strict, to_decimal
from commerce_lakehouse.operators.keys import number_rows
from commerce_lakehouse.plans.reports import MONEY, Gold, line_revenue, sales_with_customers, sum_money
from commerce_lakehouse.session import ensure_checkpoint_dir


def channel_mix_by_month(gold: Gold) -> DataFrame:
    """Each sales channel's revenue and share of the month's revenue; unknown channels are one NULL group."""
    channels = gold("dim_channel").select("channel_key", "channel_code")
    month = F.trunc(key_to_date("order_date_key"), "month")
    lines = gold("fact_sales").join(channels, "channel_key", "left").withColumn("month", month)
    mix = lines.groupBy("month", "channel_code").agg(sum_money(line_revenue(), "revenue"))
    months = mix.groupBy("month").agg(F.sum("revenue").alias("_all"))
    return mix.join(months, "month").select("month", "channel_code", "revenue", ratio("revenue", "_all").alias("share_of_month"))


def customer_rfm_segments(gold: Gold, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores of every current customer, from 1 to 5 (best).

    A score is 1 plus the whole fifths of buyers that are strictly worse on its
    measure. Customers without an order up to ``as_of`` have no scores.
    """
    lines = sales_with_customers(gold).where(F.col("customer_id").isNotNull()).withColumn("_day", key_to_date("order_date_key"))
    buyers = lines.where(F.col("_day") <= F.lit(as_of)).groupBy("customer_id").agg(
        F.max("_day").alias("last"), F.countDistinct("order_id").alias("frequency"), sum_money(line_revenue(), "monetary"))
    ensure_checkpoint_dir(buyers.sparkSession)
    buyers = buyers.checkpoint()  # each score reads the buyers, and none should aggregate the sales again
    total = buyers.count()
    for measure, score in (("last", "recency_score"), ("frequency", "frequency_score"), ("monetary", "monetary_score")):
        placed = number_rows(buyers.select(measure, "customer_id"), [measure, "customer_id"], "_place")
        worse = placed.groupBy(measure).agg((F.min("_place") - 1).alias("_worse"))
        buyers = buyers.join(worse, measure).withColumn(score, F.expr(f"1 + (5 * _worse) div {max(1, total)}")).drop("_worse")
    scores = ["recency_score", "frequency_score", "monetary_score"]
    current = gold("dim_customer").where("is_current").select("customer_id")
    return current.join(buyers, "customer_id", "left").select(
        "customer_id", F.datediff(F.lit(as_of), "last").cast("bigint").alias("recency_days"),
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("monetary", F.lit(0)).cast(MONEY).alias("monetary"), *scores,
        F.concat(*scores).alias("segment"))


def sales_with_customer_history(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order line with the customer version in force at the end of its order date.

    Of the versions opened before the next midnight, the one opened last counts.
    It is looked up once per customer and day, not per line, so a customer who
    buys a tenth of everything stays small.
    """
    lines = orders.select("order_id", F.col("order_line_id").alias("order_line_nk"), F.to_date("order_date").alias("order_date"), "customer_id")
    opened = F.struct("effective_from", "customer_key", "customer_status", "geography_key")
    then = (lines.select("customer_id", "order_date").distinct()
            .join(versions.select("customer_id", opened.alias("v")), "customer_id")
            .where(F.col("v.effective_from") < F.date_add("order_date", 1).cast("timestamp_ntz"))
            .groupBy("customer_id", "order_date").agg(F.max("v").alias("v")))
    now = versions.where("is_current").select("customer_id", F.col("customer_status").alias("current_status"))
    return lines.join(then, ["customer_id", "order_date"], "left").join(now, "customer_id", "left").select(
        "order_id", "order_line_nk", "order_date", "customer_id", "v.customer_key", "v.effective_from", "v.customer_status",
        "v.geography_key", "current_status")


def products_bought_together(gold: Gold) -> DataFrame:
    """Pairs of products that share an order, with how much more often than by chance they do."""
    products = gold("dim_product").select("product_key", "product_id")
    bought = gold("fact_sales").join(products, "product_key").select("order_id", "product_id").distinct()
    orders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = bought.agg(F.countDistinct("order_id")).first()[0]
    baskets = bought.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("p")).where(F.size("p") > 1)
    pairs = (baskets.select("p", F.posexplode("p").alias("i", "product_a"))
             .select("product_a", F.explode(F.slice("p", F.col("i") + 2, F.size("p"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together").cast("double") * F.lit(total) / chance).alias("lift"))


def returns_by_product(gold: Gold) -> DataFrame:
    """Return rate and returned revenue per product and per category, over sales lines with their order status."""
    returned = F.coalesce("return_flag", F.lit(False))
    measures = ["lines", "known_lines", "returned_lines", "returned_revenue"]
    lines = gold("fact_sales").groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines"), F.count("return_flag").alias("known_lines"), F.count_if(returned).alias("returned_lines"),
        F.sum(F.when(returned, line_revenue()).otherwise(0)).alias("returned_revenue"))
    products = gold("dim_product").select("product_key", "product_id", "category_key")
    categories = gold("dim_category").select("category_key", "category_id")
    placed = lines.join(products, "product_key", "left").join(categories, "category_key", "left")
    # Both levels hold the groups of lines without a product, so the level is a column and not a rollup's NULL.
    levels = F.array(F.struct(F.lit("product").alias("level"), "category_id", "product_id"),
                     F.struct(F.lit("category").alias("level"), "category_id", F.lit(None).cast("string").alias("product_id")))
    summed = placed.select(F.explode(levels).alias("g"), *measures).groupBy("g.level", "g.category_id", "g.product_id").agg(
        *[F.sum(m).alias(m) for m in measures])
    return summed.select("level", "category_id", "product_id", "lines", "known_lines", "returned_lines",
                         ratio("returned_lines", "known_lines").alias("return_rate"), F.col("returned_revenue").cast(MONEY))


def cohort_retention(gold: Gold) -> DataFrame:
    """Per month of first purchase, the customers that bought again in each later month.

    A customer's purchases are first reduced to their months, so one who buys a tenth of everything is a single row.
    """
    month = F.trunc(key_to_date("order_date_key"), "month")
    buyers = sales_with_customers(gold).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.collect_set(month).alias("_months"))
    bought = buyers.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
    later = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    counts = bought.groupBy("cohort_month", later.cast("bigint").alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where("months_later = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_later", "customers", "cohort_size", ratio("customers", "cohort_size").alias("retention"))


def reviews_by_product(gold: Gold) -> DataFrame:
    """Each product's rating by the reviews of the orders that held it.

    A review names an order by its digits; legacy orders carry a prefix before them. Reviews are
    summed per order before they meet its products.
    """
    products = gold("dim_product").select("product_key", "product_id")
    order = F.regexp_replace("order_id", "^LEG-", "").alias("_order")
    held = gold("fact_sales").join(products, "product_key").groupBy(order).agg(F.collect_set("product_id").alias("_products"))
    sums = {
        "reviews": F.count(F.lit(1)), "_ratings": F.count("rating"), "_rating": F.sum("rating"), "_scores": F.count("sentiment_score"),
        "_score": F.sum("sentiment_score"), "_negative": F.count_if(F.col("sentiment_label") == "NEGATIVE"), "escalations": F.count_if("escalation_required")}
    reviewed = gold("fact_customer_review").where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").cast("string").alias("_order")).agg(
        *[total.alias(name) for name, total in sums.items()])
    single = F.when(F.size("_products") == 1, F.col("reviews")).otherwise(0).alias("single_product_reviews")
    rows = reviewed.join(held, "_order").select(F.explode("_products").alias("product_id"), *sums, single)
    rated = rows.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in (*sums, "single_product_reviews")])
    return rated.select("product_id", "reviews", "single_product_reviews", ratio("_rating", "_ratings").alias("avg_rating"),
                        ratio("_score", "_scores").alias("avg_score"), ratio("_negative", "reviews").alias("negative_share"), "escalations")


def open_order_backlog(orders: DataFrame, statuses: DataFrame, shipments: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Ordered products that are not fully shipped by ``as_of``, with the open quantity and the days waited.

    Both sides are summed per order and product first, as an order can hold a product on several
    lines and ship it in several parcels. Cancelled lines are left out; undated shipments count.
    """
    key, day = ["order_id", "product_id"], F.lit(as_of)
    cancelled = statuses.where("order_status = 'CANCELLED'").select("order_id", "order_line_id")
    lines = orders.withColumn("_day", to_date_strict("order_date")).where((F.col("_day") <= day) & F.col("product_id").isNotNull())
    quantity = F.coalesce(to_decimal("quantity", 18, 2), F.lit(0))
    ordered = lines.join(cancelled, ["order_id", "order_line_id"], "left_anti").groupBy(*key).agg(
        sum_money(quantity, "ordered_qty"), F.min("_day").alias("waiting_since"))
    shipped = shipments.where(F.coalesce(F.col("shipment_date") <= day, F.lit(True))).groupBy(*key).agg(sum_money(F.col("shipped_qty"), "shipped_qty"))
    both = ordered.join(shipped, key, "left").withColumn("shipped_qty", F.coalesce("shipped_qty", F.lit(0)).cast(MONEY))
    both = both.withColumn("open_qty", (F.col("ordered_qty") - F.col("shipped_qty")).cast(MONEY))
    return both.where("open_qty > 0").select(*key, "ordered_qty", "shipped_qty", "open_qty", "waiting_since",
                                             F.datediff(day, "waiting_since").cast("bigint").alias("days_waiting"))


FORECAST_MONTHS = 6
# A forecast repeats the mean of so many months; one month repeats the last.
MEAN_MONTHS = [1, 3, 6, 12, 18]


def monthly_state_demand(orders: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per state: ``demand``, a map from months since ``cutoff`` to the quantity ordered, for the months a forecast needs.

    States without an order line before ``cutoff`` are left out.
    """
    day = to_date_strict("order_date")
    offset = (F.year(day) - cutoff.year) * 12 + F.month(day) - cutoff.month
    quantity = F.coalesce(to_decimal("quantity", 18, 2), F.lit(0))
    # By customer first, so one who buys a tenth of everything is a few rows in the join.
    monthly = orders.groupBy("customer_id", offset.alias("_month")).agg(F.sum(quantity).alias("_quantity"))
    states = monthly.join(customers.select("customer_id", "country_code", "state_code"), "customer_id", "left").groupBy(
        "country_code", "state_code", "_month").agg(F.sum("_quantity").cast(MONEY).alias("_quantity"))
    needed = F.col("_month").between(-FORECAST_MONTHS - max(MEAN_MONTHS), FORECAST_MONTHS - 1)
    return states.groupBy("country_code", "state_code").agg(
        F.map_from_entries(F.collect_list(F.when(needed, F.struct("_month", "_quantity")))).alias("demand"),
        F.min("_month").alias("_first")).where("_first < 0").drop("_first")


def regional_demand_forecast(demand: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Demand of each state in the six months from ``cutoff`` on, forecast and actual; and the total errors.

    The forecast is the mean of the months before. How many of them is chosen by
    what would have served best, over all states, in the six months before ``cutoff``;
    among equals, the most.
    """
    def in_month(month: int) -> Column:
        return F.coalesce(F.try_element_at("demand", F.lit(month)), F.lit(0).cast(MONEY))

    def mean_before(month: int, months: int) -> Column:
        return sum((in_month(month - i) for i in range(2, months + 1)), in_month(month - 1)).cast("double") / months

    def error(start: int, months: int) -> Column:
        parts = [F.abs(mean_before(start, months) - in_month(start + i).cast("double")) for i in range(FORECAST_MONTHS)]
        return F.coalesce(F.sum(sum(parts[1:], parts[0])), F.lit(0.0))

    trial = demand.agg(*[error(-FORECAST_MONTHS, n).alias(str(n)) for n in MEAN_MONTHS]).first()
    chosen = min(MEAN_MONTHS, key=lambda n: (round(trial[str(n)], 6), -n))
    months = F.array(*[F.struct(F.add_months(F.lit(cutoff), i).alias("month"), in_month(i).alias("actual")) for i in range(FORECAST_MONTHS)])
    rows = demand.select("country_code", "state_code", F.greatest(mean_before(0, chosen), F.lit(0.0)).alias("forecast"), F.explode(months).alias("m"))
    errors = demand.agg(F.lit(cutoff).alias("cutoff"), F.lit(chosen).alias("mean_months"), error(0, chosen).alias("total_error"),
                        error(0, 1).alias("repeated_month_error"))
    return rows.select("country_code", "state_code", "m.month", "forecast", F.col("m.actual").cast(MONEY).alias("actual")), errors
