"""Gold dimensions: calendar, geography, customer history, product hierarchy and lookups.

Keys come from :func:`assign_surrogate_keys`: dense, in business-key order on a
first build, and kept as they are when ``existing`` (the current dimension) is
passed, with new members numbered after the current maximum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_lakehouse.functions.calendar import date_key
from commerce_lakehouse.operators.keys import assign_surrogate_keys, null_safe_join
from commerce_lakehouse.schemas import GOLD, conform_to
from commerce_lakehouse.session import ensure_checkpoint_dir

CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)

# The three sentiment labels in key order, with their score range captions.
SENTIMENT_ROWS = [
    ("POSITIVE", "0.5 TO 1"),
    ("NEUTRAL", "-0.49 TO 0.49"),
    ("NEGATIVE", "-1 TO -0.5"),
]


def dim_sentiment(spark: SparkSession) -> DataFrame:
    """The fixed sentiment labels: positive 1, neutral 2, negative 3."""
    rows = [(i + 1, label, caption) for i, (label, caption) in enumerate(SENTIMENT_ROWS)]
    return spark.createDataFrame(rows, "sentiment_key bigint, sentiment_label string, sentiment_range string")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day: Monday is day 1, ISO week, English names, weekend = Sat/Sun."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    d = F.col("full_date")
    dow = (F.weekday(d) + 1).cast("bigint")
    out = days.select(
        date_key(d).alias("date_key"), d,
        dow.alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"), F.dayofyear(d).cast("bigint").alias("day_of_year"),
        F.weekofyear(d).cast("bigint").alias("week_of_year"), F.month(d).cast("bigint").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"), F.quarter(d).cast("bigint").alias("quarter_number"),
        F.year(d).cast("bigint").alias("year_number"), (dow >= 6).alias("is_weekend"))
    return conform_to(out, GOLD["dim_date"])


def _latest_non_null(value: str, time: str) -> Column:
    """The value on the latest row where it is present; ties go to the greatest value."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(time).alias("t"), F.col(value).alias("v"))))["v"]


# ------------------------------------------------------------------ geography
def dim_country(customers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per country code seen on any valid customer row."""
    grouped = (customers.where(F.col("country_code").isNotNull()).groupBy("country_code")
               .agg(_latest_non_null("country_name", "load_time").alias("country_name")))
    keyed = assign_surrogate_keys(grouped, ["country_code"], "country_key", existing)
    return conform_to(keyed, GOLD["dim_country"])


def _states(customers: DataFrame) -> DataFrame:
    return (customers.where(F.col("state_code").isNotNull()).groupBy("country_code", "state_code")
            .agg(_latest_non_null("state_name", "load_time").alias("state_name")))


def dim_state(customers: DataFrame, countries: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per (country, state code); a NULL country keeps a NULL country key.

    The result also carries ``country_code``, the business key beside the
    gold columns, so later builds can keep the keys.
    """
    keyed = assign_surrogate_keys(_states(customers), ["country_code", "state_code"], "state_key", existing)
    linked = keyed.join(countries.select("country_code", "country_key"), "country_code", "left")
    return conform_to(linked, GOLD["dim_state"] + STATE_EXTRA)


STATE_EXTRA = [("country_code", "string")]
GEO_KEY = ["country_code", "state_code", "city", "postal_code"]
GEOGRAPHY_EXTRA = [("country_code", "string"), ("state_code", "string")]


def dim_geography(customers: DataFrame, states: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per (country, state, city, postal code), NULLs equal, all-NULL excluded.

    ``states`` is :func:`dim_state`'s result. The result carries the country
    and state codes beside the gold columns.
    """
    all_null = (F.col("country_code").isNull() & F.col("state_code").isNull()
                & F.col("city").isNull() & F.col("postal_code").isNull())
    places = customers.select(*GEO_KEY).where(~all_null).distinct()
    keyed = assign_surrogate_keys(places, GEO_KEY, "geography_key", existing)
    linked = null_safe_join(keyed, states.select("country_code", "state_code", "state_key"),
                            ["country_code", "state_code"], "left")
    linked = linked.withColumn("state_key", F.when(F.col("state_code").isNotNull(), F.col("state_key")))
    return conform_to(linked, GOLD["dim_geography"] + GEOGRAPHY_EXTRA)


# ------------------------------------------------------------------ customer history
TRACKED = ["first_name", "last_name", "email", "phone", "gender", "date_of_birth", "customer_status",
           "city", "state_code", "state_name", "country_code", "country_name", "postal_code"]


def customer_versions(customers: DataFrame, tie_columns: list[str], partitions: int | None = None) -> DataFrame:
    """Collapse valid customer rows into versions (SCD type 2).

    Exact repeats count once. Per customer, rows are ordered by load time (ties
    by their values as text, the winner last); a row opens a version when it is
    the first or any tracked attribute differs, NULL-safely, from the row before.
    A version is valid from its row's load time up to the next version's.

    A per-customer window would order all of one customer's rows in one task.
    Instead the rows are sorted globally into range partitions (checkpointed,
    so a hot customer may span several of them), compared with their
    predecessor inside each (customer, partition) piece, and stitched across
    pieces through a table with one row per piece.
    """
    spark = customers.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ties = [F.col(c).cast("string").asc_nulls_first() for c in tie_columns]
    order = [F.col("customer_id").asc_nulls_first(), F.col("load_time").asc_nulls_first()] + ties
    ranged = (customers.dropDuplicates().repartitionByRange(n, *order).sortWithinPartitions(*order)
              .checkpoint(eager=True))
    rows = (ranged.withColumn("_seq", F.monotonically_increasing_id())
            .withColumn("_part", F.shiftright("_seq", 33))
            .withColumn("_attrs", F.struct(*TRACKED)))
    piece = Window.partitionBy("customer_id", "_part").orderBy("_seq")
    rows = rows.withColumn("_prev", F.lag("_attrs").over(piece))
    # The last row of each piece is the predecessor of the next piece's first row.
    ends = rows.groupBy("customer_id", "_part").agg(F.max_by("_attrs", "_seq").alias("_last"))
    ends = ends.withColumn("_before", F.lag("_last").over(Window.partitionBy("customer_id").orderBy("_part")))
    rows = rows.join(ends.select("customer_id", "_part", "_before"), ["customer_id", "_part"], "left")
    previous = F.coalesce(F.col("_prev"), F.col("_before"))
    differs = F.lit(False)
    for c in TRACKED:
        differs = differs | ~F.col(f"_attrs.{c}").eqNullSafe(previous[c])
    opened = rows.where(previous.isNull() | differs)
    # A version ends where the next one opens: in the same piece, or at the first opening of a later piece.
    starts = opened.groupBy("customer_id", "_part").agg(F.min_by("load_time", "_seq").alias("_first_open"))
    starts = starts.withColumn("_next_open", F.lead("_first_open").over(
        Window.partitionBy("customer_id").orderBy("_part")))
    opened = opened.join(starts.select("customer_id", "_part", "_next_open"), ["customer_id", "_part"], "left")
    following = F.lead("load_time").over(Window.partitionBy("customer_id", "_part").orderBy("_seq"))
    ends_at = F.coalesce(following, F.col("_next_open"))
    return (opened.withColumn("effective_from", F.col("load_time"))
            .withColumn("effective_to", ends_at)
            .withColumn("is_current", ends_at.isNull())
            .drop("_attrs", "_prev", "_before", "_next_open", "_part"))


def dim_customer(customers: DataFrame, geographies: DataFrame, tie_columns: list[str],
                 existing: DataFrame | None = None, after: int | None = None) -> DataFrame:
    """Versioned customers with validity interval, current flag and geography key.

    With ``existing``, versions keep their keys (matched on customer id,
    effective_from and the order of versions that share it) and new versions get keys after the current maximum; the
    intervals of older versions are closed by recomputing ``effective_to``. Where both hold only some
    customers, ``after`` is the largest key of all.
    """
    versions = customer_versions(customers, tie_columns)
    versions = versions.withColumn("full_name", F.concat_ws(" ", "first_name", "last_name")).withColumn(
        "customer_nk", F.col("customer_id"))
    located = null_safe_join(versions, geographies.select(*GEO_KEY, "geography_key"), GEO_KEY, "left")
    same_time = Window.partitionBy("customer_id", "effective_from")
    located = located.withColumn("_nth", F.row_number().over(same_time.orderBy("_seq")))
    if existing is not None:
        existing = existing.withColumn("_nth", F.row_number().over(same_time.orderBy("customer_key")))
    keyed = assign_surrogate_keys(located, ["customer_id", "effective_from", "_nth"], "customer_key", existing, after=after)
    return conform_to(keyed, GOLD["dim_customer"])


def current_customers(dim: DataFrame) -> DataFrame:
    """The current version of each customer, for lookups by customer id."""
    return dim.where(F.col("is_current"))


# ------------------------------------------------------------------ product hierarchy
def dim_department(products: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    grouped = (products.where(F.col("department_id").isNotNull()).groupBy("department_id")
               .agg(_latest_non_null("department_name", "bronze_load_time").alias("department_name")))
    return conform_to(assign_surrogate_keys(grouped, ["department_id"], "department_key", existing),
                      GOLD["dim_department"])


def dim_category(products: DataFrame, departments: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    grouped = (products.where(F.col("category_id").isNotNull()).groupBy("category_id")
               .agg(_latest_non_null("category_name", "bronze_load_time").alias("category_name"),
                    _latest_non_null("department_id", "bronze_load_time").alias("department_id")))
    keyed = assign_surrogate_keys(grouped, ["category_id"], "category_key", existing)
    linked = keyed.join(departments.select("department_id", "department_key"), "department_id", "left")
    return conform_to(linked, GOLD["dim_category"] + CATEGORY_EXTRA)


CATEGORY_EXTRA = [("department_id", "string")]


def dim_supplier(products: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    grouped = (products.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id")
               .agg(_latest_non_null("supplier_name", "bronze_load_time").alias("supplier_name")))
    return conform_to(assign_surrogate_keys(grouped, ["supplier_id"], "supplier_key", existing),
                      GOLD["dim_supplier"])


def dim_product(products: DataFrame, categories: DataFrame, suppliers: DataFrame,
                existing: DataFrame | None = None) -> DataFrame:
    """Every conformed product with its category and supplier keys; money widened."""
    keyed = assign_surrogate_keys(products, ["product_id"], "product_key", existing)
    linked = (keyed.join(categories.select("category_id", "category_key"), "category_id", "left")
              .join(suppliers.select("supplier_id", "supplier_key"), "supplier_id", "left")
              .withColumn("product_nk", F.col("product_id")))
    return conform_to(linked, GOLD["dim_product"])


# ------------------------------------------------------------------ small lookups
def dim_channel(channels: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return conform_to(assign_surrogate_keys(channels, ["channel_code"], "channel_key", existing), GOLD["dim_channel"])


def dim_promotion(promotions: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return conform_to(assign_surrogate_keys(promotions, ["promo_code"], "promotion_key", existing),
                      GOLD["dim_promotion"])


def dim_shipping_method(methods: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return conform_to(assign_surrogate_keys(methods, ["shipping_method_code"], "shipping_method_key", existing),
                      GOLD["dim_shipping_method"])
