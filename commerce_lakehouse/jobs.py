"""Runnable jobs: each takes a session and the folder holding the landing feeds.

Every job builds (or reuses, within one run) the warehouse tables it needs
under the session's ``spark.sql.warehouse.dir`` and returns its result as a
DataFrame. Run-time parameters default to the values documented on each job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lakehouse.functions import text as T
from commerce_lakehouse.operators import quality as Q
from commerce_lakehouse.operators.keys import assign_surrogate_keys
from commerce_lakehouse.operators.merge import replay_daily_batches
from commerce_lakehouse.plans import engagement as E
from commerce_lakehouse.plans import insights as I
from commerce_lakehouse.plans import operations as O
from commerce_lakehouse.plans import reports as R
from commerce_lakehouse.plans import silver as S
from commerce_lakehouse.plans.refresh import WarehouseRefresh
from commerce_lakehouse.plans.sentiment_model import DEFAULT_CUTOFF, train_review_sentiment
from commerce_lakehouse.plans.updates import sales_corrections
from commerce_lakehouse.plans.warehouse import GOLD_ORDER, JOB_NAMES, SILVER_SOURCES, WarehouseBuild
from commerce_lakehouse.schemas import ALL_FEEDS, FLAT_FEEDS, GOLD, SILVER
from commerce_lakehouse.session import DEFAULT_RUN_TIME
from commerce_lakehouse.sources.feeds import delivered_records, read_feed
from commerce_lakehouse.sources.landing import landed_values, landing_summary
from commerce_lakehouse.sources.storage import Warehouse


def _build(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> WarehouseBuild:
    return WarehouseBuild.for_inputs(spark, input_dir, now)


def _gold(b: WarehouseBuild):
    """Gold table accessor; ``with_keys`` adds stored business keys and month partition columns."""
    return lambda name, with_keys=False: b.gold(name, with_keys)


# ------------------------------------------------------------------ landing
def land_flat_feeds(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Land the eight flat feeds into bronze; one summary row per feed."""
    b = _build(spark, input_dir, now)
    out = None
    for feed in FLAT_FEEDS:
        b.land(feed)
        one = landing_summary(feed, read_feed(spark, input_dir, feed), now)
        out = one if out is None else out.unionByName(one)
    return out


def land_review_documents(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Land valid review documents into bronze; invalid ones go to rejects."""
    return _build(spark, input_dir, now).land("review_docs")


def land_web_event_documents(spark: SparkSession, input_dir: str,
                             now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Land valid web-session documents into bronze; invalid ones go to rejects."""
    return _build(spark, input_dir, now).land("web_event_docs")


# ------------------------------------------------------------------ silver
def _silver(table: str):
    def job(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
        return _build(spark, input_dir, now).silver(table)
    job.__name__ = f"conform_{table}"
    job.__doc__ = f"Conform the {table} feed into its silver table (rejects written beside it)."
    return job


conform_channels = _silver("channels")
conform_shipping_methods = _silver("shipping_methods")
conform_promotions = _silver("promotions")
conform_products = _silver("products")
conform_customers = _silver("customers")
conform_orders = _silver("orders")
conform_inventory = _silver("inventory")
conform_shipments = _silver("shipments")
conform_reviews = _silver("reviews")
flatten_web_events = _silver("web_events")


def upsert_silver_customers(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Silver customers as merged day by day: created at first sight, updated on real change."""
    b = _build(spark, input_dir, now)
    valid = b.valid_customers()
    values = [c for c in S.CUSTOMER_VALUES if c != "customer_id"]
    merged = replay_daily_batches(valid, ["customer_id"], values, S.CUSTOMER_VALUES)
    return b.wh.replace("silver", "customers_merged", merged, SILVER["customers"])


# ------------------------------------------------------------------ gold
def _gold_job(table: str):
    def job(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
        return _build(spark, input_dir, now).gold(table)
    job.__name__ = JOB_NAMES.get(table, table)
    job.__doc__ = f"Build gold {table} (and what it depends on); return the table."
    return job


dim_date = _gold_job("dim_date")
dim_sentiment = _gold_job("dim_sentiment")
dim_country = _gold_job("dim_country")
dim_state = _gold_job("dim_state")
dim_geography = _gold_job("dim_geography")
dim_customer_history = _gold_job("dim_customer")
dim_department = _gold_job("dim_department")
dim_category = _gold_job("dim_category")
dim_supplier = _gold_job("dim_supplier")
dim_product = _gold_job("dim_product")
dim_channel = _gold_job("dim_channel")
dim_promotion = _gold_job("dim_promotion")
dim_shipping_method = _gold_job("dim_shipping_method")
fact_sales = _gold_job("fact_sales")
fact_shipment = _gold_job("fact_shipment")
fact_inventory = _gold_job("fact_inventory")
fact_customer_review = _gold_job("fact_customer_review")
fact_web_events = _gold_job("fact_web_events")


def build_warehouse(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Land, conform and model every feed; one row per gold table with its row count."""
    return _build(spark, input_dir, now).build_all()


def refresh_warehouse(spark: SparkSession, input_dir: str, warehouse: Warehouse, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Land files that are new in the feed folders and bring every table up to date; row counts per layer and table."""
    return WarehouseRefresh(spark, input_dir, warehouse, now).refresh()


def restate_corrected_sales(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Load sales with their latest values and keep a log of every value that a later month's feed corrected."""
    b = _build(spark, input_dir, now)
    b.gold("fact_sales")
    valid = S.valid_rows("order_feed", b.land("order_feed"), now).valid
    return b.wh.replace("ops", "sales_corrections", sales_corrections(valid))


def trace_rejected_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every order record of the delivered files that fails validation, with its file, its number there and the columns at fault."""
    records = delivered_records(spark, input_dir, "order_feed")
    return S.failed_order_columns(records, ["file_name", "file_row_number", "order_id", "order_line_id"])


def build_and_audit(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Build the warehouse, then report what was landed: one row per feed and column."""
    b = _build(spark, input_dir, now)
    b.build_all()
    audit = None
    for feed in ALL_FEEDS:
        one = landed_values(feed, b.land(feed))
        audit = one if audit is None else audit.unionByName(one)
    return audit


def load_reviews_with_models(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME,
                             model_factory=T.KeywordModel, scorer_factory=T.LengthScorer) -> DataFrame:
    """Load the review fact with user-supplied models in place of the default rules.

    The tables lie beside those that the rules made. Loaded reviews go to no model again.
    """
    root = Warehouse.for_inputs(spark, input_dir).root
    b = WarehouseBuild(spark, input_dir, Warehouse(spark, f"{root}/with_models"), now, models=(model_factory, scorer_factory))
    return b.gold("fact_customer_review").select(
        "review_id", "rating", "sentiment_score", "sentiment_label", "sentiment_key", "review_category", "review_summary",
        "review_emotion", "review_keywords", "escalation_required")


def assign_surrogate_keys_incremental(spark: SparkSession, input_dir: str,
                                      cutoff: dt.datetime = dt.datetime(2023, 7, 1),
                                      now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Key products loaded before ``cutoff`` first, then key the rest after them."""
    feed = read_feed(spark, input_dir, "product_feed")
    first = S.conform_products(feed.where(F.col("load_time") < F.lit(cutoff)), now).kept
    first_keys = assign_surrogate_keys(first.select("product_id"), ["product_id"], "product_key")
    everything = S.conform_products(feed, now).kept.select("product_id")
    return assign_surrogate_keys(everything, ["product_id"], "product_key", existing=first_keys)


# ------------------------------------------------------------------ checks
REQUIRED_COLUMNS = [("dim_date", "date_key"), ("dim_date", "full_date")] + [
    (t, GOLD[t][0][0]) for t in GOLD_ORDER if t != "dim_date"]


def check_primary_keys(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """NULL or duplicate primary keys in every gold table (none after a correct build)."""
    b = _build(spark, input_dir, now)
    return Q.check_primary_keys(_gold(b), GOLD_ORDER)


def check_foreign_keys(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Orphan and NULL references for every link between gold tables."""
    b = _build(spark, input_dir, now)
    return Q.check_foreign_keys(_gold(b))


def check_not_null(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """NULL counts in required gold columns."""
    b = _build(spark, input_dir, now)
    return Q.check_not_null(_gold(b), REQUIRED_COLUMNS)


def reconcile_rejects(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Rows read = kept + rejected + superseded, per feed."""
    build = _build(spark, input_dir, now)
    build.together(build.silver, SILVER_SOURCES)
    return O.reconcile_rejects({feed: build.account(table) for table, feed in SILVER_SOURCES.items()})


# ------------------------------------------------------------------ review enrichment
def _reviews(spark: SparkSession, input_dir: str, now: dt.datetime) -> DataFrame:
    return _build(spark, input_dir, now).silver("reviews")


def review_sentiment_score(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Lexicon sentiment score per review, from -1 to 1."""
    r = _reviews(spark, input_dir, now)
    return r.select("review_id", T.sentiment_score(T.tokens("review_text")).alias("sentiment_score"))


def review_sentiment_label(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Sentiment label per review from its score."""
    scored = review_sentiment_score(spark, input_dir, now)
    return scored.withColumn("sentiment_label", T.sentiment_label("sentiment_score"))


def review_escalation_flag(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Escalation flag per review: low rating or strongly negative text."""
    r = _reviews(spark, input_dir, now)
    scored = r.select("review_id", "rating", T.sentiment_score(T.tokens("review_text")).alias("sentiment_score"))
    return scored.withColumn("escalation_required", T.escalation_required("rating", "sentiment_score"))


def review_category(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Cue-word category per review."""
    r = _reviews(spark, input_dir, now)
    return r.select("review_id", T.review_category(T.tokens("review_text")).alias("review_category"))


def review_emotion(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Cue-word emotion per review, falling back on the sentiment sign."""
    r = _reviews(spark, input_dir, now).withColumn("_t", T.tokens("review_text"))
    return r.select("review_id", T.review_emotion(F.col("_t"), T.sentiment_score(F.col("_t"))).alias("review_emotion"))


def review_keywords(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Top five keywords per review as one comma-separated string."""
    r = _reviews(spark, input_dir, now)
    return r.select("review_id", T.review_keywords(T.top_keywords(T.tokens("review_text"))).alias("review_keywords"))


def review_summary(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """One-sentence extractive summary per review."""
    r = _reviews(spark, input_dir, now).withColumn("_top", T.top_keywords(T.tokens("review_text")))
    return r.select("review_id", T.review_summary("review_text", F.col("_top")).alias("review_summary"))


def review_prompts(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The four model prompts per review."""
    return T.review_prompts(_reviews(spark, input_dir, now))


def review_model_completion(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME,
                            model_factory=T.FirstSentenceModel) -> DataFrame:
    """Run a text model over every review prompt; keep prompts and replies."""
    prompts = T.review_prompts(_reviews(spark, input_dir, now))
    return T.model_complete(prompts, "prompt", model_factory, "reply")


def escalation_queue(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Reviews to escalate with current contact details, worst first."""
    b = _build(spark, input_dir, now)
    return E.escalation_queue(_gold(b), b.silver("reviews"))


# ------------------------------------------------------------------ reports
def _report(fn):
    def job(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME, **params) -> DataFrame:
        return fn(_gold(_build(spark, input_dir, now)), **params)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


sales_kpis = _report(R.sales_kpis)
sales_by_period = _report(R.sales_by_period)
sales_by_geography = _report(R.sales_by_geography)
market_expansion = _report(R.market_expansion)
customer_density = _report(R.customer_density)
sales_by_customer = _report(R.sales_by_customer)
sales_by_segment = _report(R.sales_by_segment)
high_value_geographies = _report(R.high_value_geographies)
sales_by_customer_status = _report(R.sales_by_customer_status)
department_margin = _report(R.department_margin)
category_mix = _report(R.category_mix)
product_profitability = _report(R.product_profitability)
supplier_performance = _report(R.supplier_performance)
sales_by_channel = _report(R.sales_by_channel)
promotion_effectiveness = _report(R.promotion_effectiveness)
promotion_uplift = _report(R.promotion_uplift)
shipping_efficiency = _report(R.shipping_efficiency)
shipments_by_geography = _report(R.shipments_by_geography)
customer_fulfillment = _report(R.customer_fulfillment)
inventory_position = _report(R.inventory_position)
stock_risk = _report(R.stock_risk)
delivery_days_quantiles = _report(E.delivery_days_quantiles)
review_sentiment_trend = _report(E.review_sentiment_trend)
channel_mix_by_month = _report(I.channel_mix_by_month)
customer_rfm_segments = _report(I.customer_rfm_segments)
products_bought_together = _report(I.products_bought_together)
cohort_retention = _report(I.cohort_retention)
reviews_by_product = _report(I.reviews_by_product)


def open_order_backlog(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """What customers are still waiting for at the end of ``as_of``."""
    b = _build(spark, input_dir, now)
    return I.open_order_backlog(b.silver("orders"), b.silver("order_status"), b.silver("shipments"), as_of)


def sales_with_customer_history(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Each order line with its customer as they were on the order date."""
    b = _build(spark, input_dir, now)
    return I.sales_with_customer_history(b.silver("orders"), b.gold("dim_customer"))


def load_order_status(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Every sales line with the status and return flag of its latest status message."""
    return _build(spark, input_dir, now).updated("fact_sales").select(
        "order_id", "order_line_nk", "order_status", "payment_status", "return_flag")


def load_product_details(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Every product with its latest description, weight, colour and size."""
    return _build(spark, input_dir, now).updated("dim_product").select("product_id", *S.PRODUCT_DETAILS)


def returns_by_product(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Return rate and returned revenue per product and category."""
    b = _build(spark, input_dir, now)
    return I.returns_by_product(lambda name: b.updated(name) if name == "fact_sales" else b.gold(name))


def regional_demand_forecast(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME,
                             cutoff: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Monthly demand per state from ``cutoff`` (the first day of a month) on, forecast from the months before.

    The total error and that of repeating the last month are kept in the ops table ``regional_demand_errors``.
    """
    b = _build(spark, input_dir, now)
    demand = b.wh.replace("ops", "regional_demand", I.monthly_state_demand(b.silver("orders"), b.silver("customers"), cutoff))
    forecast, errors = I.regional_demand_forecast(demand, cutoff)
    b.wh.replace("ops", "regional_demand_errors", errors)
    return forecast


def web_session_paths(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Per web session: its path, the furthest stage reached and the time to purchase."""
    return E.web_session_paths(_build(spark, input_dir, now).silver("web_events", with_extra=True))


def repair_customer_keys(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Fill the customer keys of facts that were loaded before their customer arrived."""
    return _build(spark, input_dir, now).repair_customer_keys()


def approx_daily_visitors(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Approximate distinct customers and events per day of web activity."""
    return E.approx_daily_visitors(_build(spark, input_dir, now).silver("web_events"))


def product_engagement_funnel(spark: SparkSession, input_dir: str,
                              now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Per product: views, cart adds and removals, purchases and conversion."""
    return E.product_engagement_funnel(_build(spark, input_dir, now).silver("web_events"))


def daily_conversion_funnel(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Per day: identified customers at each funnel stage."""
    return E.daily_conversion_funnel(_build(spark, input_dir, now).silver("web_events"))


def customer_360(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """One profile row per customer across sales, shipments, reviews and web activity."""
    b = _build(spark, input_dir, now)
    return E.customer_360(_gold(b), b.silver("customers"), b.silver("reviews"), b.silver("web_events"))


def feed_freshness(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Arrival lag per feed and business month."""
    feeds = [read_feed(spark, input_dir, name) for name in
             ("order_feed", "shipment_feed", "inventory_feed", "review_docs", "web_event_docs")]
    return O.feed_freshness(*feeds)


def train_review_sentiment_model(spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME,
                                 cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Train the rating-supervised sentiment model; save it with its metrics; return predictions."""
    b = _build(spark, input_dir, now)
    trained = train_review_sentiment(b.silver("reviews"), cutoff)
    # Each training run saves a new model version; its metrics row names the cut-off date.
    trained.model.write().save(b.wh.next_version_path("ops", "review_sentiment_model"))
    b.wh.replace("ops", "review_sentiment_metrics", trained.metrics)
    return trained.predictions
