"""The warehouse build: land, conform and model every feed in dependency order.

:class:`WarehouseBuild` knows which table each step writes and which steps it
needs. Steps are recorded as finished under the run's name, so a build that
stopped part way resumes where it was, and asking twice for the same table in
one run reuses what is already written. A delivered file lands once, however
many runs see it. Facts are only ever appended after an
anti-join on their business key, so a restarted or repeated run doubles
nothing; dimensions keep their existing keys across runs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lakehouse.plans import dimensions as D
from commerce_lakehouse.plans import facts as FT
from commerce_lakehouse.plans import silver as S
from commerce_lakehouse.plans import updates as U
from commerce_lakehouse.schemas import ALL_FEEDS, DOCUMENT_FEEDS, FEED_LAYOUTS, GOLD, SILVER, conform_to
from commerce_lakehouse.session import DEFAULT_RUN_TIME
from commerce_lakehouse.sources.feeds import feed_path, malformed_records, read_feed
from commerce_lakehouse.sources import tables
from commerce_lakehouse.sources.landing import land_documents, land_flat
from commerce_lakehouse.sources.ledger import arrivals
from commerce_lakehouse.sources.parts import PartedTable, part_name
from commerce_lakehouse.sources.storage import Warehouse

# Silver table -> the feed it conforms.
SILVER_SOURCES = {
    "channels": "channel_feed", "shipping_methods": "ship_method_feed", "promotions": "promo_feed",
    "products": "product_feed", "customers": "customer_feed", "orders": "order_feed",
    "inventory": "inventory_feed", "shipments": "shipment_feed", "reviews": "review_docs",
    "web_events": "web_event_docs",
}
# The same for feeds that add values to loaded rows; no build needs them.
UPDATE_SOURCES = {"order_status": "order_status_feed", "product_details": "product_detail_feed"}

# Silver tables with columns stored beside the declared ones.
SILVER_EXTRAS = {"web_events": S.WEB_EVENT_EXTRA}

# Gold tables with the business-key columns stored beside them.
GOLD_EXTRAS = {
    "dim_state": D.STATE_EXTRA, "dim_geography": D.GEOGRAPHY_EXTRA, "dim_category": D.CATEGORY_EXTRA,
    "fact_sales": FT.SALES_EXTRA, "fact_shipment": FT.SHIPMENT_EXTRA, "fact_inventory": FT.INVENTORY_EXTRA,
    "fact_customer_review": FT.REVIEW_EXTRA, "fact_web_events": FT.WEB_EXTRA,
}
FACT_SOURCES = {
    "fact_sales": "orders", "fact_shipment": "shipments", "fact_inventory": "inventory",
    "fact_customer_review": "reviews", "fact_web_events": "web_events",
}
FACT_PARTITIONS = {
    "fact_sales": "order_month", "fact_shipment": "shipment_month", "fact_inventory": "snapshot_month",
    "fact_customer_review": "review_month", "fact_web_events": "event_month",
}

# Gold tables in build order, named as their jobs are.
GOLD_ORDER = ["dim_date", "dim_sentiment", "dim_country", "dim_state", "dim_geography", "dim_customer",
              "dim_department", "dim_category", "dim_supplier", "dim_product", "dim_channel", "dim_promotion",
              "dim_shipping_method", "fact_sales", "fact_shipment", "fact_inventory", "fact_customer_review",
              "fact_web_events"]
# Tables of one stage need only those of earlier stages, so they are built side by side.
GOLD_STAGES = [
    ["dim_date", "dim_sentiment", "dim_country", "dim_department", "dim_supplier", "dim_channel", "dim_promotion", "dim_shipping_method"],
    ["dim_state", "dim_category"], ["dim_geography", "dim_product"], ["dim_customer"],
    ["fact_sales", "fact_shipment", "fact_inventory", "fact_customer_review", "fact_web_events"],
]
SIDE_BY_SIDE = 6
JOB_NAMES = {"dim_customer": "dim_customer_history"}

REJECTS_LAYOUT = S.REJECTS


class WarehouseBuild:
    """One build run over the feeds in ``input_dir``, stamped with ``now``."""

    def __init__(self, spark: SparkSession, input_dir: str, warehouse: Warehouse,
                 now: dt.datetime = DEFAULT_RUN_TIME,
                 calendar: tuple[dt.date, dt.date] = (D.CALENDAR_START, D.CALENDAR_END), models=None):
        """``calendar`` holds the first and last day of the date dimension.

        ``models`` (factories of a text model and of a scorer) enrich reviews in place of the default rules.
        """
        self.models = models
        self.calendar = calendar
        self.spark = spark
        self.input_dir = input_dir
        self.wh = warehouse
        self.now = now
        self.run = f"run-{now:%Y%m%dT%H%M%S}-{self._delivered()}"

    @classmethod
    def for_inputs(cls, spark: SparkSession, input_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> WarehouseBuild:
        return cls(spark, input_dir, Warehouse.for_inputs(spark, input_dir), now)

    def _delivered(self) -> str:
        """Tells what lies in the feed folders, so that a run goes by the files it saw."""
        files = [f for feed in FEED_LAYOUTS for f in self.wh.fs.delivered(feed_path(self.spark, self.input_dir, feed))]
        return hashlib.sha1(repr(files).encode("utf-8")).hexdigest()[:12]

    def _step(self, name: str, work: Callable[[], None]) -> None:
        if not self.wh.step_done(self.run, name):
            work()
            self.wh.mark_step(self.run, name)

    def create_namespaces(self) -> None:
        """Create the layer folders and the bronze, silver and gold databases, only if missing."""
        for layer in Warehouse.LAYERS:
            self.wh.fs.mkdirs(f"{self.wh.root}/{layer}")
        for layer in ("bronze", "silver", "gold"):
            tables.create_namespace(self.spark, layer)

    def register_catalog(self) -> None:
        """Expose every built table by name (``gold.fact_sales`` ...), at its newest version."""
        names = {"bronze": list(ALL_FEEDS), "silver": list(SILVER_SOURCES) + ["raw_reviews"], "gold": GOLD_ORDER}
        for layer, tables_in_layer in names.items():
            for name in tables_in_layer:
                self._register(self.wh, layer, name, name)

    def _register(self, warehouse: Warehouse, layer: str, table: str, name: str) -> None:
        path = warehouse.current_path(layer, table)
        if warehouse.parted(layer, table).exists():
            tables.point_parts(self.spark, layer, name, warehouse.parted(layer, table))
        elif path is not None:
            tables.point_table(self.spark, layer, name, path, partitioned=layer == "bronze")

    # ------------------------------------------------------------ bronze
    def land(self, feed: str) -> DataFrame:
        """Land one feed into its bronze table, each file once; return the bronze table."""
        def work():
            for delivery, files in arrivals(self.wh, feed, feed_path(self.spark, self.input_dir, feed)):
                self._land_files(feed, delivery, files)
        self._step(f"bronze.{feed}", work)
        return self.wh.read("bronze", feed, FEED_LAYOUTS[feed])

    def _land_files(self, feed: str, delivery: str, files: list[str]) -> None:
        rows = read_feed(self.spark, self.input_dir, feed, files)
        malformed = malformed_records(self.spark, self.input_dir, feed, files)
        if malformed is not None:
            self.wh.deliver("rejects", f"malformed_{feed}", delivery, malformed, REJECTS_LAYOUT)
        if feed in DOCUMENT_FEEDS:
            rows, rejected = land_documents(rows, self.now)
            self.wh.deliver("rejects", f"bronze_{feed}", delivery, rejected, REJECTS_LAYOUT)
        else:
            rows = land_flat(rows, self.now)
        self.wh.deliver("bronze", feed, delivery, rows, FEED_LAYOUTS[feed])

    # ------------------------------------------------------------ silver
    def _conform(self, table: str, feed: str) -> S.Conformed:
        bronze = self.land(feed)
        if table == "reviews":
            return S.conform_reviews(bronze, self.now)[0]
        if table == "web_events":
            return S.flatten_web_events(bronze, self.now)
        return S.CONFORMERS[feed](bronze, self.now)

    def silver(self, table: str, with_extra: bool = False) -> DataFrame:
        """The silver table, conformed first if this run has not done it yet."""
        feed = (SILVER_SOURCES | UPDATE_SOURCES)[table]
        layout = SILVER[table] + SILVER_EXTRAS.get(table, [])

        def work():
            if table == "reviews":
                conformed, raw = S.conform_reviews(self.land(feed), self.now)
                self.wh.replace("silver", "raw_reviews", raw, SILVER["raw_reviews"])
            else:
                conformed = self._conform(table, feed)
            self.wh.replace("rejects", feed, conformed.rejected, REJECTS_LAYOUT)
            self.wh.replace("silver", table, conformed.kept, layout + S.COPIES)
        self._step(f"silver.{table}", work)
        return self.wh.read("silver", table, layout if with_extra else SILVER[table])

    def rejects(self, feed: str) -> DataFrame:
        return self.wh.read("rejects", feed, REJECTS_LAYOUT)

    def account(self, table: str) -> dict[str, DataFrame]:
        """What became of the rows of a silver table's feed: numbers ``n`` of rows read, kept, rejected and superseded."""
        feed, one = SILVER_SOURCES[table], F.lit(1).alias("n")
        self.silver(table)
        landed = self.land(feed)
        landed = S.document_event_counts(landed) if table == "web_events" else landed.select(one)
        unlanded = self.rejects(f"malformed_{feed}").select(one).unionByName(self.rejects(f"bronze_{feed}").select(one))
        copies = self.wh.read("silver", table, S.COPIES)
        return {"read": landed.unionByName(unlanded), "kept": copies.select(one),
                "rejected": self.rejects(feed).select(one).unionByName(unlanded), "superseded": copies.select((F.col("copies") - 1).alias("n"))}

    def valid_customers(self) -> DataFrame:
        """Every valid, cleaned customer row (before keeping the latest)."""
        return S.clean_customers(self.land("customer_feed"))[0]

    # ------------------------------------------------------------ gold
    def _layout(self, table: str):
        return GOLD[table] + GOLD_EXTRAS.get(table, [])

    def _existing(self, table: str) -> DataFrame | None:
        if not self.wh.exists("gold", table):
            return None
        return self.wh.read("gold", table, self._layout(table))

    def gold(self, table: str, with_keys: bool = False) -> DataFrame:
        """The gold table, built first if this run has not built it yet."""
        self._step(f"gold.{table}", lambda: self._build_gold(table))
        layout = self._layout(table) if with_keys else GOLD[table]
        return self.wh.read("gold", table, layout)

    def _replace_dim(self, table: str, df: DataFrame) -> None:
        self.wh.replace("gold", table, df, self._layout(table))

    def _append_fact(self, table: str, rows: DataFrame) -> None:
        self.wh.append("gold", table, rows, self._layout(table), part=FACT_PARTITIONS[table])

    def _build_gold(self, table: str) -> None:
        spark, ex = self.spark, self._existing
        if table == "dim_date":
            self._replace_dim(table, D.dim_date(spark, *self.calendar))
        elif table == "dim_sentiment":
            self._replace_dim(table, D.dim_sentiment(spark))
        elif table == "dim_country":
            self._replace_dim(table, D.dim_country(self.valid_customers(), ex(table)))
        elif table == "dim_state":
            self._replace_dim(table, D.dim_state(self.valid_customers(), self.gold("dim_country"), ex(table)))
        elif table == "dim_geography":
            self._replace_dim(table, D.dim_geography(self.valid_customers(), self.gold("dim_state", True),
                                                     ex(table)))
        elif table == "dim_customer":
            self._replace_dim(table, D.dim_customer(self.valid_customers(), self.gold("dim_geography", True),
                                                    S.CUSTOMER_VALUES, ex(table)))
        elif table == "dim_department":
            self._replace_dim(table, D.dim_department(self.silver("products"), ex(table)))
        elif table == "dim_category":
            self._replace_dim(table, D.dim_category(self.silver("products"), self.gold("dim_department"),
                                                    ex(table)))
        elif table == "dim_supplier":
            self._replace_dim(table, D.dim_supplier(self.silver("products"), ex(table)))
        elif table == "dim_product":
            self._replace_dim(table, D.dim_product(self.silver("products"), self.gold("dim_category", True),
                                                   self.gold("dim_supplier"), ex(table)))
        elif table == "dim_channel":
            self._replace_dim(table, D.dim_channel(self.silver("channels"), ex(table)))
        elif table == "dim_promotion":
            self._replace_dim(table, D.dim_promotion(self.silver("promotions"), ex(table)))
        elif table == "dim_shipping_method":
            self._replace_dim(table, D.dim_shipping_method(self.silver("shipping_methods"), ex(table)))
        elif table in FACT_PARTITIONS:
            self._append_fact(table, self.fact_rows(table, self.gold("dim_customer"), ex(table)))
        else:
            raise KeyError(f"unknown gold table {table!r}")

    def fact_rows(self, table: str, customers: DataFrame, existing: DataFrame | FT.Loaded | None = None,
                  source: DataFrame | None = None) -> DataFrame:
        """A fact's rows for the silver rows in ``source`` (all by default), with customers looked up in ``customers``.

        Without more detail on what is :class:`~facts.Loaded`, rows that ``existing`` holds are left out.
        """
        rows = self.silver(FACT_SOURCES[table]) if source is None else source
        if table == "fact_sales":
            return FT.sales_rows(rows, customers, self.gold("dim_product"), self.gold("dim_channel"),
                                 self.gold("dim_promotion"), existing)
        if table == "fact_shipment":
            return FT.shipment_rows(rows, customers, self.gold("dim_product"), self.gold("dim_shipping_method"), existing)
        if table == "fact_inventory":
            return FT.inventory_rows(rows, self.gold("dim_product"), existing)
        if table == "fact_customer_review":
            return FT.review_rows(rows, customers, self.gold("dim_sentiment"), self.now, existing, models=self.models)
        return FT.web_event_rows(rows, customers, self.gold("dim_product"), existing)

    # ------------------------------------------------------------ updates
    def updated(self, table: str) -> DataFrame:
        """A gold table with the values that later feeds hold for its rows.

        It lies beside the table as loaded, which stays as it is, and is known by name as
        ``gold.{table}_updated``. Neither repeated messages nor another run change it.
        """
        beside = Warehouse(self.spark, f"{self.wh.root}/updated")

        def work():
            if table == "fact_sales":
                self._update_sales(beside.parted("gold", table))
            elif table == "dim_product":
                rows = U.with_product_details(self.gold(table, with_keys=True), self.silver("product_details"))
                beside.replace("gold", table, rows, self._layout(table))
            else:
                raise KeyError(f"no feed updates {table!r}")
        self._step(f"updated.{table}", work)
        tables.create_namespace(self.spark, "gold")
        self._register(beside, "gold", table, f"{table}_updated")
        return beside.read("gold", table, GOLD[table])

    def _update_sales(self, copy: PartedTable) -> None:
        """Give sales lines their statuses. Months are written that changed since or whose lines have new messages."""
        month, feed = FACT_PARTITIONS["fact_sales"], UPDATE_SOURCES["order_status"]
        statuses = self.silver("order_status")
        self.gold("fact_sales")
        fact = self.wh.parted("gold", "fact_sales")
        folders, landed = fact.state()["folders"], self.wh.deliveries("bronze", feed)
        stale = None
        if copy.exists():
            known = copy.note("folders", {})
            stale = {m for m in folders.keys() | known.keys() if folders.get(m) != known.get(m)}
            fresh = sorted(set(landed) - set(copy.note("deliveries", [])))
            messages = S.conform_order_status(self.wh.read("bronze", feed, FEED_LAYOUTS[feed], fresh), self.now).valid
            stale |= {part_name(m) for m in U.months_of_messages(fact.read(folders.keys() - stale), messages, month)} if fresh else set()
        rows = None if stale == set() else conform_to(U.with_order_status(fact.read(stale), statuses), self._layout("fact_sales"))
        copy.commit(rows, month, stale, {"folders": folders, "deliveries": landed})

    def repair_customer_keys(self, warehouse: Warehouse | None = None, customers: DataFrame | None = None) -> DataFrame:
        """Give fact rows that were loaded before their customer the key they lack; one row of counts per fact.

        By default the facts of this build are repaired, with its customers.
        """
        wh = warehouse or self.wh
        customers = self.gold("dim_customer") if customers is None else customers
        counts = []
        for table, (source, key) in U.CUSTOMER_FACTS.items():
            if wh is self.wh:
                self.gold(table)
            fact = wh.read("gold", table, self._layout(table))
            ids = self.silver(source).withColumnsRenamed({"order_line_id": "order_line_nk"}).select(*key, "customer_id")
            found = U.missing_customer_keys(fact, ids, customers, key)
            rows, missing = fact.agg(F.count(F.lit(1)), F.count_if(F.col("customer_key").isNull())).first()
            repaired = found.count() if missing else 0
            if repaired:
                month, parts = FACT_PARTITIONS[table], wh.parted("gold", table)
                months = [r[0] for r in fact.join(found, key, "left_semi").select(month).distinct().collect()]
                parts.commit(U.fill_customer_keys(parts.read(months), found, key).select(*fact.columns), month, months)
            counts.append((table, rows, missing, repaired, missing - repaired))
        return self.spark.createDataFrame(
            counts, "table_name string, fact_rows bigint, missing_before bigint, repaired bigint, still_missing bigint")

    # ------------------------------------------------------------ everything
    @staticmethod
    def together(step: Callable, names: Iterable[str]) -> list:
        """Run a step for each name, several at once: most are too small to keep a cluster busy."""
        with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
            return list(pool.map(step, names))

    def load_all(self) -> None:
        """Conform and model what was landed."""
        self.together(self.silver, SILVER_SOURCES)
        for stage in GOLD_STAGES:
            self.together(self.gold, stage)

    def build_all(self, register: bool = True) -> DataFrame:
        """Land, conform and model every feed; one row per gold table with its row count."""
        self.create_namespaces()
        self.together(self.land, ALL_FEEDS)
        self.load_all()
        if register:
            self.register_catalog()
        counts = None
        for table in GOLD_ORDER:
            one = self.gold(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(JOB_NAMES.get(table, table)).alias("table_name"), "row_count")
            counts = one if counts is None else counts.unionByName(one)
        return counts
