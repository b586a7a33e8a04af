"""Micro-batch loads from arriving files into silver and gold.

Each stream reads arriving feed files and hands every micro-batch to
``foreachBatch``. ``foreachBatch`` runs a batch at least once, so every
handler is idempotent: merged tables note the last batch they hold, fact loads
anti-join on the business key before appending, and a batch's rejects have a
place of their own. Empty batches do no work. The only streaming state is the file offsets in the checkpoint; no
watermark is set, so a late row is never dropped.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commerce_lakehouse.operators.dedup import latest_per_key
from commerce_lakehouse.operators.merge import merge_into_buckets
from commerce_lakehouse.plans import facts as FT
from commerce_lakehouse.plans import silver as S
from commerce_lakehouse.schemas import ALL_FEEDS, GOLD, SILVER, conform_to, ddl
from commerce_lakehouse.sources.landing import land_documents
from commerce_lakehouse.sources.parts import BUCKET
from commerce_lakehouse.sources.storage import Warehouse

STREAM_REVIEW_COLUMNS = ["review_key", "review_id", "review_date_key", "customer_key", "rating", "sentiment_score",
                         "sentiment_label", "review_category", "review_emotion", "review_keywords",
                         "escalation_required", "ai_processed_timestamp"]
STREAM_WEB_COLUMNS = ["web_event_key", "event_id", "event_date_key", "customer_key", "product_key", "event_type",
                      "city", "order_id", "source_system"]


def _arrivals(spark: SparkSession, source_dir: str, feed: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(ddl(ALL_FEEDS[feed])).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _tag(checkpoint: str, batch_id: int) -> str:
    """Names a stream's micro-batch, so that what it writes aside is written once however often it runs."""
    return f"{hashlib.sha1(checkpoint.encode('utf-8')).hexdigest()[:10]}-{batch_id}"


def _first_arrival(rows: DataFrame, key: str, time_col: str, tie_columns: list[str]) -> DataFrame:
    """Per key, the copy that landed first (ties: values sorting last)."""
    return latest_per_key(rows, [key], [-F.unix_micros(F.col(time_col).cast("timestamp"))], tie_columns)


# ------------------------------------------------------------------ silver customers
def stream_silver_changes(spark: SparkSession, source_dir: str, warehouse: Warehouse, checkpoint: str,
                          table: str = "customers_stream", files_per_batch: int = 1) -> StreamingQuery:
    """Merge each micro-batch of arriving customer rows into a silver table.

    A batch is conformed (cleaned, latest row per customer) and merged into the
    hash buckets that its customers fall into; other buckets are neither read nor
    written. A row that arrives late never replaces a newer one, and the table
    notes the last batch it holds, so a repeated one does nothing.
    """
    target = warehouse.parted("silver", table)
    layout = SILVER["customers"] + [("load_time", "timestamp_ntz")]
    key, order, ties = S.LATEST["customers"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty() or target.note("batches", {}).get(checkpoint, -1) >= batch_id:
            return
        now = F.lit(_run_time())
        valid, rejected = S.clean_customers(batch)
        warehouse.deliver("rejects", table, _tag(checkpoint, batch_id), rejected, S.REJECTS)
        rows = S.latest_rows("customers", valid).withColumns({"created_timestamp": now, "updated_timestamp": now})
        merge_into_buckets(target, conform_to(rows, layout), key, order, ties, {"batches": target.note("batches", {}) | {checkpoint: batch_id}})

    return (_arrivals(spark, source_dir, "customer_feed", files_per_batch).writeStream
            .foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ------------------------------------------------------------------ gold sales totals
def stream_sales_totals(spark: SparkSession, source_dir: str, warehouse: Warehouse, checkpoint: str,
                        table: str = "sales_totals_stream", files_per_batch: int = 1) -> StreamingQuery:
    """Keep totals per order date and channel current while order lines arrive; :func:`sales_totals` reads them.

    A batch is merged into the latest rows of all lines. They lie in hash buckets of the
    order, so a bucket's distinct orders add up with those of others, and only the totals
    of changed buckets are counted again. A correction so leaves its earlier day and channel.
    """
    lines, totals = warehouse.parted("silver", f"{table}_lines"), warehouse.parted("gold", table)
    layout = SILVER["orders"] + [("load_time", "timestamp_ntz")]
    key, order, ties = S.LATEST["orders"]

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batches = lines.note("batches", {})
        if batches.get(checkpoint, -1) < batch_id:
            checked = S.conform_orders(batch, _run_time())
            warehouse.deliver("rejects", table, _tag(checkpoint, batch_id), checked.rejected, S.REJECTS)
            rows = conform_to(S.latest_rows("orders", checked.valid), layout)
            merge_into_buckets(lines, rows, key, order, ties, {"batches": batches | {checkpoint: batch_id}}, spread=["order_id"])
        # By the files they were counted from, so totals that a stopped batch left behind are caught up too.
        folders, counted = lines.state()["folders"], totals.note("folders", {})
        stale = [b for b in folders if folders[b] != counted.get(b)]
        if stale:
            totals.commit(FT.daily_channel_totals(lines.read(stale), BUCKET), BUCKET, stale, {"folders": folders})

    return (_arrivals(spark, source_dir, "order_feed", files_per_batch).writeStream
            .foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def sales_totals(warehouse: Warehouse, table: str = "sales_totals_stream") -> DataFrame:
    """The streamed totals: one row per order date and channel."""
    parts = warehouse.parted("gold", table).read().where("lines > 0")
    return parts.groupBy("order_date", "channel_code").agg(
        F.sum("lines").alias("lines"), F.sum("orders").alias("orders"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("quantity", "revenue")])


# ------------------------------------------------------------------ gold web events
def stream_web_events_to_gold(spark: SparkSession, source_dir: str, warehouse: Warehouse, checkpoint: str,
                              dim_customer: DataFrame, dim_product: DataFrame,
                              table: str = "fact_web_events_stream", files_per_batch: int = 1) -> StreamingQuery:
    """Load arriving session documents into a web event fact, each event id once.

    Invalid documents are quarantined; within a batch the first-landed copy of
    an event wins, and an event already in the fact is never loaded again.
    """
    layout = GOLD["fact_web_events"] + FT.WEB_EXTRA

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        run_time = _run_time()
        docs, rejected = land_documents(batch, run_time)
        warehouse.deliver("rejects", f"{table}_documents", _tag(checkpoint, batch_id), rejected, S.REJECTS)
        events, bad_events, _ = S.extract_web_events(docs)
        warehouse.deliver("rejects", f"{table}_events", _tag(checkpoint, batch_id), bad_events, S.REJECTS)
        first = _first_arrival(events, "event_id", "load_ts", S.WEB_VALUES)
        stamped = first.withColumn("created_ts", F.lit(run_time)).withColumn("updated_ts", F.lit(run_time))
        existing = warehouse.read("gold", table, layout) if warehouse.exists("gold", table) else None
        rows = FT.web_event_rows(stamped, dim_customer, dim_product, existing, probe=True)
        warehouse.append("gold", table, rows, layout, part="event_month")

    return (_arrivals(spark, source_dir, "web_event_docs", files_per_batch).writeStream
            .foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ------------------------------------------------------------------ gold reviews
def stream_review_enrichment(spark: SparkSession, source_dir: str, warehouse: Warehouse, checkpoint: str,
                             dim_customer: DataFrame, dim_sentiment: DataFrame,
                             table: str = "fact_customer_review_stream", files_per_batch: int = 1) -> StreamingQuery:
    """Enrich arriving reviews and load each review id once into a review fact.

    Reviews already loaded are removed before scoring, so nothing is scored
    twice, and a later edited copy does not restate a loaded review.
    """
    layout = GOLD["fact_customer_review"] + FT.REVIEW_EXTRA

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        run_time = _run_time()
        docs, rejected = land_documents(batch, run_time)
        warehouse.deliver("rejects", f"{table}_documents", _tag(checkpoint, batch_id), rejected, S.REJECTS)
        extracted, _ = S.extract_reviews(docs)
        stamped = extracted.withColumn("created_timestamp", F.lit(run_time)).withColumn(
            "updated_timestamp", F.lit(run_time))
        first = _first_arrival(stamped, "review_id", "load_ts", S.REVIEW_VALUES)
        existing = warehouse.read("gold", table, layout) if warehouse.exists("gold", table) else None
        rows = FT.review_rows(first, dim_customer, dim_sentiment, run_time, existing, probe=True)
        warehouse.append("gold", table, rows, layout, part="review_month")

    return (_arrivals(spark, source_dir, "review_docs", files_per_batch).writeStream
            .foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
