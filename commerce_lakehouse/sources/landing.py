"""Landing (bronze): feeds arrive as they are, stamped with a load time.

Flat feeds keep every value as text, repeats included; only a missing load
time is filled with the run time. Document feeds keep one JSON object per row;
rows whose text is not one complete JSON object are quarantined with a reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.plans.silver import parse_documents
from commerce_lakehouse.schemas import TS


def load_time_default(df: DataFrame, column: str, now: dt.datetime) -> DataFrame:
    """Fill a missing load time with ``now``; a supplied one is kept."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(now).cast(TS)))


def land_flat(feed: DataFrame, now: dt.datetime) -> DataFrame:
    """The rows to append to a flat feed's bronze table."""
    return load_time_default(feed, "load_time", now)


def land_documents(feed: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(valid documents to land, rejected documents with a reason)."""
    stamped = load_time_default(feed, "load_ts", now)
    parsed = parse_documents(stamped)
    kept = parsed.where(F.col("doc_ok")).select("raw_data", "source_system", "load_ts")
    rejected = parsed.where(~F.col("doc_ok")).select(
        F.lit("bronze").alias("feed"), F.lit("not one complete JSON object").alias("reason"),
        F.col("raw_data").alias("record"), F.col("load_ts").alias("load_time"))
    return kept, rejected


def landed_values(feed_name: str, landed: DataFrame) -> DataFrame:
    """One row per column of a landed feed: its rows, values, distinct values and characters of text."""
    kinds = dict(landed.dtypes)
    text = [c for c in landed.columns if kinds[c] == "string"]
    counts = landed.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{k}_{c}") for c in landed.columns
                                                        for k, f in (("filled", F.count), ("distinct", F.countDistinct))],
                        *[F.coalesce(F.sum(F.length(c)), F.lit(0)).alias(f"chars_{c}") for c in text])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("n").alias("rows_landed"), F.col(f"filled_{c}").alias("filled"),
                     F.col(f"distinct_{c}").alias("distinct_values"),
                     (F.col(f"chars_{c}") if c in text else F.lit(None).cast("bigint")).alias("characters")) for c in landed.columns]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select(F.lit(feed_name).alias("feed"), "r.*")


def landing_summary(feed_name: str, feed: DataFrame, now: dt.datetime) -> DataFrame:
    """One row: rows landed, rows stamped with ``now`` and the latest load time."""
    return feed.agg(
        F.lit(feed_name).alias("feed"),
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(F.col("load_time").isNull()).alias("rows_stamped"),
        F.max(F.coalesce(F.col("load_time"), F.lit(now).cast(TS))).alias("max_load_time"))
