"""File ingestion: flat feeds delivered as CSV and documents delivered as JSON lines.

Both readers keep every business value as text and add the lineage columns
(``source_system`` and the load time). Lines that cannot be read are not
dropped: they come back in a separate rejects frame with the reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_lakehouse.plans.silver import parse_documents
from commerce_lakehouse.schemas import DOCUMENT_FEEDS, FLAT_FEEDS, TS, conform_to
from commerce_lakehouse.session import ensure_checkpoint_dir

CORRUPT = "_corrupt_record"


def with_file_row_number(df: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``file_row_number``: each record's number within its source file, from 1, in file order.

    Apply it to the files as read, before any filter. Each record's place in its
    split is stored with it; the sizes of the splits before then give its number,
    so a large file is numbered by as many tasks as read it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    scanned = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_scan")).checkpoint()
    splits = scanned.groupBy("_file", "_block").agg(F.min("_scan").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("_file", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    numbered = scanned.join(starts, ["_file", "_block"]).withColumns({
        "file_name": F.element_at(F.split("_file", "/"), -1), "file_row_number": F.col("_scan") + F.col("_start")})
    return numbered.drop("_file", "_block", "_scan", "_start")


def ingest_flat(spark: SparkSession, path: str, feed: str, source_system: str,
                now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Read a flat feed from CSV files with a header: (rows to land, rejected lines).

    Every business column is read as text. A line with the wrong number of
    fields is rejected with its raw text. The load time is ``now``; the
    channel feed also gets each record's line number in its file.
    """
    layout = FLAT_FEEDS[feed]
    business = [c for c, _ in layout if c not in ("source_system", "load_time", "file_row_number")]
    schema = ", ".join([f"`{c}` string" for c in business] + [f"`{CORRUPT}` string"])
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).schema(schema).csv(path))
    if "file_row_number" in dict(layout):
        raw = with_file_row_number(raw)
    stamped = (raw.withColumn("source_system", F.lit(source_system))
               .withColumn("load_time", F.lit(now).cast(TS)))
    good = stamped.where(F.col(CORRUPT).isNull())
    # Both branches read every business column: the reader checks a line's field
    # count only for the columns a query reads, and refuses a scan of the
    # corrupt-record column alone.
    record = F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*[F.col(c) for c in business])))
    bad = stamped.where(F.col(CORRUPT).isNotNull()).select(
        F.lit(feed).alias("feed"), F.lit("malformed csv line").alias("reason"), record.alias("record"),
        F.col("load_time"))
    return conform_to(good, layout), bad


def ingest_documents(spark: SparkSession, path: str, feed: str, source_system: str,
                     now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Read a document feed from JSON-lines files: (valid documents, rejected lines).

    Each line is one document kept as its original text. A line that is not
    one complete JSON object is rejected with the reason.
    """
    layout = DOCUMENT_FEEDS[feed]
    lines = spark.read.text(path).select(F.col("value").alias("raw_data"))
    stamped = lines.withColumn("source_system", F.lit(source_system)).withColumn("load_ts", F.lit(now).cast(TS))
    parsed = parse_documents(stamped.where(F.trim("raw_data") != ""))
    good = parsed.where(F.col("doc_ok"))
    bad = parsed.where(~F.col("doc_ok")).select(
        F.lit(feed).alias("feed"), F.lit("not one complete JSON object").alias("reason"),
        F.col("raw_data").alias("record"), F.col("load_ts").alias("load_time"))
    return conform_to(good, layout), bad
