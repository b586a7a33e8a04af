"""Readers for the landing feeds of an input folder: Parquet tables, or CSV and JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lakehouse.schemas import DOCUMENT_FEEDS, FEED_LAYOUTS, conform_to, ddl
from commerce_lakehouse.sources.files import with_file_row_number
from commerce_lakehouse.sources.storage import FileSystem

#: How flat feeds are delivered as CSV. A quoted empty text differs from a missing value, and texts may span lines.
#: Nothing between two commas reads as the null value, which therefore is a character that no text holds.
CSV = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "\x01", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
#: How document feeds are delivered: one record per line, its document as text.
JSON_LINES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
MALFORMED = "_malformed"


def feed_path(spark: SparkSession, input_dir: str, feed: str) -> str:
    """Where the feed lies: ``feed.parquet``, or else a folder ``feed.csv`` or ``feed.jsonl``."""
    base = f"{input_dir.rstrip('/')}/{feed}"
    if FileSystem(spark).exists(f"{base}.parquet"):
        return f"{base}.parquet"
    return f"{base}.jsonl" if feed in DOCUMENT_FEEDS else f"{base}.csv"


def _delivered(spark: SparkSession, path: str, feed: str, files: list[str] | None) -> DataFrame:
    """Every record of the feed's files, or of some of them; an unreadable one has its text in the malformed column."""
    reader = spark.read.schema(f"{ddl(FEED_LAYOUTS[feed])}, {MALFORMED} string").option("columnNameOfCorruptRecord", MALFORMED)
    return reader.options(**CSV).csv(files or path) if path.endswith(".csv") else reader.options(**JSON_LINES).json(files or path)


def delivered_records(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """Every record of a feed's CSV or JSON-lines files with ``file_name`` and ``file_row_number``, malformed ones too."""
    records = _delivered(spark, feed_path(spark, input_dir, feed), feed, None)
    return with_file_row_number(records).drop(MALFORMED)


def read_feed(spark: SparkSession, input_dir: str, feed: str, files: list[str] | None = None) -> DataFrame:
    """Read one feed, or some of its files, with its declared columns and types (never inferred), without malformed records."""
    if feed not in FEED_LAYOUTS:
        raise KeyError(f"unknown feed {feed!r}")
    path = feed_path(spark, input_dir, feed)
    if path.endswith(".parquet"):
        return conform_to(spark.read.parquet(*(files or [path])), FEED_LAYOUTS[feed])
    return conform_to(_delivered(spark, path, feed, files).where(F.col(MALFORMED).isNull()), FEED_LAYOUTS[feed])


def malformed_records(spark: SparkSession, input_dir: str, feed: str, files: list[str] | None = None) -> DataFrame | None:
    """Records of the feed's files that can't be read, with the file and reason; none for a Parquet table."""
    path = feed_path(spark, input_dir, feed)
    if path.endswith(".parquet"):
        return None
    records = _delivered(spark, path, feed, files).select("*", F.col("_metadata.file_name").alias("_file"))
    return records.where(F.col(MALFORMED).isNotNull()).select(
        F.lit(feed).alias("feed"), F.concat(F.lit("malformed record in "), F.col("_file")).alias("reason"),
        F.col(MALFORMED).alias("record"), F.col(FEED_LAYOUTS[feed][-1][0]).alias("load_time"))
