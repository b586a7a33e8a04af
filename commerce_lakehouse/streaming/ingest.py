"""Continuous landing: newly arrived feed files go into bronze exactly once.

The Parquet file source records which files it has consumed in the query's
checkpoint, and the file sink commits each micro-batch through its own log,
so a restart resumes without reloading files and a rerun with nothing new
adds nothing. Readers of the sink folder see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commerce_lakehouse.schemas import ALL_FEEDS, TS, ddl


def stream_ingest(spark: SparkSession, source_dir: str, feed: str, bronze_path: str, checkpoint: str,
                  files_per_batch: int = 1) -> StreamingQuery:
    """Start landing the files arriving in ``source_dir`` into ``bronze_path``.

    Files are taken oldest first, ``files_per_batch`` per micro-batch; a
    missing load time is stamped with the micro-batch's run time. The query
    runs until everything present has been landed (``availableNow``).
    """
    layout = ALL_FEEDS[feed]
    time_col = "load_ts" if "load_ts" in dict(layout) else "load_time"
    arriving = (spark.readStream.schema(ddl(layout)).option("maxFilesPerTrigger", files_per_batch)
                .parquet(source_dir))
    stamped = arriving.withColumn(time_col, F.coalesce(F.col(time_col), F.current_timestamp().cast(TS)))
    return (stamped.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(bronze_path))


def read_landed(spark: SparkSession, bronze_path: str, feed: str):
    """The committed rows of a streamed bronze table, in the feed's column order."""
    return spark.read.schema(ddl(ALL_FEEDS[feed])).parquet(bronze_path)
