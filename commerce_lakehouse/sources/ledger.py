"""Which delivered files a bronze table holds, so that every file is landed once.

A file is known by its name and content: the same one delivered again adds nothing, while
one of a new name or with other content is landed. Before files are landed, the list of
them is written beside the table's rows. A list whose rows never got complete is landed
first the next time, as it stands, so a stop between files neither loses nor doubles any.
"""

from __future__ import annotations

import hashlib
import json
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from commerce_lakehouse.schemas import FEED_LAYOUTS
from commerce_lakehouse.sources.storage import FileSystem, Warehouse


def content_digests(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """A digest of each file's content: the store's own checksum, or else one made by a job that reads the files.

    The latter sums up the hashes of all lines, so tasks can read parts of one file.
    """
    files = FileSystem(spark)
    found = {p: files.checksum(p) for p in paths}
    unread = [p for p, known in found.items() if known is None]
    if unread:
        hashes = [F.sum(F.xxhash64("value", F.lit(seed)).cast("decimal(20,0)")) for seed in (0, 1)]
        lines = spark.read.text(unread).groupBy(F.col("_metadata.file_path")).agg(F.concat_ws("-", F.count("*"), *hashes))
        read = {unquote(path).partition(":")[2].lstrip("/"): digest for path, digest in lines.collect()}
        found |= {p: read.get(unquote(p).partition(":")[2].lstrip("/"), "empty") for p in unread}
    return found


def arrivals(warehouse: Warehouse, feed: str, path: str) -> list[tuple[str, list[str]]]:
    """What is to be landed of the files at ``path``: deliveries by id, each with its files.

    Files of known name, length and time are not read again. Call :meth:`Warehouse.deliver` for each delivery in turn.
    """
    if warehouse.current_path("bronze", feed) is None:
        warehouse.truncate("bronze", feed, FEED_LAYOUTS[feed])
    lists = f"{warehouse.current_path('bronze', feed)}/_landed"
    complete = {d.partition("-again")[0] for d in warehouse.deliveries("bronze", feed)}
    listed = {n.removesuffix(".json"): json.loads(warehouse.fs.read_text(f"{lists}/{n}"))
              for n in warehouse.fs.list_files(lists) if not n.startswith(("_", "."))}
    stopped = [(delivery, [f["path"] for f in files]) for delivery, files in sorted(listed.items()) if delivery not in complete]
    known = [f for files in listed.values() for f in files]
    seen = {(f["path"], f["length"], f["time"]) for f in known}
    fresh = [f for f in warehouse.fs.delivered(path) if (f["path"], f["length"], f["time"]) not in seen]
    digests = content_digests(warehouse.spark, [f["path"] for f in fresh]) if fresh else {}
    contents = {(f["name"], f["length"], f["digest"]) for f in known}
    fresh = [f | {"digest": digests[f["path"]]} for f in fresh]
    fresh = [f for f in fresh if (f["name"], f["length"], f["digest"]) not in contents]
    if not fresh:
        return stopped
    text = json.dumps(fresh)
    delivery = hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]
    warehouse.fs.publish(f"{lists}/{delivery}.json", text)
    return [*stopped, (delivery, [f["path"] for f in fresh])]
