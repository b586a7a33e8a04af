"""Tables in parts, each of which is added to or replaced on its own.

The parts are the values of one column: a month, or a hash bucket of the business key.
A commit writes its rows to ``commit={id}/{column}={value}/`` within the table's folder and
then publishes a numbered file in ``_log`` that names every part's current folders. Readers
see one such file's folders, so a commit is visible as a whole or not at all, and parts
that it doesn't touch keep their files. The log file also keeps notes, such as the largest
key or the input that was loaded, which therefore always fit the rows. One writer at a
time is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "bucket"
_NULL = "__HIVE_DEFAULT_PARTITION__"
_NOTHING = {"version": 0, "part": None, "schema": None, "folders": {}, "notes": {}}


def part_name(value) -> str:
    """A part as its folder names it."""
    return _NULL if value is None else str(value)


class PartedTable:
    """One table; ``files`` is the :class:`FileSystem` that holds it."""

    def __init__(self, spark, files, path: str):
        self.spark, self.files, self.path = spark, files, path

    def state(self) -> dict:
        """The newest commit: its number, the parts' folders and the notes."""
        logs = self.files.list_files(f"{self.path}/_log")
        numbers = [int(n.removesuffix(".json")) for n in logs if n.endswith(".json") and not n.startswith(("_", "."))]
        if not numbers:
            return _NOTHING
        return json.loads(self.files.read_text(f"{self.path}/_log/{max(numbers):09d}.json"))

    def exists(self) -> bool:
        return bool(self.files.list_files(f"{self.path}/_log"))

    def note(self, name: str, default=None):
        return self.state()["notes"].get(name, default)

    def read(self, parts: Iterable | None = None) -> DataFrame:
        """All rows, or those of some parts only; no other part's files are opened."""
        state = self.state()
        schema = StructType.fromJson(state["schema"])
        wanted = state["folders"] if parts is None else {part_name(p) for p in parts} & state["folders"].keys()
        folders = [f"{self.path}/{f}" for p in sorted(wanted) for f in state["folders"][p]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("basePath", self.path).schema(schema).parquet(*folders).select(*schema.names)

    def commit(self, rows: DataFrame | None, part: str, replaced: Iterable | None = (), notes: dict | None = None) -> int:
        """Add ``rows`` to their parts; the ``replaced`` parts (None: all) lose what they held. Returns the commit's number."""
        state = self.state()
        gone = state["folders"].keys() if replaced is None else {part_name(p) for p in replaced}
        folders = {p: f for p, f in state["folders"].items() if p not in gone}
        schema = state["schema"]
        if rows is not None:
            name = f"commit=c{uuid.uuid4().hex[:12]}"
            schema = rows.schema.jsonValue()
            rows.hint("rebalance", F.col(part)).write.partitionBy(part).parquet(f"{self.path}/{name}")
            for folder in self.files.list_dirs(f"{self.path}/{name}"):
                value = folder.removeprefix(f"{part}=")
                folders[value] = [*folders.get(value, []), f"{name}/{folder}"]
        number = state["version"] + 1
        self.files.publish(f"{self.path}/_log/{number:09d}.json", json.dumps({
            "version": number, "part": part, "schema": schema, "folders": folders, "notes": state["notes"] | (notes or {})}))
        return number


def bucket_of(key: list[str], buckets: int) -> Column:
    """The hash bucket of a business key."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int").alias(BUCKET)


def buckets_of(rows: DataFrame, key: list[str], buckets: int) -> list[int]:
    """The buckets that the rows fall into."""
    return [r[0] for r in rows.select(bucket_of(key, buckets)).distinct().collect()]
