"""Intermediate tables in shared storage, and groups of sorted rows inside a task."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commerce_lakehouse.session import ensure_checkpoint_dir


def written(frame: DataFrame) -> DataFrame:
    """Write the rows once to the session's checkpoint folder and read them back.

    This cuts the lineage, survives lost executors, and tells Spark the table's
    true size, by which it picks broadcast or shuffle joins.
    """
    path = f"{ensure_checkpoint_dir(frame.sparkSession)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of rows with equal ``key`` (an integer), from batches sorted by it; one group is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if held and keys[low] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = keys[low]
    if held:
        yield pa.Table.from_batches(held)
