"""Links between similar rows: where candidates meet, and the groups that links form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.llm.tables import written

LINKS = "id long, links long, root long"


def meeting_cells(members: DataFrame, budget: int, once: bool = False) -> DataFrame:
    """Where the members of each group meet: every two of them in exactly one cell.

    ``members`` has ``group`` (long), ``id`` and ``size``, the work or memory a member
    brings. A group over ``budget`` is dealt into tiles by hash and has a cell for
    each two tiles, so no task ever holds more than two tiles. Groups of one vanish.
    With ``once``, groups of the same members meet only in the one of smallest number.

    Returns ``id, group, cell, tile, mixed``; in a mixed cell only members of
    different tiles are to be compared.
    """
    groups = members.groupBy("group").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who")
    ).filter("n > 1")
    if once:
        groups = groups.groupBy("n", "who").agg(F.min("group").alias("group"), F.max("total").alias("total"))
    groups = groups.select("group", F.ceil(F.col("total") / budget).cast("int").alias("tiles"))
    return (
        members.join(groups, "group")
        .withColumn("tile", F.pmod(F.xxhash64("id", F.lit(7)), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "id", "group", "tile",
            F.xxhash64("group", F.least("tile", "other"), F.greatest("tile", "other")).alias("cell"),
            (F.col("tile") != F.col("other")).alias("mixed"),
        )
    )


class LocalLinks:
    """Counts of links and groups of linked rows within one cell."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self.ids, self.copies = ids, copies
        self.links = np.zeros(len(ids), np.int64)
        self.root = np.arange(len(ids))

    def add(self, one: int, others: np.ndarray) -> None:
        """Link a row with later rows; a row stands for all its exact copies."""
        if not len(others):
            return
        self.links[one] += self.copies[others].sum()
        self.links[others] += self.copies[one]
        roots = np.unique(self.root[np.r_[one, others]])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]

    def batch(self) -> pa.RecordBatch:
        """One row for each linked row, with the smallest id of its group here."""
        low = np.full(len(self.ids), np.iinfo(np.int64).max)
        np.minimum.at(low, self.root, self.ids)
        some = self.links > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(x[some]) for x in (self.ids, self.links, low[self.root])], names=["id", "links", "root"]
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every linked id: the smallest id reachable over ``id, root`` edges.

    Alternates between pointing each id's larger neighbours and its smaller
    neighbours at its smallest one, until nothing changes. Rounds grow with the
    logarithm of a chain's length, and the edges never outnumber the first ones.
    """
    edges = written(edges.filter("id != root").select(F.greatest("id", "root").alias("a"), F.least("id", "root").alias("b")).distinct())
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        )
        edges = written(small.select("e.*").filter("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = now
