"""Near-duplicate embeddings: a subspace pigeonhole join on cosine similarity.

For unit vectors, cosine similarity c means a squared distance of 2 - 2c. Vectors are
rotated and cut into blocks of a few dimensions. If a pair's squared distance is within
the total, at least one block's is within that block's proportional share, so joining
each block by range finds every pair. Each candidate is then verified on whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.llm.links import LINKS, LocalLinks, connected_components, meeting_cells
from commerce_lakehouse.llm.tables import sorted_groups, written

#: Vectors that one tile of a large strip may hold.
TILE_VECTORS = 4096
#: Rotated coordinates are whole numbers of this unit, so that every task computes equal block distances.
_UNIT = 2.0**-16


def embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.93, block: int = 8, seed: int = 7
) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors of equal, non-null ``label`` are linked when their cosine, in double
    precision, is at least ``threshold``. A vector that is null, zero, or holds null
    or non-finite components links with nothing, as do vectors of different lengths
    and rows without ``vec_id``, whose component is null.
    ``component_id`` is the smallest ``vec_id`` reachable over links; only that vector is ``kept``.

    Equal vectors are compared as one. The work within a label grows with the square
    of its distinct vectors near each other, dealt over tiles of bounded size.
    """
    valid = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)
    usable = embeddings.filter(valid).select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("vector"))
    vectors = written(
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .select("label", "vector", "id", "copies")
    )

    def strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _by_length(batch.column("vector")):
                turned = _rotated(matrix, seed)
                budgets = _budgets(matrix.shape[1], block, threshold)
                for number, (columns, budget) in enumerate(budgets):
                    strip = (turned[:, columns.start] // np.ceil(np.sqrt(budget))).astype(np.int64)
                    for visited in (strip, strip - 1):
                        yield pa.RecordBatch.from_arrays(
                            [*(batch.column(c).take(pa.array(rows)) for c in ("id", "label")),
                             pa.array(np.full(len(rows), matrix.shape[1])), pa.array(np.full(len(rows), number)), pa.array(visited)],
                            names=["id", "label", "length", "block", "strip"],
                        )

    places = vectors.select("id", F.col("label").cast("string").alias("label"), "vector").mapInArrow(
        strips, "id long, label string, length long, block long, strip long"
    )
    group = F.shiftleft("block", 48) + F.shiftrightunsigned(F.xxhash64("label", "length", "block", "strip"), 16)
    members = places.select("id", "block", "strip", group.alias("group"), F.lit(1).alias("size"))
    cells = meeting_cells(members.select("id", "group", "size"), TILE_VECTORS)
    strip_of = places.select(group.alias("group"), "block", "strip").distinct()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in sorted_groups(batches, "cell"):
            yield _linked(found, threshold, block, seed)

    links = written(
        cells.join(strip_of, "group").join(vectors.select("id", "copies", "vector"), "id")
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(compared, LINKS)
    )
    found = (
        vectors.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(connected_components(links), "id", "left")
        .select("label", "vector", F.coalesce("component", "id").alias("component_id"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    linked = usable.join(found, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = embeddings.filter(~F.coalesce(valid, F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.unionAll(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each vector length and their matrix."""
    lengths = column.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), length)


def _rotated(matrix: np.ndarray, seed: int) -> np.ndarray:
    """Unit vectors under a fixed random rotation, in whole units."""
    size = matrix.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    largest = np.abs(matrix).max(1, keepdims=True)
    matrix = matrix / largest
    unit = matrix / np.sqrt((matrix * matrix).sum(1, keepdims=True))
    return np.rint(unit @ rotation / _UNIT)


def _budgets(size: int, block: int, threshold: float) -> list[tuple[slice, float]]:
    """Each block's columns and share of the squared distance, widened by what rounding can add."""
    out = []
    for start in range(0, size, block):
        columns = slice(start, min(size, start + block))
        width = columns.stop - start
        share = np.sqrt((2 - 2 * threshold) * width / size) / _UNIT + np.sqrt(width) + 1
        out.append((columns, share**2))
    return out


def _linked(group: pa.Table, threshold: float, block: int, seed: int) -> pa.RecordBatch:
    """The links within a cell whose first block in range, and whose lower strip, is the cell's own."""
    ids, copies, tile = (group.column(c).to_numpy() for c in ("id", "copies", "tile"))
    number, strip, mixed = (group.column(c)[0].as_py() for c in ("block", "strip", "mixed"))
    matrix = group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    turned, budgets = _rotated(matrix, seed), _budgets(matrix.shape[1], block, threshold)
    columns, budget = budgets[number]
    order = np.argsort(turned[:, columns.start], kind="stable")
    ids, copies, tile, matrix, turned = ids[order], copies[order], tile[order], matrix[order], turned[order]
    lead, reach = turned[:, columns.start], np.ceil(np.sqrt(budget))
    home = lead // reach == strip
    scaled = matrix / np.abs(matrix).max(1, keepdims=True)
    norms = np.sqrt((scaled * scaled).sum(1))
    last = np.searchsorted(lead, lead + reach, "right")
    found = LocalLinks(ids, copies)
    for i in np.flatnonzero(home).tolist():
        near = slice(i + 1, int(last[i]))
        some = ((turned[near, columns] - turned[i, columns]) ** 2).sum(1) <= budget
        if mixed:
            some &= tile[near] != tile[i]
        others = np.flatnonzero(some) + i + 1
        for earlier, limit in budgets[:number]:
            if len(others):
                others = others[((turned[others, earlier] - turned[i, earlier]) ** 2).sum(1) > limit]
        if len(others):
            cosine = (scaled[others] * scaled[i]).sum(1) / (norms[others] * norms[i])
            found.add(i, others[cosine >= threshold])
    return found.batch()
