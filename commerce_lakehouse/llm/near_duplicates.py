"""Near-duplicate documents: all pairs whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

Candidates come from a MinHash LSH forest. Each tree is a trie over a sequence of
min-hashes; two documents with similarity s share a prefix of d hashes in a tree
with probability s^d. Starting from the longest prefix, matches are shortened until
a pair at the threshold shares a prefix in some tree with the target recall. Those
subtries hold all pairs that longer prefixes match, so they are formed once, by
grouping on the prefix. Every candidate pair is then verified on its whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.llm.links import LINKS, LocalLinks, connected_components, meeting_cells
from commerce_lakehouse.llm.tables import sorted_groups, written
from commerce_lakehouse.llm.words import Words, mix, runs, small_batches

#: Shingles that one tile of a large group may hold.
TILE_SHINGLES = 2_000_000


def prefix_length(threshold: float, trees: int, recall: float, longest: int = 8) -> int:
    """The longest prefix at which a pair at the threshold matches in one of the trees with the wanted probability."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8, trees: int = 16, recall: float = 0.999
) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links``.

    ``n_links`` counts the other documents linked directly; ``class_id`` is the
    smallest ``doc_id`` reachable over links. Words are runs of letters and digits,
    ``A-Z`` lower-cased. A text of fewer than five words is one shingle; a null text
    or one without words links with nothing, nor does a row without ``doc_id``, whose
    class is null. Other columns are ignored.

    Documents with equal shingle sets are compared as one. Groups of many near
    copies are split into tiles, so each task holds a bounded part of them.
    """
    length = prefix_length(threshold, trees, recall)
    docs = documents.filter("doc_id IS NOT NULL").select("doc_id", "text")
    nameless = documents.filter("doc_id IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = batch.column("doc_id").to_numpy()
            sets, first = _shingles(batch.column("text"), words)
            some = np.diff(first) > 0
            low, high = _set_hashes(sets, first)
            labels = _labels(sets, first[:-1][some], trees, length)
            size = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(size), pa.array(np.where(some, low, ids.astype(np.int64))), pa.array(high),
                 _spread(labels, some)],
                names=["doc_id", "size", "low", "high", "labels"],
            )

    signed = written(docs.mapInArrow(signatures, "doc_id long, size long, low long, high long, labels array<long>"))
    sets = written(
        signed.groupBy("size", "low", "high").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("labels").alias("labels")
        )
    )
    members = sets.select("id", "size", F.explode("labels").alias("group"))
    cells = meeting_cells(members, TILE_SHINGLES, once=True)
    places = cells.groupBy("id").agg(F.collect_list(F.struct("cell", "group", "tile", "mixed")).alias("cells"))
    places = places.join(sets.select("id", "copies", "labels"), "id")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets, first = _shingles(batch.column("text"), words)
            cells = batch.column("cells")
            row = cells.value_parent_indices().to_numpy()
            parts = cells.flatten()
            content = pa.array([sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
            for low in range(0, len(row), 2000):
                take = pa.array(row[low : low + 2000])
                some = parts.slice(low, 2000)
                yield pa.RecordBatch.from_arrays(
                    [*some.flatten(), *(batch.column(c).take(take) for c in ("doc_id", "copies", "labels")), content.take(take)],
                    names=["cell", "group", "tile", "mixed", "id", "copies", "labels", "shingles"],
                )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "cell"):
            yield _linked(group, threshold)

    links = written(
        docs.join(places.withColumnRenamed("id", "doc_id"), "doc_id")
        .mapInArrow(placed, "cell long, group long, tile int, mixed boolean, id long, copies long, labels array<long>, shingles binary")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(compared, LINKS)
    )
    classes = connected_components(links)
    found = (
        sets.select("size", "low", "high", "id", "copies")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(classes, "id", "left")
        .select(
            "size", "low", "high", F.coalesce("component", "id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    found = signed.select("doc_id", "size", "low", "high").join(found, ["size", "low", "high"])
    return found.select("doc_id", "class_id", "n_links").unionAll(nameless)


def _shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes, sorted, and where each row's begin."""
    found = Words(column)
    long = runs(found.hashes, words)
    sets = []
    for a, b in zip(found.first[:-1], found.first[1:], strict=True):
        sets.append(np.unique(long[a : b - words + 1]) if b - a >= words else runs(found.hashes[a:b], max(1, b - a)))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def _set_hashes(sets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that tell sets apart: the sums of two hashes of their members."""
    sums = []
    for salt in (1, 2):
        total = np.r_[np.uint64(0), np.cumsum(mix(sets + np.uint64(salt)), dtype=np.uint64)]
        sums.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
    return sums[0], sums[1]


def _labels(sets: np.ndarray, starts: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For each non-empty row and tree, the prefix of min-hashes as one number with the tree in its top bits."""
    keys = mix(np.arange(1, 2 * trees * length + 1, dtype=np.uint64))
    labels = np.zeros((len(starts), trees), np.uint64)
    if len(starts):
        for tree in range(trees):
            for k in range(tree * length, tree * length + length):
                least = np.minimum.reduceat((sets ^ keys[2 * k]) * (keys[2 * k + 1] | np.uint64(1)), starts)
                labels[:, tree] = mix(labels[:, tree] * np.uint64(31) + least)
    return ((np.arange(trees, dtype=np.uint64) << np.uint64(56)) | (labels >> np.uint64(8))).view(np.int64)


def _spread(labels: np.ndarray, some: np.ndarray) -> pa.Array:
    """A list column with the labels in the rows that have some, and empty lists elsewhere."""
    offsets = np.r_[0, np.cumsum(some * labels.shape[1])]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(labels.ravel()))


def _linked(group: pa.Table, threshold: float) -> pa.RecordBatch:
    """The links among a cell's documents that no earlier tree finds too."""
    ids, copies, tile = (group.column(c).to_numpy() for c in ("id", "copies", "tile"))
    content = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles").combine_chunks()]
    labels = group.column("labels").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    tree, mixed = group.column("group")[0].as_py() >> 56, group.column("mixed")[0].as_py()
    sizes = np.array([len(x) for x in content])
    found = LocalLinks(ids, copies)
    if len(ids) > 1:
        bits = _bitmaps(content, sizes)
    for i in range(len(ids) - 1):
        shared = np.bitwise_count(bits[i + 1 :] & bits[i]).sum(1, dtype=np.int64)
        near = shared >= threshold * (sizes[i] + sizes[i + 1 :] - shared) - 1e-9
        if mixed:
            near &= tile[i + 1 :] != tile[i]
        others = np.flatnonzero(near) + i + 1
        if tree and len(others):
            others = others[~(labels[others, :tree] == labels[i, :tree]).any(1)]
        found.add(i, others)
    return found.batch()


def _bitmaps(content: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """A row of bits for each set, over the members that two sets or more have."""
    _, place, times = np.unique(np.concatenate(content), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    shared = times[place] > 1
    row, column = np.repeat(np.arange(len(sizes)), sizes)[shared], column[place[shared]]
    width = int(column.max()) // 64 + 1 if len(column) else 1
    bits = np.zeros((len(sizes), width), np.uint64)
    np.bitwise_or.at(bits, (row, column // 64), np.uint64(1) << (column % 64).astype(np.uint64))
    return bits
