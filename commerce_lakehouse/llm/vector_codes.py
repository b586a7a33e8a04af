"""Short codes for vectors: a product quantizer whose codebooks are learned by Lloyd's rounds on resident members.

A vector's components become whole numbers and are cut into equal parts. Every part
lives with the owner of its entry: the partition named by (position, entry, salt). In a
round the owners sum up the members that live with them, which moves the entries. Each
member then looks for its nearest entry, and only those whose entry changed move to
another owner in the next shuffle; the rest stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

#: Whole numbers a component of 1.0 is worth.
SCALE = 1024
#: Rows whose distances to all entries are computed at once.
_ROWS = 4096
#: Up to this size, products of whole numbers are exact in double precision.
_EXACT = 1 << 22

Codebooks = list[np.ndarray]


def usable(vector: str = "embedding") -> Column:
    """Whether a vector can be coded: it is not null or empty, and all its components are finite."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
        F.lit(False),
    )


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks:
    """One codebook (entries x components, whole numbers) for each part position.

    ``vectors`` has ``vec_id`` (long, unique) and ``embedding``, all of one length; take
    only :func:`usable` ones. Each codebook starts as that part of the ``entries``
    smallest ids. In each of the ``rounds`` a part belongs to its nearest entry (ties:
    the lower index), and each entry becomes the floor of its members' mean; one without
    members stays. Without vectors the codebooks are empty.

    An entry's members are spread over salted partitions in proportion to their number,
    so an entry that holds most vectors is no single task's work. The driver gets
    sums and counts per entry only.
    """
    first = vectors.select("vec_id", "embedding").orderBy("vec_id").limit(entries).collect()
    if not first:
        return [np.zeros((0, 0), np.int64)] * parts
    start = _whole(np.array([r.embedding for r in first], np.float64))
    books = np.array_split(start, parts, axis=1)
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    context = vectors.sparkSession.sparkContext

    # Spark hands over rows in Arrow batches; from here on a record is a block of parts of one position.
    blocks = vectors.select("vec_id", "embedding").mapInArrow(partial(_cut, parts=parts), "block binary").rdd.map(
        lambda r: _unpacked(r.block))
    shared = context.broadcast((books, None))
    sizes, _ = _totals(blocks.map(partial(_joined, shared)), books)
    shared = context.broadcast((books, _salts(sizes, partitions)))
    members = blocks.flatMap(partial(_housed, shared, partitions)).partitionBy(partitions, _owner)
    kept: list[RDD] = []
    for number in range(rounds):
        sizes, sums = _totals(members.values(), books)
        for old in kept[:-1]:  # the newest one is complete now
            old.unpersist()
        books = [np.where(n[:, None] > 0, s // np.maximum(n, 1)[:, None], b) for b, n, s in zip(books, sizes, sums, strict=True)]
        if number + 1 == rounds:
            break
        shared = context.broadcast((books, _salts(sizes, partitions)))
        judged = members.mapPartitions(partial(_judged, shared, partitions), preservesPartitioning=True)
        kept = [*kept[-1:], judged.persist(StorageLevel.MEMORY_AND_DISK)]
        staying = judged.filter(lambda r: r[0] < 0)
        moving = judged.filter(lambda r: r[0] >= 0).partitionBy(partitions, _owner)
        members = staying.union(moving)  # equally partitioned, so the staying ones are not shuffled
    for old in kept:
        old.unpersist()
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Adds ``code`` (array of the nearest entry's index per part) and ``error`` (long, the squared distances' sum)."""
    columns = vectors.columns

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), _ROWS):
                some = batch.slice(low, _ROWS)
                found = [_nearest(p, b) for p, b in zip(np.array_split(_matrix(some), len(books), axis=1), books, strict=True)]
                codes = pa.array(np.stack([f[0] for f in found], 1).astype(np.int32).tolist(), pa.list_(pa.int32()))
                errors = pa.array(sum(f[1] for f in found))
                yield pa.RecordBatch.from_arrays([*(some.column(c) for c in columns), codes, errors], names=[*columns, "code", "error"])

    added = [StructField("code", ArrayType(IntegerType())), StructField("error", LongType())]
    return vectors.mapInArrow(encoded, StructType([*vectors.schema, *added]))


def codebooks_digest(books: Codebooks) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable vector.

    Vectors that are null, empty or hold a null or non-finite component are dropped, as
    are those of another length than the vector of smallest id. ``code`` has two hex
    digits per part; ``label_error`` is the error summed over equal labels, nulls together.
    """
    kept = vectors.filter(usable()).select("vec_id", "embedding", "label")
    first = kept.select("vec_id", F.size("embedding").alias("n")).orderBy("vec_id").first()
    kept = kept.filter(F.size("embedding") == (first.n if first else 0))
    books = fit_codebooks(kept, parts, entries, rounds)
    coded = encode_vectors(kept, books)
    code = F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "")
    # Nulls join as a label of their own; a label's total is one row, however many vectors have it.
    coded = coded.select("vec_id", code.alias("code"), "error", F.struct(F.col("label").isNull().alias("none"), F.coalesce("label", F.lit(0)).alias("label")).alias("label"))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return coded.join(totals, "label").select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def _whole(matrix: np.ndarray) -> np.ndarray:
    return np.floor(matrix * SCALE).astype(np.int64)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors in whole numbers."""
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return _whole(values.reshape(len(batch), -1))


def _nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, of equal ones the first, and its squared distance, both exact."""
    exact = max(np.abs(rows).max(initial=0), np.abs(book).max(initial=0)) < _EXACT
    kind = np.float64 if exact else np.int64
    entry, distance = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    turned, norms = book.T.astype(kind), (book * book).sum(1).astype(kind)
    for low in range(0, len(rows), _ROWS):
        some = rows[low : low + _ROWS].astype(kind)
        apart = norms - 2 * (some @ turned)
        entry[low : low + _ROWS] = best = apart.argmin(1)
        distance[low : low + _ROWS] = apart[np.arange(len(some)), best] + (some * some).sum(1)
    return entry, distance


# ------------------------------------------------------------------ blocks of members
# A block is (position, entry of each row, ids, rows of whole numbers).
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def _cut(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of parts, one per position and batch, packed as bytes."""
    for batch in batches:
        if len(batch):
            ids, whole = batch.column("vec_id").to_numpy().astype(np.int64), _matrix(batch)
            packed = [np.concatenate([[i, len(ids)], ids, p.ravel()]).astype(np.int64).tobytes()
                      for i, p in enumerate(np.array_split(whole, parts, axis=1))]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["block"])


def _unpacked(block: bytes) -> Block:
    values = np.frombuffer(block, np.int64)
    position, n = values[:2].tolist()
    return position, np.zeros(n, np.int16), values[2 : n + 2], _narrow(values[n + 2 :].reshape(n, -1))


def _narrow(rows: np.ndarray) -> np.ndarray:
    """The rows in 16 bits each where they fit."""
    return rows.astype(np.int16) if np.abs(rows).max(initial=0) < 1 << 15 else rows


def _joined(shared, block: Block) -> Block:
    """The block with each row's nearest entry."""
    position, _, ids, rows = block
    return position, _nearest(rows.astype(np.int64), shared.value[0][position])[0].astype(np.int16), ids, rows


def _owner(place: int) -> int:
    return place


def _salts(sizes: list[np.ndarray], partitions: int) -> list[np.ndarray]:
    """How many partitions each entry's members are dealt over: more than one where it holds more than half a partition's share."""
    share = max(1, sum(int(n.sum()) for n in sizes) // partitions)
    return [np.clip(-(-2 * n // share), 1, partitions) for n in sizes]


def _housed(shared, partitions: int, block: Block) -> Iterator[tuple[int, Block]]:
    """The block's rows, each with the partition of its nearest entry."""
    return _moved(shared.value[1], partitions, _joined(shared, block))


def _moved(salts: list[np.ndarray], partitions: int, block: Block) -> Iterator[tuple[int, Block]]:
    position, entries, ids, rows = block
    spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
    home = (position * 0x9E3779B1 + entries.astype(np.int64) * 0x85EBCA6B) % partitions
    place = (home + (spread % salts[position][entries].astype(np.uint64)).astype(np.int64)) % partitions
    order = np.argsort(place, kind="stable")
    cuts = np.flatnonzero(np.diff(place[order])) + 1
    for some in np.split(order, cuts) if len(order) else []:
        yield int(place[some[0]]), (position, entries[some], ids[some], rows[some])


def _judged(shared, partitions: int, members: Iterator[tuple[int, Block]]) -> Iterator[tuple[int, Block]]:
    """Members that stay with their entry, under -1, and those that leave, under their new partition."""
    for _, block in members:
        position, entries, ids, rows = block
        _, now, _, _ = _joined(shared, block)
        same = now == entries
        if same.any():
            yield -1, (position, entries[same], ids[same], rows[same])
        if not same.all():
            yield from _moved(shared.value[1], partitions, (position, now[~same], ids[~same], rows[~same]))


def _totals(blocks: RDD, books: Codebooks) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per position, each entry's number of members and the sum of their components."""

    def summed(some: Iterator[Block]) -> Iterator[list[np.ndarray]]:
        total = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for position, entries, _, rows in some:
            order = np.argsort(entries, kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(entries[order]) != 0])
            of = total[position]
            of[entries[order[starts]], 1:] += np.add.reduceat(rows[order].astype(np.int64), starts, axis=0)
            of[:, 0] += np.bincount(entries, minlength=len(of))
        yield total

    found = blocks.mapPartitions(summed).treeReduce(lambda a, b: [x + y for x, y in zip(a, b, strict=True)])
    return [f[:, 0] for f in found], [f[:, 1:] for f in found]
