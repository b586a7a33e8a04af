"""How document filters overlap: what each of them removes, alone and in every order.

Texts are read once, byte by byte, by a table-driven transducer over UTF-8. For each byte
it emits marks from the state it is in and the byte's kind: a word begins or ends, a
capital, a code point, a symbol. Its state depends on the last byte only, so a whole
column's states are known at once. Word spans go into a hash table per text; words of
equal hash count as one only after their bytes are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.llm.tables import written
from commerce_lakehouse.llm.words import mix, small_batches, text_bytes

#: What a document fails, by letter: too few words, too few different ones, too many capitals, a symbol, a text seen before.
FILTERS = "ABCDE"
FEWEST_WORDS = 200
FEWEST_DIFFERENT = 50  # per cent of the words
MOST_CAPITALS = 2  # per cent of the code points
SYMBOLS = b"#$%&*|"

# The transducer: kinds of bytes, states, and the marks emitted for each state and kind.
_SPACE, _CAPITAL, _SYMBOL, _OTHER, _INNER = range(5)  # an inner byte continues a character
_OUTSIDE, _INSIDE = range(2)
_BEGINS, _ENDS, _IS_CAPITAL, _IS_SYMBOL, _IS_POINT = 1, 2, 4, 8, 16
_BYTES = np.arange(256)
_KIND = np.select(
    [(_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)), (_BYTES >= 65) & (_BYTES <= 90), np.isin(_BYTES, list(SYMBOLS)), (_BYTES & 0xC0) == 0x80],
    [_SPACE, _CAPITAL, _SYMBOL, _INNER], _OTHER).astype(np.uint8)
_NEXT = np.array([_OUTSIDE, _INSIDE, _INSIDE, _INSIDE, _INSIDE], np.uint8)
_EMIT = np.array([
    [_IS_POINT, _BEGINS | _IS_CAPITAL | _IS_POINT, _BEGINS | _IS_SYMBOL | _IS_POINT, _BEGINS | _IS_POINT, _BEGINS],
    [_ENDS | _IS_POINT, _IS_CAPITAL | _IS_POINT, _IS_SYMBOL | _IS_POINT, _IS_POINT, 0],
], np.uint8)

FEATURES = "n_words long, n_different long, n_capitals long, n_points long, n_symbols long, digest binary"


def text_features(column: pa.Array) -> list[pa.Array]:
    """Per text: words, different words, capitals, code points, symbols and a digest of its bytes; a null reads as empty."""
    data, offsets = text_bytes(column)
    low, high = int(offsets[0]), int(offsets[-1])
    data, offsets = data[low:high], offsets - low
    kind = _KIND[data]
    state = np.zeros(len(data) + 1, np.uint8)
    state[1:] = _NEXT[kind]
    final = state[offsets[1:]] * (offsets[1:] > offsets[:-1])
    state[offsets] = _OUTSIDE  # every text starts anew
    marks = _EMIT[state[:-1], kind]

    def places(mark: int) -> np.ndarray:
        return np.flatnonzero(marks & mark)

    def counted(where: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(where, offsets))

    starts = places(_BEGINS)
    # A word ends before a space, or with its text.
    ends = np.sort(np.concatenate([places(_ENDS), offsets[1:][final == _INSIDE]]))
    first = np.searchsorted(starts, offsets)
    points = np.diff(np.concatenate([[0], np.cumsum((marks & _IS_POINT) != 0)])[offsets])
    different = np.diff(first) - _repeated(data, starts, ends, np.repeat(np.arange(len(column)), np.diff(first)), len(column))
    digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    counts = (np.diff(first), different, counted(places(_IS_CAPITAL)), points, counted(places(_IS_SYMBOL)))
    return [*(pa.array(c.astype(np.int64)) for c in counts), pa.array(digests, pa.binary())]


def _repeated(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """How many words of each text occur earlier in it.

    Words meet in slots by text and hash. Each is compared with the slot's first word, byte by byte; the words that
    differ go through the table again among themselves, under another hash.
    """
    found = np.zeros(n, np.int64)
    left = np.arange(len(starts))
    lengths, seed = ends - starts, 0
    while len(left):
        slot = mix(_hashes(data, starts[left], lengths[left], seed) ^ mix(rows[left].astype(np.uint64) + np.uint64(1)))
        order = np.argsort(slot, kind="stable")
        heads = np.r_[True, np.diff(slot[order]) != 0]
        head = left[order[np.flatnonzero(heads)[np.cumsum(heads) - 1]]]
        word = left[order]
        word, head = word[~heads], head[~heads]
        same = (rows[word] == rows[head]) & (lengths[word] == lengths[head])
        same[same] = _equal(data, starts[word[same]], starts[head[same]], lengths[word[same]])
        found += np.bincount(rows[word[same]], minlength=n)
        left, seed = np.sort(word[~same]), seed + 1
    return found


def _letters(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of every byte of the words, one after the other, and where each word begins among them."""
    begin = np.cumsum(lengths) - lengths
    return np.repeat(starts - begin, lengths) + np.arange(int(lengths.sum())), begin


def _hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """64-bit sums over the words' bytes, each mixed with its place in the word."""
    places, begin = _letters(starts, lengths)
    if not len(places):
        return np.zeros(0, np.uint64)
    inside = np.arange(len(places)) - np.repeat(begin, lengths)
    values = (data[places].astype(np.uint64) + np.uint64(1 + 256 * seed)) * _odd(inside)
    return mix(np.add.reduceat(values, begin))


def _odd(places: np.ndarray) -> np.ndarray:
    return (places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ (places.astype(np.uint64) << np.uint64(29))) | np.uint64(1)


def _equal(data: np.ndarray, one: np.ndarray, other: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    if not len(one):
        return np.zeros(0, bool)
    places, begin = _letters(one, lengths)
    shift = np.repeat(other - one, lengths)
    return np.logical_and.reduceat(data[places] == data[places + shift], begin)


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id, part, fails, digest``: one bit in ``fails`` for each of the filters A to D that a document fails.

    ``part`` is the document's source, an empty text for null. The digest tells equal texts for filter E.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), *found],
                                             names=["doc_id", "part", *(f.split()[0] for f in FEATURES.split(", "))])

    texts = documents.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text")
    checks = [
        F.col("n_words") < FEWEST_WORDS,
        100 * F.col("n_different") < FEWEST_DIFFERENT * F.col("n_words"),
        100 * F.col("n_capitals") > MOST_CAPITALS * F.col("n_points"),
        F.col("n_symbols") > 0,
    ]
    fails = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(checks)), F.lit(0))
    return texts.mapInArrow(read, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, part string, {FEATURES}").select(
        "doc_id", "part", fails.cast("int").alias("fails"), "digest")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does within each source, for every order of the filters and every step.

    Columns: ``part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley``. ``documents`` has ``doc_id`` (unique), ``text``
    and ``source``; a null text is empty. ``labels`` has ``doc_id, quality, toxic``; of
    several rows the greatest values count. Without documents there are no rows.

    Documents are counted by what they fail before anything is put in order, so a text
    or source that a third of them share is summed up where it is read. Of equal texts
    the one of smallest ``doc_id`` passes filter E; a null ``doc_id`` comes last.
    """
    rated = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    marked = failed_filters(documents).join(rated, "doc_id", "left").select(
        F.struct(F.col("doc_id").isNull().alias("none"), "doc_id").alias("id"), "part", "fails", "digest",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    kind = ["part", "fails", "good", "toxic"]
    texts = written(marked.groupBy("digest", *kind).agg(F.min("id").alias("id"), F.count("*").alias("n")))
    firsts = texts.groupBy("digest").agg(F.min(F.struct("id", *kind)).alias("first")).select(*[f"first.{c}" for c in kind])
    # Every document counts as a copy, then the first of each text moves from the copies to the rest.
    copy = 1 << FILTERS.index("E")
    moved = firsts.groupBy(*kind).agg(F.count("*").alias("n"))
    counts = texts.select(*kind, "n").withColumn("fails", F.col("fails") + copy).unionAll(moved).unionAll(
        moved.withColumns({"fails": F.col("fails") + copy, "n": -F.col("n")}))
    sums = counts.groupBy("part", "fails").agg(*[
        F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).alias(name)
        for name, c in (("n", F.lit(True)), ("good", F.col("good")), ("toxic", F.col("toxic")))])
    parts = sums.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("counts"))
    measures = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return parts.mapInArrow(_every_order, f"part string, filter_order string, step int, {measures}")


def _every_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All orders and steps for each part, from its documents counted by the filters they fail."""
    fails = np.arange(1 << len(FILTERS))
    steps = []
    for order in permutations(range(len(FILTERS))):
        earlier = 0
        for step, i in enumerate(order):
            reached, own = (fails & earlier) == 0, (fails >> i & 1) == 1
            steps.append(("".join(FILTERS[k] for k in order), step + 1, i, reached & ~own, reached & own, ~reached & own, fails == 1 << i))
            earlier |= 1 << i
    names, numbers, filters = ([s[k] for s in steps] for k in range(3))
    kept, removed, redundant, alone = (np.array([s[k] for s in steps]).astype(np.int64) for k in range(3, 7))
    filters = np.array(filters)
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    for batch in batches:
        for row in batch.to_pylist():
            n, good, toxic = np.zeros((3, len(fails)), np.int64)
            for c in row["counts"]:
                n[c["fails"]], good[c["fails"]], toxic[c["fails"]] = c["n"], c["good"], c["toxic"]
            gone = removed @ n
            shapley = np.array([gone[filters == i].sum() for i in range(len(FILTERS))])[filters]
            values = [kept @ n, gone, redundant @ n, alone @ n, removed @ good, removed @ toxic, shapley]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(steps)), pa.array(names), pa.array(numbers, pa.int32()), *map(pa.array, values)], names=columns)
