"""Find passages of evaluation items in documents with Wu-Manber multi-pattern search over words.

The patterns are all windows of 10 consecutive words of an item. A table of shifts,
indexed by the hash of two adjacent words, says how far the search may jump because no
pattern can end nearer; a bucket of patterns by their last two words names the ones
that may end here, and comparing the words themselves confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.llm.tables import written
from commerce_lakehouse.llm.words import Words, small_batches

#: Windows searched for in one pass over the documents; this bounds what the driver and the tasks hold.
WINDOWS_PER_PASS = 200_000
_SHIFTS = 1 << 20


class WindowSearch:
    """Wu-Manber search for windows of equal length."""

    def __init__(self, windows: dict[tuple[bytes, ...], set], length: int):
        self.length, self.block = length, min(2, length)
        self.furthest = min(255, length - self.block + 1)
        self.shifts = np.full(_SHIFTS, self.furthest, np.uint8)
        self.ending: dict[int, list] = defaultdict(list)
        flat = Words(pa.array([b" ".join(w).decode() for w in windows]))
        blocks = _blocks(flat.hashes, self.block)
        for first, (window, items) in zip(flat.first.tolist(), windows.items(), strict=False):
            for end in range(self.block - 1, length):
                place = int(blocks[first + end - self.block + 1]) % _SHIFTS
                self.shifts[place] = min(self.shifts[place], length - 1 - end)
            self.ending[int(blocks[first + length - self.block])].append((window, items))

    def find(self, words: Words) -> Iterator[tuple[int, set]]:
        """The first word and the items of each occurrence."""
        blocks = _blocks(words.hashes, self.block)
        shifts = self.shifts[(blocks % np.uint64(_SHIFTS)).astype(np.int64)].tobytes()
        back, n = self.length - self.block, len(shifts)
        at = back
        while at < n:
            if shift := shifts[at]:
                at += shift
                continue
            for window, items in self.ending.get(int(blocks[at]), ()):
                if all(words.text(at - back + k) == word for k, word in enumerate(window)):
                    yield at - back, items
            at += 1


def _blocks(hashes: np.ndarray, block: int) -> np.ndarray:
    return hashes if block == 1 else hashes[:-1] * np.uint64(31) + hashes[1:]


def item_windows(benchmark: DataFrame, length: int) -> Iterator[dict[int, dict]]:
    """The items' windows by length, in parts of a bounded number of windows; items arrive one at a time."""
    part, n = defaultdict(lambda: defaultdict(set)), 0
    for item_id, text in benchmark.select("item_id", "text").filter("text IS NOT NULL").toLocalIterator():
        found = Words(pa.array([text]))
        words = [found.text(i) for i in range(len(found.starts))]
        size = min(length, len(words))
        for i in range(len(words) - size + 1) if words else ():
            part[size][tuple(words[i : i + size])].add(item_id)
            n += 1
        if n >= WINDOWS_PER_PASS:
            yield {k: dict(v) for k, v in part.items()}
            part, n = defaultdict(lambda: defaultdict(set)), 0
    yield {k: dict(v) for k, v in part.items()}


def decontaminate(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items``.

    ``n_hit`` counts the words inside any occurrence of an item's window; an item
    of fewer than ``length`` words is one window. Null texts and items have no words
    and match nothing. ``items_sha256`` is over the occurring items' ids, sorted as
    text and joined by commas. A benchmark of more windows than one pass takes is
    searched for in several passes over the documents, each written before the next
    one runs, so the driver never holds the windows of more than two.
    """
    docs = documents.select("doc_id", "text")
    passes: list[DataFrame] = []
    for part in item_windows(benchmark, length):
        if passes:
            passes[-1] = written(passes[-1])
        passes.append(docs.mapInArrow(_searching(part), "doc_id long, n_words long, hits array<int>, items array<string>"))
    found = reduce(DataFrame.unionAll, passes)
    if len(passes) > 1:
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "items",
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The documents that hold no window of any item, found by a filter that moves only the texts.

    Those still in after a pass are written before the next one, as in :func:`decontaminate`.
    """
    for number, windows in enumerate(item_windows(benchmark, length)):
        documents = (written(documents) if number else documents).filter(~_holds_any(windows)(F.col("text")))
    return documents


def _holds_any(windows: dict[int, dict]):
    @F.arrow_udf("boolean")
    def holds(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searches = [WindowSearch(found, size) for size, found in windows.items()]
        for column in columns:
            held = []
            for part in small_batches(iter([pa.RecordBatch.from_arrays([column], names=["text"])])):
                words = Words(part.column("text"))
                held += [bool(hits) for hits, _ in _occurrences(words, searches, len(part))]
            yield pa.array(held, pa.bool_())

    return holds


def _occurrences(words: Words, searches: list[WindowSearch], rows: int) -> list[tuple[set, set]]:
    """The words hit and the items found in each row."""
    out: list[tuple[set, set]] = [(set(), set()) for _ in range(rows)]
    for one in searches:
        for start, found in one.find(words):
            row = int(np.searchsorted(words.first, start, "right")) - 1
            at = start - int(words.first[row])
            if start + one.length <= words.first[row + 1]:  # not across two texts
                out[row][0].update(range(at, at + one.length))
                out[row][1].update(found)
    return out


def _searching(windows: dict[int, dict]):
    """A function that searches batches of documents; the tables are built once per task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [WindowSearch(some, length) for length, some in windows.items()]
        for batch in small_batches(batches):
            words = Words(batch.column("text"))
            found = _occurrences(words, searches, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)),
                 pa.array([sorted(hits) for hits, _ in found], pa.list_(pa.int32())),
                 pa.array([sorted(map(str, items)) for _, items in found], pa.list_(pa.string()))],
                names=["doc_id", "n_words", "hits", "items"],
            )

    return search
