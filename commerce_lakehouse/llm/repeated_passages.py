"""Find passages of 50 words or more that documents share, word for word or with small edits.

Sampled word sequences (seeds) that documents have in common are joined, the matches of
two documents are chained where they run in the same order with small gaps, and each
chain is aligned word by word to find where its passages begin and end in both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.llm.tables import written
from commerce_lakehouse.llm.words import Words, mix, runs, small_batches

#: Words in a seed, and consecutive seeds of which one is chosen: any 13 equal words share a seed.
SEED_WORDS = 6
WINDOW = 8
#: Cost of a gap for each skipped word, against one for each matched word.
GAP_COST = 0.1
#: Words that an alignment may skip on each side before it finds equal words again.
EDIT = 12
#: A seed that stood up to so many words before is left out.
REPEAT = 50
#: Chains of one document that are cut from its text at once, and words in a batch of cut texts.
CHAINS_AT_ONCE = 500
_CUT_WORDS = 2_000_000
_NEVER = np.uint64(2**64 - 1)


def repeated_passages(documents: DataFrame, fewest: int = 50, alike: float = 0.8) -> DataFrame:
    """One row per passage and document: ``doc_id, first_word, n_words, other_id, other_first_word, other_n_words, n_equal``.

    A passage has at least ``fewest`` words in both documents, of which the share
    ``alike`` or more are equal; each pair is listed from both sides. Words are runs
    of letters and digits, ``A-Z`` lower-cased. Null and shorter texts share nothing,
    nor do rows without ``doc_id``.

    All holders of a seed are matched with the smallest ``doc_id`` among them, not
    with each other, so a passage in n documents gives n - 1 pairs however common it is.
    Where that document holds less of a passage than others share, the holders of each
    run of ``fewest`` words are matched in the same way, so every passage that is equal word
    for word is found. One with edits needs a seed, six equal words in a row: with every
    tenth word changed, over nine in ten are found; with every sixth, hardly any.
    A phrase repeated without a break is matched from its beginning only.
    """
    docs = documents.filter("doc_id IS NOT NULL").select("doc_id", "text")

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield _keys(batch, "seed", *_seeds(Words(batch.column("text"))))

    def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield _keys(batch, "run", *_open_runs(Words(batch.column("text")), batch.column("places"), batch.column("known"), fewest))

    held = written(_with_first(written(docs.mapInArrow(seeds, "seed long, doc_id long, at int")), "seed"))
    near = written(_passages_of(docs, held, SEED_WORDS, fewest, alike))
    # A document matched by its own seeds keeps every equal part. One that others are matched with may have
    # very many, so of those that begin within the same few words it keeps the one that reaches furthest.
    own = F.col("doc_id") > F.col("other_id")
    known = (
        near.select("doc_id", own.alias("own"), F.explode("equal_parts").alias("part"))
        .groupBy("doc_id", "own", F.when(F.col("own"), F.col("part.start")).otherwise(F.expr(f"part.start div {fewest}")).alias("place"))
        .agg(F.max(F.struct("part.stop", "part.start")).alias("part"))
        .groupBy("doc_id").agg(F.collect_list("part").alias("known"))
    )
    places = held.groupBy("doc_id").agg(F.collect_list("at").alias("places")).join(known.hint("merge"), "doc_id", "left")
    runs_left = written(docs.join(places.hint("merge"), "doc_id").mapInArrow(whole_runs, "run long, doc_id long, at int"))
    more = _passages_of(docs, _with_first(runs_left, "run"), fewest, fewest, alike)
    return near.unionByName(more).select(*_COLUMNS)


def _passages_of(docs: DataFrame, matches: DataFrame, length: int, fewest: int, alike: float) -> DataFrame:
    """The passages around matches of ``length`` words, from both sides, with their ``equal_parts`` of ``fewest`` words or more."""
    matches = matches.filter("doc_id > first.doc_id").select(
        F.xxhash64("doc_id", "first.doc_id").alias("pair"), "doc_id", "at",
        F.col("first.doc_id").alias("other_id"), F.col("first.at").alias("other_at"),
    )
    # A long match counts as seeds from its beginning to its end.
    steps = np.array([*range(0, length - SEED_WORDS, WINDOW), length - SEED_WORDS])

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for group in _sorted_pairs(batches):
            one, two = group[0, 1:3].tolist()
            at, other = ((group[:, c, None] + steps).ravel() for c in (3, 4))
            for span, seeds in collinear_chains(at, other).items():
                found.append((one, two, *span, *seeds))
                size += len(seeds[0])
            if size > 100_000:
                yield _chains(found)
                found, size = [], 0
        if found:
            yield _chains(found)

    chains = written(
        matches.repartition("pair").sortWithinPartitions("pair", "at", "other_at")
        .mapInArrow(chained, "doc_id long, other_id long, a long, b long, c long, d long, at array<long>, other_at array<long>")
    )
    number = F.xxhash64("doc_id", "other_id", "a", "b", "c", "d").alias("chain")
    sides = chains.select(number, F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("doc_id").alias("doc_id"), F.col("a").alias("start"), F.col("b").alias("stop"), F.col("at").alias("seeds")),
        F.struct(F.lit(1).alias("side"), F.col("other_id").alias("doc_id"), F.col("c").alias("start"), F.col("d").alias("stop"), F.col("other_at").alias("seeds")),
    )).alias("s")).select("chain", "s.*")
    # A text is sent once for up to about 500 chains, so that neither many chains nor a long text fill a task.
    crowded = sides.groupBy("doc_id").agg(F.ceil(F.count("*") / CHAINS_AT_ONCE).alias("shares")).filter("shares > 1")
    share = F.pmod("chain", F.coalesce("shares", F.lit(1))).alias("share")
    sides = sides.join(crowded, "doc_id", "left").groupBy("doc_id", share).agg(
        F.collect_list(F.struct("chain", "side", "start", "stop", "seeds")).alias("sides")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = Words(batch.column("text"))
            row, parts = batch.column("sides").value_parent_indices(), batch.column("sides").flatten()
            ids = batch.column("doc_id").take(row)
            chain, side, start, stop, seeds = parts.flatten()
            first, sizes = words.first[:-1][row.to_numpy()], np.diff(words.first)[row.to_numpy()]
            low = np.maximum(0, start.to_numpy() - fewest)
            high = np.minimum(sizes, stop.to_numpy() + fewest)
            ends = np.flatnonzero(np.diff(np.cumsum(high - low) // _CUT_WORDS)) + 1
            for i, j in zip([0, *ends], [*ends, len(row)], strict=True):
                cuts = [words.hashes[f + a : f + b].astype("<u4").tobytes() for f, a, b in zip(first[i:j], low[i:j], high[i:j], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i, j - i) for c in (chain, side, ids, seeds)), pa.array(low[i:j]), pa.array(cuts, pa.binary())],
                    names=["chain", "side", "doc_id", "seeds", "low", "words"],
                )

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, one = [], None
        for two in (row for batch in batches for row in batch.to_pylist()):
            if two["side"] == 0:  # the chain's other side comes next
                one = two
                continue
            a, b = (np.frombuffer(x["words"], "<u4") for x in (one, two))
            for parts in align(a, b, [(i - one["low"], j - two["low"]) for i, j in zip(one["seeds"], two["seeds"], strict=True)]):
                for passage in alike_parts(parts, alike):
                    (i, j, _), (k, m, n) = passage[0], passage[-1]
                    if min(k - i, m - j) + n >= fewest:
                        equal = sum(p[2] for p in passage)
                        spans = ((one["doc_id"], one["low"] + i, k + n - i), (two["doc_id"], two["low"] + j, m + n - j))
                        whole = [[{"start": x["low"] + p[s], "stop": x["low"] + p[s] + p[2]} for p in passage if p[2] >= fewest]
                                 for s, x in enumerate((one, two))]
                        rows += [(*spans[0], *spans[1], equal, whole[0]), (*spans[1], *spans[0], equal, whole[1])]
            if len(rows) > 10_000:
                yield _passages(rows)
                rows = []
        if rows:
            yield _passages(rows)

    return (  # the chains grow with the documents, so they are never broadcast
        docs.join(sides.hint("merge"), "doc_id")
        .mapInArrow(cut, "chain long, side int, doc_id long, seeds array<long>, low long, words binary")
        .repartition("chain").sortWithinPartitions("chain", "side")
        .mapInArrow(aligned, ", ".join(f"{c} long" for c in _COLUMNS) + ", equal_parts array<struct<start: long, stop: long>>")
    )


def _keys(batch: pa.RecordBatch, name: str, hashes: np.ndarray, rows: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    ids = batch.column("doc_id").take(pa.array(rows))
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), ids, pa.array(places.astype(np.int32))], names=[name, "doc_id", "at"])


def _with_first(found: DataFrame, key: str) -> DataFrame:
    """The rows whose key more documents have, with the first place in the smallest ``doc_id`` that has it."""
    shared = found.groupBy(key).agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")).filter("first.doc_id < last")
    shared = written(shared.select(key, "first"))  # apart from the join, which Spark can then split where a key is common
    return found.join(shared.hint("merge"), key)


_COLUMNS = ("doc_id", "first_word", "n_words", "other_id", "other_first_word", "other_n_words", "n_equal")


def _sorted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The matches of each pair of documents, as rows of ``pair, doc_id, other_id, at, other_at``."""
    held: list[np.ndarray] = []
    for batch in batches:
        if not len(batch):
            continue
        rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("pair", "doc_id", "other_id", "at", "other_at")], 1)
        first, *others = np.split(rows, np.flatnonzero(np.diff(rows[:, 0])) + 1)
        if held and held[0][0, 0] != first[0, 0]:
            yield np.concatenate(held)
            held = []
        held.append(first)
        if others:
            yield np.concatenate(held)
            yield from others[:-1]
            held = [others[-1]]
    if held:
        yield np.concatenate(held)


def _chains(rows: list[tuple]) -> pa.RecordBatch:
    *numbers, at, other = zip(*rows, strict=True)
    arrays = [*(pa.array(n, pa.int64()) for n in numbers), *(pa.array(p, pa.list_(pa.int64())) for p in (at, other))]
    return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "other_id", "a", "b", "c", "d", "at", "other_at"])


def _passages(rows: list[tuple]) -> pa.RecordBatch:
    numbers = np.array([r[:-1] for r in rows], np.int64).T.copy()
    parts = pa.array([r[-1] for r in rows], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
    return pa.RecordBatch.from_arrays([*map(pa.array, numbers), parts], names=[*_COLUMNS, "equal_parts"])


def _seeds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen seeds of each row: hash, row and first word. In any window the smallest hash is chosen."""
    rows = words.rows()
    at = np.arange(len(rows)) - words.first[:-1][rows]
    hashes = runs(words.hashes, SEED_WORDS)
    inside = np.flatnonzero(rows[: len(hashes)] == rows[SEED_WORDS - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    hashes, rows, at = hashes[inside], rows[inside], at[inside]
    # The position decides between equal hashes, so that a repeated word doesn't choose every seed.
    keys = (hashes & ~np.uint64(0xFFFF)) | (mix(at.astype(np.uint64)) & np.uint64(0xFFFF))
    spread = np.full(len(keys) + WINDOW * (len(words.first) + 1), _NEVER)
    place = np.arange(len(keys)) + WINDOW * (rows + 1)
    spread[place] = keys
    least = np.lib.stride_tricks.sliding_window_view(spread, WINDOW).min(1)
    # Windows that reach over a text's end would choose by what they lack; a text shorter than one keeps its smallest.
    sizes = np.bincount(rows, minlength=len(words.first) - 1)
    full = np.zeros(len(least), bool)
    full[place[at <= np.maximum(0, sizes[rows] - WINDOW)]] = True
    least = np.r_[np.zeros(WINDOW - 1, np.uint64), np.where(full, least, 0)]
    most = np.lib.stride_tricks.sliding_window_view(np.r_[least, np.zeros(WINDOW, np.uint64)], WINDOW).max(1)
    chosen = np.flatnonzero(most[place] == keys)
    chosen = chosen[_new(hashes[chosen], rows[chosen], at[chosen])]
    return hashes[chosen], rows[chosen], at[chosen]


def _new(hashes: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which places don't repeat a hash from up to ``REPEAT`` words before in their row, as all but the first in a repeated phrase do."""
    order = np.lexsort((at, rows, hashes))
    again = (np.diff(hashes[order]) == 0) & (np.diff(rows[order]) == 0) & (np.diff(at[order]) <= REPEAT)
    new = np.ones(len(hashes), bool)
    new[order[1:][again]] = False
    return new


def _open_runs(words: Words, shared: pa.Array, known: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``length`` words that other documents may have too, and that no passage found so far holds: hash, row and first word.

    ``shared`` holds the places of each row's seeds that other documents have. Seeds
    well inside a run are chosen by its own words, so where one of them is in no other
    document, neither is the run. ``known`` holds the parts that are equal to another
    document's. All holders of a run there have its seeds, so each is matched with that document.
    """
    rows = words.rows()
    _, seed_rows, at = _seeds(words)
    alone = np.zeros(len(words.hashes) + WINDOW, np.int64)
    alone[words.first[:-1][seed_rows] + at] = 1
    places = shared.flatten().to_numpy().astype(np.int64)
    alone[np.repeat(words.first[:-1], shared.value_lengths().to_numpy()) + places] = 0
    before = np.r_[0, np.cumsum(alone)]
    stops, starts = (x.to_numpy() + words.first[:-1][known.value_parent_indices().to_numpy()] for x in known.flatten().flatten())
    covers = np.zeros(len(words.hashes) + 2, np.int64)
    np.add.at(covers, starts, 1)
    np.add.at(covers, stops - length + 1, -1)
    hashes = runs(words.hashes, length)
    inside = rows[: len(hashes)] == rows[length - 1 :] if len(hashes) else np.zeros(0, bool)
    start = np.flatnonzero(inside & (np.cumsum(covers)[: len(hashes)] == 0))
    low = start + WINDOW - 1
    high = np.maximum(low, start + length - SEED_WORDS - WINDOW + 2)
    start = start[before[high] == before[low]]
    start = start[_new(hashes[start], rows[start], start)]
    return hashes[start], rows[start], start - words.first[:-1][rows[start]]


def collinear_chains(at: np.ndarray, other: np.ndarray) -> dict[tuple[int, int, int, int], tuple[np.ndarray, np.ndarray]]:
    """Best chains of matches in order in both texts: word ranges ``a, b`` in one and ``c, d`` in the other.

    Each comes with the places of its matches in both texts, since a chain may lead over
    several passages with the documents' own words between them. A match that overlaps or
    touches the one before it on its diagonal is left out, as no word lies between them.

    Matches on one diagonal without a wide gap are joined first. A chain's score is its
    matched words less the cost of its gaps; the best predecessor of a match comes
    from a Fenwick tree of prefix maxima over the other text's positions.
    """
    if len(at) == 1:
        i, j = int(at[0]), int(other[0])
        return {(i, i + SEED_WORDS, j, j + SEED_WORDS): (at, other)}
    order = np.lexsort((at, other - at))
    at, other = at[order], other[order]
    new = np.r_[True, (np.diff(other - at) != 0) | (np.diff(at) > 2 * WINDOW)]
    heads = np.flatnonzero(new)
    apart = new | np.r_[True, np.diff(at) > SEED_WORDS]
    tails = np.r_[heads[1:], len(at)] - 1
    parts = np.c_[at[heads], at[tails] + SEED_WORDS, other[heads], other[tails] + SEED_WORDS]
    if len(parts) == 1:
        return {tuple(parts[0].tolist()): (at[apart], other[apart])}
    order = np.lexsort((parts[:, 2], parts[:, 0]))
    parts, heads, tails = parts[order], heads[order], tails[order]
    ends = np.unique(parts[:, 3])
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)
    waiting = sorted(range(len(parts)), key=lambda i: parts[i, 1])
    score, before = np.zeros(len(parts)), np.full(len(parts), -1)
    entered = 0
    for i, (a, b, c, _) in enumerate(parts.tolist()):
        while entered < len(waiting) and parts[waiting[entered], 1] <= a + SEED_WORDS - 1:
            k = waiting[entered]
            if k >= i:
                break
            value, place = (score[k] + GAP_COST * (parts[k, 1] + parts[k, 3]), k), int(np.searchsorted(ends, parts[k, 3])) + 1
            while place < len(tree):
                tree[place] = max(tree[place], value)
                place += place & -place
            entered += 1
        place, best = int(np.searchsorted(ends, c + SEED_WORDS - 1, "right")), (-np.inf, -1)
        while place:
            best = max(best, tree[place])
            place -= place & -place
        joined = best[0] - GAP_COST * (a + c)
        score[i] = b - a + max(0.0, joined)
        before[i] = best[1] if joined > 0 else -1
    chains, used = {}, np.zeros(len(parts), bool)
    for i in np.argsort(-score).tolist():
        if used[i]:
            continue
        joined = []
        while i >= 0 and not used[i]:
            used[i] = True
            joined.append(i)
            i = before[i]
        first, last = joined[-1], joined[0]
        matches = np.concatenate([np.arange(heads[k], tails[k] + 1) for k in joined[::-1]])
        matches = matches[apart[matches]]
        span = (int(parts[first, 0]), int(parts[last, 1]), int(parts[first, 2]), int(parts[last, 3]))
        chains[span] = at[matches], other[matches]
    return chains


def align(a: np.ndarray, b: np.ndarray, anchors: Iterable[tuple[int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Alignments around the anchors, each as its equal parts in order: start in both texts, and length.

    An alignment follows equal words both ways and steps over small edits; an anchor
    that an earlier one covers begins none.
    """
    done = -1
    for i, j in anchors:
        if i < done:
            continue
        (_, _, n), *right = _follow(a[i:], b[j:])
        (_, _, m), *left = _follow(a[:i][::-1], b[:j][::-1])
        parts = [(i - x - k, j - y - k, k) for x, y, k in left[::-1]]
        parts += [(i - m, j - m, m + n), *((i + x, j + y, k) for x, y, k in right)]
        done = parts[-1][0] + parts[-1][2]
        yield parts


def alike_parts(parts: list[tuple[int, int, int]], alike: float) -> Iterator[list[tuple[int, int, int]]]:
    """The alignment, split at its widest gaps until the share ``alike`` of each piece's words is equal."""
    waiting = [parts]
    while waiting:
        parts = waiting.pop()
        (i, j, _), (k, m, n) = parts[0], parts[-1]
        if sum(p[2] for p in parts) >= alike * (max(k - i, m - j) + n):
            yield parts
            continue
        gaps = [max(y[0] - x[0], y[1] - x[1]) - x[2] for x, y in zip(parts[:-1], parts[1:], strict=True)]
        middle = len(gaps) / 2
        widest = max(range(len(gaps)), key=lambda g: (gaps[g], -abs(g - middle))) + 1
        waiting += [parts[widest:], parts[:widest]]


def _follow(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """The equal parts of two texts from their beginnings, as far as only edits of a few words lie between them."""
    i = j = 0
    parts = []
    while True:
        n, step = min(len(a) - i, len(b) - j), 64
        run = 0
        while run < n:
            unlike = np.flatnonzero(a[i + run : i + min(n, run + step)] != b[j + run : j + min(n, run + step)])
            if len(unlike):
                run += int(unlike[0])
                break
            run = min(n, run + step)
            step *= 4
        parts.append((i, j, run))
        i, j = i + run, j + run
        edit = _edit(a[i : i + EDIT + 3].tolist(), b[j : j + EDIT + 3].tolist())
        if edit is None:
            return parts
        i, j = i + edit[0], j + edit[1]


def _edit(a: list[int], b: list[int]) -> tuple[int, int] | None:
    """The smallest edit after which three words are equal again."""
    threes: dict[tuple, list[int]] = {}
    for y in range(len(b) - 2):
        threes.setdefault(tuple(b[y : y + 3]), []).append(y)
    found = [(x, y) for x in range(len(a) - 2) for y in threes.get(tuple(a[x : x + 3]), ()) if x or y]
    return min(found, key=lambda e: (max(e), sum(e)), default=None)
