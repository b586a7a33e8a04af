"""Pack tokenized documents into training sequences of fixed length with as little padding as possible.

How to fill sequences is planned on the counts of the piece lengths alone, of which
there are at most as many as a sequence has tokens. Lengths that exactly complete a
sequence, singly, in pairs or in triples, are looked up by their sum and used up as
far as their counts go; best fit places the rest. The plan is then dealt to the pieces.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lakehouse.llm.tables import written
from commerce_lakehouse.llm.words import small_batches

#: The split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0
_PIECES_PER_BUCKET = 100_000


@cache
def encoding(ranks_file: str):
    """The byte-level BPE of a rank file, with the added tokens of the tokenizer file (``.json``) beside it, if there is one."""
    import tiktoken

    tokenizer_file = f"{os.path.splitext(ranks_file)[0]}.json"
    added = {}
    if os.path.exists(tokenizer_file):
        with open(tokenizer_file, encoding="utf-8") as tokenizer:
            added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


#: The split pattern can't backtrack through runs of blanks that are far longer than this.
LONG_RUN = 100_000
BLANK = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """The text's ids. Very long runs of blanks are taken out of it first and encoded as the piece that the pattern makes of them.

    That piece leaves out the run's last blank, which may belong to the next word, unless the text ends there or an added token follows.
    """
    encoder, found, start = encoding(ranks_file), [], 0
    for run in re.finditer(f"{BLANK}{{{LONG_RUN},}}", text) if len(text) >= LONG_RUN else ():
        alone = run.end() == len(text) or text.startswith(tuple(encoder.special_tokens_set), run.end())
        stop = run.end() if alone else run.end() - 1
        found += [encoder.encode_to_numpy(text[start : run.start()], allowed_special="all"), encoder._encode_single_piece(text[run.start() : stop])]
        start = stop
    return np.concatenate([*found, encoder.encode_to_numpy(text[start:], allowed_special="all")])


def token_pieces(documents: DataFrame, size: int, ranks_file: str) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and an end id, cut where longer than ``size``.

    All pieces of a longer document are full but the first. A null text is empty.
    The checksum is over the piece's ids as little-endian 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(token_ids(text.as_py() or "", ranks_file), END).astype("<u4")
                stops = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    start = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class LengthPlan:
    """Sequences as patterns of lengths, each with the number of times it is used."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size = size
        self.left = np.zeros(size + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.patterns: list[tuple[tuple[int, ...], int]] = []
        self._fill_exactly()
        self._best_fit()

    def _fill_exactly(self) -> None:
        for longest in range(self.size, 0, -1):
            while self.left[longest]:
                self.left[longest] -= 1  # so that a complement doesn't count this piece
                rest = self._complement(self.size - longest)
                self.left[longest] += 1
                if rest is None:
                    break
                self._use((longest, *rest))

    def _use(self, pattern: tuple[int, ...]) -> None:
        """Take the pattern as often as the counts of its lengths allow."""
        need = {length: pattern.count(length) for length in pattern}
        times = int(min(self.left[length] // n for length, n in need.items()))
        for length, n in need.items():
            self.left[length] -= times * n
        self.patterns.append((pattern, times))

    def _complement(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths in stock that sum to the gap, the longest first."""
        if gap == 0:
            return ()
        if self.left[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        stock = np.flatnonzero(self.left[:gap])[::-1]
        has = self.left > 0
        for first in stock[stock * 3 >= gap]:
            self.left[first] -= 1
            pair = self._pair(gap - first, has)
            self.left[first] += 1
            if pair:
                return (int(first), *pair)
        return None

    def _pair(self, total: int, has: np.ndarray | None = None) -> tuple[int, int] | None:
        has = self.left > 0 if has is None else has
        both = np.flatnonzero(has[1:total] & has[1:total][::-1]) + 1
        for one in both[both * 2 >= total]:
            other = total - one
            if self.left[one] > (one == other) and self.left[other] > 0:
                return int(one), int(other)
        return None

    def _best_fit(self) -> None:
        """Longest first, each into the sequence with the smallest gap that takes it."""
        gaps: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
        for length in range(self.size, 0, -1):
            n = int(self.left[length])
            while n:
                gap = min((g for g in gaps if g >= length), default=None)
                if gap is None:
                    each = self.size // length
                    times, pattern = (n // each, (length,) * each) if n >= each else (1, (length,) * n)
                    n -= times * len(pattern)
                    gaps[self.size - length * len(pattern)].append((pattern, times))
                    continue
                pattern, times = gaps[gap].pop()
                used = min(n, times)
                if times > used:
                    gaps[gap].append((pattern, times - used))
                gaps[gap - length].append(((*pattern, length), used))
                n -= used
                if not gaps[gap]:
                    del gaps[gap]
        self.left[:] = 0
        self.patterns += [x for some in gaps.values() for x in some]

    def slots(self) -> dict[str, np.ndarray]:
        """Runs of places for pieces of a length: the pieces' first rank, the first sequence and the offset in it."""
        taken, sequence, rows = defaultdict(int), 0, []
        for pattern, times in self.patterns:
            offset = 0
            for length in pattern:
                rows.append((length, taken[length], sequence, offset))
                taken[length] += times
                offset += length
            sequence += times
        rows.sort()
        return dict(zip(("length", "rank", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 4).T, strict=True))


def pack(documents: DataFrame, size: int = 2048, ranks_file: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every document.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in
    its sequence; sequences have no gaps before their end. ``ranks_file`` defaults to
    the 50k byte-level BPE in the folder that ``TOKENIZER_DIR`` names.

    Pieces of a length are numbered within hashed buckets, so a length that a third of
    all pieces share is numbered by many tasks.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = written(token_pieces(documents, size, ranks_file))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = LengthPlan(counts, size).slots()
    buckets = 1 + sum(counts.values()) // _PIECES_PER_BUCKET
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = dealt.groupBy("length", "bucket").count().select(
        "length", "bucket",
        (F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before"),
    )
    own = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("own", own).join(before, ["length", "bucket"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own")).alias("rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (slots["length"] << 48) + slots["rank"]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, "right") - 1
            sequence = slots["sequence"][slot] + rank - slots["rank"][slot]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(slots["offset"][slot])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
