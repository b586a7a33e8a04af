"""Words of Arrow text columns, found and hashed with numpy over the column's own bytes.

A word is a run of UTF-8 bytes of one class, so no text is decoded. ``A-Z`` is
lower-cased; other letters stay as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)
#: Everything but ASCII white space.
VISIBLE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

PIECE_BYTES = 4_000_000
_RUN = 1 << 20
_PRIME = 0x9E3779B97F4A7C15


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about 4 MB of text; a longer text makes a batch of its own."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its rows' offsets into them; a null reads as an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


class Words:
    """The words of a text column, in order: byte spans, hashes and each row's range of words."""

    def __init__(self, column: pa.Array, letters: np.ndarray = ALPHANUMERIC):
        self.data, offsets = text_bytes(column)
        low, high = int(offsets[0]), int(offsets[-1])
        inside = letters[self.data[low:high]]
        edges = np.unique(offsets - low)
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        before[edges[edges < high - low]] = False
        self.starts = np.flatnonzero(inside & ~before) + low
        before[:-1] = inside[1:]
        before[edges[edges > 0] - 1] = False
        self.ends = np.flatnonzero(inside & ~before) + low + 1
        #: Row i has the words first[i] to first[i + 1].
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = _hashes(self.data, self.starts, self.ends)

    def text(self, i: int) -> bytes:
        """Word i, lower-cased."""
        return LOWER[self.data[self.starts[i] : self.ends[i]]].tobytes()

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on; the array is shorter by ``length - 1``."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_PRIME) + words[i : i + n]
    return mix(total)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the prime and of its inverse modulo 2^64."""
    inverse = pow(_PRIME, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(_RUN, p, np.uint64)], dtype=np.uint64) for p in (_PRIME, inverse))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of the words, from running sums over about a million bytes at a time."""
    powers, inverses = _powers()
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = int(np.searchsorted(ends, low + _RUN, "right"))
        if j <= i:  # one word longer than the run
            digest = hashlib.blake2b(LOWER[data[low : ends[i]]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        codes = LOWER[data[low : ends[j - 1]]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * inverses[s])
        i = j
    return out
