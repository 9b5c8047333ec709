"""Vectorised scanning of text columns inside Arrow batches.

A batch's texts lie back to back in one byte buffer.  The functions here
find words and lines in that buffer and hash any number of byte ranges at
once, without making a Python object per word.  A word is a run of bytes
other than the six ASCII white-space characters; a word never spans two
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_tables: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    if len(_tables["up"]) <= n:
        size = max(n, CHUNK_BYTES) + 1
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size + 1, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return _tables["up"], _tables["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> _HALF)) * _MIX
    return h ^ (h >> _HALF)


def per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted byte positions fall into each text."""
    return np.diff(np.searchsorted(positions, offsets))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each i; empty ranges give 0."""
    total = np.concatenate([np.zeros(1, np.float64 if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


@dataclass
class Texts:
    """Consecutive texts of a batch: rows ``lo`` to ``hi`` (exclusive) of the column."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(self.lo, self.hi, _LOWER[self.data], self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and the index of each text's first word (one more at the end)."""
        solid = ~_SPACE[self.data]
        begin, stop = solid.copy(), solid.copy()
        begin[1:] &= ~solid[:-1]
        stop[:-1] &= ~solid[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(solid))]
        begin[cuts] = solid[cuts]
        stop[cuts - 1] = solid[cuts - 1]
        start = np.flatnonzero(begin)
        return start, np.flatnonzero(stop) + 1, np.searchsorted(start, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of the lines between line feeds, and the index of each text's first line."""
        feeds = np.flatnonzero(self.data == 10)
        first = np.concatenate([[0], np.cumsum(per_text(feeds, self.offsets) + 1)])
        start = np.sort(np.concatenate([self.offsets[:-1], feeds + 1]))
        return start, np.sort(np.concatenate([self.offsets[1:], feeds])), first

    def ranges(self, start: np.ndarray, end: np.ndarray) -> Texts:
        """The bytes between each start and end as texts of their own."""
        offsets = np.concatenate([[0], np.cumsum(end - start)])
        at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
        return Texts(0, len(start), self.data[at], offsets)

    def hasher(self) -> Hasher:
        return Hasher(self.data)


class Hasher:
    """64-bit hashes of byte ranges of one buffer; equal bytes give equal hashes in every buffer and process."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(len(data))
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[1:len(data) + 1], out=self._total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._total[end] - self._total[start]) * self._down[start])


def chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a text column at text borders into pieces of about ``size`` bytes; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.binary()).cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1)
        hi = min(hi, len(column))
        yield Texts(lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def byte_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts as UTF-8 bytes; null texts are empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
