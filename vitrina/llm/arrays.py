"""Whole Arrow text columns as numpy byte arrays: words, hashes and windows without a loop over characters.

A batch is cut into blocks of whole documents, so memory follows the block size
and the longest document, never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Block(NamedTuple):
    """Documents ``first`` to ``first + len(starts)`` of a batch; document i is ``data[starts[i]:ends[i]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """One entry per word: its document within the block, its byte range and a 64-bit hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words as runs of anything but white space, and as runs of digits, letters and non-ASCII characters.
SPACED_WORDS = ~byte_set((0x20, 0x20), (0x09, 0x0D))
LETTER_WORDS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of at most ``limit`` bytes, or one longer document. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    values = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(last, first + 1))
        low = offsets[first]
        yield Block(first, values[low:offsets[last]], offsets[first:last] - low, offsets[first + 1:last + 1] - low)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit of the input."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        values = np.full(n, base, np.uint64)
        values[0] = 1
        out.append(np.multiply.accumulate(values))
    return out[0], out[1]


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if fold:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


class RangeHash:
    """Hashes any byte range of ``data`` in constant time; ``fold`` treats A-Z as a-z."""

    def __init__(self, data: np.ndarray, fold: bool = False):
        size = 1 << max(21, int(len(data) + 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(fold)[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def words(block: Block, kind: np.ndarray, fold: bool = True) -> Words:
    """The words of a block: longest runs of bytes in ``kind``; none spans two documents."""
    inside = kind[block.data]
    begin, finish = inside.copy(), inside.copy()
    if len(inside):
        begin[1:] &= ~inside[:-1]
        finish[:-1] &= ~inside[1:]
        full = block.ends > block.starts
        begin[block.starts[full]] = inside[block.starts[full]]
        finish[block.ends[full] - 1] = inside[block.ends[full] - 1]
    start, end = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    doc = np.searchsorted(block.starts, start, "right") - 1
    return Words(doc, start, end, RangeHash(block.data, fold)(start, end))


def word_windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words within one document."""
    n = len(found.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * _STEP + found.hash[k:k + n]
    first = np.flatnonzero(found.doc[:n] == found.doc[size - 1:])
    return first, mix(total[first])


def ragged(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given lengths laid end to end: each element's group and its place within it."""
    lengths = np.asarray(lengths, np.int64)
    group = np.repeat(np.arange(len(lengths)), lengths)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
