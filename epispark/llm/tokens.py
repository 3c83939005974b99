"""Vectorised word hashing of whole texts straight from Arrow buffers.

Texts are read as UTF-8 bytes in blocks of half a megabyte, so that memory is
bounded by the block or the longest single text, and no Python string is made
per word.  A word is a run of bytes other than space and \\t \\n \\v \\f \\r.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = np.arange(256)
_LOWERED[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least this many; a process keeps the longest tables it needed."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            _POWERS[i] = np.full(1 << max(19, int(size).bit_length()), base)
            _POWERS[i][0] = 1
            np.cumprod(_POWERS[i], out=_POWERS[i])
    return _POWERS[0], _POWERS[1]


@dataclass
class Block:
    """Some consecutive texts: their bytes, byte offsets, and the hash and bounds of every word."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    word_offsets: np.ndarray
    sums: np.ndarray
    scale: np.ndarray

    def words_of(self, i: int) -> np.ndarray:
        return self.hashes[self.word_offsets[i]:self.word_offsets[i + 1]]

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of every word; shorter words count whole."""
        cut = np.minimum(self.starts + size, self.ends)
        return mixed((self.sums[cut] - self.sums[self.starts]) * self.scale[self.starts] + np.uint64(size))

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes in each text."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def row_blocks(offsets: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive rows of at most this many bytes together, or one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield slice(first, last)
        first = last


def word_blocks(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts' words as 64-bit hashes; with ``lower``, A-Z count as a-z."""
    data, offsets = buffers(texts)
    codes = BYTE_CODES[_LOWERED] if lower else BYTE_CODES
    for rows in row_blocks(offsets, block_bytes):
        own = offsets[rows.start:rows.stop + 1]
        part, own = data[own[0]:own[-1]], own - own[0]
        inside = ~SPACE[part]
        before = np.zeros(len(part) + 1, bool)
        before[1:] = inside
        before[own] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(len(part) + 1, bool)
        after[:-1] = inside
        after[own] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        up, down = powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[:len(part)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * down[starts])
        yield Block(rows, part, own, starts, ends, hashes, np.searchsorted(starts, own), sums, down)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive words; of all words together when there are fewer."""
    if len(words) < width:
        width = len(words)
        if not width:
            return words
    n = len(words) - width + 1
    out = np.full(n, np.uint64(width))
    for j in range(width):
        out = out * _BASE + words[j:j + n]
    return mixed(out)


def contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the values are in a sorted array."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)] == values
