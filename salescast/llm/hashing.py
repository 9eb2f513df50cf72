"""Words of Arrow text columns as 64-bit hashes, whole batches at a time.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return.  Hashes depend on the bytes alone, so every task gives
the same word the same number and no dictionary has to be shared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20  # text handled at once; a longer single text is handled alone
CHUNK_ROWS = 1 << 12   # so that a row number and 52 bits of a hash fit one integer
HASH_BITS = np.uint64(52)
HASH_MASK = np.uint64((1 << 52) - 1)
SEPARATOR = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.full(max(n, 1024), _BASE)
        _powers[0] = 1
        _powers = np.cumprod(_powers)
    return _powers


@dataclass
class Words:
    """The words of consecutive texts, in order."""

    hash: np.ndarray     # uint64 per word
    row: np.ndarray      # text of each word, counted from the chunk's first
    start: np.ndarray    # byte range of each word in ``data``
    end: np.ndarray
    bounds: np.ndarray   # first word of each text, and the number of words
    data: np.ndarray     # the chunk's bytes
    offsets: np.ndarray  # byte range of each text

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words inside one text, and each run's first word."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        first = np.flatnonzero(self.row[:n] == self.row[k - 1:])
        total = np.zeros(n, np.uint64)
        for j in range(k):
            total += self.hash[j:j + n] * _PLACE[j]
        return mix(total[first]), first

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct runs of ``k`` words of each text, as sorted rows and 52-bit hashes.

        A text with fewer words, but some, has its whole word sequence as its one shingle.
        """
        hashes, first = self.windows(k)
        counts = self.counts
        short = np.flatnonzero((counts > 0) & (counts < k))
        total = counts[short].astype(np.uint64)
        for j in range(k - 1):
            held = counts[short] > j
            total[held] += self.hash[self.bounds[short[held]] + j] * _PLACE[j]
        rows = np.concatenate([self.row[first], short]).astype(np.uint64)
        packed = np.unique(rows << HASH_BITS | np.concatenate([hashes, mix(total)]) >> np.uint64(12))
        return (packed >> HASH_BITS).astype(np.int64), packed & HASH_MASK


def byte_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A text column as bytes and text bounds, a bounded number of bytes at a time, each with its first row.

    NULL texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts), row + CHUNK_ROWS)
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def text_chunks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """The words of a text column, chunk by chunk, each with its first row."""
    for row, data, offsets in byte_chunks(texts):
        yield row, split_words(data, offsets, lower)


def spread(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions inside all runs given by start and length, and the place of each in its run."""
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(start, length) + place, place


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of byte ranges, none of them empty; those of words equal ``Words.hash``."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    index, place = spread(start, length)
    value = (_LOWER if lower else _BYTE)[data[index]] * _powers_to(int(length.max()))[place]
    return mix(np.add.reduceat(value, np.cumsum(length) - length) + length.astype(np.uint64))


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SEPARATOR[data], out=inside[1:-1])
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (begins[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (begins[1:] | ~inside[2:])) + 1
    bounds = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(hash_spans(data, start, end, lower), row, start, end, bounds, data, offsets)
