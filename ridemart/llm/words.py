"""Words of whole texts as numpy arrays: offsets, 64-bit hashes and n-gram hashes.

A word is a maximal run of bytes other than the ASCII blanks (space and
0x09-0x0D), so it never splits a UTF-8 character and non-ASCII blanks belong to
words.  Hashes depend on a word's bytes alone, not on the process, the batch or
the machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
CHUNK_BYTES = 1 << 20


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_table(base: int, n: int) -> np.ndarray:
    """Powers 0..n-1 of an odd base modulo 2**64, from a table of rounded-up size."""
    return _powers(base, 1 << max(16, int(n - 1).bit_length()))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(32))


def range_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for many ranges, each in constant time."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_table(base, n), out=sums[1:])
    inverse = _power_table(pow(base, -1, 1 << 64), n + 1)
    return (sums[end] - sums[start]) * inverse[start]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and each text's bounds; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_chunks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of about max_bytes of text, so that arrays per byte stay small.

    A row is never split; one whose text is longer makes a batch of its own.
    """
    for batch in batches:
        if not len(batch):
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths + 1, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


class Words:
    """All words of a column of texts.

    start, end: byte bounds of each word in data.  first[i]:first[i + 1] are the
    words of text i.  row: each word's text.
    """

    def __init__(self, column: pa.Array, lower_ascii: bool = False):
        data, bounds = text_bytes(column)
        if lower_ascii:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        solid = np.zeros(len(data) + 1, bool)
        solid[:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        ends = np.zeros(len(data) + 1, bool)
        ends[1:] = solid[:-1] & ~solid[1:]
        inner = bounds[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        cut = inner[solid[inner] & solid[inner - 1]]  # two texts that touch without a blank
        begins[cut] = True
        ends[cut] = True
        self.data = data
        self.bounds = bounds
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends)
        self.first = np.searchsorted(self.start, bounds)
        self.count = np.diff(self.first)
        self._hash = None

    def __len__(self) -> int:
        return len(self.start)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.count)), self.count)

    @property
    def hash(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if self._hash is None:
            raw = range_hash(self.data.astype(np.uint64) + np.uint64(1), self.start, self.end, BYTE_BASE)
            self._hash = mix(raw)
        return self._hash

    def ngrams(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; only meaningful where has_ngram(n) holds."""
        return ngrams(self.hash, n)

    def has_ngram(self, n: int) -> np.ndarray:
        """Whether n words of the same text start at each word."""
        return np.arange(len(self)) + n <= np.repeat(self.first[1:], self.count)

    def text(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of values[i : i + n] for every i; past the end the range is cut short."""
    at = np.arange(len(values))
    return mix(range_hash(values, at, np.minimum(at + n, len(values)), WORD_BASE) + np.uint64(n))


def sums_by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of values[first[i]:first[i + 1]] for every i, also where the range is empty."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
