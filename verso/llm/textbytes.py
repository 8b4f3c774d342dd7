"""Whole Arrow batches of text as one byte array: words, hashes of any span, lower case.

A batch's texts lie behind one another in one buffer, so numpy can find every word of every
text and hash it without a Python loop over rows. Hashes are 64-bit: a random value per
byte times a power of an odd base, summed. Prefix sums then give the hash of any span at
once, and equal bytes hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
MAX_BYTES = 2_000_000  # of text handled at once; a longer text is handled alone

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes inside words. UTF-8 bytes over 0x7F are word bytes in all, so no character is split.
LETTER = np.zeros(256, dtype=bool)
LETTER[0x61:0x7B] = LETTER[0x41:0x5B] = LETTER[0x80:] = True
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALNUM = np.zeros(256, dtype=bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x41:0x5B] = ALNUM[0x80:] = True

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    out = []
    for b in (BASE, pow(BASE, -1, 2**64)):
        p = np.full(n, b, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Sums:
    """Hashes of any spans of a row of 64-bit values."""

    def __init__(self, values: np.ndarray):
        power, self._inverse = _powers(1 << max(16, int(len(values)).bit_length()))
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * power[: len(values)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self._sums) - 1

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """uint64 sum for ``values[start:end]``, equal for equal spans; not mixed, length not included."""
        return (self._sums[end] - self._sums[start]) * self._inverse[start]


class Spans(Sums):
    """Hashes of any spans of a byte array."""

    def __init__(self, data: np.ndarray):
        super().__init__(_BYTE_VALUES[data])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """uint64 hash of ``data[start:end]`` for each pair."""
        return mix(self.span(start, end) + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def cuts(column: pa.Array, max_bytes: int = MAX_BYTES, max_rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """(first row, rows) of consecutive parts with about ``max_bytes`` of text in each."""
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64))
    at = 0
    while at < len(column):
        done = size[at - 1] if at else 0
        end = min(at + max_rows, max(at + 1, int(np.searchsorted(size, done + max_bytes, side="right"))))
        yield at, end - at
        at = end


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = MAX_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` of text in each."""
    for batch in batches:
        for start, rows in cuts(batch.column(column), max_bytes):
            yield batch.slice(start, rows)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts behind one another, offsets with one more entry than texts); null is empty."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    offsets = np.concatenate([np.zeros(1, dtype=np.int64), np.cumsum(lengths)])
    values = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    bounds = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset: values.offset + len(values) + 1]
    if len(column) == 0 or values.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), offsets
    data = np.frombuffer(values.buffers()[2], dtype=np.uint8)[bounds[0]: bounds[-1]]
    return data, offsets


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text) of every maximal run of bytes for which ``inside`` holds; none crosses texts."""
    if len(data) == 0:
        return (np.zeros(0, dtype=np.int64),) * 3
    word = inside[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate([[False], word[:-1]])
    start = np.flatnonzero(word & (~before | first[:-1]))
    after = np.concatenate([word[1:], [False]])
    end = np.flatnonzero(word & (~after | first[1:])) + 1
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def grams(word_hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of the first word) of every run of ``n`` words within one text."""
    if len(word_hashes) < n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    last = len(word_hashes) - n + 1
    h = np.full(last, n, dtype=np.uint64)
    for i in range(n):
        h = h * np.uint64(BASE) + word_hashes[i: last + i]
    whole = np.flatnonzero(text[:last] == text[n - 1:])
    return mix(h[whole]), whole
