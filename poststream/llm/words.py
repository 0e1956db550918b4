"""Words of whole Arrow text columns and their 64-bit hashes, in numpy.

A block of texts is handled as one byte buffer: word borders come from one
table lookup per byte, and the hash of any byte span from one prefix sum, so
no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; it bounds a task's memory, not a text's length.
BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
_ROW_STEP = np.uint64(0xA0761D6478BD642F)
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2 ** 64."""
    if len(_powers[base]) < count:
        row = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        row[0] = 1
        _powers[base] = np.cumprod(row, dtype=np.uint64)
    return _powers[base][:count]


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES_NO_CASE = _CODES.copy()
_CODES_NO_CASE[65:91] = _CODES[97:123]


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, or list items; a longer row stands alone."""
    values = batch.column(column)
    lengths = pc.fill_null(pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    start, done = 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


class TextBlock:
    """The bytes of a block of texts with the borders of rows and words (null: empty text).

    A word is a run of bytes other than ASCII white space.  ``row``, ``start``
    and ``end`` hold one entry per word, in text order.
    """

    def __init__(self, texts: pa.Array, ignore_case: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        self.rows = len(texts)
        borders = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + self.rows + 1]
        self.borders = borders - borders[0]
        size = int(self.borders[-1])
        self.data = np.frombuffer(data, np.uint8, size, int(borders[0])) if size else np.zeros(0, np.uint8)
        self._codes = _CODES_NO_CASE if ignore_case else _CODES
        self._prefix: np.ndarray | None = None
        self.start, self.end = self._runs(~_SPACE[self.data])
        self.row = np.searchsorted(self.borders, self.start, "right") - 1

    def _runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of true bytes that stays in one row."""
        filled = np.diff(self.borders) > 0
        first, last = self.borders[:-1][filled], self.borders[1:][filled] - 1
        begin, final = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        final[:-1] &= ~inside[1:]
        begin[first], final[last] = inside[first], inside[last]
        return np.flatnonzero(begin), np.flatnonzero(final) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each non-empty line."""
        return self._runs(self.data != 10)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One 64-bit hash per byte span, equal for equal bytes."""
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(self._codes[self.data] * _power(_BASE, len(self.data)), out=self._prefix[1:])
        shift = _power(pow(_BASE, -1, 1 << 64), len(self.data) + 1)[start]
        return mix((self._prefix[end] - self._prefix[start]) * shift + (end - start).astype(np.uint64))

    def by_row(self, row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Hashes that are equal only within the same row."""
        return mix(hashes + row.astype(np.uint64) * _ROW_STEP)

    def count(self, row: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Entries (or the sum of their weights) per row, as whole numbers."""
        return np.bincount(row, weights, self.rows).astype(np.int64)


def extend(grams: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Roll hashes of runs of ``size - 1`` words on to runs of ``size`` words.

    Entry i covers words i to i + size - 1; ``grams`` starts as the word hashes.
    """
    return grams[: len(words) - size + 1] * _WORD_STEP + words[size - 1 :]
