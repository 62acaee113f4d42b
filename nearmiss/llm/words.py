"""Words of whole text columns, found with array operations on the UTF-8 bytes.

An Arrow text column keeps its rows in one byte buffer. ``blocks`` cuts that
buffer into runs of whole rows, and ``Block`` finds every word of a run at
once: where it starts and ends, its row, and a 64-bit code of its bytes.
Operators build shingles, n-grams and line counts from those arrays, so no
Python statement runs once per word.

A null text has no bytes and therefore no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_SPACE = ~_IS_SPACE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every bit depends on every other."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class Block:
    """The words of a run of rows.

    ``offsets`` has the byte position where each row starts, and the end of the
    last; ``start``, ``end`` and ``row`` describe each word, in text order.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE):
        self.first, self.data, self.offsets = first, data, offsets
        self.n_rows = len(offsets) - 1
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = word_bytes[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        opens = inside & ~before
        closes = before & ~inside
        edges = offsets[1:-1]
        joined = edges[inside[edges] & before[edges]]
        opens[joined] = closes[joined] = True
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes)
        self.bounds = np.searchsorted(self.start, offsets)
        self.row = np.repeat(np.arange(self.n_rows), np.diff(self.bounds))

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _POWERS.upto(len(sums))[0][:-1], out=sums[1:])
        return sums

    def span_codes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit code of the bytes in each span ``[start, end)``; equal bytes have equal codes."""
        return mix((self._sums[end] - self._sums[start]) * _POWERS.upto(len(self._sums))[1][start])

    @cached_property
    def code(self) -> np.ndarray:
        return self.span_codes(self.start, self.end)

    def count(self, rows: np.ndarray) -> np.ndarray:
        """How often each row number occurs in ``rows``."""
        return np.bincount(rows, minlength=self.n_rows)

    def row_of(self, at: np.ndarray) -> np.ndarray:
        """Row of each byte position."""
        return np.searchsorted(self.offsets, at, side="right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and code of every run of ``size`` consecutive words of one row."""
        n = len(self.code) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        codes = np.zeros(n, np.uint64)
        for k in range(size):
            codes = codes * _BASE + self.code[k : k + n]
        at = np.flatnonzero(self.row[:n] == self.row[size - 1 :])
        return at, mix(codes[at])

    def code_points(self) -> np.ndarray:
        """Code points before each byte of the block; subtract a row's start to get its offsets."""
        counts = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=counts[1:])
        return counts


def blocks(
    texts: pa.Array, *, lower: bool = False, word_bytes: np.ndarray = NOT_SPACE, limit: int = BLOCK_BYTES
) -> Iterator[Block]:
    """Cut a text column into blocks of whole rows, of about ``limit`` bytes each.

    A row longer than ``limit`` makes a block of its own. ``lower`` turns A-Z
    into a-z first; ``word_bytes`` marks the byte values that words consist of.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), len(texts))
        part = data[offsets[low] : offsets[high]]
        yield Block(low, LOWER[part] if lower else part, offsets[low : high + 1] - offsets[low], word_bytes)
        low = high
