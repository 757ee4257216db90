"""Whole texts as UTF-8 bytes in NumPy: word boundaries and hashes of many documents at once.

Spark hands each task Arrow batches of texts.  ``byte_blocks`` walks a batch in
blocks of whole documents, so memory stays at a few blocks beside the batch
(a single document is never cut).  A word is a run of bytes other than space
and the control characters 0x09-0x0D; A-Z count as a-z.

Hashes are 64-bit and depend on the bytes only, never on the position, the
task or the machine, so they can be joined across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_RANDOM = np.random.Generator(np.random.PCG64(20240501))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_VALUES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order and their low bits are as good as random."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


class RangeHashes:
    """Hashes of any byte ranges of one block, from one running sum."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n), out=self._sums[1:])
        self._back = _power_table(pow(_BASE, -1, 2**64), n + 1)

    def of(self, starts, ends) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair; starts and ends may be slices of equal length."""
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def byte_blocks(texts: pa.Array, lower: bool, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Walk an Arrow string array in blocks of whole documents.

    Yields ``(first, last, data, offsets)``: documents ``first`` to ``last - 1``
    have the bytes ``data[offsets[i]:offsets[i + 1]]``.  A null text has no bytes.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        block = data[offsets[first]:offsets[last]]
        yield first, last, _LOWER[block] if lower else block, offsets[first:last + 1] - offsets[first]
        first = last


class Words:
    """The words of a block: hashes in text order; document i has words ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = ~_SPACE[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        if len(data):
            edges = offsets[1:-1]
            edges = edges[(edges > 0) & (edges < len(data))]
            begins[edges] = inside[edges]
            ends[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.hashes = RangeHashes(data).of(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in text order, and each document's bounds in them.

    A document with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = words.counts
    out_counts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(out_counts)])
    n = len(words.hashes)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        rolled[:n - k] += words.hashes[k:] * _PLACE_VALUES[k]
    keep = np.zeros(n, dtype=bool)
    docs = np.repeat(np.arange(len(counts)), counts)
    keep[:] = np.arange(n) + size <= words.bounds[1:][docs]
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = words.bounds[:-1][short]
    for start, count in zip(first, counts[short], strict=True):
        places = _PLACE_VALUES[:count]
        rolled[start] = (words.hashes[start:start + count] * places).sum(dtype=np.uint64) + np.uint64(count)
    keep[first] = True
    return mix(rolled[keep]), bounds
