"""Words, word hashes and hashes of word windows, computed on whole Arrow text columns.

Texts are UTF-8, and every separator used here is one ASCII byte, so words can be found on the
raw bytes. Nothing runs per character or per word in Python: one table lookup gives the word
bytes, prefix sums of a polynomial hash modulo 2**64 give all word hashes, and a second one over
the words gives the hash of every window of any length in constant time each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at once; bounds the memory for a batch with very long texts.
CHUNK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def whitespace_words(lower: bool) -> np.ndarray:
    """Byte table for words between blanks, tabs and line breaks; 0 marks a separator."""
    table = np.arange(256, dtype=np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = 0
    if lower:
        table[0x41:0x5B] += 0x20
    # A zero byte in a text is part of a word; 0xFF never occurs in UTF-8 and stands for it.
    table[0] = 0xFF
    return table


def alphanumeric_words() -> np.ndarray:
    """Byte table for lower-cased runs of digits, letters and all non-ASCII characters."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    table[0x00:0x30] = table[0x3A:0x41] = table[0x5B:0x61] = table[0x7B:0x80] = 0
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES[0] = 0


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        return np.cumprod(p)
    return run(_BASE), run(_INVERSE)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    up, down = _powers(1 << max(12, int(n - 1).bit_length()))
    return up[:n], down[:n]


@dataclass
class Words:
    """Words of a column of texts: text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the ``n``-word windows starting at each word, and which of them lie within
        one text."""
        total = len(self.hashes)
        ok = np.zeros(total, dtype=bool)
        out = np.zeros(total, dtype=np.uint64)
        step = CHUNK_BYTES // 8
        for a in range(0, max(0, total - n + 1), step):
            b = min(a + step, total - n + 1)
            up, down = powers(b - a + n)
            sums = np.zeros(b - a + n, dtype=np.uint64)
            np.cumsum(self.hashes[a:b + n - 1] * up[:-1], out=sums[1:])
            out[a:b] = mix((sums[n:] - sums[:b - a]) * down[:b - a])
        lengths = np.diff(self.first)
        end = np.repeat(self.first[1:], lengths)
        ok[:] = np.arange(total) + n <= end
        return out, ok


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, table: np.ndarray) -> Words:
    """Words of each text under a byte table, as 64-bit hashes in text order."""
    raw, offsets = text_bytes(column)
    data = table[raw]
    inside = data != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    hashes = np.empty(len(starts), dtype=np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + CHUNK_BYTES)))
        lo, hi = starts[a], starts[b] if b < len(starts) else len(data)
        up, down = powers(hi - lo)
        at = starts[a:b] - lo
        hashes[a:b] = np.add.reduceat(_BYTE_VALUES[data[lo:hi]] * up, at) * down[at]
        a = b
    return Words(mix(hashes), first)


def text_slices(batches, column: str = "text", limit: int = 4 * CHUNK_BYTES):
    """Cut Arrow batches into pieces of about ``limit`` text bytes, so that memory follows the
    length of one text at most, not the number of rows in a batch."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def as_long(hashes: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit integers that Spark has."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))
