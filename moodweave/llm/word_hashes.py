"""Vectorised 64-bit hashes of words and word windows over batches of UTF-8 text.

Words are runs of bytes other than ``\\x20`` and ``\\x09-\\x0D``. All documents of
a batch are hashed together in numpy, in cache-sized blocks, so memory
stays bounded by the block or by the longest single document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, 2 * BLOCK_BYTES)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; a bijection."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def _sums(values: np.ndarray) -> np.ndarray:
    total = np.empty(len(values) + 1, np.uint64)
    total[0] = 0
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    return total


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into the bytes) for runs of rows of about a block each.

    Null texts count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of several texts; return the hashes and each text's first index into them."""
    if lower:
        data = _LOWER[data]
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:] & (edge | ~word[:-1]))
    ends = np.flatnonzero(word[:-1] & (edge | ~word[1:]))
    total = _sums(data)
    hashes = (total[ends] - total[starts]) * _power(_INVERSE, len(data) + 1)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each run of ``width`` consecutive words, at its first word; empty if there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = _sums(words)
    return mix((total[width:] - total[:n]) * _power(_INVERSE, n))
