"""Vectorised hashing of the words and word shingles of Arrow text columns.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A word's hash is a
polynomial over its bytes modulo 2**64, read from one running sum per block of texts, so the
cost per byte is a few vector operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in blocks of about this many bytes (a longer text is a block of its own).
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# One odd 64-bit multiplier per word position of a shingle, from a fixed seed.
_PLACES = np.random.default_rng(11).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)[_LOWER]
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data, offsets if len(offsets) else np.zeros(1, np.int64)


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges whose texts hold about ``size`` bytes."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, min(end, n)
        row = min(end, n)


def small_batches(batches: Iterator[pa.RecordBatch], text_index: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BLOCK_BYTES`` of text, so that what a task makes of one takes little memory."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text_index))
        for low, high in blocks(offsets):
            yield batch.slice(low, high - low)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block of texts, and how many words each text has before it.

    ``offsets`` are the block's row offsets into ``data``.
    """
    base = offsets[0]
    text, starts = data[base : offsets[-1]], offsets - base
    counts = np.zeros(len(offsets), dtype=np.int64)
    if not len(text):
        return np.zeros(0, dtype=np.uint64), counts
    powers, inverses = power_tables(len(text) + 1)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[text] * powers[: len(text)], out=sums[1:])
    inside = ~_SPACE[text]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(text))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts[:] = np.searchsorted(begin, starts)
    return mix((sums[end] - sums[begin]) * inverses[begin] + (end - begin).astype(np.uint64)), counts


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 63-bit hashes of its runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    data, offsets = text_bytes(column)
    for low, high in blocks(offsets):
        words, counts = word_hashes(data, offsets[low : high + 1])
        n = max(0, len(words) - width + 1)
        runs = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            runs += words[k : k + n] * _PLACES[k]
        runs = (mix(runs) >> np.uint64(1)).view(np.int64)
        for a, b in zip(counts[:-1], counts[1:]):
            if b - a >= width:
                own = np.sort(runs[a : b - width + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                whole = (words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)
                yield (mix(whole) >> np.uint64(1)).view(np.int64)
            else:
                yield np.zeros(0, dtype=np.int64)
