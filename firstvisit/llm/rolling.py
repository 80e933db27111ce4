"""Vectorised hashing of words and byte windows over the text buffers of Arrow batches.

A text column arrives in a task as one byte buffer with offsets. The functions
here hash every word, or every window of a fixed length, of many texts at once
from one running polynomial sum, so no Python loop touches single words.
Texts are handled in groups of about ``CHUNK_BYTES``, which bounds memory by
the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

# All ASCII characters but letters and digits.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[:128] = True
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (index of first text, bytes, offsets) for groups of whole texts; a null text is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    # Workers stay after their tasks; the executor's other tasks need what they don't use.
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, ``size`` of each."""
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the base and of its inverse, cached by power of two."""
    return _powers(1 << max(size, CHUNK_BYTES + 1).bit_length())


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def running_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial sums of the bytes, one longer than ``data``; ``fold_case`` lower-cases A-Z."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    terms *= powers(len(data) + 1)[0][: len(data)]
    np.cumsum(terms, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end), equal for equal bytes wherever they stand."""
    values = sums[ends] - sums[starts]
    values *= powers(len(sums))[1][starts]
    return mix(values)


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every window of ``length`` bytes."""
    count = max(len(sums) - length, 0)
    values = sums[length:] - sums[:count]
    values *= powers(len(sums))[1][:count]
    return mix(values)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run of bytes that are no separators), and each text's first word's index."""
    solid = ~separators[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = offsets[1:-1]
    inner = edges[(edges > 0) & (edges < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def words_of(data: np.ndarray, offsets: np.ndarray, stem_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, lower-cased and without punctuation, and each text's first word's index.

    With ``stem_bytes``, words that begin with the same so many bytes are the same.
    """
    starts, ends, firsts = word_spans(data, offsets, PUNCTUATION)
    if stem_bytes:
        ends = np.minimum(ends, starts + stem_bytes)
    return span_hashes(running_sums(data, fold_case=True), starts, ends), firsts


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbouring values."""
    lowest, covered = values, 1
    while covered * 2 <= width:
        lowest = np.minimum(lowest[:-covered], lowest[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(lowest[: len(lowest) - rest], lowest[rest:]) if rest else lowest
