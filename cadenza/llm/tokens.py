"""Words of many texts at once, as NumPy arrays.

The texts of an Arrow column lie in one buffer of UTF-8 bytes. Everything here
works on that buffer, so a word costs a few array steps and never becomes a
Python object. ``slices`` cuts a batch so that the arrays stay small whatever
the batch holds; only a single very long text makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 512 << 10
# Odd multipliers of the rolling hashes and of the final mix.
CHAR_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def byte_table(separators: bytes, fold_case: bool) -> np.ndarray:
    """A value for each byte: 0 for separators, equal values for A-Z and a-z if
    ``fold_case``, otherwise a random 64-bit number."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


WHITE_SPACE = b"\t\n\v\f\r "


@dataclass
class Words:
    """Words of a slice: ``start`` and ``end`` are offsets in ``data``; the words
    of text ``i`` are those from ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    name: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(row, next_row, data, bounds)``: the bytes of consecutive texts, and where
    each begins. Null texts have no bytes."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(b: int) -> np.ndarray:
        p = np.full(size, b, np.uint64)
        p[0] = 1
        return np.multiply.accumulate(p)

    return run(base), run(pow(base, -1, 1 << 64))


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, at least ``size`` of each."""
    return _powers(base, max(1 << 16, 1 << (size - 1).bit_length() if size > 1 else 1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[1])
    return x ^ (x >> np.uint64(31))


def spans(values: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit name for each range of ``values``; equal ranges have equal names."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Words:
    """The maximal runs of bytes that ``table`` gives a value, and their names."""
    values = table[data]
    inside = values != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edge = bounds[:-1][np.diff(bounds) > 0]
    opens[edge] = inside[edge]
    edge = edge[edge > 0] - 1
    closes[edge] = inside[edge]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds), spans(values, CHAR_BASE, start, end))


def runs(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` words within one text: index of its first word, and its name."""
    last = np.repeat(found.first[1:], np.diff(found.first)) - size
    start = np.flatnonzero(np.arange(len(found.start)) <= last)
    return start, spans(found.name, WORD_BASE, start, start + size)
