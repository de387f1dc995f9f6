"""Vectorised word splitting and hashing of Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words are identified by a 64-bit polynomial hash that
is computed for a whole batch at once from prefix sums, so no Python loop runs
over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """Words of consecutive texts: hashes, byte ranges in ``data``, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


@lru_cache(maxsize=4)
def _powers(exponent_bits: int, inverse: bool) -> np.ndarray:
    base = _BASE_INVERSE if inverse else _BASE
    out = np.full(1 << exponent_bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    return _powers(max(16, int(n).bit_length()), inverse)[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of positions, equal for equal contents."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(len(values) + 1, inverse=True)[starts] + (ends - starts).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    out, span = values, 1
    while 2 * span <= width:
        out, span = np.minimum(out[:-span], out[span:]), 2 * span
    return np.minimum(out[: len(values) - width + 1], out[width - span :]) if width > span else out


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool, gaps: np.ndarray = SPACES) -> Words:
    """Words of the texts that lie in ``data`` between consecutive ``offsets``; ``gaps`` marks the bytes between words."""
    base, data = offsets[0], data[offsets[0] : offsets[-1]]
    offsets = (offsets - base).astype(np.int64)
    word = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word & np.r_[True, edge[1:-1] | ~word[:-1]]) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(word & np.r_[edge[1:-1] | ~word[1:], True]) + 1 if len(data) else starts
    if lower:
        data = _LOWER[data]
    return Words(range_hashes(BYTE_VALUES[data], starts, ends), starts, ends, np.searchsorted(starts, offsets), data)


def text_slices(column: pa.Array, lower: bool = False, gaps: np.ndarray = SPACES) -> Iterator[tuple[int, int, Words]]:
    """Split a text column a few megabytes at a time: (first row, end row, words); nulls count as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, "right")) - 1)
        yield at, to, split_words(data, offsets[at : to + 1], lower, gaps)
        at = to
