"""Vectorised hashing of words and windows over Arrow text columns.

A batch of texts is treated as one UTF-8 buffer with row boundaries. Words
are maximal runs of bytes of a given class. Words and windows of consecutive
words or bytes get 64-bit hashes with fixed constants, so they agree between
processes, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LEFT, _RIGHT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
_HALF = np.uint64(32)
# One random 64-bit value per byte value, the same in every process.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(
    1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII that is neither a digit nor a letter.
NOT_ALPHANUMERIC = np.array([c < 0x80 and not chr(c).isalnum() for c in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base`` to the power 0..n-1 modulo 2**64, kept for the process."""
    known = _powers[base]
    if len(known) < n:
        full = np.full(max(n, 2 * len(known)), base, np.uint64)
        full[0] = 1
        known = _powers[base] = np.multiply.accumulate(full)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> _HALF)) * _LEFT
    x = (x ^ (x >> _HALF)) * _LEFT
    return x ^ (x >> _HALF)


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One value for each ordered pair of values."""
    x = left * _LEFT + right * _RIGHT
    x ^= x >> _HALF
    x *= _RIGHT
    return x


def ranks(values: np.ndarray, length: int, known: int = 1) -> np.ndarray:
    """A value for every ``length`` consecutive symbols, by prefix doubling.

    ``values`` stand for ``known`` symbols each. The value of a window twice
    as long is that of the pair of values at its start and ``known`` later.
    """
    while known < length:
        step = min(known, length - known)
        if len(values) <= step:
            return np.empty(0, np.uint64)
        values = pair(values[:-step], values[step:])
        known += step
    return values


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 row offsets; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes, so that work arrays stay small; a longer row is one piece."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


@dataclass
class Words:
    """Byte span and hash of each word, and where each row's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool = False) -> Words:
    """Split each row at bytes of ``separators``; ``lower`` folds A-Z first."""
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # A row boundary also ends a word.
    begins, ends = offsets[:-1], offsets[1:]
    begins, ends = begins[begins < ends], ends[begins < ends] - 1
    first[begins], last[ends] = inside[begins], inside[ends]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * powers(len(data) + 1, _INVERSE)[starts])
    return Words(starts, stops, hashes, np.searchsorted(starts, offsets))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling widths."""
    done = 1
    while done < width and len(values):
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``start .. start + length - 1`` for every pair."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
