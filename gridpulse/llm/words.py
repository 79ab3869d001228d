"""Words of many texts at once, as 64-bit hashes.

Texts are taken as one run of UTF-8 bytes. Word bounds and hashes come from
array operations over that run, not from a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Texts worked on together, in bytes; a longer text is worked on alone.
GROUP_BYTES = 2 << 20
# Bytes hashed with one table of powers.
_SPAN = 1 << 19

LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[0x30:0x3A] = True
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[*range(0x09, 0x0E), 0x20]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base)
    steps[:1] = 1
    return np.cumprod(steps)


_power_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """First ``n`` powers of the hash's base, and of its inverse modulo 2**64."""
    size = max(_SPAN, 1 << (n - 1).bit_length())
    if size not in _power_tables:
        tables = _powers(_BASE, size + 1), _powers(_INVERSE, size + 1)
        if size > _SPAN:
            return tables
        _power_tables[size] = tables
    return _power_tables[size]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64 (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_groups(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds of each text in them) of groups of texts; null as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + GROUP_BYTES, "right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def find_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the place of each text's first word.

    ``is_word`` tells the bytes of words. Words longer than ``longest`` bytes
    are cut into parts. The last array has one element more than texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    start = inside[1:] & ~inside[:-1]
    end = inside[:-1] & ~inside[1:]
    edge = bounds[1:-1]
    edge = edge[inside[edge] & inside[edge + 1]]
    start[edge] = end[edge] = True
    starts, ends = np.flatnonzero(start), np.flatnonzero(end)
    if longest and len(starts) and (ends - starts).max() > longest:
        parts = -((starts - ends) // longest)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends = np.repeat(starts, parts) + nth * longest, np.repeat(ends, parts)
        ends = np.minimum(starts + longest, ends)
    return starts, ends, np.searchsorted(starts, bounds)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """64-bit hash of each word; equal after ``fold`` of its bytes, equal hash."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _SPAN, "right")))
        high = ends[last - 1]
        power, inverse = power_tables(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((fold[data[low:high]].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[e] - sums[s]) * inverse[s]
        first = last
    return mixed(out)
