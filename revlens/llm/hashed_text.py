"""Words and word shingles of Arrow text columns as 64-bit hashes, without a Python loop over words.

A word is a run of UTF-8 bytes other than ASCII white space (space, tab to carriage
return); A-Z count as a-z.  The bytes of many texts are hashed together in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Texts are hashed in slices of about this size, so memory doesn't follow the batch size."""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _odd(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = _odd(256, 11)[_LOWER]
_PLACE = _odd(1 << 12, 23)


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row bounds) of consecutive rows; null is the empty text.  A longer text is a slice of its own."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
        yield low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def word_hashes(data: np.ndarray, bounds: np.ndarray, signs: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, its first byte, and for each row the number of words before it, with the total last).

    Without ``signs``, ASCII characters other than letters and digits part words as white space does.
    """
    global _PLACE
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~(_SPACE if signs else _SIGN)[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(bounds), np.int64)
    if lengths.max() > len(_PLACE):
        _PLACE = _odd(2 * int(lengths.max()), 23)
    at = np.flatnonzero(inside)
    value = _BYTE[data[at]] * _PLACE[at - np.repeat(starts, lengths)]
    sums = np.add.reduceat(value, np.cumsum(lengths) - lengths)
    return mix(sums + lengths.astype(np.uint64)), starts, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words of one text; of a shorter text, its whole sequence as one; none without words."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k, factor in enumerate(_odd(width, 37)):
        total += words[k : len(words) - width + 1 + k] * factor
    return mix(total)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct shingle hashes."""
    for _, data, bounds in slices(column):
        words, _, before = word_hashes(data, bounds)
        for low, high in zip(before[:-1], before[1:]):
            yield np.unique(shingle_hashes(words[low:high], width))
