"""A log-frequency Bloom filter: rough counts of many keys in about two bytes each."""

from __future__ import annotations

import math

import numpy as np

from tabreg.llm.words import mixed

#: Counts are rounded down to powers of two and the numbers half-way between them.
LEVELS = np.array(sorted({2**i for i in range(41)} | {3 * 2**i for i in range(40)}), dtype=np.int64)
_STEP = 0x9FB21C651E98DF25


class CountFilter:
    """Holds a key once for every level up to its count; a lookup asks level by level until one is missing.

    Counts come back rounded down to a level. The filter is as large as its keys need, so none is left
    out. A missing level is taken as present once in ``2**n_hashes`` times.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, n_hashes: int = 12) -> None:
        keys, counts = keys[counts > 0], counts[counts > 0]
        top = np.searchsorted(LEVELS, counts, side="right")
        self._n_hashes = n_hashes
        self._size = np.uint64(max(64, math.ceil(top.sum() * n_hashes / math.log(2))))
        bits = np.zeros(int(self._size), dtype=bool)
        for level in range(int(top.max(initial=0))):
            first, step = _walk(keys[top > level], level)
            for number in range(n_hashes):
                bits[(first + np.uint64(number) * step) % self._size] = True
        self._bits = np.packbits(bits)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The rounded count of each key, 0 for one that was never added."""
        found, left = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
        for level, count in enumerate(LEVELS):
            first, step = _walk(keys[left], level)
            for number in range(self._n_hashes):
                place = ((first + np.uint64(number) * step) % self._size).astype(np.int64)
                kept = (self._bits[place >> 3] >> (7 - (place & 7))) & 1 == 1
                left, first, step = left[kept], first[kept], step[kept]
            if not len(left):
                break
            found[left] = count
        return found


def _walk(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First place and step from one place to the next, for each key at a level."""
    first = mixed(keys + np.uint64((level + 1) * _STEP % 2**64))
    return first, mixed(first) | np.uint64(1)
