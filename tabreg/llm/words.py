"""Word and n-gram hashes of whole Arrow batches, computed with NumPy.

A word is a run of bytes other than space and U+0009 to U+000D. Every word gets a 64-bit
polynomial hash of its bytes, and every n-gram a 64-bit Rabin-Karp hash of its words, so a
task handles millions of words without a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_GRAM_BASE = 0xD6E8FEB86659FD93
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

#: Texts are hashed in pieces of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 4 << 20
#: Hashing takes some ten numbers for each byte, so a piece is hashed in parts of about this many bytes.
_HASHED_BYTES = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_WORD_BASE), -1, 1 << 64))
            for name, base in (("up", _WORD_BASE), ("down", inverse)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


class Words:
    """The words of some texts: hashes in reading order, and each text's first word.

    ``first[i]:first[i + 1]`` are the positions of text ``i``'s words in ``hashes``.
    """

    def __init__(self, hashes: np.ndarray, first: np.ndarray) -> None:
        self.hashes = hashes
        self.first = first

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text number and first word (within its text) of every run of n words."""
        total = len(self.hashes) - n + 1
        if total <= 0:
            none = np.zeros(0, dtype=np.int64)
            return np.zeros(0, dtype=np.uint64), none, none
        owner = self.owners()
        inside = np.flatnonzero(owner[:total] == owner[n - 1:])
        return rolling(self.hashes, n)[inside], owner[inside], inside - self.first[owner[inside]]


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp hashes of all runs of n keys; doubling gives each in log2(n) passes."""
    power, width, block = _GRAM_BASE, 1, hashes
    result, done, rest = None, 0, n
    while rest:
        if rest & 1:
            if result is None:
                result = block
            else:
                size = min(len(result), len(block) - done)
                result = result[:size] * np.uint64(power) + block[done:done + size]
            done += width
        rest >>= 1
        if rest:
            block = block[:-width] * np.uint64(power) + block[width:] if width < len(block) else block[:0]
            width, power = 2 * width, power * power % (1 << 64)
    return mixed(result[:len(hashes) - n + 1])


def hash_words(texts: pa.Array, lower: bool) -> Words:
    """Hash all words of a binary or string array; NULL counts as an empty text."""
    parts = [_hashed(part["text"], lower) for part in in_chunks(pa.record_batch([texts], names=["text"]), "text", _HASHED_BYTES)]
    return Words(np.concatenate([np.zeros(0, dtype=np.uint64), *[part.hashes for part in parts]]),
                 np.cumsum(np.concatenate([np.zeros(1, dtype=np.int64), *[part.counts for part in parts]])))


def _hashed(texts: pa.Array, lower: bool) -> Words:
    texts = texts.cast(pa.large_binary()) if texts.type != pa.large_binary() else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start, stop = int(offsets[0]), int(offsets[-1])
    if start == stop:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[start:stop]
    edges = offsets - start
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_BLANK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = edges[edges < len(data)]
    begins[cut] = inside[cut]
    ends = ~inside
    ends[cut] = True
    begins = np.flatnonzero(begins)
    ends = np.flatnonzero(ends)
    ends = ends[np.searchsorted(ends, begins, side="right")]
    up, down = _POWERS.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = (_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    np.cumsum(values * up[:len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))
    return Words(hashes, np.searchsorted(begins, edges))


def in_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``limit`` bytes; a longer text stays whole."""
    sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64)
    group = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
