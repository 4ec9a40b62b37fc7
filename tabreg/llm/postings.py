"""Deal out many small numeric rows by key, packed into a few large ones.

A task sorts its rows by a 64-bit key and ships each range of keys as one compressed block.
Spark's shuffle then moves thousands of blocks instead of billions of rows, and the receiving
task works on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes whose postings make up one range of keys.
_RANGE_BYTES = 8 << 20
_LEAST_BITS = 8
BLOCKS = "bucket int, ready boolean, data binary"


def range_bits(docs: DataFrame, text_col: str) -> int:
    """Bits of a key that name its range: the ranges grow in number with the texts, not in size."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(_LEAST_BITS, (total // _RANGE_BYTES).bit_length())


def pack(rows: np.ndarray) -> bytes:
    """Compress structured rows that are sorted by their field ``key``."""
    rows = rows.copy()
    rows["key"][1:] = np.diff(rows["key"])
    planes = rows.view(np.uint8).reshape(len(rows), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, dtype: np.dtype) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    rows = np.array(raw.reshape(dtype.itemsize, -1).T, order="C").view(dtype).ravel()
    rows["key"] = np.cumsum(rows["key"], dtype=np.uint64)
    return rows


def blocks(rows: np.ndarray, bits: int, ready: bool = False) -> Iterator[pa.RecordBatch]:
    """One row ``(bucket, ready, data)`` per range of keys that ``rows`` touch."""
    if not len(rows):
        return
    rows = rows[np.argsort(rows["key"], kind="stable")]
    buckets = (rows["key"] >> np.uint64(64 - bits)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(rows)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(buckets[cuts[:-1]], type=pa.int32()), pa.array([ready] * (len(cuts) - 1)),
         pa.array([pack(rows[a:b]) for a, b in zip(cuts, cuts[1:])], type=pa.binary())],
        names=["bucket", "ready", "data"])


def by_range(df: DataFrame) -> DataFrame:
    """Bring the blocks of each range together, one range after the other."""
    return df.repartition("bucket").sortWithinPartitions("bucket")


def ranges(batches: Iterator[pa.RecordBatch], dtype: np.dtype, passed: list | None = None) -> Iterator[np.ndarray]:
    """The rows of one range at a time. Blocks marked ready are left to ``passed`` as they are."""
    def joined() -> np.ndarray:
        rows = np.concatenate(parts)
        parts.clear()
        return rows

    current, parts = None, []
    for batch in batches:
        for bucket, ready, data in zip(batch["bucket"].to_pylist(), batch["ready"].to_pylist(), batch["data"]):
            if ready and passed is not None:
                passed.append((bucket, data.as_py()))
                continue
            if bucket != current and parts:
                yield joined()
            current = bucket
            parts.append(unpack(data.as_py(), dtype))
    if parts:
        yield joined()


def forward(passed: list) -> Iterator[pa.RecordBatch]:
    """Send on the blocks collected by ``ranges`` and forget them."""
    if passed:
        buckets, data = zip(*passed)
        passed.clear()
        yield pa.RecordBatch.from_arrays(
            [pa.array(buckets, type=pa.int32()), pa.array([False] * len(buckets)), pa.array(data, type=pa.binary())],
            names=["bucket", "ready", "data"])


def starts_of(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, dtype=np.int64)
