"""Remove passages that an earlier document already has.

Every window of 50 words has a Rabin-Karp hash. A window that also starts in a document with a
smaller number is removed; overlapping windows merge into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.postings import BLOCKS, blocks, by_range, forward, range_bits, ranges, starts_of
from tabreg.llm.store import text_of
from tabreg.llm.words import hash_words, in_chunks, mixed

_WINDOW = np.dtype([("key", "<u8"), ("doc", "<i8"), ("at", "<i4")])
_SPANS = "doc_id long, starts array<int>, stops array<int>"


def _repeated(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose window a smaller document has as well, and the other rows."""
    rows = rows[np.argsort(rows["key"], kind="stable")]
    starts = starts_of(rows["key"])
    least = np.repeat(np.minimum.reduceat(rows["doc"], starts), np.diff(np.r_[starts, len(rows)]))
    later = rows["doc"] > least
    return rows[later], rows[~later]


def _by_document(rows: np.ndarray) -> np.ndarray:
    rows = rows.copy()
    rows["key"] = mixed(rows["doc"].view(np.uint64))
    return rows


def repeated_spans(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The word intervals to remove: ``doc_id, starts, stops``, for documents that have any.

    A task settles the windows that repeat within its own texts, so a passage found in a third of
    all documents goes to the next step once per task. Rows without an identifier take no part.
    """
    bits = range_bits(docs, text_col)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "text"):
                keys, owner, at = hash_words(part["text"], lower=False).grams(window)
                if len(keys):
                    rows = np.empty(len(keys), dtype=_WINDOW)
                    rows["key"], rows["doc"], rows["at"] = keys, np.asarray(part["doc_id"])[owner], at
                    later, first = _repeated(rows)
                    yield from blocks(first, bits)
                    yield from blocks(_by_document(later), bits, ready=True)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed: list = []
        for rows in ranges(batches, _WINDOW, passed):
            yield from blocks(_by_document(_repeated(rows)[0]), bits)
            yield from forward(passed)
        yield from forward(passed)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ranges(batches, _WINDOW):
            yield _intervals(rows, window)

    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return by_range(by_range(texts.mapInArrow(hashed, BLOCKS)).mapInArrow(compared, BLOCKS)).mapInArrow(merged, _SPANS)


def _intervals(rows: np.ndarray, window: int) -> pa.RecordBatch:
    """Merge windows that overlap or touch."""
    rows = rows[np.lexsort((rows["at"], rows["doc"]))]
    doc, at = rows["doc"], rows["at"]
    begins = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + window)])
    stops = at[np.r_[begins[1:], len(rows)] - 1] + window
    firsts = starts_of(doc[begins])
    offsets = pa.array(np.r_[firsts, len(begins)], type=pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[begins][firsts]), pa.ListArray.from_arrays(offsets, pa.array(at[begins], type=pa.int32())),
         pa.ListArray.from_arrays(offsets, pa.array(stops, type=pa.int32()))], names=["doc_id", "starts", "stops"])


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept``.

    ``kept`` is the text of the words that stay, joined by single spaces. Windows are judged on the
    input, not on what is left. A NULL text has no words; texts shorter than a window stay whole, and
    so do rows without an identifier. Rows that repeat an identifier must repeat its text; they lose
    the same words. Two different windows are taken for equal only if their 64-bit hashes are, which
    for n windows is expected about n * n / 2**65 times.
    """
    spans = repeated_spans(docs, window, id_col, text_col).withColumnRenamed("doc_id", "span_doc")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).cast("binary").alias("text"))
    return texts.join(spans, texts["doc_id"] == spans["span_doc"], "left").select(
        "doc_id", "text", "starts", "stops").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in in_chunks(batch, "text"):
            counts, removed, kept = [], [], []
            for text, starts, stops in zip(part["text"], part["starts"].to_pylist(), part["stops"].to_pylist()):
                words = text.as_py().split()
                counts.append(len(words))
                for start, stop in zip(reversed(starts or []), reversed(stops or [])):
                    del words[start:stop]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(counts, type=pa.int64()), pa.array(removed, type=pa.int64()),
                 pa.array(kept, type=pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])
