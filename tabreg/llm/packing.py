"""Pack tokenised documents into fixed-length training sequences with little padding.

Partitions pack by best fit, largest piece first. Nearly full sequences are finished; the
others travel on as items of the next round, over fewer partitions, until one is enough or
merging gains nothing more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.store import stored, text_of
from tabreg.llm.tokens import encoder
from tabreg.llm.words import in_chunks

_MEMBER = np.dtype([("doc_id", "<i8"), ("known", "<i8"), ("piece", "<i8"), ("start", "<i8"), ("length", "<i8"), ("crc", "<i8")])
_BIN = "size int, members binary"
_BINS = pa.schema([("size", pa.int32()), ("members", pa.binary())])
#: Texts are encoded in groups of about this many bytes.
_ENCODE_BYTES = 1 << 20


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces as one-piece bins (``size, members``), none longer than ``capacity``.

    A document is its text's ids, then ``end_id``; a NULL text is empty. Longer documents are
    cut into full pieces behind one that holds the remainder.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(definition)
        for batch in batches:
            for part in in_chunks(batch, "text", _ENCODE_BYTES):
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), texts.encode(part["text"].to_pylist())):
                    ids += end
                    total, start, piece = len(ids) // 4, 0, 0
                    length = total % capacity or capacity
                    while start < total:
                        crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                        rows.append((doc_id or 0, doc_id is not None, piece, start, length, crc))
                        start, piece, length = start + length, piece + 1, capacity
                members = np.array(rows, dtype=_MEMBER)
                yield _bins(members["length"], [row.tobytes() for row in members])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text")).mapInArrow(pieces, _BIN)


def _bins(sizes, members: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(sizes, type=pa.int32()), pa.array(members, type=pa.binary())], schema=_BINS)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Put items into bins, largest first, each where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some bin has exactly r left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        if room > size:
            by_room[room - size].append(number)
            open_rooms |= 1 << (room - size)
    return bins


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text", slack: int = 8,
         items_per_task: int = 50_000) -> DataFrame:
    """Pack every document: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    One row per piece. The pieces of a sequence lie without gaps from offset 0 and hold at most
    ``capacity`` tokens. ``ids_crc32`` is the CRC-32 of the piece's ids as unsigned 32-bit
    little-endian numbers. A NULL or empty text is its end token alone; repeated rows are packed
    each; an empty table gives no rows.

    Sequences with at most ``slack`` free places are finished in their round. A task packs about
    ``items_per_task`` items at once.
    """
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, members = [np.zeros(0, dtype=np.int32)], []
        for batch in batches:
            sizes.append(np.asarray(batch["size"]))
            members += batch["members"].to_pylist()
        bins = best_fit(np.concatenate(sizes), capacity)
        for start in range(0, len(bins), 10_000):
            joined = [b"".join(members[i] for i in items) for items in bins[start:start + 10_000]]
            lengths = [int(np.frombuffer(one, dtype=_MEMBER)["length"].sum()) for one in joined]
            yield _bins(lengths, joined)

    items = stored(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), "packing")
    full = F.col("size") >= capacity - slack
    finished, rest = [items.where(full)], items.where(~full)
    count = rest.count()
    while count:
        tasks = -(-count // items_per_task)
        packed = stored(rest.repartition(tasks).mapInArrow(merged, _BIN), "packing")
        rest = packed.where(~full)
        before, count = count, rest.count()
        if tasks == 1 or count > 0.9 * before:
            finished.append(packed)
            break
        finished.append(packed.where(full))
    sequences = finished[0]
    for more in finished[1:]:
        sequences = sequences.unionByName(more)
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members").mapInArrow(
        _placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [np.frombuffer(one, dtype=_MEMBER) for one in batch["members"].to_pylist()]
        if not members:
            continue
        rows = np.concatenate(members)
        ends = np.cumsum(rows["length"])
        firsts = np.cumsum([0, *map(len, members[:-1])])
        counts = [len(one) for one in members]
        base = np.repeat((ends - rows["length"])[firsts], counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["doc_id"], mask=rows["known"] == 0), pa.array(rows["piece"].astype(np.int32)),
             pa.array(rows["start"]), pa.array(rows["length"]), pa.array(rows["crc"]),
             pa.array(np.repeat(np.asarray(batch["sequence_id"]), counts)), pa.array(ends - rows["length"] - base)],
            names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
