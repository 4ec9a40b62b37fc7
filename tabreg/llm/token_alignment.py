"""Align the tokens that two tokenizers make of the same text, by coalescing their byte intervals.

The tokens of both are sorted by their first byte. A group ends where a token starts at or beyond
everything reached so far; within a group, tokens that overlap are expanded into pairs. Neither
tokenizer joins a word with the blank after it, so a text is cut at single blanks and each distinct
piece is aligned once per worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.store import stored, text_of
from tabreg.llm.words import in_chunks

_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
_BLANK_MARK = "▁"
#: A worker remembers so many pieces that came back, and so many new ones of which most never will.
_KEPT_PIECES = 120_000
_NEW_PIECES = 50_000
_LONGEST_CACHED = 64
#: A task aligns about so many bytes of text at once, which bounds its memory.
_CHUNK_BYTES = 1 << 20
#: A task counts about so many bytes of links at once.
_LINK_BYTES = 4 << 20
_PAIR = np.dtype("<i8")
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
_RATED = "n_best long, count_sum long"


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group number of every interval: groups are the connected stretches that intervals cover."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.empty(len(starts), dtype=np.int64)
    groups[order] = np.cumsum(np.r_[False, starts[order][1:] >= reached[:-1]])
    return groups


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens of two gapless rows of tokens, given where each token ends."""
    a_starts, b_starts = np.r_[0, a_ends[:-1]], np.r_[0, b_ends[:-1]]
    first = np.searchsorted(b_ends, a_starts, side="right")
    counts = np.searchsorted(b_starts, a_ends, side="left") - first
    a = np.repeat(np.arange(len(a_ends)), counts)
    return a, np.arange(len(a)) + np.repeat(first - (np.cumsum(counts) - counts), counts)


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary entry stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class Aligner:
    """Aligns texts under a byte-level BPE definition (a) and a SentencePiece model (b)."""

    def __init__(self, byte_definition: str, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(byte_definition)
        self._a.encode_special_tokens = True
        values = _byte_values()
        self._a_bytes = [b""] * (max(self._a.get_vocab().values()) + 1)
        for entry, i in self._a.get_vocab().items():
            self._a_bytes[i] = bytes(values[c] for c in entry) if set(entry) <= values.keys() else entry.encode()
        self._b = SentencePieceProcessor(model_proto=piece_model)
        entries = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_bytes = [bytes([int(entry[3:-1], 16)]) if self._b.is_byte(i) else entry.replace(_BLANK_MARK, " ").encode()
                         for i, entry in enumerate(entries)]
        self._a_sizes, self._b_sizes = (np.array(list(map(len, one))) for one in (self._a_bytes, self._b_bytes))
        #: Without entries that go on after a blank, texts can be cut at single blanks.
        self._cuts = not any(_BLANK_MARK in entry.lstrip(_BLANK_MARK) for entry in entries)
        self._a_shown, self._b_shown = (list(map(str, range(len(one)))) for one in (self._a_bytes, self._b_bytes))
        self._kept: dict[str, tuple | None] = {}
        self._new: dict[str, tuple | None] = {}

    def align(self, texts: list[str]) -> Iterator[tuple | None]:
        """Per text ``(groups, links, n_a, n_b, n_groups)``, or None if tokens don't spell out blank + text."""
        pieces = [(_SINGLE_BLANK.split(text) if self._cuts else [text]) if text else [] for text in texts]
        known = self._recalled(set().union(*pieces))
        for parts in pieces:
            found = [known[part] for part in parts]
            if not found or None in found:
                yield None
                continue
            groups, links, *counts = zip(*found)
            yield ";".join(groups), b"".join(links), *map(sum, counts)

    def _recalled(self, wanted: set[str]) -> dict[str, tuple | None]:
        """The alignment of each piece, remembered or new."""
        again = {piece: self._new.pop(piece) for piece in wanted.intersection(self._new)}
        known = again | {piece: self._kept[piece] for piece in wanted.intersection(self._kept)}
        if len(self._kept) + len(again) > _KEPT_PIECES:
            # Pieces that are often used are in this chunk too.
            self._kept = known.copy()
        self._kept.update(again)
        missing = list(wanted.difference(known))
        if len(self._new) > _NEW_PIECES:
            self._new = {}
        for start in range(0, len(missing), 5_000):
            aligned = self._aligned(missing[start:start + 5_000])
            known |= aligned
            self._new.update((piece, row) for piece, row in aligned.items() if len(piece) <= _LONGEST_CACHED)
        return known

    def _aligned(self, pieces: list[str]) -> dict[str, tuple | None]:
        a = [encoding.ids for encoding in self._a.encode_batch_fast([" " + piece for piece in pieces], add_special_tokens=False)]
        b = self._b.encode(pieces, num_threads=1)
        if self._spell(pieces, a, self._a_bytes, self._a_sizes) and self._spell(pieces, b, self._b_bytes, self._b_sizes):
            return self._align_together(pieces, a, b)
        whole = [i for i, piece in enumerate(pieces)
                 if self._spell([piece], [a[i]], self._a_bytes, self._a_sizes) and self._spell([piece], [b[i]], self._b_bytes, self._b_sizes)]
        rows = self._align_together(*([of[i] for i in whole] for of in (pieces, a, b))) if whole else {}
        return dict.fromkeys(pieces) | rows

    @staticmethod
    def _spell(pieces: list[str], ids: list[list[int]], entries: list[bytes], sizes: np.ndarray) -> bool:
        """Whether the tokens of every piece spell out a blank and the piece."""
        spelled = [b" " + piece.encode() for piece in pieces]
        tokens = list(chain.from_iterable(ids))
        ends = np.cumsum(np.r_[0, sizes[np.array(tokens, dtype=np.int64)]])[np.cumsum(list(map(len, ids)))]
        return np.array_equal(ends, np.cumsum(list(map(len, spelled)))) and b"".join(map(entries.__getitem__, tokens)) == b"".join(spelled)

    def _align_together(self, pieces: list[str], a: list[list[int]], b: list[list[int]]) -> dict[str, tuple]:
        """Align many pieces as if they were one text; both tokenizers have an edge between pieces."""
        a_ids, b_ids = np.fromiter(chain.from_iterable(a), np.int64), np.fromiter(chain.from_iterable(b), np.int64)
        a_ends, b_ends = np.cumsum(self._a_sizes[a_ids]), np.cumsum(self._b_sizes[b_ids])
        group = coalesced(np.r_[0, a_ends[:-1], 0, b_ends[:-1]], np.r_[a_ends, b_ends])
        left, right = overlaps(a_ends, b_ends)
        together = a_ends[left] == b_ends[right]
        left = left[together]
        pairs = (a_ids[left] << 32 | b_ids[right[together]]).astype(_PAIR).tobytes()

        # Every id in reading order, a before b in each group, with the sign that follows it.
        side = 2 * group + (np.arange(len(group)) >= len(a_ids))
        order = np.argsort(side, kind="stable")
        same_side, same_group = (np.diff(of[order], append=-1) == 0 for of in (side, group))
        signs = np.where(same_side, 0, np.where(same_group, 1, 2))
        ids = [*map(self._a_shown.__getitem__, a_ids.tolist()), *map(self._b_shown.__getitem__, b_ids.tolist())]
        shown = [""] * (2 * len(ids))
        shown[::2] = map(ids.__getitem__, order.tolist())
        shown[1::2] = map(",|;".__getitem__, signs.tolist())

        a_last = np.cumsum(list(map(len, a)))
        tokens = [0, *(a_last + np.cumsum(list(map(len, b)))).tolist()]
        groups = [0, *(group[a_last - 1] + 1).tolist()]
        links = [0, *(np.searchsorted(left, a_last) * _PAIR.itemsize).tolist()]
        return {piece: ("".join(shown[2 * tokens[i]:2 * tokens[i + 1] - 1]), pairs[links[i]:links[i + 1]],
                        len(a[i]), len(b[i]), groups[i + 1] - groups[i]) for i, piece in enumerate(pieces)}


_ALIGNERS: dict[int, Aligner] = {}


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, groups, links``.

    ``byte_file`` defines the byte-level BPE tokenizer a, ``piece_file`` is the SentencePiece model b. Both
    encode the text with a blank before it; strings of special tokens are plain text. ``groups`` lists the
    ids between places where a token of both ends, as ``a1,a2|b1;a3|b2,b3``. ``links`` holds the pairs of
    tokens that end together, each as a 64-bit number: the a id times 2**32 plus the b id.

    A NULL or empty text has no tokens, and neither has one that a tokenizer's tokens don't spell out
    exactly. Repeated rows are aligned each; an empty table gives no rows.
    """
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(files.value)
        if key not in _ALIGNERS:
            _ALIGNERS[key] = Aligner(*files.value)
        for batch in batches:
            for part in in_chunks(batch, "text", _CHUNK_BYTES):
                rows = [row or ("", b"", 0, 0, 0) for row in _ALIGNERS[key].align(part["text"].to_pylist())]
                groups, links, n_a, n_b, n_groups = zip(*rows)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()),
                    "n_groups": pa.array(n_groups, pa.int64()), "n_links": pa.array([len(x) // 8 for x in links], pa.int64()),
                    "groups": pa.array(groups, pa.string()), "links": pa.array(links, pa.binary())})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text")).mapInArrow(aligned, _ALIGNED)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's documents hold each pair."""
    pairs, counts = np.zeros(0, dtype=_PAIR), np.zeros(0, dtype=np.int64)
    for batch in batches:
        for part in in_chunks(batch, "links", _LINK_BYTES):
            more, n = np.unique(np.frombuffer(b"".join(part["links"].to_pylist()), dtype=_PAIR), return_counts=True)
            at = np.searchsorted(pairs, more)
            known = np.r_[pairs, -1][at] == more
            counts[at[known]] += n[known]
            pairs, counts = (np.insert(old, at[~known], new[~known]) for old, new in ((pairs, more), (counts, n)))
    for start in range(0, len(pairs), 50_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(pairs[start:start + 50_000]), pa.array(counts[start:start + 50_000])], names=["pair", "n"])


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to rows of :func:`align_tokens`, and drop ``links``.

    A pair's count is the number of links between its two ids in all rows. ``count_sum`` adds up the counts
    of a row's links; ``n_best`` counts the links whose count is the highest that their b id has.

    The table of counts goes to every task. It is small whatever the number of rows: of two tokens that end
    together, one spells the end of the other, so there are at most as many pairs as both vocabularies have
    bytes, about half a million for the usual sizes.
    """
    rows = stored(aligned, "alignment")
    table = (rows.select("links").mapInArrow(_counted, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair"))
    pairs, counts = (np.asarray(table[name].combine_chunks()) for name in ("pair", "n"))
    partners, partner = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(partners), dtype=np.int64)
    np.maximum.at(highest, partner, counts)
    shared = rows.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[partner]))

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            links = [np.searchsorted(pairs, np.frombuffer(one, dtype=_PAIR)) for one in batch["links"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["links"]).columns, pa.array([int(best[at].sum()) for at in links], pa.int64()),
                 pa.array([int(counts[at].sum()) for at in links], pa.int64())],
                names=[*batch.drop_columns(["links"]).schema.names, "n_best", "count_sum"])

    kept = rows.drop("links").schema.simpleString().removeprefix("struct<").removesuffix(">")
    return rows.mapInArrow(rated, f"{kept.replace(':', ' ')}, {_RATED}")
