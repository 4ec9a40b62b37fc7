"""Link documents whose sets of five-word shingles are similar, and group what is linked.

Two sets with a Jaccard similarity of at least t share a shingle within a short prefix of each,
in any common order of shingles; here the rarest come first. A shingle that many documents have
would propose too many pairs, so frequent shingles count only in pairs: the prefix grows until
it must share a rare shingle or two frequent ones of the same class. Proposed pairs are verified
on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.components import components
from tabreg.llm.postings import BLOCKS, blocks, by_range, forward, range_bits, ranges, starts_of
from tabreg.llm.store import stored
from tabreg.llm.words import hash_words, in_chunks, mixed

_SHINGLE = np.dtype([("key", "<u8"), ("doc", "<i8")])
#: A document's shingle with the number of documents that have it; 0 marks the size of its set.
_KNOWN = np.dtype([("key", "<u8"), ("doc", "<i8"), ("gram", "<u8"), ("docs", "<u4")])
_SETS = "doc_id long, n_shingles long, digest long, grams binary, signatures array<long>, parities array<long>"
#: Shingles of more documents than this count in pairs only.
FREQUENT = 32
#: Classes of shingles whose odd or even number in a set tells how far it is from another, at least.
#: Tells apart sets of up to about a thousand shingles; larger ones are compared whole more often.
PARITIES = 512


def _shingles(part: pa.RecordBatch, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and the size of each text's set."""
    words = hash_words(part["text"], lower=True)
    keys, owner, _ = words.grams(words_each)
    short = np.flatnonzero((words.counts > 0) & (words.counts < words_each))
    whole = np.zeros(len(short), dtype=np.uint64)
    for place in range(words_each - 1):
        has = words.counts[short] > place
        whole[has] = mixed(whole[has] + words.hashes[words.first[short[has]] + place])
    keys, owner = np.r_[keys, whole], np.r_[owner, short]
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])] if len(keys) else np.zeros(0, dtype=bool)
    rows = np.empty(int(new.sum()), dtype=_SHINGLE)
    rows["key"], rows["doc"] = keys[new], np.asarray(part["doc_id"])[owner[new]]
    return rows, np.bincount(owner[new], minlength=part.num_rows)


def _known(docs: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    rows = np.empty(len(docs), dtype=_KNOWN)
    rows["key"], rows["doc"] = mixed(docs.view(np.uint64)), docs
    rows["gram"], rows["docs"] = grams, counts
    return rows


def shingle_sets(docs: DataFrame, percent: int, words_each: int, id_col: str, text_col: str) -> DataFrame:
    """Set size of each document, and the signatures of those that can have a partner at all.

    A shingle of one document alone matches nothing. If those are more than ``100 - percent`` in
    100 of a set, no other set is similar enough, and the document needs no further step. The
    other sets are kept without such shingles, as 48-bit numbers.
    """
    bits = range_bits(docs, text_col)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "text"):
                rows, sizes = _shingles(part, words_each)
                yield from blocks(rows, bits)
                yield from blocks(_known(np.asarray(part["doc_id"]), sizes.astype(np.uint64), 0), bits, ready=True)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed: list = []
        for rows in ranges(batches, _SHINGLE, passed):
            rows = rows[np.argsort(rows["key"], kind="stable")]
            starts = starts_of(rows["key"])
            sizes = np.diff(np.r_[starts, len(rows)])
            counts = np.repeat(sizes, sizes)
            shared = counts > 1
            yield from blocks(_known(rows["doc"][shared], rows["key"][shared] >> np.uint64(16), counts[shared]), bits)
            yield from forward(passed)
        yield from forward(passed)

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ranges(batches, _KNOWN):
            rows = rows[np.lexsort((rows["gram"], rows["docs"], rows["doc"]))]
            cuts = np.r_[starts_of(rows["doc"]), len(rows)]
            for start in range(0, len(cuts) - 1, 1000):
                ends = cuts[start:start + 1001]
                columns = zip(*[_one_set(rows[a:b], percent) for a, b in zip(ends, ends[1:])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                    names=["doc_id", "n_shingles", "digest", "grams", "signatures", "parities"])

    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return by_range(by_range(texts.mapInArrow(hashed, BLOCKS)).mapInArrow(counted, BLOCKS)).mapInArrow(gathered, _SETS)


def _one_set(rows: np.ndarray, percent: int) -> tuple:
    doc = rows["doc"][0]
    sizes = rows["gram"][rows["docs"] == 0]
    size = int(sizes.max())
    rows = rows[rows["docs"] > 0]
    if len(sizes) > 1:  # the row came several times
        rows = rows[np.sort(np.unique(rows["gram"], return_index=True)[1])]
    needed = -(-percent * size // 100)
    if not size or len(rows) < needed:
        return int(doc), size, None, None, None, None
    grams = np.sort(rows["gram"])
    # A set with a shingle of its own equals no other one.
    own = doc.astype(np.uint64) if len(rows) < size else np.uint64(0)
    digest = mixed(np.add.reduce(mixed(grams), keepdims=True) + own).view(np.int64)[0]
    odd = np.bincount((grams % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) % 2
    return (int(doc), size, int(digest), grams.tobytes(), signatures(rows["gram"], rows["docs"], size, needed, percent),
            np.packbits(odd.astype(bool)).view(np.int64).tolist())


def _classes(size: int) -> int:
    """Classes of frequent shingles for sets of about this size; 0: all count singly."""
    return 0 if size < 64 else 1 << (size.bit_length() - 4)


def signatures(grams: np.ndarray, docs: np.ndarray, size: int, needed: int, percent: int) -> list[int]:
    """Signatures of a set, rarest shingles first; similar sets share at least one.

    At most ``len(grams) - needed`` of these shingles can be missing from a similar set. A class
    with n shingles in the prefix still shares a pair after n - 2 are missing, a rare shingle is
    gone only when itself is missing. The prefix ends when the missing ones cannot use up all.
    The number of classes follows the set's size; a set also signs for the sizes of its partners.
    """
    spare = len(grams) - needed
    result: set[int] = set()
    for classes in {_classes(n) for n in (-(-percent * size // 100), size, size * 100 // percent)}:
        frequent = (docs > FREQUENT) & (classes > 0)
        kind = (grams % np.uint64(max(classes, 1))).astype(np.int64)
        gain = np.ones(len(grams), dtype=np.int64)
        firsts = np.flatnonzero(frequent)[np.unique(kind[frequent], return_index=True)[1]]
        gain[firsts] = 0
        end = int(np.searchsorted(np.cumsum(gain), spare + 1)) + 1
        result.update(grams[:end][~frequent[:end]].astype(np.int64).tolist())
        paired = np.flatnonzero(frequent[:end])
        for number in np.unique(kind[paired]):
            members = np.sort(grams[paired[kind[paired] == number]])
            if len(members) > 1:
                a, b = np.array(list(combinations(range(len(members)), 2))).T
                result.update(mixed(mixed(members[a]) + members[b] + np.uint64(classes)).view(np.int64).tolist())
    return list(result)


def _near(percent: int) -> Column:
    """Whether the sets of sides ``a`` and ``b`` can be similar, from their sizes and parities.

    Every class with an odd number of shingles in one set and an even number in the other holds a
    shingle that only one of them has, and so does every shingle that no other document has.
    """
    apart = sum((F.bit_count(F.col("parities_a")[i].bitwiseXOR(F.col("parities_b")[i])) for i in range(PARITIES // 64)), F.lit(0))
    alone = F.col("size_a.n") - F.col("size_a.m") + F.col("size_b.n") - F.col("size_b.m")
    return (apart + alone) * (100 + percent) <= (F.col("size_a.n") + F.col("size_b.n")) * (100 - percent)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, by whole comparison."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("grams").alias(f"grams_{name}"))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n_a, n_b, a, b in zip(batch["n_a"].to_pylist(), batch["n_b"].to_pylist(), batch["grams_a"], batch["grams_b"]):
                both = np.concatenate([np.frombuffer(x.as_py(), dtype="<u8") for x in (a, b)])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (n_a + n_b - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(verified, "a long, b long")


def near_copies(docs: DataFrame, percent: int = 75, words_each: int = 5, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked when at least ``percent`` of 100 of the shingles that either has are in
    both; upper and lower case A-Z are equal. ``component_id`` is the smallest identifier reachable
    by links. A text with fewer than ``words_each`` words is one shingle; NULL or blank texts have
    none and are linked with nothing. Rows without an identifier get NULLs. Rows that repeat an
    identifier must repeat its text and share its group.

    Equal sets are compared once. Every document is first compared with the smallest one that
    shares a signature, which joins large groups in a few links each. All pairs that share a
    signature and are still in different groups follow, so no link is lost.
    """
    sets = stored(shingle_sets(docs, percent, words_each, id_col, text_col), "near_copies")
    able = sets.where("digest IS NOT NULL")
    firsts = stored(able.groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("first")), "near_copies")
    same = able.select("doc_id", "n_shingles", "digest").join(firsts, ["n_shingles", "digest"]).select("doc_id", "first")
    single = able.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    signed = (
        single.withColumn("size", F.struct(F.col("n_shingles").alias("n"), (F.octet_length("grams") / 8).cast("long").alias("m")))
        .select("doc_id", "size", "signatures").select("doc_id", "size", F.explode("signatures").alias("signature")))
    # Signatures that the same documents share propose the same pairs; one of them is enough.
    hubs = (
        signed.groupBy("signature").agg(
            F.min(F.struct("doc_id", "size")).alias("hub"), F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("doc_id")).alias("one"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("two"))
        .where("members > 1").groupBy("hub", "members", "one", "two").agg(F.min("signature").alias("signature")))
    signed = stored(signed.join(hubs, "signature").select("signature", "doc_id", "size", "hub"), "near_copies")

    # At most the smaller number of shingles that other documents have as well can be in both.
    most = F.least("size_a.m", "size_b.m")
    close = most * 100 >= (F.col("size_a.n") + F.col("size_b.n") - most) * percent
    tried = stored(signed.select(F.col("hub.doc_id").alias("a"), F.col("hub.size").alias("size_a"), F.col("doc_id").alias("b"), F.col("size").alias("size_b"))
                   .where("a <> b").where(close).select("a", "b").distinct(), "near_copies")
    links = stored(_similar(tried, sets, percent), "near_copies")
    groups = components(links)

    labels = (single.select("doc_id", "parities").join(groups, F.col("doc_id") == F.col("node"), "left")
              .select("doc_id", "parities", F.coalesce("component", "doc_id").alias("label")))
    labelled = stored(signed.select("signature", "doc_id", "size").join(labels, "doc_id"), "near_copies")
    main = (labelled.groupBy("signature", "label").agg(F.count("*").alias("members")).groupBy("signature")
            .agg(F.max(F.struct("members", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1")
            .select("signature", F.col("main.label").alias("main")))
    open_rows = labelled.join(main, "signature")
    left = open_rows.where("label <> main").select("signature", F.col("doc_id").alias("x"), F.col("size").alias("size_a"), F.col("parities").alias("parities_a"), F.col("label").alias("label_x"))
    right = open_rows.select("signature", F.col("doc_id").alias("y"), F.col("size").alias("size_b"), F.col("parities").alias("parities_b"), F.col("label").alias("label_y"))
    rest = (left.join(right, "signature").where("label_x <> label_y").where(close).where(_near(percent))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
            .join(tried, ["a", "b"], "left_anti"))
    more = stored(_similar(rest, sets, percent), "near_copies")
    found = components(links.unionByName(more)).select(F.col("node").alias("first"), "component")
    grouped = same.join(found, "first", "left").select("doc_id", F.coalesce("component", "first").alias("component_id"))
    known = sets.select("doc_id", "n_shingles").join(grouped, "doc_id", "left").select(
        F.col("doc_id").alias("known_id"), "n_shingles", "component_id")
    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"))
    return ids.join(known, F.col("doc_id") == F.col("known_id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
