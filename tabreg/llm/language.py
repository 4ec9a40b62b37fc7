"""Language identification by prediction by partial matching (PPM).

Each language has a sparse tree of byte contexts of several lengths. A byte that a context has seen is
coded by that context alone. One that it has not seen costs an escape and goes on to the next shorter
context, and in the end to 8 bits. The trees are frozen after training, so the code length of a text
adds up one number per byte, looked up once for each distinct byte with its context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.llm.store import text_of
from tabreg.llm.words import in_chunks

UNDETERMINED = "und"
#: A task scores about so many bytes of text at once; it holds some ten numbers for each.
_CHUNK_BYTES = 1 << 20


#: Contexts of up to this many bytes; a gram is a context with the byte after it.
MOST_CONTEXT = 6


@dataclass(frozen=True)
class ContextTree:
    """Frozen statistics of one language, in bits.

    ``grams`` are sorted numbers of contexts with a byte that followed, ``coded`` what coding it costs;
    ``contexts`` are sorted numbers of contexts, ``escape`` what leaving them costs.
    """

    grams: np.ndarray
    coded: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray

    def bits(self, grams: np.ndarray, sizes: np.ndarray, depth: int) -> np.ndarray:
        """Code length of the last byte of each gram, given its size in bytes."""
        total, left = np.zeros(len(grams)), np.arange(len(grams))
        for size in range(depth + 1, 0, -1):
            long_enough = sizes[left] >= size
            at, rest = left[long_enough], left[~long_enough]
            key = grams[at] & np.int64((1 << 8 * size) - 1) | np.int64(1 << 8 * size)
            found, seen = _found(self.grams, key)
            total[at[seen]] += self.coded[found[seen]]
            at, key = at[~seen], key[~seen]
            found, known = _found(self.contexts, key >> 8)
            total[at[known]] += self.escape[found[known]]
            left = np.r_[at, rest]
        total[left] += 8
        return total


@dataclass(frozen=True)
class ContextTrees:
    """A tree per language, with contexts of up to ``depth`` bytes."""

    depth: int
    trees: dict[str, ContextTree]

    @property
    def languages(self) -> list[str]:
        return sorted(self.trees)


def fit_context_trees(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                      depth: int = 3, sample_per_language: int = 300, most_bytes: int = 1 << 16,
                      most_languages: int = 200) -> ContextTrees:
    """Learn one context tree per language from a bounded sample of its labelled documents.

    The sample is the ``sample_per_language`` documents with the smallest hash of their identifier, whole
    texts each, among those of at most ``most_bytes`` bytes. Only the ``most_languages`` languages with
    the most documents are learned. Rows without text or language are left out.
    """
    if not 0 <= depth <= MOST_CONTEXT:
        raise ValueError(f"contexts have 0 to {MOST_CONTEXT} bytes")
    labelled = docs.where(F.col(lang_col).isNotNull() & (F.octet_length(text_col) <= most_bytes)).select(
        F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    common = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).select("lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        labelled.select("lang", "id").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= sample_per_language)
        .join(common, "lang", "left_semi").select("lang", "id").distinct()
    )
    rows = (labelled.join(F.broadcast(chosen), ["lang", "id"], "left_semi").dropDuplicates(["lang", "id"])
            .select("lang", "text").orderBy("lang", "text").collect())
    texts: dict[str, list[bytes]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    return ContextTrees(depth, {language: _tree(parts, depth) for language, parts in texts.items()})


def _found(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is, and whether it is there at all."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), max(len(sorted_keys) - 1, 0))
    return at, sorted_keys[at] == keys if len(sorted_keys) else np.zeros(len(keys), dtype=bool)


def _tree(texts: list[bytes], depth: int) -> ContextTree:
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    grams, sizes = _grams(data, np.cumsum([0, *map(len, texts)])[:-1], depth)
    keys, counts = [], []
    for size in range(1, depth + 2):
        of_size = grams[sizes >= size] & np.int64((1 << 8 * size) - 1) | np.int64(1 << 8 * size)
        key, count = np.unique(of_size, return_counts=True)
        keys.append(key)
        counts.append(count)
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    contexts, context, kinds = np.unique(keys >> 8, return_inverse=True, return_counts=True)
    total = np.bincount(context, weights=counts, minlength=len(contexts)) + kinds
    return ContextTree(keys, np.log2(total[context] / counts), contexts, np.log2(total / kinds))


def _grams(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the bytes before it in its text, as one number, and the gram's size in bytes.

    A bit above the first byte tells grams of different sizes apart.
    """
    begins = np.zeros(len(data), dtype=np.int64)
    begins[starts[starts < len(data)]] = starts[starts < len(data)]
    sizes = np.minimum(np.arange(len(data)) - np.maximum.accumulate(begins), depth) + 1
    grams = np.zeros(len(data), dtype=np.int64)
    for back in range(depth + 1):
        grams[back:] |= data[:len(data) - back].astype(np.int64) << 8 * back
    marks = np.int64(1) << 8 * sizes
    return grams & (marks - 1) | marks, sizes


def has_letters(text_col: str = "text") -> Column:
    """Whether a text has any letter; false for NULL."""
    return text_of(text_col).rlike(r"\p{L}")


def predict_languages(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, code_bits, text_bytes``.

    The language whose tree gives the whole text its shortest code wins, the alphabetically
    first on a tie. ``score`` is that language's share of probability among all learned ones.
    ``code_bits`` is the length of that code, well below 8 bits a byte for text like the learned.
    A text that is NULL, empty or without any letter is ``und`` with score 0 and no code, and so is
    every text when nothing was learned. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "text", _CHUNK_BYTES):
                yield _scored(part, shared.value)

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.when(has_letters(text_col), text_of(text_col)).otherwise("").cast("binary").alias("text"),
    ).mapInArrow(score, "doc_id long, lang_pred string, score double, code_bits double, text_bytes long")


def _scored(batch: pa.RecordBatch, trees: ContextTrees) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    sizes = np.array(list(map(len, texts)), dtype=np.int64)
    filled = np.flatnonzero(sizes)
    names = np.full(len(texts), UNDETERMINED, dtype=object)
    scores, shortest = np.zeros(len(texts)), np.full(len(texts), np.nan)
    if len(filled) and trees.trees:
        starts = (np.cumsum(sizes) - sizes)[filled]
        grams, gram_sizes = _grams(np.frombuffer(b"".join(texts), dtype=np.uint8), starts, trees.depth)
        distinct, first, which = np.unique(grams, return_index=True, return_inverse=True)
        lengths = np.stack([np.add.reduceat(trees.trees[language].bits(distinct, gram_sizes[first], trees.depth)[which], starts)
                            for language in trees.languages])
        names[filled] = np.array(trees.languages, dtype=object)[lengths.argmin(0)]
        scores[filled] = 1 / np.exp2(np.maximum(lengths.min(0) - lengths, -1000)).sum(0)
        shortest[filled] = lengths.min(0)
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(names, type=pa.string()), pa.array(scores),
         pa.array(shortest, mask=np.isnan(shortest)), pa.array(sizes)],
        names=["doc_id", "lang_pred", "score", "code_bits", "text_bytes"])
