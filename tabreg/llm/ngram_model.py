"""Score texts with a bigram model whose pair counts lie in log-frequency Bloom filters.

The texts are dealt into groups. A group asks for the counts of its distinct words and pairs and, in
the same message, says how often its training texts hold them. Each range of keys adds these up, keeps
the pairs in a filter of its own, and answers every group in the order of its keys. The model grows
with the corpus, and no worker needs to hold all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.count_filter import CountFilter
from tabreg.llm.postings import BLOCKS, blocks, by_range, range_bits, ranges, starts_of
from tabreg.llm.store import stored
from tabreg.llm.words import Words, hash_words, in_chunks

#: A key that a group asks for, and how often the group's training texts hold it.
_USE = np.dtype([("key", "<u8"), ("group", "<u4"), ("n", "<u4"), ("is_word", "u1")])
#: The end of a text, as the hash of a token.
_END = np.uint64(0x452821E638D01377)
_BLOCKS = pa.schema([("bucket", pa.int32()), ("ready", pa.bool_()), ("data", pa.binary())])
_SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64())])


def _hashed(texts: pa.Table) -> Words:
    """The tokens of all texts: their words, and an end after each text."""
    parts = [hash_words(part["text"], lower=True) for batch in texts.to_batches() for part in in_chunks(batch, "text")]
    first = np.r_[0, np.cumsum(np.concatenate([p.counts for p in parts]))]
    return Words(np.insert(np.concatenate([p.hashes for p in parts]), first[1:], _END), first + np.arange(len(first)))


def _uses(keys: np.ndarray, learned: np.ndarray, group: int, is_word: int) -> np.ndarray:
    keys, which = np.unique(keys, return_inverse=True)
    rows = np.empty(len(keys), dtype=_USE)
    rows["key"], rows["group"], rows["is_word"] = keys, group, is_word
    rows["n"] = np.bincount(which, weights=learned, minlength=len(keys))
    return rows


def _planes(counts: np.ndarray) -> bytes:
    """The counts' lowest bytes, then the next, and so on: long runs of zeros, which compress well."""
    return counts.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.array(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T, order="C").view("<u8").ravel()


def _answers(uses: np.ndarray, bits: int) -> pa.RecordBatch:
    """The counts of one range's keys for each group, in key order; the first row has the range's totals."""
    order = np.argsort(uses["key"], kind="stable")
    starts = starts_of(uses["key"][order])
    sums = np.add.reduceat(uses["n"][order].astype(np.int64), starts)
    is_word = uses["is_word"][order][starts] > 0
    of_words = sums[is_word]
    pairs = uses["key"][order][starts][~is_word]
    sums[~is_word] = CountFilter(pairs, sums[~is_word]).counts(pairs)
    counts = np.empty(len(uses), dtype=np.int64)
    counts[order] = np.repeat(sums, np.diff(np.r_[starts, len(uses)]))
    cuts = [*starts_of(uses["group"]), len(uses)]
    rest = [0] * (len(cuts) - 2)
    return pa.RecordBatch.from_pydict({
        "group": pa.array(uses["group"][cuts[:-1]].astype(np.int64)),
        "bucket": pa.array([int(uses["key"][0] >> np.uint64(64 - bits))] * (len(cuts) - 1), type=pa.int32()),
        "counts": pa.array([_planes(counts[a:b]) for a, b in zip(cuts, cuts[1:])], type=pa.binary()),
        "tokens": pa.array([int(of_words.sum()), *rest]), "kinds": pa.array([int((of_words > 0).sum()), *rest])})


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                weight: float = 100.0) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the documents where ``held_out`` is false and scores all of them. Tokens are
    the words, A-Z in lower case, and one end per text. ``base_score`` is the log10 probability under
    word counts c, (c + 0.5) / (N + 0.5 * (V + 1)) each; ``n_known`` counts tokens with c > 0. ``score``
    is that of the bigram model: (pair + weight * token) / (context + weight), where pair and context are
    counts and token is the token's probability as in the base. A text's first token has no context. The
    counts of single tokens are exact and those of pairs rounded down, so what can follow a word has a
    probability of 1 at most.

    A NULL or empty text is its end alone. Rows without an identifier are learned from, but have NULL
    scores. Rows that repeat an identifier count each in training.
    """
    bits = range_bits(docs, text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                       held_out.alias("held_out"))
    texts = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << bits)))

    def asked(part: pa.Table) -> pa.Table:
        words, group = _hashed(part), part["group"][0].as_py()
        learned = np.asarray(part["held_out"].fill_null(True).to_numpy()) == 0
        pairs, owner, _ = words.grams(2)
        uses = np.concatenate([_uses(words.hashes, learned[words.owners()], group, 1), _uses(pairs, learned[owner], group, 0)])
        return pa.Table.from_batches(blocks(uses, bits), _BLOCKS)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uses in ranges(batches, _USE):
            yield _answers(uses, bits)

    answers = stored(by_range(texts.groupBy("group").applyInArrow(asked, BLOCKS)).mapInArrow(
        answered, "group long, bucket int, counts binary, tokens long, kinds long"), "scoring")
    tokens, kinds = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    total = tokens + 0.5 * (kinds + 1)

    def scored(part: pa.Table, counts: pa.Table) -> pa.Table:
        return _scores(part, counts, total, weight)

    results = texts.groupBy("group").cogroup(answers.select("group", "bucket", "counts").groupBy("group")).applyInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")

    def known(name: str) -> Column:
        return F.when(F.col("doc_id").isNotNull(), F.col(name)).alias(name)

    return results.select("doc_id", "held_out", known("n_tokens"), known("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                          known("base_score"), known("score"))


def _scores(texts: pa.Table, answers: pa.Table, total: float, weight: float) -> pa.Table:
    words, n = _hashed(texts), texts.num_rows
    owner = words.owners()
    pairs, pair_owner, at = words.grams(2)
    word_keys, word = np.unique(words.hashes, return_inverse=True)
    pair_keys, pair = np.unique(pairs, return_inverse=True)
    counts = np.zeros(len(word_keys) + len(pair_keys))
    if len(counts):
        counts[np.argsort(np.concatenate([word_keys, pair_keys]), kind="stable")] = np.concatenate(
            [_from_planes(data.as_py()) for data in answers.sort_by("bucket")["counts"]])
    of_word, of_pair = counts[word], counts[len(word_keys) + pair]
    single = (of_word + 0.5) / total
    chance = single.copy()
    second = words.first[pair_owner] + at + 1
    chance[second] = (of_pair + weight * single[second]) / (of_word[second - 1] + weight)
    return pa.Table.from_arrays([
        texts["doc_id"], texts["held_out"], pa.array(words.counts),
        pa.array(np.bincount(owner[of_word > 0], minlength=n)),
        pa.array(np.bincount(owner, weights=np.log10(single), minlength=n)),
        pa.array(np.bincount(owner, weights=np.log10(chance), minlength=n))], schema=_SCORES)
