import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from made_texts import prose
from tabreg.llm.count_filter import LEVELS, CountFilter
from tabreg.llm.ngram_model import score_texts
from tabreg.llm.store import remainder


def test_base_scores_match_plain_counts(make_documents, odd_texts):
    draw = random.Random(2)
    rows = list(enumerate([*odd_texts, *[f"The {prose(i % 30, draw.randrange(60))} END the" for i in range(150)]]))
    docs = make_documents(rows)
    held = {r[0] for r in docs.where(remainder("doc_id", 5) == 1).select("doc_id").collect()}
    split = {i: [*(text or "").encode().lower().split(), None] for i, text in rows}
    counts = Counter(word for i, words in split.items() if i not in held for word in words)
    total, kinds = sum(counts.values()), len(counts)
    got = score_texts(docs.repartition(4), remainder("doc_id", 5) == 1).collect()
    assert len(got) == len(rows)
    for r in got:
        words = split[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            r["doc_id"] in held, len(words), sum(counts[w] > 0 for w in words), total)
        assert abs(r["base_score"] - base) < 1e-6 * max(1, -base)
        assert r["score"] < 0


def test_held_out_texts_score_better_than_by_single_words(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    row = score_texts(docs, remainder("doc_id", 5) == 1).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert row[0] > row[1]


def test_scores_match_rounded_pair_counts_of_many_pairs(make_documents):
    draw = random.Random(3)
    rows = [(i, " ".join(f"w{draw.randrange(5_000)}" for _ in range(20_000))) for i in range(6)]
    rows += [(100 + i, " ".join(f"w{j}" for j in range(i))) for i in range(1, 300)]
    tokens = {i: [*text.split(), None] for i, text in rows}
    words = Counter(word for split in tokens.values() for word in split)
    pairs = Counter(pair for split in tokens.values() for pair in pairwise(split))
    total = sum(words.values()) + 0.5 * (len(words) + 1)
    got = {r["doc_id"]: r["score"] for r in score_texts(make_documents(rows), F.lit(False)).collect()}
    assert len(got) == len(rows)
    for i, split in [*list(tokens.items())[:3], *list(tokens.items())[6::20]]:
        single = {w: (words[w] + 0.5) / total for w in split}
        rounded = {pair: max(level for level in LEVELS if level <= pairs[pair]) for pair in pairwise(split)}
        score = math.log10(single[split[0]]) + sum(
            math.log10((rounded[a, b] + 100 * single[b]) / (words[a] + 100)) for a, b in pairwise(split))
        assert abs(got[i] - score) < 1e-4 * -score


def test_what_can_follow_a_word_has_a_probability_of_one_at_most(make_documents):
    draw = random.Random(6)
    vocabulary = [*"abcdefghij", "never-seen"]
    training = [(i, " ".join(draw.choices(vocabulary[:10], weights=range(1, 11), k=draw.randrange(1, 9)))) for i in range(3000)]
    probes = ["", *vocabulary, *[f"j {word}" for word in vocabulary]]
    rows = score_texts(make_documents([*training, *[(-1 - i, text) for i, text in enumerate(probes)]]), F.col("doc_id") < 0).where("held_out").collect()
    score, base = ({probes[-1 - r["doc_id"]]: r[name] for r in rows} for name in ("score", "base_score"))
    first = {word: base[word] - base[""] for word in vocabulary}
    end_after = {word: score[word] - first[word] for word in vocabulary}
    following = [end_after["j"], *[score[f"j {word}"] - first["j"] - end_after[word] for word in vocabulary]]
    assert 0.7 < sum(10**x for x in following) <= 1 + 1e-9


def test_filter_keeps_every_key():
    keys = np.random.default_rng(1).integers(0, 2**63, 200_000).astype(np.uint64)
    counts = np.arange(len(keys)) % 1000
    got = CountFilter(keys, counts).counts(keys)
    rounded = np.r_[0, LEVELS][np.searchsorted(LEVELS, counts, side="right")]
    assert (got >= rounded).all() and (got != rounded).mean() < 0.002
    assert (CountFilter(keys[:0], counts[:0]).counts(keys) == 0).all()


def test_empty_and_unidentified_rows(make_documents):
    assert score_texts(make_documents([]), F.lit(False)).count() == 0
    rows = score_texts(make_documents([(None, "a b"), (1, "a")]), F.lit(False)).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {None: None, 1: 2}
