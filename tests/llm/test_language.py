import math
import random
import string
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from made_texts import prose
from tabreg.llm.language import fit_context_trees, predict_languages


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    trees = fit_context_trees(docs.where("doc_id % 4 != 2"))
    predicted = predict_languages(docs.where("doc_id % 4 = 2").drop("lang", "source"), trees)
    rows = predicted.join(docs, "doc_id").select("lang", "lang_pred", "score").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(make_documents, odd_texts):
    docs = make_documents([(i, text, "xx" if i % 2 else "yy") for i, text in enumerate([*odd_texts, "12 !?", "é"])])
    got = {r["doc_id"]: r for r in predict_languages(docs, fit_context_trees(docs)).collect()}
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {0, 1, 2, 10}
    assert len(got) == 12 and all(r["score"] == 0 for r in got.values() if r["lang_pred"] == "und")


def test_nothing_learned(make_documents):
    docs = make_documents([(1, "abc", None)])
    assert predict_languages(docs, fit_context_trees(docs)).first()["lang_pred"] == "und"
    assert predict_languages(docs.limit(0), fit_context_trees(docs)).count() == 0


def test_unlabelled_documents_with_letters_stay(spark, make_documents):
    for lang in (None, "xx"):
        docs = make_documents([(1, "abc", lang), (2, "é", None), (3, "12 !?", None), (4, None, None)])
        assert {r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 2}


def plain_bits(training, text, depth):
    """Code length of a text, context by context with dictionaries."""
    followers = defaultdict(Counter)
    for part in training:
        for i, byte in enumerate(part):
            for size in range(min(depth, i) + 1):
                followers[part[i - size:i]][byte] += 1
    total = 0.0
    for i, byte in enumerate(text):
        for size in range(min(depth, i), -1, -1):
            seen = followers.get(text[i - size:i])
            if not seen:
                continue
            whole = sum(seen.values()) + len(seen)
            if byte in seen:
                total -= math.log2(seen[byte] / whole)
                break
            total -= math.log2(len(seen) / whole)
        else:
            total += 8
    return total


@pytest.mark.parametrize("depth", [0, 2, 4])
def test_code_lengths_match_a_plain_version(make_documents, depth):
    learned = {"xx": [prose(i, 40) for i in range(5)] + ["a", "é"], "yy": [prose(i, 30).upper() for i in range(5)]}
    texts = [prose(9, 50), prose(8, 20).upper(), "a", "ab", "日本 text", "zzzzzzz", prose(1, 40)]
    rows = [(i, text, lang) for i, (lang, text) in enumerate((lang, text) for lang, parts in learned.items() for text in parts)]
    trees = fit_context_trees(make_documents(rows), depth=depth)
    got = predict_languages(make_documents(list(enumerate(texts))), trees).orderBy("doc_id").collect()
    for text, row in zip(texts, got):
        lengths = {lang: plain_bits([part.encode() for part in parts], text.encode(), depth) for lang, parts in learned.items()}
        assert row["lang_pred"] == min(lengths, key=lengths.get)
        assert row["code_bits"] == pytest.approx(min(lengths.values()))


def test_encoded_data_goes_and_clean_texts_stay(spark, small_dir, make_documents):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    draw = random.Random(7)
    # Made up: random letters and digits, like data written as text.
    noise = make_documents([(-1 - i, "".join(draw.choices(string.ascii_letters + string.digits + "+/", k=400)), None, "web") for i in range(20)])
    kept = corpus_pipeline.identify_language(spark, docs.unionByName(noise.select(docs.columns)), "")
    assert kept.where("doc_id < 0").count() == 0
    words = "size(regexp_extract_all(text, '[a-z]{2,} ', 0)) > 20"
    assert kept.where(words).where("doc_id >= 0").count() == docs.where(words).count()
