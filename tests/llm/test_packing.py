import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tabreg.llm.packing import best_fit, pack
from tabreg.llm.tokens import TextEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(PATH)


def test_cached_units_give_the_ids_of_whole_texts(tokenizer, odd_texts, spark, odd_dir):
    texts = [t or "" for t in odd_texts] + [
        "a  b", "a \n b", "\n\nx ", "it's  we'll 12 ab12", "<|endoftext|> a <|endoftext|>", "x\x1c\x1cy\x85z  w", "  "]
    texts += [r[0] or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").limit(300).collect()]
    encoder = TextEncoder(open(PATH, encoding="utf-8").read())
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_new_words_are_encoded_together(tokenizer):
    encoder = TextEncoder(open(PATH, encoding="utf-8").read())
    given = []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder._tokenizer = Counting()
    text = "".join(f" word{i}, été{i}\n{i}" for i in range(500))
    assert np.frombuffer(next(encoder.encode([text])), dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(given) == 1


def test_a_word_is_kept_once_whatever_follows_it(tokenizer):
    encoder = TextEncoder(open(PATH, encoding="utf-8").read())
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}é" for i in range(500)]
    texts = ["".join(f" {word}{mark}" for word in words) for mark in ("", ".", ",", "!?", "'s", "'", "-x", "\u0301", "я", "7", "×")]
    texts.append("don't 'see x's, (a) b_c 'tis\nend. ùñ.é e\u0301. ß\xa0ß; ²a.")
    for text, ids in zip(texts[:6], encoder.encode(texts[:6])):
        assert np.frombuffer(ids, dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder._cache) == 505
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_sequences_restore_every_document(make_documents, odd_texts, tokenizer):
    rows = [(i, text) for i, text in enumerate(odd_texts)]
    got = pack(make_documents(rows), PATH, items_per_task=4).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in got:
        by_doc[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append(row)
    assert set(by_doc) == set(range(len(rows)))
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        pieces = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert [r["start"] for r in pieces] == np.cumsum([0, *[r["length"] for r in pieces[:-1]]]).tolist()
        assert all(r["length"] == 2048 for r in pieces[1:]) and sum(r["length"] for r in pieces) == len(ids)
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    for members in by_sequence.values():
        end = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 2048


def test_best_fit_fills_bins():
    sizes = np.random.default_rng(3).integers(1, 2048, 5000)
    bins = best_fit(sizes, 2048)
    assert sorted(i for b in bins for i in b) == list(range(5000))
    assert all(sizes[b].sum() <= 2048 for b in bins)
    assert len(bins) <= 1.01 * -(-sizes.sum() // 2048)


def test_empty_table(make_documents):
    assert pack(make_documents([]), PATH).count() == 0
