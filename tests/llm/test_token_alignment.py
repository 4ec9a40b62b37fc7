import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabreg.llm.queries import byte_vocabulary, piece_model
from tabreg.llm.token_alignment import Aligner, _counted, align_tokens, rate_links

# Made up: blanks of all kinds, special tokens' strings, the mark that stands for a blank, bytes without a piece.
TEXTS = ["a  b", " x", "y ", "\n\ttab nbsp  em", "<|endoftext|> </s> <unk> <0x41>", "▁mark", "日本語 text 👩‍👩‍👧 é é",
         "don't stop 1234567890 http://x.org/?a=b", "word\r\n\r\n  word", "\x00 \x1c nul", "Antidisestablishmentarianism "*3]


def expected(texts):
    """Groups and links found by walking through the ends of both token rows of whole texts."""
    a = Tokenizer.from_file(byte_vocabulary())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=piece_model())
    decoder = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    for byte in range(256):
        if byte not in decoder.values():
            decoder[chr(256 + sum(v not in range(33, 127) and v not in range(161, 173) and v not in range(174, 256) for v in range(byte)))] = byte
    rows = []
    for text in texts:
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        a_parts = [bytes(decoder[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == b" " + text.encode():
            rows.append((0, 0, "", []))
            continue
        ends = [[sum(map(len, parts[:i + 1])) for i in range(len(parts))] for parts in (a_parts, b_parts)]
        groups, links, last = [], [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            inside = [[i for i, end in zip(ids, side) if last < end <= cut] for ids, side in ((a_ids, ends[0]), (b_ids, ends[1]))]
            groups.append("|".join(",".join(map(str, ids)) for ids in inside))
            links.append((inside[0][-1], inside[1][-1]))
            last = cut
        rows.append((len(a_ids), len(b_ids), ";".join(groups), links))
    return rows


def test_matches_a_walk_over_whole_texts(make_documents, odd_texts):
    texts = [*[t for t in odd_texts if t is None or len(t) < 5000], *TEXTS, "y ", "a b", "the cat sat on the mat"]
    rows = [(i, text) for i, text in enumerate(texts)]
    got = {r["doc_id"]: r for r in rate_links(align_tokens(make_documents(rows).repartition(3), byte_vocabulary(), piece_model())).collect()}
    wanted = expected(texts)
    counts = Counter(link for *_, links in wanted for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(wanted):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_links"]) == (n_a, n_b, groups, len(links)), repr(texts[i])[:80]
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert r["count_sum"] == sum(counts[link] for link in links)
        assert r["n_best"] == sum(counts[link] == highest[link[1]] for link in links)


def test_long_text_without_blanks_and_empty_table(make_documents):
    docs = make_documents([(1, "ab" * 100_000), (None, None)])
    got = {r["doc_id"]: r for r in rate_links(align_tokens(docs, byte_vocabulary(), piece_model())).collect()}
    assert got[1]["n_links"] > 0 and got[None]["n_a"] == 0
    assert rate_links(align_tokens(make_documents([]), byte_vocabulary(), piece_model())).count() == 0


def test_missing_vocabulary_is_an_error(make_documents):
    with pytest.raises(FileNotFoundError):
        align_tokens(make_documents([]), os.path.join(os.environ["TOKENIZER_DIR"], "none.json"), piece_model())


def test_links_are_counted_in_less_memory_than_they_take():
    links = np.random.default_rng(3).integers(0, 5_000, (4_000, 1_000))
    batch = pa.RecordBatch.from_pydict({"links": [row.astype("<i8").tobytes() for row in links]})
    tracemalloc.start()
    got = [row for part in _counted(iter([batch, batch.slice(0, 0), batch.slice(5, 1)])) for row in part.to_pylist()]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {row["pair"]: row["n"] for row in got} == Counter(links.ravel().tolist()) + Counter(links[5].tolist())
    assert len(got) == 5_000 and most < batch.nbytes


def test_a_forgotten_piece_is_aligned_again(monkeypatch):
    monkeypatch.setattr("tabreg.llm.token_alignment._KEPT_PIECES", 3)
    monkeypatch.setattr("tabreg.llm.token_alignment._NEW_PIECES", 2)
    with open(byte_vocabulary(), encoding="utf-8") as a, open(piece_model(), "rb") as b:
        aligner = Aligner(a.read(), b.read())
    texts = ["the cat sat", "on the mat", "a cat", "the dog sat on a cat", "", "the cat sat"] * 3
    rows = [row for text in texts for row in aligner.align([text])]
    assert [row and (row[2], row[3], row[0], np.frombuffer(row[1], dtype="<i8").tolist()) for row in rows] == [
        (n_a, n_b, groups, [a << 32 | b for a, b in links]) if n_a else None for n_a, n_b, groups, links in expected(texts)]
