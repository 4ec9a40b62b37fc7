import hashlib
import random
import re

from tabreg.llm.exact_copies import drop_exact_copies, exact_copies
from tabreg.llm.radix_trie import RadixTrie


def expected(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    result = []
    for (doc_id, _), text in zip(rows, texts):
        same = [other for (other, _), t in zip(rows, texts) if t == text]
        known = [i for i in same if i is not None]
        keep = min(known) if known else None
        result.append((doc_id, keep, len(same), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    return result


def test_matches_comparison_of_all_texts(make_documents, odd_texts):
    texts = [*odd_texts, "a b", "a \n b", " a b", "a b ", "A b"]
    rows = [(100 - i, text) for i, text in enumerate(texts)] + [(100, None), (None, "a"), (7, "alone")]
    got = exact_copies(make_documents(rows).repartition(4)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows)))


def test_small_task_budget_gives_the_same_groups(make_documents):
    rows = [(i, f"{i % 7} text {'x' * (i % 5)}") for i in range(200)]
    got = exact_copies(make_documents(rows), task_bytes=40).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_dropping_keeps_one_unchanged_row_of_each_group(make_documents):
    docs = make_documents([(3, "a  b"), (2, "a b"), (2, "a b"), (5, None), (4, ""), (9, "c"), (None, "c"), (None, "d")])
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == [("2", "a b"), ("4", ""), ("9", "c"), ("None", "d")]


def test_empty_table(make_documents):
    assert exact_copies(make_documents([])).count() == 0
    assert drop_exact_copies(make_documents([])).count() == 0


def test_trie_holds_and_spills_whole_strings():
    draw = random.Random(5)
    texts = [bytes(draw.choices(b"ab", k=draw.randint(0, 8))) for _ in range(500)]
    trie, seen = RadixTrie(), []
    for i, text in enumerate(texts):
        trie.add(text, i)
        if trie.held > 60:
            seen += trie.spill(30)
            assert trie.held <= 30
    seen += trie.drain()
    assert trie.held == 0
    for text in set(texts):
        owners = [owner for other, owner in seen if other == text]
        assert min(o.smallest for o in owners) == texts.index(text)
        assert sum(o.rows for o in owners) == texts.count(text)
