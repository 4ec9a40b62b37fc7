import random

from tabreg.llm.repeated_passages import remove_repeated_passages


def expected(rows, window):
    first = {}
    split = {i: (text or "").encode().split() for i, text in rows}
    for i in sorted(split):
        for at in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][at:at + window]), i)
    result = {}
    for i, words in split.items():
        gone = {at + k for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] < i for k in range(window)}
        result[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return result


def test_matches_comparison_of_all_windows(make_documents, odd_texts):
    draw = random.Random(9)
    words = [[str(draw.randrange(1000)) for _ in range(draw.randrange(10, 90))] for _ in range(30)]
    texts = list(odd_texts)
    for _ in range(80):
        texts.append("  ".join(" ".join(draw.choice(words)) for _ in range(draw.randrange(1, 5))))
    texts.append(" ".join(["same"] * 200))
    texts.append(" ".join(["same"] * 60))
    ids = draw.sample(range(1000), len(texts))
    rows = list(zip(ids, texts))
    for window in (50, 7):
        got = remove_repeated_passages(make_documents(rows).repartition(5), window).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected(rows, window)


def test_rows_without_identifier_stay_whole(make_documents):
    text = " ".join(map(str, range(60)))
    got = remove_repeated_passages(make_documents([(1, text), (None, text), (2, text)])).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {1: 0, None: 0, 2: 60}
    assert remove_repeated_passages(make_documents([])).count() == 0
