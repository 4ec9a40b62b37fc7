import random

from made_texts import prose
from tabreg.llm.components import components
from tabreg.llm.near_copies import near_copies


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def edited(text, n, draw):
    words = text.split()
    for _ in range(n):
        words[draw.randrange(len(words))] = str(draw.random())
    return " ".join(words)


def test_matches_comparison_of_all_sets(make_documents, odd_texts):
    draw = random.Random(11)
    texts = [*odd_texts, "A B c d", "a b C d", "a b c", "one two three four five", "one two three four five six"]
    base = prose(20, 150)
    texts += [edited(base, draw.randrange(9), draw) for _ in range(90)]
    boiler = prose(21, 90)
    texts += [f"{boiler} {prose(100 + i, draw.randrange(5, 60))}" for i in range(60)]
    texts += [edited(prose(22 + i % 9, 12 + 30 * (i % 9)), draw.randrange(5), draw) for i in range(80)]
    rows = list(zip(draw.sample(range(10_000), len(texts)), texts))
    got = near_copies(make_documents(rows).repartition(5)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected(rows)


def test_odd_rows(make_documents):
    docs = make_documents([(1, "a b"), (1, "a b"), (None, "a b"), (0, "a b"), (3, None)])
    assert sorted(map(str, map(tuple, near_copies(docs).collect()))) == [
        "(0, 1, 0)", "(1, 1, 0)", "(1, 1, 0)", "(3, 0, 3)", "(None, None, None)"]
    assert near_copies(make_documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (201, 200), (200, 202)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200, 202: 200}
