import re
from collections import defaultdict

import pytest

import corpus_pipeline
from made_texts import prose
from tabreg.llm.mixing import mix_sources, schedule_slots


def targets(sizes):
    """Reshare step by step what exceeds twice a source's size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    result, open_sources, rest = {}, set(names), 1.5 * sum(sizes.values())
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if rest * weight[s] / total > 2 * sizes[s]}
        if not over:
            return result | {s: rest * weight[s] / total for s in open_sources}
        result |= {s: 2.0 * sizes[s] for s in over}
        rest -= sum(2 * sizes[s] for s in over)
        open_sources -= over
    return result


def test_sources_come_near_their_targets(make_documents):
    rows = [(i, " ".join(["w"] * (i * 37 % 90)), None, ["b", "a", "Z", None, "é", "hot"][min(i % 9, 5)]) for i in range(900)]
    rows += [(-1, None, None, "a"), (-2, "", None, None), (-3, " \t", None, "blank"), (5, rows[5][1], None, rows[5][3])]
    docs = make_documents(rows)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, wanted = defaultdict(int), defaultdict(int), {}
    for _, text, _, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert r["source_size"] == sizes[r["source"]]
        taken[r["source"]] += r["taken"]
        wanted[r["source"]] = r["target"]
    assert wanted == pytest.approx(targets(sizes))
    assert all(abs(taken[s] - wanted[s]) <= max(5, 0.005 * wanted[s]) for s in wanted)
    assert sorted(map(str, mix_sources(docs.repartition(5)).collect())) == sorted(map(str, got))


def test_small_sources_reach_their_targets_beside_large_ones(make_documents):
    rows = [(i, "w " * 1_000_000, None, "large") for i in range(10)]
    rows += [(100 + i, "w " * (1 + i % 50), None, f"small {i}") for i in range(200)]
    got = mix_sources(make_documents(rows)).where("source <> 'large'").collect()
    assert len(got) == 200
    assert all(r["taken"] == round(r["target"]) > 0 for r in got)


def test_any_stretch_of_the_mix_has_the_wanted_proportions(spark):
    targets = spark.createDataFrame([(1, 5000.0), (2, 2000.0), (3, 995.5), (4, 3.0)], "source_no int, target double")
    slots = sorted(schedule_slots(targets, 10).collect())
    assert [r["slot"] for r in slots] == list(range(801))
    for source, n in ((1, 500), (2, 200), (3, 100), (4, 1)):
        assert [r["block"] for r in slots if r["source_no"] == source] == list(range(n))
    for start in range(0, 700, 50):
        assert abs(sum(r["source_no"] == 1 for r in slots[start:start + 100]) - 62.4) < 4


def test_empty_tables(make_documents):
    assert mix_sources(make_documents([])).count() == 0
    assert [r["taken"] for r in mix_sources(make_documents([(1, None, None, None)])).collect()] == [0]


def shares(rows, stretches):
    """The share of words that each source has in equal stretches of (place, source, words) rows."""
    rows = sorted(rows)
    cut = len(rows) // stretches
    for start in range(0, cut * stretches, cut):
        part = rows[start:start + cut]
        total = sum(words for *_, words in part)
        yield {source: sum(words for _, s, words in part if s == source) / total for source in "abc"}


def test_any_stretch_of_the_mix_has_the_target_proportions(spark, make_documents):
    docs = make_documents([(i, prose(i, 20 + i % 30), None, "abc"[i % 3]) for i in range(3000)])
    got = mix_sources(docs).collect()
    whole = {r["source"]: r["target"] for r in got}
    total = sum(whole.values())
    assert all(len(r["places"]) == -(-r["taken"] // r["size"]) for r in got)
    placed = [(place, r["source"], r["size"]) for r in got for place in r["places"]]
    for part in shares(placed, 20):
        assert all(abs(part[source] - whole[source] / total) < 0.05 for source in "abc")
    mixed = [(i, r["source"], len(r["text"].split())) for i, r in enumerate(corpus_pipeline.mix(spark, docs, "").collect())]
    for part in shares(mixed, 10):
        assert all(abs(part[source] - whole[source] / total) < 0.08 for source in "abc")
