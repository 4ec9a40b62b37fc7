"""Audit how text filters interact: what each removes in any order, alone, and from good documents.

Repeated texts are found by radix tries over whole texts. The texts are dealt out by range, with
prefixes just long enough to tell neighbouring ranges apart, so texts with a long common beginning
are split too. Each task first merges its own copies, so a text that fills a third of the corpus
leaves a task as one candidate.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.radix_trie import Owner, RadixTrie
from tabreg.llm.store import text_of

FILTERS = "ABCDE"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that go on with a code point begun earlier.
_CONTINUED = bytes(range(0x80, 0xC0))
_TASK_BYTES = 32 << 20
_JUDGED = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("failed", pa.string()), ("text", pa.binary()), ("range", pa.int32())])


def range_edges(texts: DataFrame, range_bytes: int = 1 << 20, most_ranges: int = 10_000, per_range: int = 5,
                prefix_chars: int = 1000) -> list[bytes]:
    """Where ranges of the column ``text`` begin, each as short as tells it from the text before it.

    The edges come from a sample of ``per_range`` prefixes for each range, at most 50,000 in all. They
    decide only how the work is spread, never a result.
    """
    total, rows = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    n_ranges = min(most_ranges, total // range_bytes + 1)
    if n_ranges == 1:
        return []
    chosen = texts.sample(min(1.0, n_ranges * per_range / rows), seed=1).select(F.substring("text", 1, prefix_chars)).collect()
    sample = sorted({row[0].encode() for row in chosen})
    edges = []
    for at in sorted({i * len(sample) // n_ranges for i in range(1, n_ranges)} - {0}):
        before, text = sample[at - 1], sample[at]
        same = next((i for i, (a, b) in enumerate(zip(before, text)) if a != b), len(before))
        edges.append(text[:same + 1])
    return edges


def failed_filters(docs: DataFrame, least_words: int = 50, least_distinct: int = 65, most_capitals: int = 5,
                   symbols: str = "#$%&*|", id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source", range_bytes: int = 1 << 20, task_rows: int = 100_000) -> DataFrame:
    """One row per document: ``doc_id, part, failed``, the letters of all filters that its text fails.

    A: fewer than ``least_words`` words. B: under ``least_distinct`` percent of the words are distinct. C:
    over ``most_capitals`` percent of the characters are A-Z. D: has one of ``symbols``. E: a document with a
    smaller identifier has the same text. Words lie between blanks (space, U+0009 to U+000D).

    A NULL text counts as empty, a NULL ``part`` as ''. A NULL identifier is larger than any other; rows
    with equal identifiers are no copies of each other. An empty table gives no rows.

    The texts of a range are about ``range_bytes`` long together. A task flags its rows whenever it holds
    ``task_rows`` of them, or 32 MB of text.
    """
    def failures(text: bytes) -> str:
        words = text.split()
        capitals = len(text) - len(text.translate(None, _CAPITALS))
        failed = (len(words) < least_words, 100 * len(set(words)) < least_distinct * len(words),
                  100 * capitals > most_capitals * len(text.translate(None, _CONTINUED)),
                  len(text.translate(None, symbols.encode())) < len(text))
        return "".join(letter for letter, fails in zip(FILTERS, failed) if fails)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    edges = range_edges(texts, range_bytes)
    columns = "doc_id long, part string, failed string, text binary, range int"
    return (
        texts.withColumn("text", F.col("text").cast("binary"))
        .mapInArrow(lambda batches: _candidates(batches, failures, edges, task_rows), columns)
        .repartition("range").sortWithinPartitions("text")
        .mapInArrow(lambda batches: _settled(batches, task_rows), columns).select("doc_id", "part", "failed")
    )


def _candidates(batches: Iterator[pa.RecordBatch], failures: Callable[[bytes], str], edges: list[bytes],
                task_rows: int) -> Iterator[pa.RecordBatch]:
    """Rows that a task knows to be copies, without their text, and the others with it."""
    trie, rows = RadixTrie(), []
    for batch in batches:
        for doc_id, part, text in zip(batch["doc_id"].to_pylist(), batch["part"].to_pylist(), batch["text"]):
            text = text.as_py()
            rows.append((doc_id, part, failures(text), trie.add(text, doc_id)))
            if trie.held > _TASK_BYTES or len(rows) >= task_rows:
                yield from _traversed(trie, rows, edges)
                rows = []
    yield from _traversed(trie, rows, edges)


def _settled(batches: Iterator[pa.RecordBatch], task_rows: int) -> Iterator[pa.RecordBatch]:
    """Settle candidates, sorted by text. Rows without a text are settled and pass."""
    trie, rows, last = RadixTrie(), [], None
    for batch in batches:
        passed = batch.filter(batch["text"].is_null())
        if passed.num_rows:
            yield passed
        batch = batch.filter(batch["text"].is_valid())
        for doc_id, part, failed, text in zip(*(batch[name].to_pylist() for name in ("doc_id", "part", "failed")), batch["text"]):
            text = text.as_py()
            if text != last and (trie.held > _TASK_BYTES or len(rows) >= task_rows):
                yield from _traversed(trie, rows)
                rows = []
            last = text
            rows.append((doc_id, part, failed, trie.add(text, doc_id)))
    yield from _traversed(trie, rows)


def _traversed(trie: RadixTrie, rows: list[tuple[int | None, str, str, Owner]], edges: list[bytes] | None = None) -> Iterator[pa.RecordBatch]:
    """Empty the trie and flag the rows whose text has a smaller owner.

    With ``edges``, the rest may have one elsewhere and keeps its text and the number of its range.
    """
    texts = {id(owner): text for text, owner in trie.drain()} if edges is not None else {}
    out, held = [], 0
    for number, (doc_id, part, failed, owner) in enumerate(rows):
        if owner.smallest is not None and (doc_id is None or owner.smallest < doc_id):
            out.append((doc_id, part, failed + "E", None, number))
        elif edges is None:
            out.append((doc_id, part, failed, None, 0))
        else:
            text = texts[id(owner)]
            out.append((doc_id, part, failed, text, bisect_right(edges, text)))
            held += len(text)
        if held > 4 << 20 or len(out) >= 10_000:
            yield _batch(out)
            out, held = [], 0
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, type=f.type) for column, f in zip(zip(*rows), _JUDGED)], schema=_JUDGED)


def audit_filters(failed: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What every filter does at every place of every order, per part, from :func:`failed_filters`.

    One row per ``part``, ``filter_order`` (all orders of the five letters) and ``step``, 1 to 5, about the
    filter at that step: ``kept`` documents pass it and all earlier ones, ``removed`` ones fail it first,
    ``redundant`` ones fail it but were gone, ``unique_fails`` fail it alone. ``good_lost`` and ``toxic_lost``
    count the removed ones that ``labels`` (``doc_id, quality, toxic``) mark with 1. ``shapley`` adds up
    what the filter removes over all orders: of k filters that a document fails, each comes first in one
    order out of k.

    Documents without a label are neither good nor toxic. Of repeated labels the highest counts.
    """
    marks = labels.groupBy(F.col(id_col).alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = (
        failed.join(marks, failed["doc_id"] == marks["labelled"], "left")
        .groupBy("part", "failed").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = (
        counts.withColumn("filter_order", F.explode(F.lit(orders)))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("present", F.expr("translate(failed, substring(filter_order, 1, step - 1), '') = failed"))
        .withColumn("fails", F.expr("instr(failed, letter) > 0"))
    )

    def total(condition: str, value: str = "n"):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.expr(value))), F.lit(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total("present AND NOT fails").alias("kept"), total("present AND fails").alias("removed"),
        total("NOT present AND fails").alias("redundant"), total("failed = letter").alias("unique_fails"),
        total("present AND fails", "good").alias("good_lost"), total("present AND fails", "toxic").alias("toxic_lost"),
        total("fails", f"n * {len(orders)} div length(failed)").alias("shapley"))
