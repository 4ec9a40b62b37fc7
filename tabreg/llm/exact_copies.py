"""Find documents whose whole texts are equal, and the row of each group that stays.

Every task first merges its own copies in a radix trie, so a text that fills a third of
the corpus leaves a task as one row. The rest is dealt out by length and content hash and
merged in tries again, on full bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.radix_trie import Owner, RadixTrie
from tabreg.llm.store import BLANKS, text_of

_OWNED = "n_bytes long, digest binary, text binary, smallest long, n_rows long"
_OWNED_ARROW = pa.schema([("n_bytes", pa.int64()), ("digest", pa.binary()), ("text", pa.binary()),
                          ("smallest", pa.int64()), ("n_rows", pa.int64())])
_BATCH_BYTES = 4 << 20


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 task_bytes: int = 64 << 20) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are the same bytes after every run of blanks became one space.
    The smallest identifier of a group stays. A NULL text counts as empty. Rows that repeat
    an identifier and its text count in ``group_size`` each and share one verdict. A NULL
    identifier never wins over a number; a group of such rows alone has ``keep_id`` NULL.
    An empty table gives no rows; other columns are ignored.

    ``task_bytes`` bounds the text that a task's trie holds; beyond it the heaviest subtrees
    move on to the next step early.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.regexp_replace(text_of(text_col), BLANKS, " ").alias("text"),
    )
    members = texts.select("doc_id", F.sha2(F.col("text"), 256).alias("text_sha256"))
    groups = (
        texts.select("doc_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(lambda batches: _merge_in_task(batches, task_bytes), _OWNED)
        .repartition("n_bytes", "digest")
        .sortWithinPartitions("n_bytes", "digest")
        .mapInArrow(_merge_sorted, "digest binary, smallest long, n_rows long")
        .where("n_rows > 1")
        .select(F.lower(F.hex("digest")).alias("text_sha256"), F.col("smallest"), F.col("n_rows"))
    )
    return members.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("n_rows").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("keep_id"),
        F.coalesce("n_rows", F.lit(1)).cast("long").alias("group_size"),
        (F.col("n_rows").isNull() | F.col("doc_id").eqNullSafe(F.col("smallest"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies; one row of each group stays, unchanged.

    Also rows that repeat an identifier together with its text leave one row.
    """
    verdicts = exact_copies(docs, id_col, text_col).where("group_size > 1")
    dropped = verdicts.where(~F.col("kept")).select("doc_id", "text_sha256").distinct()
    repeated = (verdicts.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
                .select("doc_id", "text_sha256"))
    digest = F.sha2(F.regexp_replace(F.coalesce(docs[text_col], F.lit("")), BLANKS, " "), 256)

    single = docs.join(dropped.unionByName(repeated).alias("gone"), _match(docs, id_col, digest), "left_anti")
    again = docs.join(repeated.alias("gone"), _match(docs, id_col, digest), "left_semi")
    return single.unionByName(again.withColumn("\0digest", digest).dropDuplicates([id_col, "\0digest"])
                              .drop("\0digest"))


def _match(docs: DataFrame, id_col: str, digest):
    return docs[id_col].eqNullSafe(F.col("gone.doc_id")) & (digest == F.col("gone.text_sha256"))


def _merge_in_task(batches: Iterator[pa.RecordBatch], task_bytes: int) -> Iterator[pa.RecordBatch]:
    trie = RadixTrie()
    for batch in batches:
        for identifier, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            trie.add(text.as_py(), identifier)
            if trie.held > task_bytes:
                yield from _owned_rows(trie.spill(task_bytes // 2))
    yield from _owned_rows(trie.drain())


def _owned_rows(strings: Iterator[tuple[bytes, Owner]]) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for text, owner in strings:
        rows.append((len(text), hashlib.sha256(text).digest(), text, owner.smallest, owner.rows))
        held += len(text)
        if held > _BATCH_BYTES or len(rows) >= 10_000:
            yield _batch(rows, _OWNED_ARROW)
            rows, held = [], 0
    if rows:
        yield _batch(rows, _OWNED_ARROW)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, type=f.type) for column, f in zip(zip(*rows), schema)], schema=schema)


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows sorted by length and hash; a finished key's subtree leaves memory at once."""
    schema = pa.schema([("digest", pa.binary()), ("smallest", pa.int64()), ("n_rows", pa.int64())])
    trie, current, out = RadixTrie(), None, []

    def finished() -> list[tuple]:
        owners = [owner for _, owner in trie.drain()]
        if len(owners) > 1:
            raise ValueError("different texts share a length and a SHA-256 hash")
        return [(current[1], owner.smallest, owner.rows) for owner in owners]

    for batch in batches:
        columns = [batch[name].to_pylist() for name in ("n_bytes", "digest", "smallest", "n_rows")]
        for length, digest, smallest, n_rows, text in zip(*columns, batch["text"]):
            if current != (length, digest):
                out += finished()
                current = (length, digest)
            trie.add(text.as_py(), smallest, n_rows)
        if len(out) >= 10_000:
            yield _batch(out, schema)
            out = []
    out += finished()
    if out:
        yield _batch(out, schema)
