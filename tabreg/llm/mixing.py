"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, one block of words each. A source has as many slots as its target needs,
and its last block ends at the target. Steps of the golden ratio through the sources' slots give the
order, so any stretch of the mix has the wanted proportions. The n-th slot of a source takes the n-th
block of that source's shuffled documents.
"""

from __future__ import annotations

from itertools import count
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.llm.store import WORD, stored, text_of

_GOLDEN = 0.6180339887498949
_CELLS = 4096
#: Running totals are formed within groups of about this many rows, then over the groups.
_GROUP_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take per source: ``source, source_no, source_size, target``.

    Sources in code-point order, NULL last, have the weights in turn and share ``share`` times
    all words. No target exceeds ``most`` times its source's size; what is cut off goes to the
    other sources by weight. With w the weight and c the largest target, each target is
    min(c, level * w); the level is the largest value over the sources, sorted by c / w, of the
    words not yet given out by the weights not yet served.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    served = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * most)
        .withColumn("level", (F.sum("source_size").over(everything) * share
                              - F.coalesce(F.sum("most").over(served), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(served), F.lit(0.0))))
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def _running_total(rows: DataFrame, group: str, value: str, order: list[str], name: str) -> DataFrame:
    """Add the total of ``value`` over earlier rows of the same source, by group, then by order."""
    before = Window.partitionBy("source_no").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("source_no", group).orderBy(*order)
    groups = rows.groupBy("source_no", group).agg(F.sum(value).alias("of_group")).select(
        "source_no", group, F.coalesce(F.sum("of_group").over(before), F.lit(0)).alias("of_earlier"))
    return (
        rows.withColumn("place", F.row_number().over(inside))
        .withColumn("of_group", F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(value))
        .join(groups, ["source_no", group])
        .withColumn(name, F.col("of_earlier") + F.col("of_group"))
        .drop("of_earlier", "of_group")
    )


def schedule_slots(targets: DataFrame, block: int) -> DataFrame:
    """The source of each slot and the slot's number within it: ``slot, source_no, block``.

    A source gets its target, in whole words, divided by ``block`` and rounded up. Slot i has the place
    i * step modulo the number of slots, among the slots in source order. The step has no common divisor
    with that number, so every place comes up once.
    """
    sources = targets.select("source_no", F.ceil(F.round("target") / block).alias("n_blocks")).where("n_blocks > 0")
    n_slots = sources.agg(F.coalesce(F.sum("n_blocks"), F.lit(0))).first()[0]
    step = next(k for k in count(round(n_slots * _GOLDEN)) if gcd(k, n_slots) == 1)
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    cells = (
        sources.withColumn("end", F.sum("n_blocks").over(upto))
        .withColumn("start", F.col("end") - F.col("n_blocks"))
        .select("source_no", "start", "end", F.explode(F.sequence(
            F.expr(f"`start` * {_CELLS} div {n_slots}"), F.expr(f"(`end` - 1) * {_CELLS} div {n_slots}"))).alias("cell"))
    )
    slots = (
        targets.sparkSession.range(n_slots).withColumnRenamed("id", "slot")
        .withColumn("at", F.col("slot") * step % n_slots)
        .withColumn("cell", F.expr(f"`at` * {_CELLS} div {n_slots}"))
        .join(cells, "cell")
        .where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("end")))
        .select("slot", "source_no", F.floor(F.col("slot") / _GROUP_ROWS).alias("stretch"), F.lit(1).alias("one"))
    )
    return _running_total(slots, "stretch", "one", ["slot"], "block").select("slot", "source_no", "block")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                repeats: int = 2, most_block_words: int = 1024, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id, size, source, source_size, target, taken, places``.

    ``size`` counts the words of the text (NULL: none), ``taken`` the words that the mix takes of
    the document, repeats counted; it never exceeds ``repeats`` times the size. Documents of a
    source are shuffled by a hash of their identifier, so reruns agree. Each source gives its target,
    rounded to whole words. ``places`` tells where the mix takes the document, once for each time: the
    larger, the later. In that order, any stretch of the mix has the target proportions. Documents without words are never taken. Repeated rows count each; an empty table gives no rows.

    A slot holds up to ``most_block_words`` words, fewer in small corpora, where a block would be a
    large part of a source.
    """
    sizes = stored(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long").alias("size"),
    ), "mixing")
    rows, words = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    targets = stored(source_targets(sizes, weights, share, float(repeats)), "mixing")
    block = int(min(most_block_words, max(1, words * share // 2**17)))
    slots = schedule_slots(targets, block)

    groups = max(1, rows // _GROUP_ROWS)
    shuffled = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", sizes["source"], "source_no", "source_size", "target",
        F.xxhash64("doc_id").alias("draw"), F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"))
    streams = _running_total(shuffled, "group", "size", ["draw", "doc_id", "size"], "begin")
    blocks = (
        streams.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("from", F.col("begin") + F.col("pass") * F.col("source_size"))
        .withColumn("to", F.col("from") + F.col("size"))
        .withColumn("block", F.explode(F.sequence(
            F.expr(f"`from` div {block}"), F.expr(f"greatest(`from`, `to` - 1) div {block}"))))
        .withColumn("words", F.greatest(F.lit(0), F.least("to", (F.col("block") + 1) * block, F.round("target").cast("long"))
                                        - F.greatest("from", F.col("block") * block)))
    )
    return (
        blocks.join(slots, ["source_no", "block"], "left")
        .groupBy("source_no", "group", "place", "doc_id", "size", "source", "source_size", "target")
        .agg(F.sum(F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0)).alias("taken"),
             F.array_sort(F.collect_set(F.when((F.col("words") > 0) & (F.col("block") == F.expr(f"`from` div {block}")),
                                               F.col("slot") * block + F.col("from") % block))).alias("places"))
        .select("doc_id", "size", "source", "source_size", "target", "taken", "places")
    )
