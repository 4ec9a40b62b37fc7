"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, each with its own hash table. If two codes differ in at most
m * r + s places, one of their m segments differs in less than r, or one of the first s + 1 in r. The
search looks up all segment values at distance 0, then 1, and so on. It ends for a query as soon as its
k-th best distance is covered by that bound, and in its last round looks up only the segments needed.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.store import stored

#: Codes are arrays of words of so many bits.
WORD_BITS = 64


def sign_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Codes ``id, code``: bit i is set where component i is positive, in an array of 64-bit words.

    NULL vectors have no code and are left out; NULL components count as 0.
    """
    bits = F.transform(F.col(vector_col), lambda v, i: F.when(v > 0, F.call_function(
        "shiftleft", F.lit(1).cast("long"), i % WORD_BITS)).otherwise(0))
    last = F.floor((F.greatest(F.size("bits"), F.lit(1)) - 1) / WORD_BITS).cast("int")
    words = F.transform(F.sequence(F.lit(0), last), lambda word: F.aggregate(
        F.slice("bits", word * WORD_BITS + 1, WORD_BITS), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))
    return (
        vectors.where(F.col(vector_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), bits.alias("bits"))
        .select("id", words.alias("code"))
    )


def _segments(n_codes: int, n_words: int) -> list[tuple[int, int, int]]:
    """Word, first bit and width of each segment; about log2(n) bits wide, so lookups stay short."""
    parts = max(1, round(WORD_BITS / max(4, max(n_codes, 1).bit_length())))
    edges = [round(i * WORD_BITS / parts) for i in range(parts + 1)]
    return [(word, a, b - a) for word in range(n_words) for a, b in zip(edges, edges[1:])]


def _masks(spark: SparkSession, segments: list[tuple[int, int, int]], radius: int) -> DataFrame:
    """``width, mask``: every way to change ``radius`` bits of a segment of each width."""
    widths = {width for _, _, width in segments}
    return spark.createDataFrame([(width, sum(1 << bit for bit in bits)) for width in widths for bits in combinations(range(width), radius)],
                                 "width int, mask long")


def _word(code: Column, word: int) -> Column:
    """A word of a code; codes go on with zeros."""
    return F.coalesce(F.get(code, F.lit(word)), F.lit(0).cast("long"))


def _distance(a: Column, b: Column, n_words: int) -> Column:
    return reduce(add, [F.bit_count(_word(a, word).bitwiseXOR(_word(b, word))) for word in range(n_words)]).cast("int")


def _values(code: Column, segments: list[tuple[int, int, int]]) -> Column:
    return F.array(*[F.struct(F.lit(number).alias("segment"), F.lit(width).alias("width"), F.shiftrightunsigned(_word(code, word), first).bitwiseAND(
        F.lit((1 << width) - 1)).alias("value")) for number, (word, first, width) in enumerate(segments)])


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest rows of ``codes`` (``id, code``) for each query: ``query_id, rank, id, distance``.

    Exact in Hamming distance; of equal distances the smaller identifier comes first. A query that
    is itself in ``codes`` finds itself. With fewer than k rows in ``codes`` all are returned. Rows
    with a NULL identifier or code take no part, and rows that repeat both identifier and code count once. Equal
    codes are searched once and only their k smallest identifiers are carried, which is all that a
    result can use. Codes are arrays of 64-bit words;
    of two lengths, the shorter one goes on with zeros.
    """
    codes, queries = (rows.where("id IS NOT NULL AND code IS NOT NULL").select("id", "code").distinct() for rows in (codes, queries))
    by_id = Window.partitionBy("code").orderBy("id")
    index = stored(
        codes.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k)
        .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")), "search")
    n_codes = index.count()
    n_ids, longest = index.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)), F.max(F.size("code"))).first()
    wanted = min(k, n_ids)
    # The k-th best distance so far; no more than that needs to be covered.
    open_queries = stored(queries.select(F.col("code").alias("query"), F.lit(None).cast("int").alias("farthest")).distinct(), "search")
    n_words = max(1, longest or 0, open_queries.agg(F.max(F.size("query"))).first()[0] or 0)
    segments = _segments(n_codes, n_words)
    table = index.select(F.inline(_values(F.col("code"), segments)), "code", "ids").drop("width")

    best = Window.partitionBy("query").orderBy("distance", "id", "code")
    found, done = None, []
    for radius in range(max(width for _, _, width in segments) + 1 if wanted else 0):
        probes = (
            open_queries.select("query", "farthest", F.inline(_values(F.col("query"), segments)))
            .where(F.col("farthest").isNull() | (len(segments) * radius + F.col("segment") <= F.col("farthest")))
            .join(F.broadcast(_masks(codes.sparkSession, segments, radius)), "width")
            .select("query", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
        )
        # Spark can't tell how many probes there are, so it must not choose to broadcast a side.
        near = (
            probes.join(table.hint("merge"), ["segment", "value"])
            .select("query", "code", _distance(F.col("query"), F.col("code"), n_words).alias("distance"),
                    F.explode("ids").alias("id"))
        )
        near = near if found is None else near.unionByName(found)
        top = near.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        reached = Window.partitionBy("query")
        covered = len(segments) * (radius + 1) - 1
        top = stored(
            top.withColumn("farthest", F.when(F.count("*").over(reached) >= wanted, F.max("distance").over(reached)))
            .withColumn("done", F.coalesce(F.col("farthest") <= covered, F.lit(False))), "search")
        done.append(top.where("done"))
        found = top.where("NOT done").select("query", "code", "distance", "id")
        reached_so_far = top.groupBy("query").agg(F.max("farthest").alias("farthest"), F.first("done").alias("done"))
        open_queries = stored(open_queries.select("query").join(reached_so_far, "query", "left")
                              .where("done IS NULL OR NOT done").select("query", "farthest"), "search")
        if open_queries.isEmpty():
            break
    if not done:
        return queries.where("false").selectExpr("id query_id", "0 rank", "id", "0 distance")
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return queries.join(result, queries["code"] == result["query"]).select(
        queries["id"].alias("query_id"), result["rank"], result["id"], result["distance"])
