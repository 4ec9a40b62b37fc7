"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written to the shared
folder and read back for the next stage. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.exact_copies import drop_exact_copies
from tabreg.llm.language import UNDETERMINED, fit_context_trees, has_letters, predict_languages
from tabreg.llm.mixing import mix_sources
from tabreg.llm.near_copies import near_copies
from tabreg.llm.packing import pack
from tabreg.llm.queries import byte_vocabulary
from tabreg.llm.store import stored


#: Chance alone makes a text look so foreign once in 2**64 times.
CLEARLY_MORE_BITS = 64


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``dropped``; rows without one stay."""
    return docs.join(dropped.select(F.col("doc_id").alias("dropped_id")).distinct(),
                     docs["doc_id"] == F.col("dropped_id"), "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of which a language can be told.

    Texts without letters go, and so do texts that the closest learned language codes in clearly more
    bits than they have: encoded data, and scripts that no labelled document teaches. Other languages
    in a known script stay. Without labelled documents all texts with letters stay.
    """
    trees = fit_context_trees(docs)
    if not trees.languages:
        return _without(docs, docs.where(~has_letters()))
    foreign = F.col("code_bits") > 8 * F.col("text_bytes") + CLEARLY_MORE_BITS
    return _without(docs, predict_languages(docs, trees).where((F.col("lang_pred") == UNDETERMINED) | foreign))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest number of each group of equal texts."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest number of each group of similar texts."""
    return _without(docs, near_copies(docs).where("component_id <> doc_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A document comes as often as the mix takes it, rounded to whole documents, and the rows are in the
    order of the mix. One without words, or without a number, is no part of a mix and goes.
    """
    n_times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    places = (mix_sources(docs).where("taken > 0").withColumn("n_times", n_times).where("n_times > 0")
              .groupBy("doc_id").agg(F.max(F.struct("n_times", "places")).alias("most"))
              .select(F.col("doc_id").alias("mixed_id"), F.slice("most.places", 1, F.col("most.n_times")).alias("places")))
    taken = docs.join(places, docs["doc_id"] == places["mixed_id"])
    ordered = taken.select(*[docs[c] for c in docs.columns], F.explode(places["places"]).alias("place in the mix"))
    return ordered.orderBy("place in the mix").drop("place in the mix")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of at most 2048 tokens."""
    return pack(docs, byte_vocabulary())


STAGES = [
    ("identify_language", identify_language),
    ("remove_exact_copies", remove_exact_copies),
    ("remove_near_copies", remove_near_copies),
    ("mix", mix),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
