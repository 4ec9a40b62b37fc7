"""Ready-to-run corpus jobs over a dataset folder with ``documents.parquet`` and ``embeddings.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.exact_copies import exact_copies
from tabreg.llm.filter_audit import audit_filters, failed_filters
from tabreg.llm.hamming_search import nearest_codes, sign_codes
from tabreg.llm.language import fit_context_trees, predict_languages
from tabreg.llm.mixing import mix_sources
from tabreg.llm.near_copies import near_copies
from tabreg.llm.ngram_model import score_texts
from tabreg.llm.packing import pack
from tabreg.llm.repeated_passages import remove_repeated_passages
from tabreg.llm.secrets import KNOWN_FORMS, find_secrets, spans_as_text
from tabreg.llm.store import remainder
from tabreg.llm.token_alignment import align_tokens, rate_links
from tabreg.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

#: Hosts and paths that are allowed or blocked by hand.
PAGE_RULES = [
    Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/"),
]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def byte_vocabulary() -> str:
    """The byte-level BPE vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    return pack(_documents(spark, data_dir), byte_vocabulary())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    return mix_sources(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "places")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, and how many of each known form."""
    def count(number: int) -> Column:
        return F.size(F.filter("known", lambda span: span["kind"] == number)).cast("long")

    counts = [count(number).alias(f"n_{form.kind}") for number, form in enumerate(KNOWN_FORMS)]
    return find_secrets(_documents(spark, data_dir)).select(
        "doc_id", *counts, F.sha2(spans_as_text(F.col("known")), 256).alias("base_sha256"),
        spans_as_text(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, data_dir)
    held_out = remainder("doc_id", 4) == 2
    predicted = predict_languages(docs, fit_context_trees(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each group of equal texts."""
    return exact_copies(_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows by sign code for every embedding whose number is divisible by 50."""
    codes = sign_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest_codes(codes, codes.where("id % 50 = 0"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages that earlier ones have."""
    return remove_repeated_passages(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model learned from four fifths of them."""
    return score_texts(_documents(spark, data_dir), remainder("doc_id", 5) == 1)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return near_copies(_documents(spark, data_dir))


def piece_model() -> str:
    """The SentencePiece model file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in each document, and how usual their pairs are."""
    aligned = align_tokens(_documents(spark, data_dir), byte_vocabulary(), piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, at every place of every order."""
    return audit_filters(failed_filters(_documents(spark, data_dir)), spark.read.parquet(f"{data_dir}/labels.parquet"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked by its URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), PAGE_RULES)
