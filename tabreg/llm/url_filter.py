"""Allow or block pages by their URL: by rules where one fits, else by boosted trees on lexical features.

The URLs that rules decide are the labelled examples. The trees learn from them what the others have
in common with allowed or blocked ones: length, depth, digits, entropy, parameters, and how URLs with
the same host suffix were decided.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.store import stored

ALLOW, BLOCK = "allow", "block"
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_known", "suffix_blocked"]


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty for NULL or without ``://``."""
    parts = [F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i) for i in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What can be read off a URL alone; ``entropy`` is in bits per character, ``digits`` a share."""
    url = F.coalesce(url, F.lit(""))
    length = F.length(url)
    counts = F.transform(F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")), lambda c: length - F.length(F.replace(url, c, F.lit(""))))
    spread = F.aggregate(counts, F.lit(0.0), lambda total, n: total + n * F.log2(n.cast("double")))
    return {
        "length": length, "depth": F.regexp_count(path, F.lit("[^/]+")),
        "digits": F.when(length > 0, F.regexp_count(url, F.lit("[0-9]")) / length).otherwise(0.0),
        "entropy": F.when(length > 0, F.log2(length.cast("double")) - spread / length).otherwise(0.0),
        "parameters": F.regexp_count(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit("[^&]+")),
        "suffix": F.substring_index(host, ".", -1),
    }


def judge_urls(pages: DataFrame, rules: list[Rule], train_rows: int = 20_000, trees: int = 10, depth: int = 4,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, score``.

    Of the rules that fit, the one with the longest host and path decides, and ``rule`` names it. The other
    pages have no ``rule`` and get the verdict of boosted trees, which learn from at most ``train_rows`` URLs
    that rules decide, chosen by hash. ``score`` is the trees' probability of a block, for every page.

    If the rules decide no URL, or all of them alike, there is nothing to learn: the other pages get that
    verdict, or are allowed, and ``score`` is 0 or 1. A NULL URL, or one without ``://``, has an empty host
    and path. Repeated rows are judged each; an empty table gives no rows.
    """
    host, path = split_url(F.col("url"))
    by_length = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    none = F.lit(None).cast("string")
    judged = (
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
        .withColumns({"host": host, "path": path})
        .withColumns({name: F.coalesce(*[F.when(rule.fits(F.col("host"), F.col("path")), value(rule)) for rule in by_length], none)
                      for name, value in (("rule", lambda rule: rule.host + rule.path), ("ruled", lambda rule: rule.verdict))})
        .withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path")))
    )
    learned = stored(
        judged.where("ruled IS NOT NULL").withColumn("blocked", (F.col("ruled") == BLOCK).cast("double"))
        .select("blocked", "suffix", *FEATURES[:5], F.xxhash64("url").alias("draw"), "url")
        .orderBy("draw", "url").limit(train_rows).drop("draw", "url"), "url_filter")
    n, blocked = learned.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    if 0 < blocked < n:
        score = _boosted_score(judged, learned, blocked / n, trees, depth)
    else:
        score = judged.withColumn("score", F.lit(1.0 if blocked else 0.0))
    return score.select("page_id", "host", "path", "rule", F.coalesce(
        "ruled", F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"), "score")


def _boosted_score(judged: DataFrame, learned: DataFrame, share: float, trees: int, depth: int) -> DataFrame:
    """Fit the trees and add their probability of a block as ``score``."""
    # No more suffixes than examples, so the table is small enough to send to every task.
    suffixes = F.broadcast(learned.groupBy("suffix").agg(
        F.count("*").alias("suffix_known"), ((F.sum("blocked") + share) / (F.count("*") + 1)).alias("suffix_blocked")))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def features(rows: DataFrame) -> DataFrame:
        return assembler.transform(rows.join(suffixes, "suffix", "left").fillna({"suffix_known": 0, "suffix_blocked": share}))

    model = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=1).fit(features(learned))
    return model.transform(features(judged)).withColumn("score", vector_to_array("probability")[1])
