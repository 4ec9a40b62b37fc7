"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (``a, b``): the smallest node it reaches.

    Every round links a node's larger neighbours to its smallest one, then its smaller neighbours,
    until nothing changes (the large-star and small-star steps of Kiveris et al.). Only minima are
    gathered per node, so a node with very many links needs no more memory than another.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        edges = _star(both, F.col("near") > F.col("node"))
        edges = stored(_star(edges, F.lit(True)), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("near").alias("node")).distinct()
    return edges.select("node", F.col("near").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _star(edges: DataFrame, moved) -> DataFrame:
    """Link each node's ``moved`` neighbours, and the node, to the smallest of them all."""
    least = edges.groupBy("node").agg(F.min("near").alias("near")).select(
        "node", F.least("node", "near").alias("least"))
    linked = edges.where(moved).join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
    own = least.select("node", F.col("least").alias("near"))
    return linked.unionByName(own).where("node <> near").distinct()
