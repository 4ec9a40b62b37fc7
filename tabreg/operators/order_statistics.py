"""Exact quantiles of columns with more distinct values than one task can hold."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, value: str, shares: list[float], part: str, width: float = 0.001) -> dict:
    """``(part, share)`` to the smallest value that at least ``share`` of the part's rows are at or below.

    A sketch brackets each quantile to about ``2 * width`` of the rows. Those are counted by value and
    put in order; the rows below count as one. Where a bracket misses, the whole part is put in order.
    NULL values take no part. ``part`` is a column of few values.
    """
    rows = df.select(part, value).dropna()
    probes = [p for share in shares for p in (max(share - width, 0.0), min(share + width, 1.0))]
    sketches = rows.groupBy(part).agg(
        F.count("*").alias("n"), F.percentile_approx(value, probes, math.ceil(10 / width)).alias("at")).collect()
    brackets = [(r[part], share, math.ceil(Fraction(str(share)) * r["n"]), r["at"][2 * i], r["at"][2 * i + 1])
                for r in sketches for i, share in enumerate(shares)]
    if not brackets:
        return {}
    types = dict(rows.dtypes)
    limits = df.sparkSession.createDataFrame(
        brackets, f"{part} {types[part]}, share double, wanted long, low {types[value]}, high {types[value]}")
    counted = (
        rows.join(F.broadcast(limits), part).where(F.col(value) <= F.col("high"))
        .groupBy(part, "share", "wanted", F.when(F.col(value) >= F.col("low"), F.col(value)).alias("found"))
        .agg(F.count("*").alias("n"))
    )
    upwards = Window.partitionBy(part, "share").orderBy(F.asc_nulls_first("found")).rowsBetween(Window.unboundedPreceding, 0)
    reached = (
        counted.withColumn("reached", F.sum("n").over(upwards)).where(F.col("reached") >= F.col("wanted"))
        .groupBy(part, "share").agg(F.min(F.struct(F.col("found").isNotNull().alias("inside"), "found")).alias("first")).collect()
    )
    quantiles = {(r[part], r["share"]): r["first"]["found"] for r in reached if r["first"]["inside"]}
    missed = sorted({share for _, share, *_ in brackets} - {s for s in shares if all((r[part], s) in quantiles for r in sketches)})
    return quantiles | exact_quantiles(df, value, missed, part, 1.0) if missed else quantiles
