"""Approximate profiles: distinct counts (HyperLogLog++) and quantiles (Greenwald-Khanna).

Both are mergeable sketches: each task builds a fixed-size sketch per column and
only the sketches are merged, so memory and shuffle stay constant however large
the table or however skewed its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_counts(df: DataFrame, columns: list[str] | tuple[str, ...],
                           rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-NULL values per column, in one pass.

    ``rsd`` is the target relative standard deviation (0.01 gives 16,384 registers
    of a few bits per column); small counts are nearly exact. Columns are stacked
    into (column, value) pairs and sketched per column group, which keeps each
    aggregation buffer to one sketch instead of one very wide row of all of them.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    estimates = (
        df.select(F.inline(pairs))
        .groupBy("column_name")
        .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("distinct_estimate"))
    )
    # Columns without any value still get their row, with estimate 0.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(estimates, "column_name", "left").select(
        "column_name", F.coalesce("distinct_estimate", F.lit(0).cast("bigint")).alias("distinct_estimate"),
    )


def approx_quantiles(df: DataFrame, columns: list[str] | tuple[str, ...],
                     probabilities: tuple[float, ...] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each column, one row per (column, q), in one pass.

    Each value is a value of the column whose rank is within ``1/accuracy`` of the
    exact rank. NULLs are ignored; a column without values gives NULL.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    qs = df.agg(*[
        F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"q_{i}")
        for i, c in enumerate(columns)
    ])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("q"),
                 F.get(F.col(f"q_{i}"), j).alias("value"))
        for i, c in enumerate(columns) for j, p in enumerate(probabilities)
    ])
    return qs.select(F.inline(rows))
