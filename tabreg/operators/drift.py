"""How far new rows have drifted from the rows that a model was fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def population_stability(fitted: DataFrame, current: DataFrame, numbers: list[str], categories: list[str],
                         bins: int = 10, least_share: float = 0.0001) -> DataFrame:
    """The population stability index of each column: ``feature, psi``; 0 means no drift.

    Every value of a category is a bin. Numbers fall into ``bins`` equal parts of the fitted rows,
    bounded by exact quantiles. A share below ``least_share`` counts as that. ``psi`` is NULL if
    either side has no rows. Both sides are counted per value first, so what is ordered grows with
    the distinct values and not with the rows.
    """
    names = [*numbers, *categories]

    def counted(df: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in names])
        return df.select(F.inline(pairs)).groupBy("feature", "value").agg(F.count("*").alias(side))

    values = (
        counted(fitted, "before").unionByName(counted(current, "now"), allowMissingColumns=True)
        .groupBy("feature", "value")
        .agg(*[F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in ("before", "now")])
    )
    whole = Window.partitionBy("feature")
    smaller = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = values.select(
        "*", F.sum("before").over(whole).alias("all_before"), F.sum("now").over(whole).alias("all_now"),
        F.coalesce(F.sum("before").over(smaller), F.lit(0)).alias("below"))
    # Bound k lies below a value exactly if k parts of the fitted rows do.
    part = F.least(F.floor(F.try_divide(F.col("below") * bins, F.col("all_before"))), F.lit(bins - 1))
    shares = (
        placed.withColumn("bin", F.when(F.col("feature").isin(numbers), part).otherwise(F.col("value")))
        .groupBy("feature", "bin", "all_before", "all_now")
        .agg(F.greatest(F.try_divide(F.sum("before"), "all_before"), F.lit(least_share)).alias("p"),
             F.greatest(F.try_divide(F.sum("now"), "all_now"), F.lit(least_share)).alias("q"))
    )
    drift = shares.groupBy("feature").agg(
        F.when((F.min("all_before") > 0) & (F.min("all_now") > 0),
               F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p")))).alias("psi"))
    features = fitted.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("feature"))
    return features.join(drift, "feature", "left")
