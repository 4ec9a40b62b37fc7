"""The elastic-net price model: fit, coefficients, scoring, metrics and error report.

MLlib's linear regression with at most 4,096 features aggregates the normal
equations in one pass (a d x d matrix per task, merged in a tree) and solves the
small problem on the driver, so fitting costs one scan whatever the row count.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.spec import LISTINGS, PRICE_MODEL, ListingSpec, RegressionParams


def fit_regression(assembled: DataFrame, spec: ListingSpec = LISTINGS,
                   params: RegressionParams = PRICE_MODEL) -> LinearRegressionModel:
    """Fit on rows with a feature vector and a non-NULL label.

    Minimises RSS/(2n) + λα·Σσⱼ|βⱼ| + λ(1−α)/(2σ_y)·Σ(σⱼβⱼ)² with an unpenalised
    intercept (MLlib defaults: standardisation on, squared error).
    """
    estimator = LinearRegression(
        featuresCol=spec.features_column,
        labelCol=spec.label,
        predictionCol=spec.prediction_column,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        elasticNetParam=params.elastic_net_param,
    )
    return estimator.fit(assembled.where(F.col(spec.label).isNotNull()))


def price_model(stages: PipelineModel, regression: LinearRegressionModel) -> PipelineModel:
    """One model: category indexes, feature layout and regression together."""
    return PipelineModel(stages=list(stages.stages) + [regression])


def coefficient_report(spark: SparkSession, regression: LinearRegressionModel,
                       spec: ListingSpec = LISTINGS) -> DataFrame:
    """``(position, term, value)``: the intercept at 0, then each feature in vector order."""
    rows = [(0, "intercept", float(regression.intercept))]
    rows += [
        (i + 1, name, float(v))
        for i, (name, v) in enumerate(zip(spec.feature_columns, regression.coefficients.toArray()))
    ]
    return spark.createDataFrame(rows, "position INT, term STRING, value DOUBLE")


def predict(df: DataFrame, model) -> DataFrame:
    """Append the unrounded, unclamped ``prediction``."""
    return model.transform(df)


def metric_columns(label: str, prediction: str, where: Column | None = None):
    """Aggregate expressions ``n``, ``rmse``, ``r2`` over the rows they run on,
    or over the rows where ``where`` holds.

    R² uses the mean label of those rows and may be negative; it is NULL when all
    labels are equal. Both metrics are NULL without rows.
    """
    keep = F.lit(True) if where is None else where
    y = F.when(keep, F.col(label).cast("double"))
    err = y - F.col(prediction).cast("double")
    n = F.count_if(keep)
    sse = F.sum(err * err)
    sst = F.var_pop(y) * n
    return [
        n.alias("n"),
        F.when(n > 0, F.sqrt(sse / n)).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
    ]


def regression_metrics(scored: DataFrame, spec: ListingSpec = LISTINGS) -> DataFrame:
    """One row ``(n, rmse, r2)`` from one aggregation."""
    return scored.agg(*metric_columns(spec.label, spec.prediction_column))


def prediction_errors(scored: DataFrame, spec: ListingSpec = LISTINGS,
                      keep: tuple[str, ...] = ("listing_id", "ingested_at", "car_name")) -> DataFrame:
    """Per-row report: prediction rounded half away from zero, and the absolute
    error of the label against that rounded value."""
    rounded = F.round(F.col(spec.prediction_column), 0)
    return scored.select(
        *keep, spec.label,
        rounded.alias(spec.prediction_column),
        F.abs(F.col(spec.label).cast("double") - rounded).alias("error"),
    )
