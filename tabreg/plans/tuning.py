"""Choose the price model's regularisation by cross-validation and refit the best setting."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.cleaning import clean
from tabreg.operators.features import assemble, fit_feature_stages
from tabreg.operators.regression import fit_regression, price_model
from tabreg.plans.training import checked_report, model_columns
from tabreg.spec import LISTINGS, PRICE_MODEL, ListingSpec, RegressionParams


def cross_validated_rmse(assembled: DataFrame, settings: list[RegressionParams], n_folds: int,
                         spec: ListingSpec = LISTINGS, threads: int = 4) -> list[float] | None:
    """The mean over folds of each setting's RMSE on the fold that it was not fitted on.

    ``assembled`` has a column ``fold``, 0 to ``n_folds`` - 1. None if a fold is empty. A fold's models
    are fitted ``threads`` at a time and scored together in one pass.
    """
    sizes = dict(assembled.groupBy("fold").count().collect())
    if any(not sizes.get(fold) for fold in range(n_folds)):
        return None
    totals = [0.0] * len(settings)
    for fold in range(n_folds):
        rest, scored = assembled.where(F.col("fold") != fold), assembled.where(F.col("fold") == fold)
        with ThreadPoolExecutor(max_workers=threads) as pool:
            models = list(pool.map(lambda params: fit_regression(rest, spec, params), settings))
        for number, model in enumerate(models):
            scored = model.copy({model.predictionCol: f"prediction_{number}"}).transform(scored)
        errors = [F.sqrt(F.avg(F.pow(F.col(spec.label) - F.col(f"prediction_{number}"), 2))) for number in range(len(settings))]
        totals = [total + rmse for total, rmse in zip(totals, scored.agg(*errors).first())]
    return [total / n_folds for total in totals]


def tune_regression(listings: DataFrame, reg_params: tuple[float, ...], elastic_net_params: tuple[float, ...],
                    n_folds: int = 3, spec: ListingSpec = LISTINGS,
                    params: RegressionParams = PRICE_MODEL) -> tuple[DataFrame, PipelineModel | None]:
    """Compare all pairs of settings; returns the comparison and the best one refitted on all rows.

    A listing's copies share a fold, the remainder of its number, so no model is scored on a listing that
    it has seen. Rows ``reg_param, elastic_net_param, mean_rmse, best``. If a fold is empty nothing can be
    compared: ``mean_rmse`` is NULL and there is no model. An empty table, or one that lacks a required
    column, raises :class:`~tabreg.plans.training.DataQualityError`.
    """
    settings = [replace(params, reg_param=float(r), elastic_net_param=float(e)) for r, e in product(reg_params, elastic_net_params)]
    cleaned = model_columns(clean(listings, spec), spec, keep=(spec.key,)).persist()
    assembled = None
    try:
        checked_report(cleaned, spec)
        stages = fit_feature_stages(cleaned, spec)
        assembled = assemble(cleaned, stages).select(
            F.pmod(spec.key, F.lit(n_folds)).cast("int").alias("fold"), spec.label, spec.features_column).persist()
        means = cross_validated_rmse(assembled, settings, n_folds, spec)
        best = min(range(len(settings)), key=means.__getitem__) if means else None
        model = None if best is None else price_model(stages, fit_regression(assembled, spec, settings[best]))
    finally:
        if assembled is not None:
            assembled.unpersist()
        cleaned.unpersist()
    rows = [(s.reg_param, s.elastic_net_param, means[i] if means else None, i == best) for i, s in enumerate(settings)]
    return listings.sparkSession.createDataFrame(
        rows, "reg_param DOUBLE, elastic_net_param DOUBLE, mean_rmse DOUBLE, best BOOLEAN"), model
