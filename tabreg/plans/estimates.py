"""Estimates beyond the plain price: requests that lack a number, and ranges around a price."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.numbers import is_missing
from tabreg.operators.cleaning import clean
from tabreg.operators.features import assemble, fit_feature_stages
from tabreg.operators.market import car_of
from tabreg.operators.order_statistics import exact_quantiles
from tabreg.operators.regression import fit_regression, price_model
from tabreg.plans.scoring import prepare_requests
from tabreg.plans.training import model_columns
from tabreg.spec import LISTINGS, PRICE_MODEL, ListingSpec, RegressionParams


def price_incomplete_requests(model: PipelineModel, requests: DataFrame, listings: DataFrame,
                              spec: ListingSpec = LISTINGS, name_col: str = "car_name") -> DataFrame:
    """Price the requests that lack a number, with the usual value for that car in its place.

    The usual value is the lower median over the cleaned listings of the same car, or over all of them
    if the request has no name or the car no value. One row per request that ``score_requests`` leaves
    out: ``request_id, filled, prediction``; ``filled`` names the replaced columns.
    """
    names = spec.numeric_features
    cleaned = clean(listings, spec)
    usual = [F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").alias(f"usual_{c}") for c in names]
    of_all = cleaned.agg(*usual).first()
    of_car = cleaned.where(F.col(name_col).isNotNull()).groupBy(car_of(name_col).alias("usual_car")).agg(*usual)
    asked = prepare_requests(requests, spec)
    missing = {c: is_missing(F.col(c), asked.schema[c].dataType) for c in names}
    gaps = asked.withColumn("filled", F.concat_ws(",", *[F.when(missing[c], F.lit(c)) for c in names])).where("filled <> ''")
    filled = gaps.join(of_car, car_of(name_col) == F.col("usual_car"), "left").withColumns({
        c: F.when(missing[c], F.coalesce(f"usual_{c}", F.lit(of_all[f"usual_{c}"]))).otherwise(F.col(c)) for c in names})
    return model.transform(filled).select("request_id", "filled", spec.prediction_column)


def price_ranges(listings: DataFrame, requests: DataFrame, every: int = 5, n_bands: int = 5,
                 tails: tuple[float, float] = (0.05, 0.95), spec: ListingSpec = LISTINGS,
                 params: RegressionParams = PRICE_MODEL) -> DataFrame:
    """A price for each request and the range that nine in ten listings at such a price fall into.

    Listings whose number is divisible by ``every`` are held out; the model learns from the others. The
    held-out rows fall into equal bands by predicted price, and each band's errors between ``tails`` give
    the range. One row per priced request: ``request_id, prediction, low, high``; the range is NULL where
    a band has no held-out row.
    """
    predicted = spec.prediction_column
    cleaned = model_columns(clean(listings, spec), spec, keep=(spec.key,)).persist()
    held_out = F.coalesce(F.col(spec.key) % every == 0, F.lit(False))
    try:
        stages = fit_feature_stages(cleaned, spec)
        model = price_model(stages, fit_regression(assemble(cleaned.where(~held_out), stages), spec, params))
        tested = model.transform(cleaned.where(held_out)).select(
            F.lit(0).alias("whole"), predicted, (F.col(spec.label) - F.col(predicted)).alias("error"))
        bounds = exact_quantiles(tested, predicted, [k / n_bands for k in range(1, n_bands)], "whole").values()
        band = sum([(F.col(predicted) > bound).cast("int") for bound in bounds], F.lit(0))
        offsets = exact_quantiles(tested.withColumn("band", band), "error", list(tails), "band")
    finally:
        cleaned.unpersist()
    table = listings.sparkSession.createDataFrame(
        [(b, offsets[b, tails[0]], offsets[b, tails[1]]) for b in {b for b, _ in offsets}], "band int, below double, above double")
    priced = model.transform(prepare_requests(requests, spec)).withColumn("band", band)
    return priced.join(F.broadcast(table), "band", "left").select(
        "request_id", predicted, (F.col(predicted) + F.col("below")).alias("low"), (F.col(predicted) + F.col("above")).alias("high"))
