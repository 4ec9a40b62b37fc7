"""Fit the price model on listings, save it, and price requests with it.

The model is one :class:`PipelineModel` (category indexes, feature layout,
regression). Scoring is a narrow map over the requests: the vocabularies travel
inside the model (their size is checked when they are learned), so no join or
shuffle touches the requests.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tabreg.operators.cleaning import clean, extract_numbers
from tabreg.operators.features import (
    assemble, category_frequencies, feature_columns, fit_feature_stages, without_regression,
)
from tabreg.operators.regression import fit_regression, price_model
from tabreg.plans.training import model_columns
from tabreg.sources.models import load_model, save_model
from tabreg.spec import LISTINGS, PRICE_MODEL, ListingSpec, RegressionParams


def fit_price_model(raw_listings: DataFrame, spec: ListingSpec = LISTINGS,
                    params: RegressionParams = PRICE_MODEL) -> PipelineModel:
    """Clean listings, learn vocabularies on all cleaned rows and fit the regression
    on all assembled rows."""
    cleaned = model_columns(clean(raw_listings, spec), spec).persist()
    stages = fit_feature_stages(cleaned, spec)
    regression = fit_regression(assemble(cleaned, stages), spec, params)
    cleaned.unpersist()
    return price_model(stages, regression)


def prepare_requests(requests: DataFrame, spec: ListingSpec = LISTINGS) -> DataFrame:
    """Unit texts of requests to numbers; no request is dropped for lacking a price."""
    return extract_numbers(requests, spec)


def score_requests(model: PipelineModel, requests: DataFrame, spec: ListingSpec = LISTINGS,
                   keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Price requests; those lacking a numeric feature get no row."""
    scored = model.transform(prepare_requests(requests, spec))
    return scored.select(*keep, spec.prediction_column)


def request_features(stages: PipelineModel, requests: DataFrame, spec: ListingSpec = LISTINGS,
                     keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """The ten features of each request, from stages fitted on listings."""
    return feature_columns(assemble(prepare_requests(requests, spec), without_regression(stages)), spec, keep)


def unseen_categories(cleaned_listings: DataFrame, requests: DataFrame,
                      spec: ListingSpec = LISTINGS) -> DataFrame:
    """Category values of requests that the listings' vocabularies lack, with the
    number of requests carrying each. Both sides are aggregated before the join,
    so the join sees one row per distinct value."""
    known = category_frequencies(cleaned_listings, spec.categorical_columns).select("column_name", "value")
    asked = category_frequencies(requests, spec.categorical_columns) \
        .withColumnRenamed("frequency", "requests")
    return asked.join(known, ["column_name", "value"], "left_anti") \
        .select("column_name", "value", "requests")


def roundtrip(model: PipelineModel, path: str) -> PipelineModel:
    """Save ``model`` at ``path`` (replacing what is there) and load it back."""
    save_model(model, path)
    return load_model(path)


def score_listings(model: PipelineModel, raw_listings: DataFrame, spec: ListingSpec = LISTINGS,
                   keep: tuple[str, ...] = ("listing_id", "ingested_at")) -> DataFrame:
    """Clean listings and score them; rows with a missing feature are dropped."""
    return model.transform(clean(raw_listings, spec)).select(*keep, spec.prediction_column)


# Reference SQL (DuckDB) of `request_features` over views `vocab` (the listings'
# vocabulary) and `score_requests`.
REQUEST_FEATURES_SQL = """
WITH sizes AS (SELECT column_name, max(size) AS size FROM vocab GROUP BY column_name),
r AS (
  SELECT request_id, year, km_driven, seats, fuel, seller_type, transmission, owner,
         TRY_CAST(NULLIF(regexp_extract(mileage, '[0-9.]+', 0), '') AS DOUBLE) AS mileage,
         TRY_CAST(NULLIF(regexp_extract(engine, '[0-9.]+', 0), '') AS DOUBLE) AS engine,
         TRY_CAST(NULLIF(regexp_extract(max_power, '[0-9.]+', 0), '') AS DOUBLE) AS max_power
  FROM score_requests
)
SELECT r.request_id, CAST(r.year AS DOUBLE) AS year, CAST(r.km_driven AS DOUBLE) AS km_driven,
  r.mileage, r.engine, r.max_power, CAST(r.seats AS DOUBLE) AS seats,
  coalesce(vf.idx, (SELECT CAST(size AS DOUBLE) FROM sizes WHERE column_name = 'fuel'), 0) AS fuel_index,
  coalesce(vs.idx, (SELECT CAST(size AS DOUBLE) FROM sizes WHERE column_name = 'seller_type'), 0) AS seller_type_index,
  coalesce(vt.idx, (SELECT CAST(size AS DOUBLE) FROM sizes WHERE column_name = 'transmission'), 0) AS transmission_index,
  coalesce(vo.idx, (SELECT CAST(size AS DOUBLE) FROM sizes WHERE column_name = 'owner'), 0) AS owner_index
FROM r
LEFT JOIN vocab vf ON vf.column_name = 'fuel' AND vf.value = r.fuel
LEFT JOIN vocab vs ON vs.column_name = 'seller_type' AND vs.value = r.seller_type
LEFT JOIN vocab vt ON vt.column_name = 'transmission' AND vt.value = r.transmission
LEFT JOIN vocab vo ON vo.column_name = 'owner' AND vo.value = r.owner
WHERE r.year IS NOT NULL AND r.km_driven IS NOT NULL AND r.mileage IS NOT NULL
  AND r.engine IS NOT NULL AND r.max_power IS NOT NULL AND r.seats IS NOT NULL
"""

# Reference SQL (DuckDB) of `unseen_categories` over views `vocab` and `score_requests`.
UNSEEN_CATEGORIES_SQL = """
WITH asked AS (
  SELECT 'fuel' AS column_name, fuel AS value FROM score_requests
  UNION ALL SELECT 'seller_type', seller_type FROM score_requests
  UNION ALL SELECT 'transmission', transmission FROM score_requests
  UNION ALL SELECT 'owner', owner FROM score_requests
)
SELECT a.column_name, a.value, count(*) AS requests
FROM asked a
WHERE a.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vocab v WHERE v.column_name = a.column_name AND v.value = a.value)
GROUP BY a.column_name, a.value
"""
