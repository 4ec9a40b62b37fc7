"""The price model as it would have been at earlier times: backtests and scheduled retraining.

Everything that a model learns, its category indexes included, comes from listings of before its
month. All months read one cached table of cleaned rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.numbers import is_missing
from tabreg.functions.time import utc_day
from tabreg.operators.cleaning import clean
from tabreg.operators.features import fit_feature_stages
from tabreg.operators.regression import fit_regression, metric_columns, price_model
from tabreg.plans.training import model_columns
from tabreg.spec import LISTINGS, PRICE_MODEL, ListingSpec, RegressionParams

DAY = "listed_on"


def months_from(first: date, n_months: int) -> list[date]:
    """The first days of ``n_months`` months in a row."""
    numbers = range(first.year * 12 + first.month - 1, first.year * 12 + first.month - 1 + n_months)
    return [date(number // 12, number % 12 + 1, 1) for number in numbers]


def dated_rows(listings: DataFrame, spec: ListingSpec = LISTINGS, event_col: str = "listed_at") -> DataFrame:
    """Cleaned listings, only the columns that a model reads, with the UTC day they were listed on."""
    return model_columns(clean(listings, spec).withColumn(DAY, utc_day(F.col(event_col))), spec, keep=(DAY,))


def usable_rows(rows: DataFrame, months: list[date], spec: ListingSpec = LISTINGS) -> dict[date, tuple[int, int]]:
    """For each month, how many rows of before it a model can learn from, and how many of it can be scored."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    whole = F.lit(True)
    for c in (*spec.numeric_features, spec.label):
        whole = whole & ~is_missing(F.col(c), types[c])
    ends = months_from(months[0], len(months) + 1)[1:]
    counts = rows.where(whole).agg(*[c for m, end in zip(months, ends) for c in (
        F.count_if(F.col(DAY) < F.lit(m)), F.count_if((F.col(DAY) >= F.lit(m)) & (F.col(DAY) < F.lit(end))))]).first()
    return {m: (counts[2 * i], counts[2 * i + 1]) for i, m in enumerate(months)}


def fit_before(rows: DataFrame, month: date, spec: ListingSpec = LISTINGS,
               params: RegressionParams = PRICE_MODEL) -> PipelineModel:
    """The price model learned from the rows of before ``month`` alone."""
    earlier = rows.where(F.col(DAY) < F.lit(month))
    stages = fit_feature_stages(earlier, spec)
    return price_model(stages, fit_regression(stages.transform(earlier), spec, params))


def metrics_in(rows: DataFrame, month: date, model: PipelineModel, spec: ListingSpec = LISTINGS) -> tuple[float, float | None]:
    """RMSE and R² of a model over the rows of ``month``."""
    end = months_from(month, 2)[1]
    scored = model.transform(rows.where((F.col(DAY) >= F.lit(month)) & (F.col(DAY) < F.lit(end))))
    result = scored.agg(*metric_columns(spec.label, spec.prediction_column)).first()
    return result["rmse"], result["r2"]


def backtest_by_month(listings: DataFrame, first: date, n_months: int = 12, spec: ListingSpec = LISTINGS,
                      params: RegressionParams = PRICE_MODEL, threads: int = 4) -> DataFrame:
    """Refit the model before each month and evaluate it on that month's listings.

    One row per month: ``month, train_rows, test_rows, rmse, r2``. The metrics are NULL where there is
    nothing to learn from or to score. Months are independent jobs and run ``threads`` at a time.
    """
    rows = dated_rows(listings, spec).persist()

    def evaluate(month: date, train_rows: int, test_rows: int) -> tuple:
        metrics = metrics_in(rows, month, fit_before(rows, month, spec, params), spec) if train_rows and test_rows else (None, None)
        return month, train_rows, test_rows, *metrics

    try:
        counts = usable_rows(rows, months_from(first, n_months), spec)
        with ThreadPoolExecutor(max_workers=threads) as pool:
            results = list(pool.map(lambda item: evaluate(item[0], *item[1]), counts.items()))
    finally:
        rows.unpersist()
    return listings.sparkSession.createDataFrame(
        results, "month DATE, train_rows BIGINT, test_rows BIGINT, rmse DOUBLE, r2 DOUBLE")


def retrain_and_promote(listings: DataFrame, months: list[date], load: Callable[[], PipelineModel | None],
                        save: Callable[[PipelineModel], None], spec: ListingSpec = LISTINGS,
                        params: RegressionParams = PRICE_MODEL) -> DataFrame:
    """One scheduled retraining per month: keep the saved model unless the new one prices the month better.

    ``load`` gives the saved model or None, ``save`` replaces it. One row per run: ``month, test_rows,
    saved_rmse, new_rmse, promoted``. Without rows to learn from there is no new model; without rows to
    score nothing can be compared, and the saved model stays.
    """
    rows = dated_rows(listings, spec).persist()
    results = []
    try:
        for month, (train_rows, test_rows) in usable_rows(rows, months, spec).items():
            saved = load()
            new = fit_before(rows, month, spec, params) if train_rows and test_rows else None
            saved_rmse = metrics_in(rows, month, saved, spec)[0] if saved and test_rows else None
            new_rmse = metrics_in(rows, month, new, spec)[0] if new else None
            promoted = new_rmse is not None and (saved_rmse is None or new_rmse < saved_rmse)
            if promoted:
                save(new)
            results.append((month, test_rows, saved_rmse, new_rmse, promoted))
    finally:
        rows.unpersist()
    return listings.sparkSession.createDataFrame(
        results, "month DATE, test_rows BIGINT, saved_rmse DOUBLE, new_rmse DOUBLE, promoted BOOLEAN")
