"""Backtests, retraining and tuning of the price model."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from samples import COMPLETE, RAW_SCHEMA, listing
from tabreg import jobs
from tabreg.operators.cleaning import clean
from tabreg.operators.features import assemble, fit_feature_stages
from tabreg.operators.regression import fit_regression, predict, regression_metrics
from tabreg.plans.backtest import backtest_by_month, months_from, retrain_and_promote
from tabreg.plans.training import DataQualityError
from tabreg.plans.tuning import tune_regression
from tabreg.sources.models import load_model
from tabreg.sources.tables import read_listings
from tabreg.spec import RegressionParams


def test_months_go_over_the_end_of_a_year():
    assert months_from(date(2024, 11, 1), 3) == [date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1)]


def test_a_month_is_scored_by_a_model_of_earlier_rows(spark, small_dir):
    got = {r["month"]: r for r in jobs.backtest_by_month(spark, small_dir).collect()}
    assert sorted(got) == months_from(date(2025, 1, 1), 12)
    for month, later in zip(sorted(got), sorted(got)[1:]):
        assert got[month]["train_rows"] + got[month]["test_rows"] == got[later]["train_rows"]
    cleaned = clean(read_listings(spark, small_dir))
    before, during = (cleaned.where(c) for c in ("listed_at < '2025-05-01'", "listed_at >= '2025-05-01' AND listed_at < '2025-06-01'"))
    stages = fit_feature_stages(before)
    expected = regression_metrics(predict(assemble(during, stages), fit_regression(assemble(before, stages)))).first()
    row = got[date(2025, 5, 1)]
    assert (row["test_rows"], row["rmse"], row["r2"]) == (expected["n"], pytest.approx(expected["rmse"]), pytest.approx(expected["r2"]))


def test_later_listings_change_no_earlier_month(spark, small_dir):
    rows = read_listings(spark, small_dir)
    changed = rows.withColumn("selling_price", F.expr("if(listed_at >= '2025-02-01', selling_price * 3, selling_price)"))
    first, second = (backtest_by_month(x, date(2025, 1, 1), 2).orderBy("month").collect() for x in (rows, changed))
    assert first[0] == second[0] and first[1]["rmse"] != second[1]["rmse"]


def listed(spark, *days):
    rows = [(*listing(i), datetime(*day, tzinfo=timezone.utc)) for i, day in enumerate(days)]
    return spark.createDataFrame(rows, RAW_SCHEMA + ", listed_at timestamp")


def test_months_without_rows(spark):
    rows = listed(spark, (2025, 2, 1), (2025, 2, 28, 23, 59), (2025, 3, 1))
    got = backtest_by_month(rows, date(2025, 1, 1), 4).orderBy("month").collect()
    assert [(r["train_rows"], r["test_rows"], r["rmse"] is None, r["r2"]) for r in got] == [
        (0, 0, True, None), (0, 2, True, None), (2, 1, False, None), (3, 0, True, None)]
    assert backtest_by_month(rows.limit(0), date(2025, 1, 1), 2).where("train_rows = 0 AND rmse IS NULL").count() == 2


def test_only_a_better_model_replaces_the_saved_one(spark, small_dir):
    rows, kept = read_listings(spark, small_dir), []
    months = months_from(date(2025, 10, 1), 3)
    runs = retrain_and_promote(rows, months, lambda: kept[-1] if kept else None, kept.append).orderBy("month").collect()
    assert runs[0]["saved_rmse"] is None and runs[0]["promoted"]
    for run in runs[1:]:
        assert run["promoted"] == (run["new_rmse"] < run["saved_rmse"])
    assert len(kept) == sum(run["promoted"] for run in runs)
    backtested = {r["month"]: r["rmse"] for r in backtest_by_month(rows, months[0], 3).collect()}
    assert {r["month"]: pytest.approx(r["new_rmse"]) for r in runs} == backtested
    assert retrain_and_promote(rows.limit(0), months, lambda: None, kept.append).where("promoted").count() == 0


def test_tuning_keeps_copies_together_and_saves_the_best(spark, small_dir, scratch):
    comparison = jobs.tune_price_regression(spark, small_dir, f"{scratch}/model").collect()
    assert len(comparison) == 12
    best = [r for r in comparison if r["best"]]
    assert len(best) == 1 and best[0]["mean_rmse"] == min(r["mean_rmse"] for r in comparison)
    cleaned = clean(read_listings(spark, small_dir))
    assembled = assemble(cleaned, fit_feature_stages(cleaned))
    setting = RegressionParams(reg_param=1000, elastic_net_param=0.8)
    errors = [regression_metrics(predict(assembled.where(f"listing_id % 3 = {fold}"), fit_regression(
        assembled.where(f"listing_id % 3 <> {fold}"), params=setting))).first()["rmse"] for fold in range(3)]
    one = next(r for r in comparison if (r["reg_param"], r["elastic_net_param"]) == (1000, 0.8))
    assert one["mean_rmse"] == pytest.approx(sum(errors) / 3)
    refitted = fit_regression(assembled, params=RegressionParams(reg_param=best[0]["reg_param"], elastic_net_param=best[0]["elastic_net_param"]))
    assert load_model(f"{scratch}/model").stages[-1].coefficients.toArray() == pytest.approx(refitted.coefficients.toArray())


def test_tuning_needs_rows_in_every_fold(spark):
    rows = spark.createDataFrame([(*row, 3 * i + i % 2) for i, row in enumerate(COMPLETE)], RAW_SCHEMA + ", listing_id long")
    comparison, model = tune_regression(rows, (0.3,), (0, 1))
    assert model is None
    assert [(r["mean_rmse"], r["best"]) for r in comparison.collect()] == [(None, False)] * 2
    with pytest.raises(DataQualityError):
        tune_regression(rows.limit(0), (0.3,), (0,))
    with pytest.raises(DataQualityError):
        tune_regression(rows.drop("fuel"), (0.3,), (0,))
