import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from samples import COMPLETE, RAW_SCHEMA
from tabreg.operators.cleaning import clean
from tabreg.operators.features import assemble, feature_columns, fit_feature_stages
from tabreg.operators.regression import (
    coefficient_report, fit_regression, predict, prediction_errors, price_model, regression_metrics,
)
from tabreg.plans.scoring import roundtrip
from tabreg.sources.tables import read_listings
from tabreg.spec import LISTINGS, RegressionParams


def elastic_net(x, y, lam, alpha, sweeps=3000):
    """Coordinate descent on RSS/(2n) + λα·Σσⱼ|βⱼ| + λ(1−α)/(2σ_y)·Σ(σⱼβⱼ)²."""
    mu, sd = x.mean(0), x.std(0)
    ybar, sy = y.mean(), y.std()
    live = sd > 0
    z = (x[:, live] - mu[live]) / sd[live]
    yz = (y - ybar) / sy
    n = len(y)
    c, r = z.T @ z / n, z.T @ yz / n
    lam_z = lam / sy
    w = np.zeros(z.shape[1])
    for _ in range(sweeps):
        for j in range(len(w)):
            u = r[j] - c[j] @ w + c[j, j] * w[j]
            w[j] = np.sign(u) * max(abs(u) - lam_z * alpha, 0.0) / (c[j, j] + lam_z * (1 - alpha))
    beta = np.zeros(x.shape[1])
    beta[live] = w * sy / sd[live]
    return ybar - beta @ mu, beta, sd, sy


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    cleaned = clean(read_listings(spark, small_dir))
    stages = fit_feature_stages(cleaned)
    assembled = assemble(cleaned, stages).persist()
    return assembled, stages, fit_regression(assembled)


def test_fit_minimises_the_stated_objective(spark, fitted):
    assembled, _, model = fitted
    rows = feature_columns(assembled, keep=("selling_price",)).collect()
    y = np.array([r[0] for r in rows], dtype=float)
    x = np.array([list(r[1:]) for r in rows], dtype=float)
    intercept, beta, sd, sy = elastic_net(x, y, 0.3, 0.8)
    got = model.coefficients.toArray()
    for j in range(len(beta)):
        tolerance = max(1e-3 * abs(beta[j]), 1e-3 * sy / sd[j] if sd[j] > 0 else 1e-9)
        assert abs(got[j] - beta[j]) <= tolerance, (j, got[j], beta[j])
    assert model.intercept == pytest.approx(intercept, rel=1e-3)


def test_coefficient_report_layout(spark, fitted):
    _, _, model = fitted
    report = [tuple(r) for r in coefficient_report(spark, model).collect()]
    assert report[0][:2] == (0, "intercept")
    assert [t for _, t, _ in report[1:]] == list(LISTINGS.feature_columns)


def test_large_penalty_zeroes_coefficients(spark, fitted):
    assembled, _, _ = fitted
    model = fit_regression(assembled, params=RegressionParams(reg_param=1e9, elastic_net_param=1.0))
    assert np.allclose(model.coefficients.toArray(), 0.0)


def test_metrics_example(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (6, 4.0)], "selling_price int, prediction double")
    row = regression_metrics(df).first()
    assert row["n"] == 3
    assert row["rmse"] == pytest.approx(1.290994, abs=1e-6)
    assert row["r2"] == pytest.approx(0.642857, abs=1e-6)


def test_metrics_edge_cases(spark):
    constant = spark.createDataFrame([(5, 4.0), (5, 6.0)], "selling_price int, prediction double")
    assert regression_metrics(constant).first()["r2"] is None
    empty = constant.limit(0)
    row = regression_metrics(empty).first()
    assert (row["n"], row["rmse"], row["r2"]) == (0, None, None)


def test_metrics_agree_with_mllib_evaluator(spark, fitted):
    assembled, _, model = fitted
    scored = predict(assembled, model)
    row = regression_metrics(scored).first()
    for metric in ("rmse", "r2"):
        ev = RegressionEvaluator(labelCol="selling_price", predictionCol="prediction", metricName=metric)
        assert row[metric] == pytest.approx(ev.evaluate(scored), rel=1e-9)


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(10, 2.5), (10, -2.5), (10, 7.49)], "selling_price int, prediction double")
    got = [(r["prediction"], r["error"]) for r in prediction_errors(df, keep=()).collect()]
    assert got == [(3.0, 7.0), (-3.0, 13.0), (7.0, 3.0)]


def test_saved_model_rescoring_is_identical(spark, fitted, scratch):
    assembled, stages, model = fitted
    whole = price_model(stages, model)
    cleaned = assembled.drop("features", *LISTINGS.index_columns)
    before = {(r["listing_id"], r["ingested_at"]): r["prediction"] for r in whole.transform(cleaned).collect()}
    path = f"{scratch}/model"
    roundtrip(whole, path)
    reloaded = roundtrip(whole, path)
    after = {(r["listing_id"], r["ingested_at"]): r["prediction"] for r in reloaded.transform(cleaned).collect()}
    assert before == after


def test_model_on_ten_row_sample(spark):
    cleaned = clean(spark.createDataFrame(COMPLETE, RAW_SCHEMA))
    stages = fit_feature_stages(cleaned)
    model = fit_regression(assemble(cleaned, stages))
    assert len(model.coefficients) == 10
    assert predict(assemble(cleaned, stages), model).where("prediction IS NOT NULL").count() == len(COMPLETE)
