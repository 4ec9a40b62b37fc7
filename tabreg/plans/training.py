"""Training runs: clean, check, learn features, split, fit and evaluate.

Each run reads its source once: the cleaned rows are persisted and serve the
quality report and the vocabulary aggregation; the rows with all features and their
split side are persisted and serve the fit and the evaluation. They are kept as plain
columns, which the cache compresses, and become vectors as they are read. Every draw of the
random split happens before any shuffle, so a recomputed partition (after an
executor is lost) gets the same sides. Only aggregates reach the driver.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.cleaning import clean
from tabreg.operators.features import assemble, assemble_indexed, fit_feature_stages
from tabreg.operators.quality import describe, null_profile, preview, row_count, schema_report, validate
from tabreg.operators.regression import (
    coefficient_report, fit_regression, metric_columns, prediction_errors, price_model,
)
from tabreg.operators.splits import add_split_draw, split_by_key, split_random
from tabreg.sources.models import save_model
from tabreg.spec import LISTINGS, PRICE_MODEL, SPLIT, ListingSpec, RegressionParams, SplitParams

log = logging.getLogger(__name__)

STOPPING_CHECKS = ("empty", "missing_column")

# Column holding each cleaned row's random draw for the train/test split.
DRAW = "split_draw"

RESULT_SCHEMA = "clean_rows BIGINT, train_rows BIGINT, test_rows BIGINT, rmse DOUBLE, r2 DOUBLE"


class DataQualityError(ValueError):
    """The cleaned table cannot train a model: it is empty or lacks required columns."""


def checked_report(cleaned: DataFrame, spec: ListingSpec = LISTINGS) -> list:
    """Run :func:`validate`, log every finding as a warning and stop on blocking ones."""
    findings = validate(cleaned, spec).collect()
    for f in findings:
        log.warning("data quality: %s %s n=%s of %s", f["check"], f["column_name"], f["n"], f["total_rows"])
    blocking = [f for f in findings if f["check"] in STOPPING_CHECKS]
    if blocking:
        described = ", ".join(f"{f['check']}({f['column_name'] or ''})" for f in blocking)
        raise DataQualityError(f"cannot train on this table: {described}")
    return findings


@dataclass
class TrainedRun:
    """What a training run leaves: counts, test metrics and the fitted parts."""

    clean_rows: int
    train_rows: int
    test_rows: int
    rmse: float | None
    r2: float | None
    stages: PipelineModel
    regression: LinearRegressionModel
    findings: list = field(default_factory=list)
    cached: DataFrame | None = None

    @property
    def model(self) -> PipelineModel:
        return price_model(self.stages, self.regression)

    def release(self) -> None:
        """Drop the cached split rows once nothing reads the scored rows any more."""
        if self.cached is not None:
            self.cached.unpersist()
            self.cached = None

    def result(self, spark: SparkSession) -> DataFrame:
        row = (self.clean_rows, self.train_rows, self.test_rows, self.rmse, self.r2)
        return spark.createDataFrame([row], RESULT_SCHEMA)


def model_columns(df: DataFrame, spec: ListingSpec = LISTINGS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the columns a training run reads (plus ``keep``), so caches stay narrow."""
    wanted = [*keep, *spec.required_columns]
    return df.select(*dict.fromkeys(c for c in wanted if c in df.columns))


def train_on_cleaned(cleaned: DataFrame, spec: ListingSpec = LISTINGS,
                     params: RegressionParams = PRICE_MODEL,
                     split: SplitParams = SPLIT,
                     keep: tuple[str, ...] = (),
                     split_key: str | None = None,
                     draw: str | None = None) -> tuple[TrainedRun, DataFrame]:
    """Train and evaluate on cleaned rows; returns the run and the scored split rows.

    Persist ``cleaned`` first when it is expensive to recompute: it is read by the
    report, the vocabulary and the assembly. The scored rows (persisted) carry
    ``keep``, the label, ``side`` and ``prediction``; they read a cache that
    ``run.release()`` drops when they are no longer needed. With ``split_key`` the
    split hashes that column, so the sides do not depend on the data layout;
    otherwise ``draw`` names the per-row draw made by :func:`add_split_draw`
    before any shuffle.
    """
    findings = checked_report(cleaned, spec)
    clean_rows = findings[0]["total_rows"] if findings else cleaned.count()
    stages = fit_feature_stages(cleaned, spec)
    assembled = assemble(cleaned, stages).where(F.col(spec.label).isNotNull())
    if split_key:
        sided = split_by_key(assembled, split_key, split)
    else:
        sided = split_random(assembled, split, draw=draw)
    sided = sided.select(*dict.fromkeys([*keep, spec.label, *spec.feature_columns, "side"])).persist()
    try:
        vectors = assemble_indexed(sided, stages).select(*keep, spec.label, spec.features_column, "side")
        regression = fit_regression(vectors.where(F.col("side") == "train"), spec, params)
        scored = regression.transform(vectors)
        is_test = F.col("side") == "test"
        stats = scored.agg(
            F.count_if(F.col("side") == "train").alias("train_rows"),
            *metric_columns(spec.label, spec.prediction_column, where=is_test),
        ).first()
        run = TrainedRun(
            clean_rows=clean_rows, train_rows=stats["train_rows"], test_rows=stats["n"],
            rmse=stats["rmse"], r2=stats["r2"], stages=stages, regression=regression,
            findings=findings, cached=sided,
        )
    except BaseException:
        sided.unpersist()
        raise
    return run, scored


def train_and_evaluate(raw: DataFrame, spec: ListingSpec = LISTINGS,
                       params: RegressionParams = PRICE_MODEL,
                       split: SplitParams = SPLIT, split_key: str | None = None) -> TrainedRun:
    """Clean priced listings, check them, learn category indexes on all cleaned
    rows, split (at random, or by ``split_key``), fit the elastic-net model on
    train rows and evaluate it on test rows."""
    keep = (split_key,) if split_key else ()
    cleaned = model_columns(clean(raw, spec), spec, keep)
    if not split_key:
        cleaned = add_split_draw(cleaned, split, DRAW)
    cleaned.persist()
    try:
        run, _ = train_on_cleaned(cleaned, spec, params, split, split_key=split_key,
                                  draw=None if split_key else DRAW)
        run.release()
    finally:
        cleaned.unpersist()
    return run


def write_reports(reports: dict[str, DataFrame], reports_dir: str, threads: int = 4) -> dict[str, DataFrame]:
    """Write each report as Parquet below ``reports_dir`` and return them read back.

    The reports are independent Spark jobs, so they are submitted from a few driver
    threads at once and share the cluster instead of queueing one by one.
    """
    base = reports_dir.rstrip("/")
    spark = next(iter(reports.values())).sparkSession

    def write(item):
        name, frame = item
        frame.write.mode("overwrite").parquet(f"{base}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=threads) as pool:
        written = list(pool.map(write, reports.items()))
    return {name: spark.read.parquet(f"{base}/{name}") for name in written}


@dataclass
class FullRun:
    """The notebook run's summary row and its side reports."""

    summary: DataFrame
    reports: dict[str, DataFrame]
    model_path: str


def full_training_run(raw: DataFrame, model_path: str, reports_dir: str | None = None,
                      spec: ListingSpec = LISTINGS, params: RegressionParams = PRICE_MODEL,
                      split: SplitParams = SPLIT) -> FullRun:
    """Profile raw listings, clean, describe, check NULLs, build features, split,
    fit, report coefficients, score, list per-row errors, save the model, summarise.

    Side reports are written as Parquet below ``reports_dir`` when it is given and
    returned read back; otherwise they are returned as computed frames. The model
    (category indexes, feature layout and regression) replaces any model at
    ``model_path``.
    """
    spark = raw.sparkSession
    raw_rows = row_count(raw).first()["rows"]
    cleaned = add_split_draw(clean(raw, spec), split, DRAW).persist()
    try:
        reports: dict[str, DataFrame] = {
            "raw_count": spark.createDataFrame([(raw_rows, raw_rows == 0)], "rows BIGINT, is_empty BOOLEAN"),
            "raw_schema": schema_report(raw),
            "raw_preview": preview(raw, 10),
            "clean_describe": describe(cleaned.drop(DRAW)),
            "clean_nulls": null_profile(cleaned, spec),
        }
        row_id = tuple(c for c in ("listing_id", "ingested_at", "car_name") if c in cleaned.columns)
        run, scored = train_on_cleaned(cleaned, spec, params, split, keep=row_id, draw=DRAW)
        try:
            reports["coefficients"] = coefficient_report(spark, run.regression, spec)
            reports["test_errors"] = prediction_errors(scored.where(F.col("side") == "test"), spec, keep=row_id)
            if reports_dir:
                reports = write_reports(reports, reports_dir)
            save_model(run.model, model_path)
        finally:
            run.release()
    finally:
        cleaned.unpersist()
    summary = spark.createDataFrame(
        [(raw_rows, run.clean_rows, len(spec.feature_columns), run.train_rows,
          run.test_rows, run.rmse, run.r2, model_path)],
        "raw_rows BIGINT, clean_rows BIGINT, feature_count INT, train_rows BIGINT, "
        "test_rows BIGINT, rmse DOUBLE, r2 DOUBLE, model_path STRING",
    )
    return FullRun(summary=summary, reports=reports, model_path=model_path)
