"""Ready-to-run jobs over a dataset folder.

Each job takes a session and a folder holding ``car_listings.parquet``,
``listing_feed.parquet`` and ``score_requests.parquet`` and returns its result as
a DataFrame. Jobs that write (models, staged tables) write below the session's
shared checkpoint folder, in a fresh sub-folder per call.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tabreg import workspace
from tabreg.operators import cleaning, drift, features, feed, market, quality, regression, sketches, splits
from tabreg.plans import backtest, estimates, partner_load, scoring, training, tuning
from tabreg.sources import csv_files
from tabreg.sources import feed as feed_source
from tabreg.sources.models import load_model, save_model
from tabreg.sources.staging import stage_table
from tabreg.sources.tables import read_feed, read_listings, read_requests, read_stored
from tabreg.streaming import listings as listing_streams
from tabreg.spec import FEED_RECORD_FIELDS, LISTINGS

LISTING_TEXT_COLUMNS = (
    "car_name", "fuel", "seller_type", "transmission", "owner", "mileage", "engine",
    "max_power", "source_file",
)
LISTING_NUMBER_COLUMNS = ("year", "selling_price", "km_driven", "mileage", "engine", "max_power", "seats")
ROW_ID = ("listing_id", "ingested_at")


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(read_listings(spark, data_dir))


# --- reading and profiling raw listings -----------------------------------------------

def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored schema of the raw listings."""
    return quality.schema_report(read_stored(spark, data_dir, "car_listings"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing rows and whether the table is empty."""
    return quality.row_count(read_listings(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten raw listings."""
    return quality.preview(read_listings(spark, data_dir), 10)


def listing_text_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of each text column of raw listings."""
    return sketches.approx_distinct_counts(read_listings(spark, data_dir), LISTING_TEXT_COLUMNS)


def stage_listings(spark: SparkSession, data_dir: str, namespace: str = "staging",
                   table: str = "car_listings") -> DataFrame:
    """Land raw listings as ``namespace.table`` (namespace placed in the shared folder)."""
    location = workspace.new_folder(spark, "staged")
    return stage_table(read_listings(spark, data_dir), namespace, table, location)


# --- cleaning -------------------------------------------------------------------------

def extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers read from the unit texts of every raw listing."""
    extracted = cleaning.extract_numbers(read_listings(spark, data_dir))
    return extracted.select(*ROW_ID, *LISTINGS.unit_columns)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned priced listings, all columns kept."""
    return _cleaned(spark, data_dir)


def incomplete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that cleaning drops, with the critical values each one lacks."""
    return cleaning.incomplete_rows(read_listings(spark, data_dir))


# --- partner CSV feed -----------------------------------------------------------------

def scan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text records of the delivered partner CSV lines."""
    return feed_source.scan_records(read_feed(spark, data_dir), FEED_RECORD_FIELDS)


def coerce_feed_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer fields of the partner records, typed as cleaning types them."""
    return feed.coerce_record_integers(scan_feed(spark, data_dir))


def clean_feed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner CSV lines turned into cleaned, typed listing rows."""
    return feed.clean_feed(read_feed(spark, data_dir))


def feed_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, blank and header lines, records, ragged and clean records."""
    return feed.feed_file_quality(read_feed(spark, data_dir))


def load_partner_listings(spark: SparkSession, data_dir: str, namespace: str = "partner_listings") -> DataFrame:
    """Load the newest complete record of each listing; the others go to ``namespace.quarantine``."""
    location = workspace.new_folder(spark, "partner_listings")
    return partner_load.load_partner_listings(read_feed(spark, data_dir), namespace, location)[0]


def train_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the price model on the partner CSV lines."""
    return train_from_lines(read_feed(spark, data_dir))


def train_from_feed_files(spark: SparkSession, files_path: str) -> DataFrame:
    """Train and evaluate the price model on delivered CSV files in storage.

    Files are read as lines, several tasks to a large one, so header, blank and ragged
    lines are judged exactly as in the table of lines.
    """
    return train_from_lines(csv_files.read_lines(spark, files_path))


def train_from_lines(lines: DataFrame) -> DataFrame:
    """Clean partner CSV lines, then train and evaluate on a random 80/20 split."""
    spark = lines.sparkSession
    cleaned = training.model_columns(feed.clean_feed(lines))
    cleaned = splits.add_split_draw(cleaned, column=training.DRAW).persist()
    try:
        run, _ = training.train_on_cleaned(cleaned, draw=training.DRAW)
        run.release()
    finally:
        cleaned.unpersist()
    return run.result(spark)


# --- quality of cleaned listings ------------------------------------------------------

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every required column of the cleaned listings."""
    return quality.null_profile(_cleaned(spark, data_dir))


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality findings on the cleaned listings."""
    return quality.validate(_cleaned(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality findings on the requests, unit texts read as numbers."""
    return quality.validate(cleaning.extract_numbers(read_requests(spark, data_dir)))


def missing_request_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required model columns that the requests table lacks."""
    return quality.missing_columns(read_requests(spark, data_dir))


def describe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the cleaned listings."""
    return quality.describe(_cleaned(spark, data_dir))


def clean_listing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of each numeric column of the cleaned listings."""
    return sketches.approx_quantiles(_cleaned(spark, data_dir), LISTING_NUMBER_COLUMNS)


def price_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual asking prices per car and model year, each listing as last delivered."""
    return market.price_guide(read_listings(spark, data_dir))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five listings most like each request, as evidence beside its estimate."""
    return market.comparable_listings(read_requests(spark, data_dir), read_listings(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price level of like cars, the first month at 100."""
    return market.price_index(read_listings(spark, data_dir))


# --- splits and features --------------------------------------------------------------

def split_listings_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings split at random, 80/20, seed 42."""
    return splits.split_random(_cleaned(spark, data_dir)).select(*ROW_ID, "side")


def split_listings_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings split 80/20 by listing number, copies kept together."""
    return splits.split_by_key(_cleaned(spark, data_dir), "listing_id").select(*ROW_ID, "side")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of every category value of the cleaned listings."""
    return features.category_vocabulary(_cleaned(spark, data_dir))


def encode_listing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes of every cleaned listing."""
    cleaned = _cleaned(spark, data_dir)
    stages = features.fit_feature_stages(cleaned)
    encoded = features.encode_categories(cleaned, stages)
    return encoded.select(*ROW_ID, *LISTINGS.index_columns)


def _assembled(spark: SparkSession, data_dir: str):
    cleaned = _cleaned(spark, data_dir)
    stages = features.fit_feature_stages(cleaned)
    return features.assemble(cleaned, stages), stages


def assemble_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten model features of every cleaned listing that has them all."""
    assembled, _ = _assembled(spark, data_dir)
    return features.feature_columns(assembled, keep=(*ROW_ID, LISTINGS.label))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request features from stages fitted once on the cleaned listings."""
    stages = features.fit_feature_stages(_cleaned(spark, data_dir))
    return scoring.request_features(stages, read_requests(spark, data_dir))


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request category values missing from the listings' vocabularies."""
    return scoring.unseen_categories(_cleaned(spark, data_dir), read_requests(spark, data_dir))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature of the requests has drifted from the listings."""
    assembled, stages = _assembled(spark, data_dir)
    numbers = [c for c in LISTINGS.feature_columns if c not in LISTINGS.index_columns]
    return drift.population_stability(
        features.feature_columns(assembled), scoring.request_features(stages, read_requests(spark, data_dir)),
        numbers, list(LISTINGS.index_columns))


# --- the price model ------------------------------------------------------------------

def fit_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the price model fitted on all assembled listings."""
    model = scoring.fit_price_model(read_listings(spark, data_dir)).stages[-1]
    return regression.coefficient_report(spark, model)


def _scored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all assembled listings; the result scores them as it is read."""
    keep = (*ROW_ID, "car_name")
    model = scoring.fit_price_model(read_listings(spark, data_dir))
    cleaned = training.model_columns(_cleaned(spark, data_dir), keep=keep)
    assembled = features.assemble(cleaned, features.without_regression(model))
    return regression.predict(assembled, model.stages[-1]).select(*keep, LISTINGS.label, LISTINGS.prediction_column)


def predict_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-model predictions for every assembled listing."""
    scored = _scored_listings(spark, data_dir)
    return scored.select(*ROW_ID, LISTINGS.label, LISTINGS.prediction_column)


def fitted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R² of the price model over the rows it was fitted on."""
    return regression.regression_metrics(_scored_listings(spark, data_dir))


def listing_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listing rounded prediction and absolute error."""
    return regression.prediction_errors(_scored_listings(spark, data_dir))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a random 80% of the cleaned listings and report test RMSE and R²."""
    return training.train_and_evaluate(read_listings(spark, data_dir)).result(spark)


def train_and_evaluate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate with the listing-number split: the same listings land on the
    test side however the data is laid out, so the metrics can be reproduced."""
    return training.train_and_evaluate(read_listings(spark, data_dir), split_key=LISTINGS.key).result(spark)


def held_out_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listing error report on the held-out rows of the random 80/20 training run.

    The model is fitted on the train side only, so these errors show how it prices
    listings it has not seen. The report is written to the shared folder before the
    run's caches are released.
    """
    keep = (*ROW_ID, "car_name")
    cleaned = training.model_columns(_cleaned(spark, data_dir), keep=keep)
    cleaned = splits.add_split_draw(cleaned, column=training.DRAW).persist()
    path = workspace.new_folder(spark, "held_out_errors")
    try:
        run, scored = training.train_on_cleaned(cleaned, keep=keep, draw=training.DRAW)
        try:
            regression.prediction_errors(scored.where(scored["side"] == "test"), keep=keep).write.parquet(path)
        finally:
            run.release()
    finally:
        cleaned.unpersist()
    return spark.read.parquet(path)


def full_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete profiled training run; side reports and model land in the shared folder."""
    base = workspace.new_folder(spark, "full_training_run")
    run = training.full_training_run(
        read_listings(spark, data_dir), model_path=f"{base}/model", reports_dir=f"{base}/reports",
    )
    return run.summary


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the price model (replacing an earlier one), reload it and rescore listings."""
    path = f"{workspace.new_folder(spark, 'model_roundtrip')}/model"
    raw = read_listings(spark, data_dir)
    model = scoring.fit_price_model(raw)
    save_model(model, path)
    reloaded = scoring.roundtrip(model, path)
    return scoring.score_listings(reloaded, raw)


def fit_and_save_price_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the price model on the listings and save it; returns its path."""
    path = f"{workspace.new_folder(spark, 'price_model')}/model"
    save_model(scoring.fit_price_model(read_listings(spark, data_dir)), path)
    return path


def batch_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every request with the saved price model."""
    model = load_model(fit_and_save_price_model(spark, data_dir))
    return scoring.score_requests(model, read_requests(spark, data_dir))


def price_incomplete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the requests that batch scoring leaves out, with usual values for their missing numbers."""
    model = load_model(fit_and_save_price_model(spark, data_dir))
    return estimates.price_incomplete_requests(model, read_requests(spark, data_dir), read_listings(spark, data_dir))


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price for each request with the range that holds for nine in ten listings."""
    return estimates.price_ranges(read_listings(spark, data_dir), read_requests(spark, data_dir))


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the price model would have priced each month of 2025, learned from what came before."""
    return backtest.backtest_by_month(read_listings(spark, data_dir), date(2025, 1, 1))


def tune_price_regression(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Compare twelve regularisations of the price model and save the best, fitted on all listings."""
    comparison, model = tuning.tune_regression(
        read_listings(spark, data_dir), reg_params=(0.3, 1000, 10_000, 100_000), elastic_net_params=(0, 0.8, 1))
    if model is not None:
        save_model(model, model_path or f"{workspace.new_folder(spark, 'tuned_model')}/model")
    return comparison


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled retraining of November and December 2025, from no saved model on."""
    path = f"{workspace.new_folder(spark, 'promoted_model')}/model"
    saved = []

    def save(model):
        save_model(model, path)
        saved.append(path)

    return backtest.retrain_and_promote(
        read_listings(spark, data_dir), backtest.months_from(date(2025, 11, 1), 2),
        load=lambda: load_model(path) if saved else None, save=save)


# --- reference SQL (DuckDB) of the jobs above whose results are exact -------------------
# Each runs over views named after the stored tables.

def _with(ctes: dict[str, str], body: str) -> str:
    defs = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {defs}\nSELECT * FROM ({body}) AS q"


_CLEAN = {"clean": cleaning.CLEAN_LISTINGS_SQL}
_VOCAB = {**_CLEAN, "vocab": features.CATEGORY_VOCABULARY_SQL}
_ENCODED = {**_VOCAB, "encoded": features.ENCODE_CATEGORIES_SQL}
_RECORDS = {"records": feed_source.CSV_SCAN_SQL}

CLEAN_LISTINGS_SQL = cleaning.CLEAN_LISTINGS_SQL
LISTING_NUMBERS_SQL = cleaning.EXTRACT_NUMBERS_SQL
INCOMPLETE_LISTINGS_SQL = cleaning.INCOMPLETE_ROWS_SQL
LISTING_ROW_COUNT_SQL = quality.ROW_COUNT_SQL
LISTING_SCHEMA_SQL = quality.SCHEMA_REPORT_SQL
STAGED_LISTINGS_SQL = "SELECT * FROM car_listings"
NULL_PROFILE_SQL = _with(_CLEAN, quality.NULL_PROFILE_SQL)
VALIDATE_LISTINGS_SQL = _with(_CLEAN, quality.VALIDATE_SQL)
VALIDATE_REQUESTS_SQL = quality.VALIDATE_REQUESTS_SQL
MISSING_REQUEST_COLUMNS_SQL = quality.MISSING_COLUMNS_SQL
DESCRIBE_LISTINGS_SQL = _with(_CLEAN, quality.DESCRIBE_SQL)
PRICE_GUIDE_SQL = _with(_CLEAN, market.PRICE_GUIDE_SQL)
COMPARABLE_LISTINGS_SQL = _with(_CLEAN, market.COMPARABLE_LISTINGS_SQL)
CATEGORY_VOCABULARY_SQL = _with(_CLEAN, features.CATEGORY_VOCABULARY_SQL)
LISTING_CATEGORY_INDEXES_SQL = _with(_ENCODED, """
SELECT listing_id, ingested_at, fuel_index, seller_type_index, transmission_index, owner_index
FROM encoded""")
LISTING_FEATURES_SQL = _with(_ENCODED, """
SELECT listing_id, ingested_at, selling_price, CAST(year AS DOUBLE) AS year,
       CAST(km_driven AS DOUBLE) AS km_driven, mileage, engine, max_power,
       CAST(seats AS DOUBLE) AS seats, fuel_index, seller_type_index, transmission_index, owner_index
FROM encoded WHERE seats IS NOT NULL AND NOT isnan(mileage) AND NOT isnan(engine) AND NOT isnan(max_power)""")
REQUEST_FEATURES_SQL = _with(_VOCAB, scoring.REQUEST_FEATURES_SQL)
UNSEEN_REQUEST_CATEGORIES_SQL = _with(_VOCAB, scoring.UNSEEN_CATEGORIES_SQL)
FEED_RECORDS_SQL = feed_source.CSV_SCAN_SQL
FEED_INTEGERS_SQL = _with(_RECORDS, feed.COERCE_INTEGERS_SQL)
CLEAN_FEED_LISTINGS_SQL = _with(_RECORDS, feed.CLEAN_FEED_SQL)
FEED_FILE_QUALITY_SQL = feed.FEED_FILE_QUALITY_SQL
DAILY_QUALITY_SQL = listing_streams.DAILY_QUALITY_SQL
LATE_LISTINGS_SQL = listing_streams.LATE_LISTINGS_SQL
CURRENT_LISTINGS_SQL = listing_streams.CURRENT_LISTINGS_SQL
PARTNER_LISTINGS_SQL = _with({
    name: sql.replace("file_name, line_no", "line_id, file_name, line_no")
    for name, sql in {**_RECORDS, "cleaned": feed.CLEAN_FEED_SQL}.items()
}, partner_load.LOADED_LISTINGS_SQL)
