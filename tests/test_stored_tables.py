"""Faults of stored files: columns that are not there, long fields, late files."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tabreg import jobs
from tabreg.plans import training
from tabreg.operators.cleaning import clean
from tabreg.sources.tables import read_listings
from tabreg.streaming.common import append_to_files, drain, read_landing


@pytest.fixture()
def without_owner(spark, small_dir, scratch):
    """A stored listings table that lacks ``owner`` and has a column more."""
    table = read_listings(spark, small_dir).drop("owner").withColumn("extra", F.lit(1))
    table.write.parquet(f"{scratch}/car_listings.parquet")
    return scratch


def test_reports_name_the_stored_columns(spark, without_owner):
    names = [r["column_name"] for r in jobs.schema_report(spark, without_owner).collect()]
    assert "owner" not in names and "extra" in names
    findings = jobs.validate_listings(spark, without_owner).where("check = 'missing_column'").collect()
    assert [r["column_name"] for r in findings] == ["owner"]


def test_training_stops_without_a_required_column(spark, without_owner):
    with pytest.raises(ValueError, match="owner"):
        jobs.train_and_evaluate(spark, without_owner)


def test_stream_reads_files_with_old_modification_times(spark, scratch):
    rows = spark.range(10)

    def run():
        drain(append_to_files(read_landing(spark, f"{scratch}/in", rows.schema), f"{scratch}/out", f"{scratch}/state"))
        return spark.read.parquet(f"{scratch}/out").count()

    rows.coalesce(1).write.parquet(f"{scratch}/in")
    assert run() == 10
    before = set(os.listdir(f"{scratch}/in"))
    rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    old = time.time() - 30 * 86_400
    for name in set(os.listdir(f"{scratch}/in")) - before:
        os.utime(f"{scratch}/in/{name}", (old, old))
    assert run() == 20


def test_metrics_are_those_of_the_held_out_rows(spark, small_dir):
    cleaned = clean(read_listings(spark, small_dir))
    run, scored = training.train_on_cleaned(cleaned, split_key="listing_id")
    rows = scored.select("side", "selling_price", "prediction").collect()

    def rmse(side):
        errors = [(r["selling_price"] - r["prediction"]) ** 2 for r in rows if r["side"] == side]
        return (sum(errors) / len(errors)) ** 0.5

    assert run.rmse == pytest.approx(rmse("test"))
    assert run.rmse != pytest.approx(rmse("train"), rel=1e-6)
    run.release()


def test_cached_training_rows_stay_narrow(spark, small_dir):
    cleaned = clean(read_listings(spark, small_dir))
    run, scored = training.train_on_cleaned(cleaned, keep=("listing_id", "ingested_at", "car_name"), split_key="listing_id")
    size = run.cached._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert size < 160 * scored.count()
    run.release()
