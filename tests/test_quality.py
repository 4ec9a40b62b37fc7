import math

import pytest

from comparing import duck, multiset
from samples import COMPLETE, NULL_SEATS, RAW_SCHEMA
from tabreg.operators.cleaning import CLEAN_LISTINGS_SQL, clean
from tabreg.operators.quality import (
    NULL_PROFILE_SQL, describe, missing_columns, null_profile, preview, row_count, schema_report, validate,
)
from tabreg.sources.tables import read_listings, read_requests


def findings(df):
    return [tuple(r) for r in validate(df).collect()]


def test_clean_sample_has_no_findings(spark):
    assert findings(clean(spark.createDataFrame(COMPLETE, RAW_SCHEMA))) == []


def test_empty_table_gives_only_the_empty_finding(spark):
    empty = spark.createDataFrame([], "year int, selling_price int")
    assert findings(empty) == [(1, "empty", None, None, 0)]


def test_missing_columns_come_first_in_required_order(spark):
    df = spark.createDataFrame([(2015, None)], "year int, selling_price int")
    got = findings(df)
    assert got[0] == (1, "missing_column", "km_driven", None, 1)
    assert [r[2] for r in got if r[1] == "missing_column"] == [
        "km_driven", "fuel", "seller_type", "transmission", "owner", "mileage", "engine", "max_power", "seats",
    ]
    assert got[-1] == (10, "nulls", "selling_price", 1, 1)


def test_null_seats_is_reported(spark):
    assert findings(clean(spark.createDataFrame(NULL_SEATS, RAW_SCHEMA))) == [(1, "nulls", "seats", 1, 1)]


def test_nan_is_not_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (4.0,), (5.0,)], "mileage double")
    nulls = {r["column_name"]: r["null_count"] for r in null_profile(df).collect()}
    assert nulls == {"mileage": 1}


def test_null_profile_matches_reference_sql(spark, odd_dir):
    con = duck(odd_dir)
    sql = f"WITH clean AS ({CLEAN_LISTINGS_SQL}) SELECT * FROM ({NULL_PROFILE_SQL}) q"
    got = null_profile(clean(read_listings(spark, odd_dir))).collect()
    assert multiset(got) == multiset(con.execute(sql).fetchall())


def test_row_count_schema_and_preview(spark, odd_dir):
    raw = read_listings(spark, odd_dir)
    rows = row_count(raw).first()
    assert rows["rows"] == duck(odd_dir).execute("select count(*) from car_listings").fetchall()[0][0]
    assert rows["is_empty"] is False
    assert row_count(raw.limit(0)).first()["is_empty"] is True
    report = [tuple(r) for r in schema_report(raw).collect()]
    assert report[0] == (1, "listing_id", "bigint", True)
    assert [r[2] for r in report][-3:] == ["timestamp", "timestamp", "string"]
    sample = preview(raw).collect()
    assert len(sample) == 10
    assert not (multiset(sample) - multiset(raw.collect()))


def test_missing_columns_of_requests(spark, odd_dir):
    assert [tuple(r) for r in missing_columns(read_requests(spark, odd_dir)).collect()] == [(2, "selling_price")]


def test_describe_matches_duckdb(spark, odd_dir):
    con = duck(odd_dir)
    got = {r["column_name"]: r for r in describe(clean(read_listings(spark, odd_dir))).collect()}
    assert len(got) == 14 and "listed_at" not in got
    sql = (f"WITH clean AS ({CLEAN_LISTINGS_SQL}) SELECT count(km_driven), avg(km_driven), "
           "stddev_samp(km_driven), min(km_driven), max(km_driven), count(fuel), min(fuel), max(fuel) FROM clean")
    n, mean, sd, lo, hi, nf, fmin, fmax = con.execute(sql).fetchall()[0]
    km = got["km_driven"]
    assert km["n"] == n and km["min"] == lo and km["max"] == hi
    assert km["mean"] == pytest.approx(mean, rel=1e-12) and km["stddev"] == pytest.approx(sd, rel=1e-9)
    fuel = got["fuel"]
    assert (fuel["n"], fuel["min_text"], fuel["max_text"]) == (nf, fmin, fmax)
    assert fuel["mean"] is None and fuel["min"] is None


def test_describe_single_value_has_null_stddev(spark):
    row = describe(spark.createDataFrame([(3,)], "x int")).first()
    assert row["n"] == 1 and row["stddev"] is None and math.isclose(row["mean"], 3.0)


def test_deviation_of_large_close_numbers_is_exact(spark):
    values = [None] * 150 + [9_000_000_000_000_000 + i for i in range(5)]
    rows = spark.createDataFrame([(v, float("nan") if v is None else 2.5) for v in values], "n long, x double").repartition(4)
    got = {r["column_name"]: r for r in describe(rows).collect()}
    assert got["n"]["stddev"] == pytest.approx(2.5 ** 0.5, rel=1e-12)
    assert math.isnan(got["x"]["stddev"])
    assert describe(rows.where("n IS NULL").select("n")).first()["stddev"] is None
