from pyspark.sql import types as T

from comparing import duck, multiset
from samples import COMPLETE, NULL_SEATS, RAW_SCHEMA, WITH_NULLS
from tabreg.operators.cleaning import (
    CLEAN_LISTINGS_SQL, EXTRACT_NUMBERS_SQL, INCOMPLETE_ROWS_SQL, clean, extract_numbers, incomplete_rows,
)
from tabreg.sources.tables import read_listings


def test_unit_columns_become_doubles(spark):
    df = extract_numbers(spark.createDataFrame(COMPLETE, RAW_SCHEMA))
    first = df.first()
    assert (first["mileage"], first["engine"], first["max_power"]) == (14.5, 900.0, 55.25)
    types = {f.name: f.dataType for f in df.schema.fields}
    assert all(isinstance(types[c], T.DoubleType) for c in ("mileage", "engine", "max_power"))


def test_clean_types_and_keeps_complete_rows(spark):
    raw = spark.createDataFrame(COMPLETE, RAW_SCHEMA)
    cleaned = clean(raw)
    assert cleaned.count() == len(COMPLETE)
    assert cleaned.columns == raw.columns
    types = {f.name: f.dataType for f in cleaned.schema.fields}
    assert isinstance(types["year"], T.IntegerType) and isinstance(types["selling_price"], T.IntegerType)


def test_clean_drops_rows_missing_critical_values(spark):
    raw = spark.createDataFrame(WITH_NULLS, RAW_SCHEMA)
    assert [r["car_name"] for r in clean(raw).collect()] == ["Kappa 1.2"]
    missing = {r["car_name"]: r["missing"] for r in incomplete_rows(raw, keep=("car_name",)).collect()}
    assert missing == {
        "Lambda 1.0": "year,selling_price,km_driven,mileage,engine,max_power",
        "Mu 1.5": "engine",
    }


def test_null_seats_survive_cleaning(spark):
    assert clean(spark.createDataFrame(NULL_SEATS, RAW_SCHEMA)).count() == 1


def test_text_integers_are_judged_by_text_then_typed(spark):
    schema = RAW_SCHEMA.replace("year int", "year string").replace("selling_price int", "selling_price string")
    rows = [("Xi", "2016.0", "N/A", 1000, "Petrol", "Dealer", "Manual", "First Owner", "20 kmpl", "998 CC", "60 bhp", 5)]
    got = clean(spark.createDataFrame(rows, schema)).first()
    assert (got["year"], got["selling_price"]) == (2016, None)


def test_clean_matches_reference_sql_on_odd_tables(spark, odd_dir):
    con = duck(odd_dir)
    raw = read_listings(spark, odd_dir)
    assert multiset(clean(raw).collect()) == multiset(con.execute(CLEAN_LISTINGS_SQL).fetchall())
    extracted = extract_numbers(raw).select("listing_id", "ingested_at", "mileage", "engine", "max_power")
    assert multiset(extracted.collect()) == multiset(con.execute(EXTRACT_NUMBERS_SQL).fetchall())
    assert multiset(incomplete_rows(raw).collect()) == multiset(con.execute(INCOMPLETE_ROWS_SQL).fetchall())


def test_clean_and_incomplete_partition_the_input(spark, odd_dir):
    raw = read_listings(spark, odd_dir)
    assert clean(raw).count() + incomplete_rows(raw).count() == raw.count()
