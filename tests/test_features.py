import pytest

from comparing import duck, multiset
from samples import COMPLETE, NULL_SEATS, RAW_SCHEMA
from tabreg.operators.cleaning import CLEAN_LISTINGS_SQL, clean
from tabreg.operators.features import (
    CATEGORY_VOCABULARY_SQL, assemble, category_vocabulary, encode_categories, feature_columns,
    fit_feature_stages, vocabulary_labels,
)
from tabreg.sources.tables import read_listings
from tabreg.spec import ListingSpec

ONE_CATEGORY = ListingSpec(categorical_columns=("fuel",), numeric_features=())


def test_vocabulary_most_frequent_first_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "fuel string")
    vocab = {r["value"]: (r["idx"], r["frequency"], r["size"]) for r in category_vocabulary(df, ONE_CATEGORY).collect()}
    assert vocab == {"c": (0.0, 2, 3), "a": (1.0, 1, 3), "b": (2.0, 1, 3)}
    stages = fit_feature_stages(df, ONE_CATEGORY)
    probe = spark.createDataFrame([("a",), ("zzz",), (None,), ("c",), ("C",)], "fuel string")
    got = [r["fuel_index"] for r in encode_categories(probe, stages).collect()]
    assert got == [1.0, 3.0, 3.0, 0.0, 3.0]


def test_vocabulary_keeps_case_and_white_space(spark):
    df = spark.createDataFrame([("Diesel",), ("Diesel ",), ("DIESEL",), ("Diesel",)], "fuel string")
    assert vocabulary_labels(category_vocabulary(df, ONE_CATEGORY), ("fuel",)) == [["Diesel", "DIESEL", "Diesel "]]


def test_vocabulary_matches_reference_sql(spark, odd_dir):
    sql = f"WITH clean AS ({CLEAN_LISTINGS_SQL}) SELECT * FROM ({CATEGORY_VOCABULARY_SQL}) q"
    got = category_vocabulary(clean(read_listings(spark, odd_dir))).collect()
    assert multiset(got) == multiset(duck(odd_dir).execute(sql).fetchall())


def test_unbounded_vocabulary_is_refused(spark):
    df = spark.range(50).selectExpr("cast(id as string) as fuel")
    with pytest.raises(ValueError):
        fit_feature_stages(df, ONE_CATEGORY, max_vocabulary=10)


def test_assembler_layout_and_drops(spark):
    rows = COMPLETE[:3] + NULL_SEATS
    cleaned = clean(spark.createDataFrame(rows, RAW_SCHEMA))
    stages = fit_feature_stages(cleaned)
    assembled = assemble(cleaned, stages)
    assert assembled.count() == 3
    first = feature_columns(assembled, keep=("car_name",)).first()
    assert first["car_name"] == "Car 0"
    assert [first[c] for c in ("year", "km_driven", "mileage", "engine", "max_power", "seats")] == [
        2008.0, 150000.0, 14.5, 900.0, 55.25, 4.0]
    assert len(assembled.first()["features"]) == 10


def test_nan_feature_is_dropped(spark):
    spec = ListingSpec(categorical_columns=("fuel",), numeric_features=("x",))
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("a", None), ("b", 4.0), ("a", 5.0)], "fuel string, x double")
    assert assemble(df, fit_feature_stages(df, spec)).count() == 3


def test_assembled_rows_law(spark, odd_dir):
    cleaned = clean(read_listings(spark, odd_dir))
    assembled = assemble(cleaned, fit_feature_stages(cleaned))
    assert assembled.count() == cleaned.count() - cleaned.where("seats IS NULL").count()


def test_each_column_keeps_its_own_unknown_index(spark):
    spec = ListingSpec(categorical_columns=("fuel", "owner"), numeric_features=())
    df = spark.createDataFrame(
        [("a", "x"), ("b", "x"), ("c", None), ("d", "x"), (None, "y")], "fuel string, owner string")
    stages = fit_feature_stages(df, spec)
    got = {(r["fuel"], r["owner"]): (r["fuel_index"], r["owner_index"]) for r in encode_categories(df, stages).collect()}
    assert got[("c", None)][1] == 2.0
    assert got[(None, "y")] == (4.0, 1.0)
