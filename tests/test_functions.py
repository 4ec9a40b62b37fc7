import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions import integer_from_value, number_from_text, utc_day


@pytest.mark.parametrize("text,expected", [
    ("12.5 kg", 12.5), ("0 kg", 0.0), (".5 kg", 0.5), ("5. kg", 5.0), ("-7 kg", 7.0),
    ("1,500 kg", 1.0), ("1e3 kg", 1.0), ("3-4 kg", 3.0), ("kg", None), ("", None), (None, None),
    (".", None), ("1.2.3 kg", None), ("approx. 9 kg", None), ("26.1 km/kg", 26.1),
    ("98.6 PS@6000rpm", 98.6), ("21,5 kmpl", 21.0), ("1.5 L", 1.5), (" bhp", None), ("NA", None),
])
def test_number_from_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(number_from_text(F.col("s")).alias("x")).first()["x"] == expected


@pytest.mark.parametrize("text,as_int,as_bigint", [
    ("2016.0", 2016, 2016), ("1e5", 100000, 100000), (" 2015", 2015, 2015), ("-7.9", -7, -7),
    ("20l5", None, None), ("4,50,000", None, None), ("45000 km", None, None), ("five", None, None),
    ("N/A", None, None), ("on request", None, None), ("5d", None, None), ("NaN", None, None),
    ("Infinity", None, None), ("1e400", None, None), ("3000000000", None, 3000000000),
    ("9223372036854775807", None, 9223372036854775807), (None, None, None), ("", None, None),
])
def test_integer_from_text(spark, text, as_int, as_bigint):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(
        integer_from_value(F.col("s"), T.StringType(), "int").alias("i"),
        integer_from_value(F.col("s"), T.StringType(), "bigint").alias("b"),
    ).first()
    assert (row["i"], row["b"]) == (as_int, as_bigint)


def test_integer_from_double_truncates_and_rejects_non_finite(spark):
    df = spark.createDataFrame([(5.7,), (-5.7,), (float("nan"),), (float("inf"),), (1e12,)], "d double")
    got = [r[0] for r in df.select(integer_from_value(F.col("d"), T.DoubleType(), "int")).collect()]
    assert got == [5, -5, None, None, None]


def test_utc_day_ignores_session_time_zone(spark):
    ts = datetime.datetime(2024, 3, 1, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert df.select(utc_day(F.col("t"))).first()[0] == datetime.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_columns_computed_once_keep_order_and_filters(spark, capsys):
    from tabreg.functions.once import with_columns_once
    df = spark.createDataFrame([(1, "a7"), (2, None), (3, "b9")], "k int, s string")
    out = with_columns_once(df, {"s": F.regexp_extract("s", "[0-9]", 0), "n": F.col("k") * 2})
    assert out.columns == ["k", "s", "n"]
    kept = out.where(F.col("s") != "").where(F.col("k") > 1)
    assert [tuple(r) for r in kept.collect()] == [(3, "9", 6)]
    capsys.readouterr()
    kept.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract(") == 1
