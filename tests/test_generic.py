"""The operators follow the column roles they are given and do not depend on ANSI mode."""

import pytest
from pyspark.sql import functions as F

from comparing import multiset
from tabreg.operators.cleaning import clean
from tabreg.operators.features import assemble, category_vocabulary, fit_feature_stages
from tabreg.operators.quality import validate
from tabreg.operators.regression import fit_regression
from tabreg.sources.tables import read_listings
from tabreg.spec import ListingSpec

RENAMED = {
    "listing_id": "item", "year": "model_year", "selling_price": "price", "km_driven": "odometer",
    "fuel": "energy", "seller_type": "seller", "transmission": "gearbox", "owner": "hands",
    "mileage": "economy", "engine": "displacement", "max_power": "power", "seats": "places",
}
SPEC = ListingSpec(
    key="item", label="price",
    unit_columns=("economy", "displacement", "power"),
    integer_columns=("model_year", "price", "odometer", "places"),
    critical_columns=("model_year", "price", "odometer", "economy", "displacement", "power"),
    required_columns=("model_year", "price", "odometer", "energy", "seller", "gearbox", "hands",
                      "economy", "displacement", "power", "places"),
    numeric_features=("model_year", "odometer", "economy", "displacement", "power", "places"),
    categorical_columns=("energy", "seller", "gearbox", "hands"),
)


def test_renamed_columns_give_the_same_results(spark, small_dir):
    raw = read_listings(spark, small_dir)
    renamed = raw.select(*[F.col(c).alias(RENAMED.get(c, c)) for c in raw.columns])
    a, b = clean(raw), clean(renamed, SPEC)
    assert multiset(a.collect()) == multiset(b.collect())
    def findings(rows):
        return [(r["position"], r["check"], RENAMED.get(r["column_name"], r["column_name"]), r["n"], r["total_rows"])
                for r in rows]
    assert findings(validate(a).collect()) == [tuple(r) for r in validate(b, SPEC).collect()]
    va = sorted((r["value"], r["idx"]) for r in category_vocabulary(a).collect())
    vb = sorted((r["value"], r["idx"]) for r in category_vocabulary(b, SPEC).collect())
    assert va == vb
    ma = fit_regression(assemble(a, fit_feature_stages(a)))
    mb = fit_regression(assemble(b, fit_feature_stages(b, SPEC)), SPEC)
    assert list(ma.coefficients) == pytest.approx(list(mb.coefficients), rel=1e-9)


def test_results_do_not_depend_on_ansi_mode(spark, odd_dir):
    raw = read_listings(spark, odd_dir)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = multiset(clean(raw).collect())
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = multiset(clean(raw).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off
