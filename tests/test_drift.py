import math
from collections import Counter

import pytest

from tabreg import jobs
from tabreg.operators.drift import population_stability
from tabreg.spec import LISTINGS


def psi_by_definition(before, now, is_number):
    if is_number:
        ordered = sorted(before)
        bounds = [ordered[-(-k * len(ordered) // 10) - 1] for k in range(1, 10)]
        before, now = ([sum(b < v for b in bounds) for v in side] for side in (before, now))
    p, q = Counter(before), Counter(now)
    total = 0.0
    for value in p.keys() | q.keys():
        a, b = max(p[value] / len(before), 0.0001), max(q[value] / len(now), 0.0001)
        total += (b - a) * math.log(b / a)
    return total


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_request_drift_follows_its_definition(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    listings = jobs.assemble_listing_features(spark, folder).collect()
    requests = jobs.request_features(spark, folder).collect()
    got = {r["feature"]: r["psi"] for r in jobs.request_drift(spark, folder).collect()}
    assert set(got) == set(LISTINGS.feature_columns)
    for name, psi in got.items():
        expected = psi_by_definition([r[name] for r in listings], [r[name] for r in requests],
                                     name not in LISTINGS.index_columns)
        assert psi == pytest.approx(expected, rel=1e-9, abs=1e-12), name


def test_equal_rows_do_not_drift_and_empty_sides_have_no_index(spark):
    rows = spark.createDataFrame([(float(i % 7), float(i % 3)) for i in range(50)], "size double, kind double")
    assert {r["psi"] for r in population_stability(rows, rows, ["size"], ["kind"]).collect()} == {0.0}
    for sides in ((rows, rows.limit(0)), (rows.limit(0), rows), (rows.limit(0), rows.limit(0))):
        found = population_stability(*sides, ["size"], ["kind"]).collect()
        assert {(r["feature"], r["psi"]) for r in found} == {("size", None), ("kind", None)}
