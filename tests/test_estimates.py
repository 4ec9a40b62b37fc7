import math
from collections import defaultdict

import numpy as np
import pytest
from comparing import duck

from tabreg import jobs
from tabreg.operators.features import assemble, feature_columns, fit_feature_stages
from tabreg.operators.market import price_index
from tabreg.operators.order_statistics import exact_quantiles
from tabreg.operators.regression import fit_regression, price_model
from tabreg.plans.estimates import price_incomplete_requests
from tabreg.plans.scoring import fit_price_model, prepare_requests
from tabreg.sources.tables import read_listings, read_requests
from tabreg.spec import LISTINGS


def lower_quantile(values, numerator, denominator):
    """The smallest value that the given share of the values are at or below."""
    ordered = sorted(values)
    return ordered[-(-numerator * len(ordered) // denominator) - 1]


def car(name):
    return None if name is None else name.strip(" ").lower()


@pytest.mark.parametrize("width", [0.001, 0.2])
def test_exact_quantiles_of_skewed_parts(spark, width):
    numbers = np.random.default_rng(5)
    rows = [("even", float(v)) for v in numbers.normal(size=3000)] + [("tied", float(v % 3)) for v in range(100)] + [("one", 7.0), ("none", None)]
    df = spark.createDataFrame(rows, "part string, value double")
    got = exact_quantiles(df, "value", [0.05, 0.2, 0.95], "part", width)
    for part in ("even", "tied", "one"):
        values = [v for p, v in rows if p == part]
        assert [got[part, s] for s in (0.05, 0.2, 0.95)] == [lower_quantile(values, k, 20) for k in (1, 4, 19)]
    assert len(got) == 9
    assert exact_quantiles(df.limit(0), "value", [0.5], "part") == {}


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_missing_numbers_are_filled_with_the_usual_ones(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    listings, requests = read_listings(spark, folder), read_requests(spark, folder)
    model = fit_price_model(listings)
    names = LISTINGS.numeric_features
    values = defaultdict(list)
    for row in jobs.clean_listings(spark, folder).collect():
        for name in names:
            if row[name] is not None:
                values[name].append(row[name])
                if row["car_name"] is not None:
                    values[name, car(row["car_name"])].append(row[name])
    filled, expected = [], {}
    prepared = prepare_requests(requests)
    for row in prepared.collect():
        lacking = [n for n in names if row[n] is None]
        if lacking:
            usual = {n: lower_quantile(values.get((n, car(row["car_name"]))) or values[n], 1, 2) for n in lacking}
            filled.append(tuple((row.asDict() | usual).values()))
            expected[row["request_id"]] = ",".join(lacking)
    prices = {r["request_id"]: r["prediction"] for r in model.transform(spark.createDataFrame(filled, prepared.schema)).collect()}
    got = price_incomplete_requests(model, requests, listings).collect()
    assert {r["request_id"]: r["filled"] for r in got} == expected and len(got) == len(expected) > 0
    assert {r["request_id"]: r["prediction"] for r in got} == pytest.approx(prices, rel=1e-9)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_price_ranges_follow_their_definition(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    cleaned = jobs.clean_listings(spark, folder)
    stages = fit_feature_stages(cleaned)
    model = price_model(stages, fit_regression(assemble(cleaned.where("listing_id % 5 <> 0"), stages)))
    held_out = [(r["prediction"], r["selling_price"]) for r in model.transform(cleaned.where("listing_id % 5 = 0")).collect()]
    bounds = [lower_quantile([p for p, _ in held_out], k, 5) for k in range(1, 5)]
    errors = defaultdict(list)
    for prediction, price in held_out:
        errors[sum(b < prediction for b in bounds)].append(price - prediction)
    expected = {}
    for r in model.transform(prepare_requests(read_requests(spark, folder))).collect():
        found = errors.get(sum(b < r["prediction"] for b in bounds))
        expected[r["request_id"]] = tuple(r["prediction"] + lower_quantile(found, k, 20) for k in (1, 19)) if found else (None, None)
    got = jobs.price_ranges(spark, folder).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        assert (r["low"], r["high"]) == pytest.approx(expected[r["request_id"]], rel=1e-6)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_price_index_solves_the_least_squares_problem(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = duck(folder).execute(f"""
        WITH clean AS ({jobs.CLEAN_LISTINGS_SQL}),
        newest AS (SELECT listing_id, max(ingested_at) AS ingested_at FROM car_listings GROUP BY listing_id)
        SELECT DISTINCT ON (c.listing_id) date_trunc('month', c.listed_at)::DATE,
               (lower(trim(c.car_name, ' ')), year(c.listed_at) - c.year), c.selling_price
        FROM clean c JOIN newest n USING (listing_id, ingested_at)
        WHERE c.car_name IS NOT NULL AND c.selling_price >= 1""").fetchall()
    months, groups = sorted({r[0] for r in rows}), {g: i for i, g in enumerate(sorted({str(r[1]) for r in rows}))}
    design = np.zeros((len(rows), len(months) + len(groups)))
    for i, (month, group, _) in enumerate(rows):
        design[i, months.index(month)] = design[i, len(months) + groups[str(group)]] = 1
    levels = np.linalg.lstsq(design, np.log([r[2] for r in rows]), rcond=None)[0]
    got = {r["month"]: r for r in jobs.price_index(spark, folder).collect()}
    assert {m: r["listings"] for m, r in got.items()} == {m: sum(r[0] == m for r in rows) for m in months}
    linked = [m for m in months if got[m]["price_index"] is not None]
    assert got[months[0]]["price_index"] == 100
    for month in linked:
        assert math.log(got[month]["price_index"] / 100) == pytest.approx(levels[months.index(month)] - levels[0], abs=1e-6)


def test_months_without_a_shared_car_have_no_index(spark):
    def row(number, name, month, price):
        return number, name, 2020, price, 10, 1.0, 1.0, 1.0, 4, f"2024-{month:02d}-05 00:00:00", f"2024-{month:02d}-06 00:00:00"

    rows = [row(1, "Ada", 1, 100), row(2, " ADA", 2, 200), row(3, "Bee", 3, 50), row(4, "bee ", 2, 100), row(5, "Cay", 4, 9)]
    df = spark.createDataFrame(rows, "listing_id long, car_name string, year int, selling_price int, km_driven int, mileage double, "
                                     "engine double, max_power double, seats int, listed_at string, ingested_at string")
    df = df.withColumns({c: df[c].cast("timestamp") for c in ("listed_at", "ingested_at")})
    got = [r["price_index"] for r in price_index(df).orderBy("month").collect()]
    assert got[:3] == pytest.approx([100, 200, 100]) and got[3] is None
    assert price_index(df.limit(0)).collect() == []
