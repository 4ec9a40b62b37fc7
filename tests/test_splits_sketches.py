import math

from pyspark.sql import functions as F

from tabreg.operators.cleaning import clean
from tabreg.operators.sketches import approx_distinct_counts, approx_quantiles
from tabreg.operators.splits import split_by_key, split_random
from tabreg.sources.tables import read_listings

TEXT = ("car_name", "fuel", "seller_type", "transmission", "owner", "mileage", "engine", "max_power", "source_file")
NUMBERS = ("year", "selling_price", "km_driven", "mileage", "engine", "max_power", "seats")


def test_key_split_is_layout_free_and_keeps_copies_together(spark, odd_dir):
    cleaned = clean(read_listings(spark, odd_dir))
    a = {(r[0], r[1], r[2]) for r in split_by_key(cleaned, "listing_id").select("listing_id", "ingested_at", "side").collect()}
    shuffled = cleaned.repartition(7, "car_name").sortWithinPartitions(F.rand(1))
    b = {(r[0], r[1], r[2]) for r in split_by_key(shuffled, "listing_id").select("listing_id", "ingested_at", "side").collect()}
    assert a == b
    sides = {}
    for key, _, side in a:
        assert sides.setdefault(key, side) == side
    k = len(sides)
    share = sum(1 for s in sides.values() if s == "test") / k
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / k)


def test_random_split_is_disjoint_complete_and_near_share(spark, odd_dir):
    cleaned = clean(read_listings(spark, odd_dir))
    sided = split_random(cleaned).persist()
    counts = {r["side"]: r["count"] for r in sided.groupBy("side").count().collect()}
    n = cleaned.count()
    assert counts["train"] + counts["test"] == n
    assert abs(counts["test"] / n - 0.2) <= 4 * math.sqrt(0.16 / n)
    pairs = sided.select("listing_id", "ingested_at")
    assert pairs.exceptAll(cleaned.select("listing_id", "ingested_at")).count() == 0
    assert cleaned.select("listing_id", "ingested_at").exceptAll(pairs).count() == 0


def test_distinct_estimates_within_tolerance(spark, odd_dir):
    raw = read_listings(spark, odd_dir)
    got = {r["column_name"]: r["distinct_estimate"] for r in approx_distinct_counts(raw, TEXT).collect()}
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in TEXT]).first().asDict()
    for c in TEXT:
        allowed = 1 if exact[c] < 20 else 0.05 * exact[c]
        assert abs(got[c] - exact[c]) <= allowed, (c, got[c], exact[c])


def test_quantiles_rank_condition(spark, odd_dir):
    cleaned = clean(read_listings(spark, odd_dir))
    got = approx_quantiles(cleaned, NUMBERS).collect()
    assert len(got) == 21
    values = {c: sorted(r[c] for r in cleaned.select(F.col(c).cast("double")).collect() if r[c] is not None)
              for c in NUMBERS}
    for r in got:
        col, q, v = r["column_name"], r["q"], r["value"]
        vals = values[col]
        n = len(vals)
        below = sum(1 for x in vals if x < v) / n
        at_or_below = sum(1 for x in vals if x <= v) / n
        assert v in set(vals)
        assert below <= q + 0.01 and at_or_below >= q - 0.01, (col, q, v)


def test_quantiles_of_empty_column_are_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r["value"] for r in approx_quantiles(df, ("x",)).collect()] == [None, None, None]


def test_drawn_split_survives_a_reshuffle(spark, odd_dir):
    from tabreg.operators.splits import add_split_draw
    drawn = add_split_draw(clean(read_listings(spark, odd_dir))).persist()
    a = split_random(drawn, draw="split_draw").select("listing_id", "ingested_at", "side")
    b = split_random(drawn.repartition(11), draw="split_draw").select("listing_id", "ingested_at", "side")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
