"""Market prices: the newest delivery of each listing, usual prices, comparable listings, a price index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.time import utc_day
from tabreg.operators.cleaning import clean
from tabreg.spec import LISTINGS, ListingSpec


def latest_deliveries(df: DataFrame, key: str = "listing_id", arrival_col: str = "ingested_at") -> DataFrame:
    """One whole row per ``key``: the one that arrived last, its NULLs included.

    Tasks keep only their newest row per key before the shuffle.
    """
    rest = [c for c in df.columns if c not in (key, arrival_col)]
    newest = df.groupBy(key).agg(F.max(F.struct(arrival_col, *rest)).alias("newest"))
    return newest.select(*[F.col(key) if c == key else F.col("newest")[c].alias(c) for c in df.columns])


def car_of(name_col: str) -> Column:
    """The car that a name stands for: names that differ in case or outer spaces are one car."""
    return F.lower(F.trim(name_col))


def named_listings(listings: DataFrame, spec: ListingSpec = LISTINGS, name_col: str = "car_name",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Every listing once, as last delivered, cleaned and with its car's name.

    If cleaning drops the last delivered row, the listing is left out; so are rows without a name.
    """
    needed = dict.fromkeys([spec.key, "ingested_at", name_col, *spec.critical_columns, *keep])
    cleaned = clean(latest_deliveries(listings.select(*needed), spec.key), spec)
    return cleaned.where(F.col(name_col).isNotNull()).withColumn(name_col, car_of(name_col))


def price_guide(listings: DataFrame, spec: ListingSpec = LISTINGS, name_col: str = "car_name") -> DataFrame:
    """Number of listings and exact median, lowest and highest price per car and model year.

    Each listing counts once, as last delivered; if cleaning drops that row, the listing is left
    out. Names that differ in case or outer spaces are one car; rows without a name are left out.
    """
    return named_listings(listings, spec, name_col).groupBy(name_col, "year").agg(
        F.count("*").alias("listings"), F.median(spec.label).alias("median_price"),
        F.min(spec.label).alias("min_price"), F.max(spec.label).alias("max_price"))


def comparable_listings(requests: DataFrame, listings: DataFrame, count: int = 5, spec: ListingSpec = LISTINGS,
                        name_col: str = "car_name") -> DataFrame:
    """The listings nearest to each request in kilometres, of the same car and year.

    One row per request and listing: ``request_id, rank, listing_id, km_driven, selling_price``,
    nearest first, equally near ones by ``listing_id``. Requests without a name, year or distance, or
    without such listings, get no row.

    Only the first ``count`` listings of one car, year and distance can be among the nearest, and
    they lie within the ``count`` nearest distances on either side. So listings and requests meet in
    one ordered pass over a car's distinct distances, and no request is paired with a whole car.
    """
    point = [name_col, "year", "km_driven"]
    found = F.struct(F.col("km_driven").alias("km"), F.col(spec.key).alias("id"), F.col(spec.label).alias("price"))
    offered = (
        named_listings(listings, spec, name_col)
        .withColumn("place", F.row_number().over(Window.partitionBy(*point).orderBy(spec.key)))
        .where(F.col("place") <= count)
        .select(*point, found.alias("listing"), F.lit(False).alias("asked"))
    )
    wanted = requests.select("request_id", car_of(name_col).alias(name_col), "year", "km_driven").dropna()
    asked = wanted.select(*point).distinct().withColumn("asked", F.lit(True))
    points = offered.unionByName(asked, allowMissingColumns=True).groupBy(*point).agg(
        F.collect_list("listing").alias("all_here"), F.max("asked").alias("asked"))
    points = points.withColumn("here", F.when(F.size("all_here") > 0, F.col("all_here")))
    order = f"OVER (PARTITION BY {name_col}, year ORDER BY km_driven)"
    sides = [F.expr(f"{side}(here, {step}) IGNORE NULLS {order}") for side in ("lag", "lead") for step in range(1, count + 1)]
    near = points.select(*point, "asked", F.array("here", *sides).alias("near")).where("asked")
    distance = F.abs(F.col("listing.km").cast("long") - F.col("km_driven"))
    ranked = near.withColumn("listing", F.explode(F.flatten(F.array_compact("near")))).groupBy(*point).agg(
        F.slice(F.array_sort(F.collect_list(F.struct(distance.alias("distance"), "listing.id", "listing.km", "listing.price"))),
                1, count).alias("nearest"))
    return wanted.join(ranked, point).select("request_id", F.posexplode("nearest").alias("rank", "near")).select(
        "request_id", (F.col("rank") + 1).alias("rank"), F.col("near.id").alias(spec.key),
        F.col("near.km").alias("km_driven"), F.col("near.price").alias(spec.label))


def price_index(listings: DataFrame, spec: ListingSpec = LISTINGS, name_col: str = "car_name",
                event_col: str = "listed_at") -> DataFrame:
    """A monthly price index of like cars: ``month, listings, price_index``, 100 in the first month.

    Listings are alike if they are the same car at the same age. The logarithm of a price is the level
    of its month plus that of its group of alike listings; both are fitted by least squares. The groups'
    levels cancel out, which leaves one equation per month, summed up by Spark; only these are solved on
    the driver. Months that no chain of shared groups links to the first have no index.
    """
    day = utc_day(F.col(event_col))
    priced = named_listings(listings, spec, name_col, (event_col,)).where((F.col(spec.label) >= 1) & F.col(event_col).isNotNull())
    cells = priced.groupBy(name_col, (F.year(day) - F.col("year")).alias("age"), F.trunc(day, "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum(F.log(spec.label)).alias("total"))
    groups = cells.groupBy(name_col, "age").agg(
        F.collect_list(F.struct("month", "n", "total")).alias("months"), F.sum("n").alias("group_n"),
        F.sum("total").alias("group_total"))
    one = groups.select("*", F.explode("months").alias("one"))
    rest = F.col("one.total") - F.col("one.n") * F.col("group_total") / F.col("group_n")
    months = one.groupBy("one.month").agg(F.sum("one.n").alias("n"), F.sum(rest).alias("rest")).orderBy("month").collect()
    shared = one.select("one", "group_n", F.explode("months").alias("other")).groupBy(
        F.col("one.month").alias("month"), F.col("other.month").alias("other")).agg(
        F.sum(F.col("one.n") * F.col("other.n") / F.col("group_n")).alias("shared")).collect()
    levels = _month_levels([r["month"] for r in months], [r["n"] for r in months], [r["rest"] for r in months],
                           {(r["month"], r["other"]): r["shared"] for r in shared})
    rows = [(r["month"], r["n"], None if level is None else float(100 * np.exp(level))) for r, level in zip(months, levels)]
    return listings.sparkSession.createDataFrame(rows, "month DATE, listings BIGINT, price_index DOUBLE")


def _month_levels(months: list, counts: list, rest: list, shared: dict) -> list:
    """Solve the months' equations with the first level at 0; None for months not linked to the first."""
    linked, new = set(), set(months[:1])
    while new:
        linked |= new
        new = {other for month, other in shared if month in new} - linked
    free = [i for i, month in enumerate(months) if i and month in linked]
    matrix = np.array([[(counts[i] if i == j else 0) - shared.get((months[i], months[j]), 0) for j in free] for i in free])
    solved = dict(zip(free, np.linalg.solve(matrix, np.array([rest[i] for i in free])))) if free else {}
    return [0.0 if i == 0 else solved.get(i) for i in range(len(months))]


# Reference SQL (DuckDB) of `price_guide` over `car_listings` and the cleaned listings, view `clean`.
PRICE_GUIDE_SQL = """
WITH newest AS (
  SELECT listing_id, max(ingested_at) AS ingested_at FROM car_listings GROUP BY listing_id
), kept AS (
  SELECT DISTINCT ON (c.listing_id) c.*
  FROM clean c JOIN newest n ON c.listing_id = n.listing_id AND c.ingested_at = n.ingested_at
)
SELECT lower(trim(car_name, ' ')) AS car, year, count(*) AS listings,
       median(selling_price) AS median_price, min(selling_price) AS min_price, max(selling_price) AS max_price
FROM kept WHERE car_name IS NOT NULL GROUP BY car, year
"""

# Reference SQL (DuckDB) of `comparable_listings` over `car_listings`, `score_requests` and view `clean`.
COMPARABLE_LISTINGS_SQL = """
WITH newest AS (
  SELECT listing_id, max(ingested_at) AS ingested_at FROM car_listings GROUP BY listing_id
), kept AS (
  SELECT DISTINCT ON (c.listing_id) c.*
  FROM clean c JOIN newest n ON c.listing_id = n.listing_id AND c.ingested_at = n.ingested_at
), ranked AS (
  SELECT r.request_id, k.listing_id, k.km_driven, k.selling_price, row_number() OVER (
    PARTITION BY r.request_id ORDER BY abs(CAST(k.km_driven AS BIGINT) - r.km_driven), k.listing_id) AS rank
  FROM score_requests r JOIN kept k
    ON lower(trim(r.car_name, ' ')) = lower(trim(k.car_name, ' ')) AND r.year = k.year
  WHERE r.km_driven IS NOT NULL
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, listing_id, km_driven, selling_price FROM ranked WHERE rank <= 5
"""
