"""Load delivered partner records into a listings table, and quarantine every other record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.numbers import is_missing
from tabreg.operators.cleaning import coerce_integers, extract_numbers
from tabreg.sources.feed import scan_records
from tabreg.sources.staging import stage_table
from tabreg.spec import FEED_RECORD_FIELDS, LISTINGS, ListingSpec

ORIGIN = ("line_id", "file_name", "line_no")


def partner_of(file_name: Column) -> Column:
    """The partner's folder in a path like ``drop/<partner>/<date>/<name>.csv``, NULL without one."""
    parts = F.split(file_name, "/")
    return F.when(F.size(parts) > 2, parts[1])


def judge_records(lines: DataFrame, spec: ListingSpec = LISTINGS) -> DataFrame:
    """Typed records with their line's text and ``missing``: the needed values that they lack.

    A record needs its key and every critical value. ``missing`` names the absent ones, comma-joined,
    and is empty for a complete record.
    """
    records = scan_records(lines, FEED_RECORD_FIELDS, keep=(*ORIGIN, "line"))
    typed = coerce_integers(extract_numbers(records, spec), spec)
    types = {f.name: f.dataType for f in typed.schema.fields}
    lacking = [F.when(is_missing(F.col(c), types[c]), F.lit(c)) for c in (spec.key, *spec.critical_columns)]
    return typed.withColumn("missing", F.concat_ws(",", *lacking))


def load_partner_listings(lines: DataFrame, namespace: str, location: str | None = None,
                          spec: ListingSpec = LISTINGS) -> tuple[DataFrame, DataFrame]:
    """Replace ``namespace.listings`` and ``namespace.quarantine`` by what ``lines`` hold.

    Of the complete records of a listing, the one with the highest line number in the feed is loaded.
    All others go to the quarantine with their line and a ``reason``: ``incomplete``, with the names of
    the missing values, or ``superseded``. Both tables are returned; their rows add up to the records.

    The newest records are found by an aggregate and then matched by ``line_id``, which no two records
    share, so a listing that is delivered very often is no burden to one task.
    """
    judged = judge_records(lines, spec).persist()
    try:
        newest = judged.where("missing = ''").groupBy(spec.key).agg(F.max("line_id").alias("newest")).select("newest")
        outcome = judged.join(newest, judged["line_id"] == newest["newest"], "left").withColumn(
            "reason", F.when(F.col("missing") != "", "incomplete").when(F.col("newest").isNull(), "superseded"))
        partner = partner_of(F.col("file_name")).alias("partner")
        attributes = [c for c in FEED_RECORD_FIELDS if c != spec.key]
        loaded = stage_table(outcome.where("reason IS NULL").select(
            spec.key, partner, "file_name", "line_no", *attributes), namespace, "listings", location)
        quarantined = stage_table(outcome.where("reason IS NOT NULL").select(
            *ORIGIN, partner, "reason", "missing", "line"), namespace, "quarantine", location)
    finally:
        judged.unpersist()
    return loaded, quarantined


# Reference SQL (DuckDB) of the loaded table, over view `cleaned`: the cleaned records with their `line_id`.
LOADED_LISTINGS_SQL = """
SELECT DISTINCT ON (listing_id) listing_id,
       CASE WHEN len(string_split(file_name, '/')) > 2 THEN string_split(file_name, '/')[2] END AS partner,
       file_name, line_no, car_name, year, selling_price, km_driven, fuel, seller_type, transmission, owner,
       mileage, engine, max_power, seats
FROM cleaned
WHERE listing_id IS NOT NULL AND year IS NOT NULL AND selling_price IS NOT NULL AND km_driven IS NOT NULL
ORDER BY listing_id, line_id DESC
"""
