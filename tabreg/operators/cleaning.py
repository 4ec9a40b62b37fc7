"""Cleaning: unit texts to numbers, incomplete rows dropped, integer columns typed.

Every step is a projection or a filter over one row, so cleaning is a single
narrow stage fused into the scan: no shuffle, no Python, and Catalyst collapses
the steps into one generated-code loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.numbers import integer_from_value, is_missing, unit_number
from tabreg.functions.once import with_columns_once
from tabreg.spec import LISTINGS, ListingSpec


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def extract_numbers(df: DataFrame, spec: ListingSpec = LISTINGS) -> DataFrame:
    """Replace each unit column present with its number as DOUBLE, in place.

    The number is the first maximal run of ASCII digits and dots; units are never
    converted and signs or thousands separators are not understood.
    """
    types = _types(df)
    return with_columns_once(df, {
        c: unit_number(F.col(c), types[c], spec.number_pattern)
        for c in spec.unit_columns if c in types
    })


def incomplete_condition(df: DataFrame, spec: ListingSpec = LISTINGS):
    """A column that is true when any present critical column is NULL (or NaN)."""
    types = _types(df)
    tests = [is_missing(F.col(c), types[c]) for c in spec.critical_columns if c in types]
    condition = F.lit(False)
    for test in tests:
        condition = condition | test
    return condition


def drop_incomplete(df: DataFrame, spec: ListingSpec = LISTINGS) -> DataFrame:
    """Drop rows with a NULL or NaN in any critical column present.

    Written as a conjunction of per-column tests (the same rows ``dropna`` drops), so
    the tests on stored columns reach the Parquet scan as pushed ``IsNotNull`` filters.
    """
    types = _types(df)
    keep = F.lit(True)
    for c in spec.critical_columns:
        if c in types:
            keep = keep & ~is_missing(F.col(c), types[c])
    return df.where(keep)


def coerce_integers(df: DataFrame, spec: ListingSpec = LISTINGS) -> DataFrame:
    """Type the key as ``spec.key_type`` and the integer columns as INT, in place.

    Text is read as a decimal and truncated toward zero; malformed or out-of-range
    values become NULL instead of failing the job.
    """
    types = _types(df)
    targets = {c: "int" for c in spec.integer_columns if c in types}
    if spec.key in types:
        targets[spec.key] = spec.key_type
    return df.withColumns({
        c: integer_from_value(F.col(c), types[c], target) for c, target in targets.items()
    })


def clean(df: DataFrame, spec: ListingSpec = LISTINGS) -> DataFrame:
    """Extract unit numbers, drop incomplete rows, then type the integer columns.

    The drop comes before the integer casts, so integer text that cannot be read
    ('N/A') survives the drop and becomes NULL. All columns are kept, in order;
    nothing is trimmed, case-folded, range-checked or deduplicated.
    """
    return coerce_integers(drop_incomplete(extract_numbers(df, spec), spec), spec)


def incomplete_rows(df: DataFrame, spec: ListingSpec = LISTINGS,
                    keep: tuple[str, ...] = ("listing_id", "ingested_at", "source_file")) -> DataFrame:
    """The rows :func:`clean` drops, with ``missing``: their NULL critical columns,
    comma-joined in critical-column order."""
    extracted = extract_numbers(df, spec)
    types = _types(extracted)
    reasons = [
        F.when(is_missing(F.col(c), types[c]), F.lit(c))
        for c in spec.critical_columns if c in types
    ]
    return (
        extracted.where(incomplete_condition(extracted, spec))
        .select(*[c for c in keep if c in types], F.concat_ws(",", *reasons).alias("missing"))
    )


# Reference SQL (DuckDB) of `clean` over `car_listings`.
CLEAN_LISTINGS_SQL = """
WITH x AS (
  SELECT listing_id, car_name, year, selling_price, km_driven, fuel, seller_type,
         transmission, owner,
         TRY_CAST(NULLIF(regexp_extract(mileage, '[0-9.]+', 0), '') AS DOUBLE) AS mileage,
         TRY_CAST(NULLIF(regexp_extract(engine, '[0-9.]+', 0), '') AS DOUBLE) AS engine,
         TRY_CAST(NULLIF(regexp_extract(max_power, '[0-9.]+', 0), '') AS DOUBLE) AS max_power,
         seats, listed_at, ingested_at, source_file
  FROM car_listings
)
SELECT * FROM x
WHERE year IS NOT NULL AND selling_price IS NOT NULL AND km_driven IS NOT NULL
  AND mileage IS NOT NULL AND engine IS NOT NULL AND max_power IS NOT NULL
"""

# Reference SQL (DuckDB) of `extract_numbers` over `car_listings`.
EXTRACT_NUMBERS_SQL = """
SELECT listing_id, ingested_at,
       TRY_CAST(NULLIF(regexp_extract(mileage, '[0-9.]+', 0), '') AS DOUBLE) AS mileage,
       TRY_CAST(NULLIF(regexp_extract(engine, '[0-9.]+', 0), '') AS DOUBLE) AS engine,
       TRY_CAST(NULLIF(regexp_extract(max_power, '[0-9.]+', 0), '') AS DOUBLE) AS max_power
FROM car_listings
"""

# Reference SQL (DuckDB) of `incomplete_rows` over `car_listings`.
INCOMPLETE_ROWS_SQL = """
WITH x AS (
  SELECT listing_id, ingested_at, source_file, year, selling_price, km_driven,
         TRY_CAST(NULLIF(regexp_extract(mileage, '[0-9.]+', 0), '') AS DOUBLE) AS mileage,
         TRY_CAST(NULLIF(regexp_extract(engine, '[0-9.]+', 0), '') AS DOUBLE) AS engine,
         TRY_CAST(NULLIF(regexp_extract(max_power, '[0-9.]+', 0), '') AS DOUBLE) AS max_power
  FROM car_listings
)
SELECT listing_id, ingested_at, source_file,
       concat_ws(',',
         CASE WHEN year IS NULL THEN 'year' END,
         CASE WHEN selling_price IS NULL THEN 'selling_price' END,
         CASE WHEN km_driven IS NULL THEN 'km_driven' END,
         CASE WHEN mileage IS NULL THEN 'mileage' END,
         CASE WHEN engine IS NULL THEN 'engine' END,
         CASE WHEN max_power IS NULL THEN 'max_power' END) AS missing
FROM x
WHERE year IS NULL OR selling_price IS NULL OR km_driven IS NULL
   OR mileage IS NULL OR engine IS NULL OR max_power IS NULL
"""
