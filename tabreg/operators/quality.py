"""Data-quality reports: counts, schema, NULL profile, findings, summary statistics.

Each report is computed by one global aggregation (partial aggregates per task,
one tiny final merge) and returned as a small DataFrame; only the report rows,
never the data, are formed into results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.spec import LISTINGS, ListingSpec

_NUMBER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (every stored row, copies counted) and ``is_empty``."""
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("rows", (F.col("rows") == 0).alias("is_empty"))


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column in stored order: position, name, short SQL type, nullability."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "position INT, column_name STRING, data_type STRING, nullable BOOLEAN"
    return df.sparkSession.createDataFrame(rows, schema)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, unchanged and unordered (stops scanning once it has them)."""
    return df.limit(n)


def missing_columns(df: DataFrame, spec: ListingSpec = LISTINGS) -> DataFrame:
    """Required columns absent from ``df`` by exact, case-sensitive name; no rows read."""
    present = set(df.columns)
    rows = [(i + 1, c) for i, c in enumerate(spec.required_columns) if c not in present]
    return df.sparkSession.createDataFrame(rows, "position INT, column_name STRING")


def _null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: ``total_rows`` and ``n_<i>`` NULL counts, from a single aggregation."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)],
    )


def null_profile(df: DataFrame, spec: ListingSpec = LISTINGS) -> DataFrame:
    """NULL count of every present required column, zero counts included."""
    present = [(i + 1, c) for i, c in enumerate(spec.required_columns) if c in df.columns]
    counts = _null_counts(df, [c for _, c in present])
    rows = F.array(*[
        F.struct(F.lit(pos).cast("int").alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"n_{i}").alias("null_count"))
        for i, (pos, c) in enumerate(present)
    ])
    return counts.select(F.inline(rows), "total_rows")


def validate(df: DataFrame, spec: ListingSpec = LISTINGS) -> DataFrame:
    """Quality findings in a fixed order, as rows ``(position, check, column_name, n, total_rows)``.

    An empty table gives the single finding ``empty``. Otherwise each required
    column absent by exact name gives ``missing_column``, then each present
    required column with NULLs gives ``nulls`` with its count; both in required
    order. NaN is not NULL. Findings are reports: nothing here stops a run.
    """
    required = list(spec.required_columns)
    present = [c for c in required if c in df.columns]
    absent = [c for c in required if c not in df.columns]
    counts = _null_counts(df, present)

    def finding(check: str, column: str | None, n: Column, keep: Column) -> Column:
        return F.struct(
            F.lit(check).alias("check"),
            F.lit(column).cast("string").alias("column_name"),
            n.cast("bigint").alias("n"),
            keep.alias("keep"),
        )

    candidates = [finding("missing_column", c, F.lit(None), F.lit(True)) for c in absent]
    candidates += [
        finding("nulls", c, F.col(f"n_{i}"), F.col(f"n_{i}") > 0) for i, c in enumerate(present)
    ]
    empty = F.array(finding("empty", None, F.lit(None), F.lit(True)))
    listed = F.filter(F.array(*candidates), lambda s: s["keep"]) if candidates else F.slice(empty, 1, 0)
    findings = F.when(F.col("total_rows") == 0, empty).otherwise(listed)
    exploded = counts.select(F.posexplode(findings).alias("pos", "f"), "total_rows")
    return exploded.select(
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.check").alias("check"),
        F.col("f.column_name").alias("column_name"),
        F.col("f.n").alias("n"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )


def _sample_values(df: DataFrame, columns: list[str], n_rows: int = 100) -> dict[str, float]:
    """Any finite value of each column that has one.

    Most columns have one among the first rows, which costs no full scan; the others are looked up alone.
    """
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    rows = numbers.head(n_rows) if columns else []
    found = {}
    for c in columns:
        values = [r[c] for r in rows if r[c] is not None and math.isfinite(r[c])]
        if not values and len(rows) == n_rows:
            values = [r[c] for r in numbers.select(c).where(F.abs(c) < float("inf")).head(1)]
        found[c] = values[0] if values else 0.0
    return found


def describe(df: DataFrame, exclude_types: tuple = (T.TimestampType, T.TimestampNTZType, T.DateType)) -> DataFrame:
    """Typed summary statistics, one row per column, from one aggregation.

    The deviation is taken from the distances to some value of the column, so large numbers that lie
    close together, such as keys, keep their digits.

    Number columns: ``n``, mean, sample standard deviation (NULL below two
    values), min and max as DOUBLE. Text columns: ``n`` and the smallest and largest
    values by code point (``min_text``, ``max_text``).
    """
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, exclude_types)]
    near = _sample_values(df, [f.name for f in fields if isinstance(f.dataType, _NUMBER_TYPES)])
    aggs = []
    rows = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"n_{i}"))
        if isinstance(f.dataType, _NUMBER_TYPES):
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"mean_{i}"), F.stddev_samp(x - F.lit(near[f.name])).alias(f"sd_{i}"),
                     F.min(x).alias(f"min_{i}"), F.max(x).alias(f"max_{i}")]
            rows.append(F.struct(
                F.lit(f.name).alias("column_name"), F.col(f"n_{i}").alias("n"),
                F.col(f"mean_{i}").alias("mean"), F.col(f"sd_{i}").alias("stddev"),
                F.col(f"min_{i}").alias("min"), F.col(f"max_{i}").alias("max"),
                F.lit(None).cast("string").alias("min_text"),
                F.lit(None).cast("string").alias("max_text"),
            ))
        else:
            s = c.cast("string")
            aggs += [F.min(s).alias(f"mint_{i}"), F.max(s).alias(f"maxt_{i}")]
            none = F.lit(None).cast("double")
            rows.append(F.struct(
                F.lit(f.name).alias("column_name"), F.col(f"n_{i}").alias("n"),
                none.alias("mean"), none.alias("stddev"), none.alias("min"), none.alias("max"),
                F.col(f"mint_{i}").alias("min_text"), F.col(f"maxt_{i}").alias("max_text"),
            ))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


# Reference SQL (DuckDB) of `null_profile` over the cleaned listings, given as view `clean`.
NULL_PROFILE_SQL = """
SELECT position, column_name, null_count, total_rows FROM (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE year IS NULL) AS c1,
    count(*) FILTER (WHERE selling_price IS NULL) AS c2,
    count(*) FILTER (WHERE km_driven IS NULL) AS c3,
    count(*) FILTER (WHERE fuel IS NULL) AS c4,
    count(*) FILTER (WHERE seller_type IS NULL) AS c5,
    count(*) FILTER (WHERE transmission IS NULL) AS c6,
    count(*) FILTER (WHERE owner IS NULL) AS c7,
    count(*) FILTER (WHERE mileage IS NULL) AS c8,
    count(*) FILTER (WHERE engine IS NULL) AS c9,
    count(*) FILTER (WHERE max_power IS NULL) AS c10,
    count(*) FILTER (WHERE seats IS NULL) AS c11
  FROM clean
) t,
LATERAL (VALUES
  (1, 'year', c1), (2, 'selling_price', c2), (3, 'km_driven', c3), (4, 'fuel', c4),
  (5, 'seller_type', c5), (6, 'transmission', c6), (7, 'owner', c7), (8, 'mileage', c8),
  (9, 'engine', c9), (10, 'max_power', c10), (11, 'seats', c11)
) v(position, column_name, null_count)
"""

# Reference SQL (DuckDB) of `row_count` over `car_listings`.
ROW_COUNT_SQL = "SELECT count(*) AS rows, count(*) = 0 AS is_empty FROM car_listings"

# Reference SQL (DuckDB) of `validate` over the cleaned listings, given as view `clean`.
# Every required column is present there, so only the empty and NULL findings can occur.
VALIDATE_SQL = """
WITH counts AS (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE year IS NULL) AS c1,
    count(*) FILTER (WHERE selling_price IS NULL) AS c2,
    count(*) FILTER (WHERE km_driven IS NULL) AS c3,
    count(*) FILTER (WHERE fuel IS NULL) AS c4,
    count(*) FILTER (WHERE seller_type IS NULL) AS c5,
    count(*) FILTER (WHERE transmission IS NULL) AS c6,
    count(*) FILTER (WHERE owner IS NULL) AS c7,
    count(*) FILTER (WHERE mileage IS NULL) AS c8,
    count(*) FILTER (WHERE engine IS NULL) AS c9,
    count(*) FILTER (WHERE max_power IS NULL) AS c10,
    count(*) FILTER (WHERE seats IS NULL) AS c11
  FROM clean
), found AS (
  SELECT v.ord, 'nulls' AS "check", v.column_name, v.n, counts.total_rows
  FROM counts, LATERAL (VALUES
    (1, 'year', c1), (2, 'selling_price', c2), (3, 'km_driven', c3), (4, 'fuel', c4),
    (5, 'seller_type', c5), (6, 'transmission', c6), (7, 'owner', c7), (8, 'mileage', c8),
    (9, 'engine', c9), (10, 'max_power', c10), (11, 'seats', c11)
  ) v(ord, column_name, n)
  WHERE counts.total_rows > 0 AND v.n > 0
  UNION ALL
  SELECT 0, 'empty', NULL, NULL, total_rows FROM counts WHERE total_rows = 0
)
SELECT CAST(row_number() OVER (ORDER BY ord) AS INTEGER) AS position, "check", column_name,
       CAST(n AS BIGINT) AS n, CAST(total_rows AS BIGINT) AS total_rows
FROM found
"""

# Reference SQL (DuckDB) of `validate` over `score_requests` with unit texts read as numbers.
VALIDATE_REQUESTS_SQL = """
WITH r AS (
  SELECT year, km_driven, fuel, seller_type, transmission, owner, seats,
         TRY_CAST(NULLIF(regexp_extract(mileage, '[0-9.]+', 0), '') AS DOUBLE) AS mileage,
         TRY_CAST(NULLIF(regexp_extract(engine, '[0-9.]+', 0), '') AS DOUBLE) AS engine,
         TRY_CAST(NULLIF(regexp_extract(max_power, '[0-9.]+', 0), '') AS DOUBLE) AS max_power
  FROM score_requests
), counts AS (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE year IS NULL) AS c1,
    count(*) FILTER (WHERE km_driven IS NULL) AS c3,
    count(*) FILTER (WHERE fuel IS NULL) AS c4,
    count(*) FILTER (WHERE seller_type IS NULL) AS c5,
    count(*) FILTER (WHERE transmission IS NULL) AS c6,
    count(*) FILTER (WHERE owner IS NULL) AS c7,
    count(*) FILTER (WHERE mileage IS NULL) AS c8,
    count(*) FILTER (WHERE engine IS NULL) AS c9,
    count(*) FILTER (WHERE max_power IS NULL) AS c10,
    count(*) FILTER (WHERE seats IS NULL) AS c11
  FROM r
), found AS (
  SELECT 0 AS ord, 'missing_column' AS "check", 'selling_price' AS column_name, NULL AS n, total_rows
  FROM counts WHERE total_rows > 0
  UNION ALL
  SELECT v.ord, 'nulls', v.column_name, v.n, counts.total_rows
  FROM counts, LATERAL (VALUES
    (1, 'year', c1), (3, 'km_driven', c3), (4, 'fuel', c4), (5, 'seller_type', c5),
    (6, 'transmission', c6), (7, 'owner', c7), (8, 'mileage', c8), (9, 'engine', c9),
    (10, 'max_power', c10), (11, 'seats', c11)
  ) v(ord, column_name, n)
  WHERE counts.total_rows > 0 AND v.n > 0
  UNION ALL
  SELECT 0, 'empty', NULL, NULL, total_rows FROM counts WHERE total_rows = 0
)
SELECT CAST(row_number() OVER (ORDER BY ord) AS INTEGER) AS position, "check", column_name,
       CAST(n AS BIGINT) AS n, CAST(total_rows AS BIGINT) AS total_rows
FROM found
"""

# Reference SQL (DuckDB) of `missing_columns` over `score_requests`, from its schema alone.
MISSING_COLUMNS_SQL = """
SELECT CAST(r.position AS INTEGER) AS position, r.column_name
FROM (VALUES (1, 'year'), (2, 'selling_price'), (3, 'km_driven'), (4, 'fuel'), (5, 'seller_type'),
             (6, 'transmission'), (7, 'owner'), (8, 'mileage'), (9, 'engine'), (10, 'max_power'),
             (11, 'seats')) r(position, column_name)
WHERE r.column_name NOT IN (SELECT column_name FROM (DESCRIBE score_requests))
"""

# Reference SQL (DuckDB) of `schema_report` over `car_listings`: DuckDB type names mapped to
# Spark's short SQL spelling.
SCHEMA_REPORT_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BOOLEAN' THEN 'boolean'
            ELSE lower(column_type) END AS data_type,
       "null" = 'YES' AS nullable
FROM (DESCRIBE car_listings)
"""

# Reference SQL (DuckDB) of `describe` over the cleaned listings, given as view `clean`.
# Integer columns get their sample variance from exact 128-bit sums, so the reference is
# not limited by floating-point cancellation on large values such as listing numbers.
def _exact_stddev(c: str) -> str:
    return (f"CASE WHEN count({c}) > 1 THEN sqrt(CAST(count({c}) * sum(CAST({c} AS HUGEINT) * CAST({c} AS HUGEINT))"
            f" - sum(CAST({c} AS HUGEINT)) * sum(CAST({c} AS HUGEINT)) AS DOUBLE) / (count({c}) * (count({c}) - 1))) END")


def _number_row(c: str, exact: bool) -> str:
    sd = _exact_stddev(c) if exact else f"stddev_samp({c})"
    return (f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, {sd} AS stddev, "
            f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
            f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM clean")


def _text_row(c: str) -> str:
    return (f"SELECT '{c}', count({c}), NULL, NULL, NULL, NULL, min({c}), max({c}) FROM clean")


DESCRIBE_SQL = "\nUNION ALL ".join(
    [_number_row("listing_id", True), _text_row("car_name")]
    + [_number_row(c, True) for c in ("year", "selling_price", "km_driven")]
    + [_text_row(c) for c in ("fuel", "seller_type", "transmission", "owner")]
    + [_number_row(c, False) for c in ("mileage", "engine", "max_power")]
    + [_number_row("seats", True), _text_row("source_file")]
)
