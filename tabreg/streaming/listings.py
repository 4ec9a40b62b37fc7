"""Streams over arriving priced listings: cleaning, daily quality counts, and the current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabreg.functions.time import hours_between, utc_day
from tabreg.operators.cleaning import clean, extract_numbers, incomplete_condition
from tabreg.spec import LISTINGS, LISTINGS_SCHEMA, ListingSpec
from tabreg.streaming.batches import BatchTable, first_to_merge
from tabreg.streaming.common import append_to_files, read_landing, write_batches

DAILY_COLUMNS = ("on_time_rows", "clean_on_time_rows", "late_rows")
DAILY_SCHEMA = "listing_day DATE, " + ", ".join(f"{c} BIGINT" for c in DAILY_COLUMNS)
CURRENT_SCHEMA = T.StructType([*LISTINGS_SCHEMA.fields, T.StructField("deliveries", T.LongType())])


def clean_listings_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                          checkpoint_dir: str, spec: ListingSpec = LISTINGS,
                          max_files_per_trigger: int | None = None,
                          until_caught_up: bool = True) -> StreamingQuery:
    """Clean each arriving listing and append the kept rows to ``output_dir``.

    Cleaning is row-local, so the stream keeps no state and late rows are handled
    like any other.
    """
    stream = read_landing(spark, landing_dir, LISTINGS_SCHEMA, max_files_per_trigger)
    return append_to_files(clean(stream, spec), output_dir, checkpoint_dir, until_caught_up)


def daily_counts(stream: DataFrame, late_after_hours: float = 48.0, spec: ListingSpec = LISTINGS,
                 event_col: str = "listed_at", arrival_col: str = "ingested_at") -> DataFrame:
    """Per UTC day of the event time: on-time rows, those surviving cleaning, late rows.

    A row is late when it arrived more than ``late_after_hours`` after its event
    time. Lateness is a property of the row, so the counts do not depend on how
    arrivals are batched.
    """
    extracted = extract_numbers(stream, spec)
    late = hours_between(F.col(arrival_col), F.col(event_col)) > F.lit(float(late_after_hours))
    kept = ~incomplete_condition(extracted, spec)
    return (
        extracted.select(utc_day(F.col(event_col)).alias("listing_day"), late.alias("late"), kept.alias("kept"))
        .groupBy("listing_day")
        .agg(
            F.count_if(~F.col("late")).alias("on_time_rows"),
            F.count_if(~F.col("late") & F.col("kept")).alias("clean_on_time_rows"),
            F.count_if(F.col("late")).alias("late_rows"),
        )
    )


def _sums_per_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("listing_day").agg(*[F.sum(c).alias(c) for c in DAILY_COLUMNS])


def daily_quality_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """The day counts written by :func:`daily_quality_stream`; merge its past batches now and then."""
    return BatchTable(spark, output_dir, DAILY_SCHEMA, _sums_per_day)


def late_listings_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """The late rows written by :func:`late_listings_stream`; merge its past batches now and then."""
    return BatchTable(spark, output_dir, LISTINGS_SCHEMA)


def late_listings_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                         late_after_hours: float = 48.0, max_files_per_trigger: int | None = None,
                         until_caught_up: bool = True) -> StreamingQuery:
    """Append the rows that arrive more than ``late_after_hours`` after their event time to
    ``output_dir``, as stored. Read them with :func:`read_late_listings`."""
    stream = read_landing(spark, landing_dir, LISTINGS_SCHEMA, max_files_per_trigger)
    late = hours_between(F.col("ingested_at"), F.col("listed_at")) > F.lit(float(late_after_hours))
    return write_batches(stream.where(late), late_listings_table(spark, output_dir).write, checkpoint_dir, until_caught_up)


def read_late_listings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The late rows written so far, with their delay in hours."""
    return late_listings_table(spark, output_dir).read().select(
        "listing_id", "listed_at", "ingested_at", "source_file",
        hours_between(F.col("ingested_at"), F.col("listed_at")).alias("delay_hours"))


def daily_quality_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                         checkpoint_dir: str, late_after_hours: float = 48.0,
                         late_rows_dir: str | None = None, spec: ListingSpec = LISTINGS,
                         max_files_per_trigger: int | None = None,
                         until_caught_up: bool = True) -> list[StreamingQuery]:
    """Keep per-day counts of arriving listings in ``output_dir``.

    Each micro-batch writes its own counts per day, and readers add them up, so the stream keeps no
    state. With ``late_rows_dir`` the late rows themselves are also appended there, apart from the
    counts. Read the result with :func:`read_daily_quality`.
    """
    stream = read_landing(spark, landing_dir, LISTINGS_SCHEMA, max_files_per_trigger)
    table = daily_quality_table(spark, output_dir)
    queries = [write_batches(
        stream, lambda batch, batch_id: table.write(daily_counts(batch, late_after_hours, spec), batch_id),
        f"{checkpoint_dir.rstrip('/')}/counts", until_caught_up)]
    if late_rows_dir:
        queries.append(late_listings_stream(
            spark, landing_dir, late_rows_dir, f"{checkpoint_dir.rstrip('/')}/late", late_after_hours,
            max_files_per_trigger, until_caught_up,
        ))
    return queries


def read_daily_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counts so far of every day written by :func:`daily_quality_stream`."""
    return daily_quality_table(spark, output_dir).read()


def merged_daily_quality(spark: SparkSession, output_dir: str, late_rows_dir: str) -> DataFrame:
    """Day counts with ``late_rows`` counted from the late rows themselves, one row per day."""
    late = (late_listings_table(spark, late_rows_dir).read()
            .select(utc_day(F.col("listed_at")).alias("listing_day"), F.lit(0).cast("long").alias("on_time_rows"),
                    F.lit(0).cast("long").alias("clean_on_time_rows"), F.lit(1).cast("long").alias("late_rows")))
    on_time = read_daily_quality(spark, output_dir).withColumn("late_rows", F.lit(0).cast("long"))
    return _sums_per_day(on_time.unionByName(late))


def _newest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per listing: its latest delivery whole, and the sum of ``deliveries``."""
    rest = [f.name for f in LISTINGS_SCHEMA.fields if f.name not in ("listing_id", "ingested_at")]
    newest = rows.groupBy("listing_id").agg(
        F.max(F.struct("ingested_at", *rest)).alias("newest"), F.sum("deliveries").alias("deliveries"))
    return newest.select("listing_id", *[F.col("newest")[f.name].alias(f.name) for f in LISTINGS_SCHEMA.fields[1:]], "deliveries")


def current_listings_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """The listings written by :func:`current_listings_stream`: ``read`` gives one row per listing."""
    return BatchTable(spark, output_dir, CURRENT_SCHEMA, _newest_deliveries)


def current_listings_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, until_caught_up: bool = True,
                            merge_every: int | None = None) -> StreamingQuery:
    """Keep one row per listing in ``output_dir``: its newest delivery, and how many there were.

    A batch writes only the deliveries that it brings. Readers put the batches together; the newest
    delivery replaces an older one whole, NULLs included, in whatever order they arrive. With
    ``merge_every`` the stream itself merges its latest batches after every so many, and what it merged
    now and then, so the work per delivery hardly grows with the table. Read the table with :func:`current_listings_table`.
    """
    table = current_listings_table(spark, output_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.withColumn("deliveries", F.lit(1).cast("long")), batch_id)
        if merge_every and (batch_id + 1) % merge_every == 0:
            table.merge(first_to_merge(batch_id + 1, merge_every))

    stream = read_landing(spark, landing_dir, LISTINGS_SCHEMA, max_files_per_trigger)
    return write_batches(stream, write, checkpoint_dir, until_caught_up)


# Reference SQL (DuckDB) of `read_late_listings` once all of `car_listings` has arrived.
LATE_LISTINGS_SQL = """
SELECT listing_id, listed_at, ingested_at, source_file,
       (epoch_us(ingested_at) - epoch_us(listed_at)) / 3600000000 AS delay_hours
FROM car_listings WHERE epoch_us(ingested_at) - epoch_us(listed_at) > 172800000000
"""

# Reference SQL (DuckDB) of the final result of `daily_quality_stream` over `car_listings`:
# UTC day of listed_at, lateness of 48 hours measured per row.
DAILY_QUALITY_SQL = """
WITH x AS (
  SELECT CAST(listed_at AT TIME ZONE 'UTC' AS DATE) AS listing_day,
         epoch_us(ingested_at) - epoch_us(listed_at) > 172800000000 AS late,
         year IS NOT NULL AND selling_price IS NOT NULL AND km_driven IS NOT NULL
         AND TRY_CAST(NULLIF(regexp_extract(mileage, '[0-9.]+', 0), '') AS DOUBLE) IS NOT NULL
         AND TRY_CAST(NULLIF(regexp_extract(engine, '[0-9.]+', 0), '') AS DOUBLE) IS NOT NULL
         AND TRY_CAST(NULLIF(regexp_extract(max_power, '[0-9.]+', 0), '') AS DOUBLE) IS NOT NULL AS kept
  FROM car_listings
)
SELECT listing_day,
       count(*) FILTER (WHERE NOT late) AS on_time_rows,
       count(*) FILTER (WHERE NOT late AND kept) AS clean_on_time_rows,
       count(*) FILTER (WHERE late) AS late_rows
FROM x GROUP BY listing_day
"""

# Reference SQL (DuckDB) of the table that `current_listings_stream` keeps once all of `car_listings` has arrived.
CURRENT_LISTINGS_SQL = """
SELECT DISTINCT ON (listing_id) *, count(*) OVER (PARTITION BY listing_id) AS deliveries
FROM car_listings ORDER BY listing_id, ingested_at DESC
"""
