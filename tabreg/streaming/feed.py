"""Stream partner CSV lines into a raw records table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabreg.sources.feed import scan_records
from tabreg.spec import FEED_SCHEMA
from tabreg.streaming.common import append_to_files, read_landing


def ingest_feed_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None,
                       until_caught_up: bool = True) -> StreamingQuery:
    """Parse each arriving line on its own and append the records.

    Blank and header lines give no row; a line repeating another's text still
    gives its own row. Parsing is row-local, so the stream keeps no state.
    """
    lines = read_landing(spark, landing_dir, FEED_SCHEMA, max_files_per_trigger)
    return append_to_files(scan_records(lines), output_dir, checkpoint_dir, until_caught_up)
