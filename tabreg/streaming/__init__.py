"""Structured Streaming jobs: cleaning, daily quality, feed ingestion, request scoring."""

from tabreg.streaming.batches import BatchTable
from tabreg.streaming.common import append_to_files, drain, read_landing, write_batches
from tabreg.streaming.feed import ingest_feed_stream
from tabreg.streaming.listings import (
    clean_listings_stream, current_listings_stream, current_listings_table, daily_counts, daily_quality_stream,
    daily_quality_table, late_listings_stream, late_listings_table, merged_daily_quality, read_daily_quality,
    read_late_listings,
)
from tabreg.streaming.scoring import score_requests_stream

__all__ = [
    "BatchTable", "append_to_files", "drain", "read_landing", "write_batches", "ingest_feed_stream",
    "clean_listings_stream", "current_listings_stream", "current_listings_table", "daily_counts",
    "daily_quality_stream", "daily_quality_table", "late_listings_stream", "late_listings_table",
    "merged_daily_quality", "read_daily_quality", "read_late_listings", "score_requests_stream",
]
