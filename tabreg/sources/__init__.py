"""Sources and sinks: stored tables, partner CSV lines and files, staged tables, models."""

from tabreg.sources.csv_files import read_csv, read_file_lines
from tabreg.sources.models import load_model, save_model
from tabreg.sources.staging import stage_table
from tabreg.sources.tables import read_feed, read_listings, read_requests, read_table, table_path

__all__ = [
    "read_csv", "read_file_lines", "load_model",
    "save_model", "stage_table", "read_feed", "read_listings", "read_requests",
    "read_table", "table_path",
]
