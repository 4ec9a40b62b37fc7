"""Read the stored tables of a dataset folder with their declared schemas.

A dataset folder holds one Parquet table per name, ``<folder>/<name>.parquet``.
Which columns a table has is read from the stored table; declared types apply to those
that are there. The Parquet scan still prunes columns and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabreg.spec import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` exactly as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """The stored columns of table ``name``, with their declared types where there are any."""
    declared = schema if schema is not None else TABLE_SCHEMAS.get(name)
    stored = read_stored(spark, data_dir, name)
    if declared is None:
        return stored
    types = {f.name: f for f in declared.fields}
    return spark.read.schema(T.StructType([types.get(f.name, f) for f in stored.schema.fields])).parquet(
        table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced listings (``car_listings``)."""
    return read_table(spark, data_dir, "car_listings")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of delivered partner CSV files (``listing_feed``)."""
    return read_table(spark, data_dir, "listing_feed")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpriced listings sent in for a price (``score_requests``)."""
    return read_table(spark, data_dir, "score_requests")
