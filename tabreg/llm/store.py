"""Shared steps of the corpus operators: stored intermediate tables and row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg import workspace

#: A run of the characters that separate words.
BLANKS = r"[\x20\x09-\x0D]+"
#: One word.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Later steps then start from files that every executor reaches, so losing an executor
    repeats no earlier step, and several readers share one computation.
    """
    path = workspace.new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(text_col: str) -> Column:
    """The text, with NULL as an empty one."""
    return F.coalesce(F.col(text_col), F.lit(""))


def remainder(id_col: str, divisor: int) -> Column:
    """A fixed fold number per document: the CRC-32 of its number as text, modulo ``divisor``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % divisor
