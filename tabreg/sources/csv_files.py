"""Read delivered CSV files from storage.

Two ways in: Spark's CSV reader (header plus a declared schema, or type
inference as a quick look), and a line reader that keeps each file's line
numbers so :mod:`tabreg.sources.feed` can judge every line on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header line.

    With ``schema`` no inference pass runs; without it Spark samples the files to
    infer column types, which costs one extra pass over the input.
    Ragged lines are padded with NULLs or cut (permissive mode), doubled quotes
    inside quoted fields are read as one quote, and empty fields are NULL.
    """
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files; large files are split, so ``line_no`` is NULL.

    Lines end at ``\\n``; a trailing ``\\r`` stays on the line for the parser to remove.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of each text file: ``file_name``, ``line_no`` (1-based) and ``line``.

    Each file is read whole by one task, so files must fit in a task's memory;
    partner deliveries are small files. Lines end at ``\\n``; a trailing ``\\r``
    stays on the line for the parser to remove.
    """
    files = spark.read.text(path, wholetext=True)
    files = files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    # A final line break ends the last line instead of starting an empty one.
    body = F.regexp_replace("value", r"\n\z", "")
    return files.select(
        "file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
