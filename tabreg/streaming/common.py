"""Shared pieces of the streaming jobs: file-source readers and sinks with saved progress.

Every job reads new files from a landing folder, processes each micro-batch, and
writes to a sink whose progress lives in ``checkpoint_dir``. Restarting a job with
the same checkpoint resumes after the last committed batch: a batch that was
cut short is replayed and its output replaced, so no row is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that arrive in ``landing_dir``, oldest first.

    Spark skips files much older than the newest one; the age limit of a century keeps
    late deliveries with early modification times.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def append_to_files(stream: DataFrame, output_dir: str, checkpoint_dir: str,
                    until_caught_up: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file commits.

    The sink's own log lists committed files, so readers of ``output_dir`` never
    see files of an unfinished batch. With ``until_caught_up`` the query processes
    what is available and stops; otherwise it keeps running.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    return writer.start(output_dir)


def write_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str,
                  until_caught_up: bool = True) -> StreamingQuery:
    """Hand each micro-batch and its number to ``write``, which must bear a replay of the last one."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    return writer.start()


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for a caught-up query to stop, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query
