"""Land a DataFrame as a named table in a namespace (schema)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def stage_table(df: DataFrame, namespace: str, table: str,
                namespace_location: str | None = None) -> DataFrame:
    """Create ``namespace`` if absent, replace ``namespace.table`` with ``df`` and
    return the table read back.

    Rows are written as they are: no cleaning or deduplication. Overwriting makes
    a re-run leave one copy of the rows. ``namespace_location`` places a new
    namespace's files; without it the catalog's warehouse folder is used.
    """
    spark = df.sparkSession
    ddl = f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}"
    if namespace_location:
        escaped = namespace_location.replace("'", "\\'")
        ddl += f" LOCATION '{escaped}'"
    spark.sql(ddl)
    qualified = f"{_quote(namespace)}.{_quote(table)}"
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified)
    return spark.table(qualified)
