"""Evaluate expensive column expressions once per row.

Catalyst pushes a filter below the projection that defines the columns it tests,
copying each column's expression into the filter, so a parse or regular
expression would run once in the filter and again in the projection (and once per
reference). Columns produced by a generator cannot be pushed below, so producing
them through a one-element ``inline`` keeps a single evaluation. Filters on other
columns still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df.withColumns(columns)``, with each new value computed once per row.

    Replaced columns keep their position; new columns are appended.
    """
    if not columns:
        return df
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    kept = [c for c in df.columns if c not in columns]
    generated = df.select(*kept, F.inline(packed))
    order = df.columns + [c for c in columns if c not in df.columns]
    return generated.select(*order)
