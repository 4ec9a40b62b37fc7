"""Column expressions that read numbers out of messy text.

All of them are Spark built-ins composed into one expression, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal wide enough for every BIGINT with 18 fraction digits to spare: text is
# read exactly (no binary rounding), then truncated toward zero by the cast.
_EXACT_DECIMAL = "decimal(38,18)"


def number_from_text(col: Column, pattern: str = "[0-9.]+") -> Column:
    """The first maximal match of ``pattern`` read as a DOUBLE.

    With the default pattern ``'23.4 kmpl'`` gives 23.4, ``'-7'`` gives 7,
    ``'21,5 kmpl'`` gives 21 and ``'approx. 19'`` gives NULL (the first run is the
    lone dot). No match, or a match that is not a number ('.', '1.2.3'), is NULL.
    """
    run = F.regexp_extract(col, pattern, 0)
    return run.try_cast(T.DoubleType())


def unit_number(col: Column, data_type: T.DataType, pattern: str = "[0-9.]+") -> Column:
    """A unit-bearing value as DOUBLE: text goes through :func:`number_from_text`,
    values that are already numeric are cast directly."""
    if isinstance(data_type, T.StringType):
        return number_from_text(col, pattern)
    return col.try_cast(T.DoubleType())


def integer_from_value(col: Column, data_type: T.DataType, target: str = "int") -> Column:
    """A value as ``target`` (``int`` or ``bigint``) the way cleaning reads it.

    Text is trimmed and read as a plain or exponent decimal ('2016.0', '1e5'); the
    fraction is dropped toward zero. Anything that is not such a number ('N/A',
    '20l5', '4,50,000', '45000 km', '5d', 'NaN', 'Infinity'), or lies outside the
    target's range, is NULL. Doubles are truncated the same way; NaN and infinities
    become NULL.
    """
    if isinstance(data_type, T.StringType):
        return col.try_cast(_EXACT_DECIMAL).try_cast(target)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        finite = ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
        return F.when(finite, col.try_cast(target))
    return col.try_cast(target)


def is_missing(col: Column, data_type: T.DataType) -> Column:
    """NULL, or NaN for floating columns: the test Spark's ``dropna`` applies."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        # One evaluation of ``col``: NaN is mapped to NULL, then tested.
        return F.nanvl(col, F.lit(None).cast(data_type)).isNull()
    return col.isNull()
