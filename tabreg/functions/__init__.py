"""Scalar column expressions built from Spark's own functions."""
from tabreg.functions.numbers import integer_from_value, is_missing, number_from_text, unit_number
from tabreg.functions.once import with_columns_once
from tabreg.functions.time import hours_between, utc_day

__all__ = [
    
    "integer_from_value", "is_missing", "number_from_text", "unit_number",
    "hours_between", "utc_day", "with_columns_once",
]
