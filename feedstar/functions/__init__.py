"""Column expressions shared by every step; all are built-in Spark functions."""

from feedstar.functions.labels import extract_code, key_suffix, strip_code, trim_text
from feedstar.functions.nulls import any_missing, is_missing, missing_columns
from feedstar.functions.periods import (
    first_day,
    is_period,
    min_period,
    month_index,
    next_period,
    period_or_null,
    period_to_date,
)
from feedstar.functions.values import finite_number, is_finite_number, known_number

__all__ = [
    "any_missing",
    "extract_code",
    "finite_number",
    "first_day",
    "is_finite_number",
    "is_missing",
    "is_period",
    "key_suffix",
    "known_number",
    "min_period",
    "missing_columns",
    "month_index",
    "next_period",
    "period_or_null",
    "period_to_date",
    "strip_code",
    "trim_text",
]
