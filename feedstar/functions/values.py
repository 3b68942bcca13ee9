"""Numeric measures held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedstar.functions.labels import OUTER_WHITESPACE

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  '..', 'x', 'inf' and 'NaN' fail.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Most numbers: no padding to trim and too short to overflow a double.
PLAIN_PATTERN = r"^[+-]?[0-9]{1,99}(\.[0-9]{0,99})?\z"


def finite_number(col: str | Column) -> Column:
    """The trimmed text as a finite double, else null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.regexp_replace(c, OUTER_WHITESPACE, "")
    padded_or_long = F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(t.try_cast("double")) < F.lit(float("inf"))), t.try_cast("double"))
    return F.when(c.rlike(PLAIN_PATTERN), c.try_cast("double")).otherwise(padded_or_long)


def is_finite_number(col: str | Column) -> Column:
    """True when the text is a finite decimal number; false for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(PLAIN_PATTERN), F.lit(False)) | finite_number(c).isNotNull()


def known_number(col: str | Column) -> Column:
    """The number of text that is known to be a finite one; only padded text needs a regex."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.try_cast("double"), finite_number(c))
