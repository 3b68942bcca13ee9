"""Missing-value tests.  A field is missing when it is null or equals one of
the null tokens exactly (the feed is text, so 'NA' or '' mean "no value")."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedstar.config import MISSING_TOKENS


def is_missing(col: str | Column) -> Column:
    """True when the text is null or a null token; never null itself."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*MISSING_TOKENS)


def any_missing(cols: Iterable[str]) -> Column:
    """True when any of the columns is missing."""
    out = F.lit(False)
    for name in cols:
        out = out | is_missing(name)
    return out


def missing_columns(cols: Iterable[str]) -> Column:
    """Array of the names of missing columns, in the given order."""
    names = list(cols)
    return F.filter(
        F.array(*[F.when(is_missing(n), F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )
