"""Month periods written as ``YYYY-MM`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedstar.functions.labels import TWO_DIGITS

# A period is exactly four ASCII digits, a hyphen and a month 01..12.  Looking
# its parts up in these sets takes a fraction of the time of a regex.
MONTH_ENDS = [f"-{month:02d}" for month in range(1, 13)]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_period(col: str | Column) -> Column:
    """True when the text is a well-formed month; false for null."""
    c = _c(col)
    year = c.substr(1, 2).isin(*TWO_DIGITS) & c.substr(3, 2).isin(*TWO_DIGITS)
    return F.coalesce((F.length(c) == 7) & year & c.substr(5, 3).isin(*MONTH_ENDS), F.lit(False))


def period_or_null(col: str | Column) -> Column:
    """The text itself when it is a well-formed month, else null."""
    return F.when(is_period(col), _c(col))


def period_to_date(col: str | Column) -> Column:
    """First day of the month for a well-formed period, else null."""
    return F.when(is_period(col), first_day(col))


def first_day(col: str | Column) -> Column:
    """First day of the month for text known to be a period."""
    return F.concat(_c(col), F.lit("-01")).try_cast("date")


def min_period(col: str | Column) -> Column:
    """Aggregate: the earliest of well-formed periods.

    They are compared as numbers, since Spark sorts all rows to find the least text.
    """
    c = _c(col)
    least = F.min(F.concat(c.substr(1, 4), c.substr(6, 2)).cast("int"))
    return F.when(least.isNotNull(), F.format_string("%04d-%02d", F.floor(least / 100), least % 100))


def next_period(col: str | Column) -> Column:
    """The calendar month after a period, as text ('2020-12' gives '2021-01')."""
    return F.date_format(F.add_months(period_to_date(col), 1), "yyyy-MM")


def month_index(date_col: str | Column) -> Column:
    """Months since year 0 of a date; consecutive months differ by one."""
    d = _c(date_col)
    return F.year(d) * 12 + F.month(d) - 1
