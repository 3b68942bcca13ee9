"""Keys derived from coded labels.

Industry labels look like ``Name [code]``.  The code is the text between the
first ``[`` directly preceded by a space and the next ``]``; the name is the
label with everything from the whitespace before that bracket through the
label's last ``]`` removed, trimmed of Unicode whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_PATTERN = r" \[([^\]]*)\]"
CODE_SPAN_PATTERN = r"(?s)(?U)\s* \[.*\]"
OUTER_WHITESPACE = r"(?U)^\s+|\s+\z"
TWO_DIGITS = [f"{number:02d}" for number in range(100)]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def extract_code(col: str | Column) -> Column:
    """The bracketed code, possibly empty; null when the label has none."""
    c = _c(col)
    # What CODE_PATTERN finds first, by plain text search, which is several times faster.
    start = F.instr(c, " [")
    end = F.position(F.lit("]"), c, start + 2)
    return F.when((start > 0) & (end > 0), F.substring(c, start + 2, end - start - 2))


# Unicode White_Space characters (what ``(?U)\s`` matches), for a fast test
# of the first and last character before any regex runs.
WHITESPACE = (
    "\t", "\n", "\x0b", "\x0c", "\r", " ", "\x85", "\xa0", "\u1680",
    *[chr(c) for c in range(0x2000, 0x200B)],
    "\u2028", "\u2029", "\u202f", "\u205f", "\u3000",
)


def trim_text(col: str | Column) -> Column:
    """Strips Unicode whitespace (tabs, no-break spaces too) from both ends.

    The regex only runs on text that starts or ends with whitespace; the
    first and last characters are tested with a hash lookup."""
    c = _c(col)
    padded = F.substring(c, 1, 1).isin(*WHITESPACE) | F.substring(c, -1, 1).isin(*WHITESPACE)
    return F.when(padded, F.regexp_replace(c, OUTER_WHITESPACE, "")).otherwise(c)


def strip_code(col: str | Column) -> Column:
    """The label's name: the code span removed (when there is a code), trimmed."""
    c = _c(col)
    return trim_text(F.when(c.rlike(CODE_PATTERN), F.regexp_replace(c, CODE_SPAN_PATTERN, "")).otherwise(c))


def has_two_digit_suffix(col: str | Column) -> Column:
    """True when the last two characters are ASCII digits (null for null)."""
    return F.right(_c(col), F.lit(2)).isin(*TWO_DIGITS)


def key_suffix(col: str | Column) -> Column:
    """Integer of the last two characters when both are ASCII digits, else null."""
    c = _c(col)
    return F.when(has_two_digit_suffix(c), F.right(c, F.lit(2)).cast("int"))
