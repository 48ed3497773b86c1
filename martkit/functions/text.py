"""Column helpers for text: blank tests and strict decimal parsing.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent. Spark's own string-to-double cast also takes 'NaN', 'Infinity' and a
# trailing 'd' or 'f'; those are not numbers in the source data's sense.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_blanks(col: Column) -> Column:
    """Remove surrounding whitespace of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_blank(col: Column) -> Column:
    """True for empty or whitespace-only text; NULL stays NULL."""
    return col.rlike(r"^\s*$")


def decimal_or_null(col: Column) -> Column:
    """Read text as a double when it is a plain decimal number, else NULL (never raises)."""
    trimmed = strip_blanks(col)
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))


def is_decimal_text(col: Column) -> Column:
    """True when the text, blanks aside, is a plain decimal number."""
    return F.coalesce(strip_blanks(col).rlike(DECIMAL_NUMBER), F.lit(False))
