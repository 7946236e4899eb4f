"""Standardisation of code columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a code: space, tab, line feed,
# carriage return, vertical tab and form feed.
CODE_WHITESPACE = " \t\n\r\x0b\x0c"


def clean_code(c, upper: bool = False) -> Column:
    """Trim white space (tabs and line breaks too) and fix the case of a code."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.btrim(col, F.lit(CODE_WHITESPACE))
    return F.upper(trimmed) if upper else F.lower(trimmed)
