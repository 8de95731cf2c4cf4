"""Whitespace handling that matches Python's str.strip rather than SQL trim.

SQL ``trim`` removes only spaces; raw fields also carry tabs and line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's regex class \s matches: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def strip(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends; null stays null."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def collapse_spaces(col: Column | str) -> Column:
    """Strip both ends and turn every inner run of white space into one space."""
    return F.regexp_replace(strip(col), r"\s+", " ")


def is_blank(col: Column | str) -> Column:
    """True for empty or white-space-only text, false for other text, null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^\s*$")
