"""Reading numbers from raw text, and pandas-compatible rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelframe.functions.text import strip

# An optionally signed decimal: digits with an optional fraction.  Anything
# else (a dash placeholder, 'nan', 'inf', '12d', '$', empty text) is missing.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"


def _clean(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return strip(F.replace(c, F.lit(","), F.lit("")))


def parse_double(col: Column | str) -> Column:
    """Remove every comma, strip white space and read a decimal number, else null."""
    s = _clean(col)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_long(col: Column | str) -> Column:
    """As :func:`parse_double`, but only whole numbers are read, as bigint."""
    s = _clean(col)
    return F.when(s.rlike(WHOLE_PATTERN),
                  F.regexp_extract(s, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def round_half_even(col: Column | str, places: int) -> Column:
    """Round like pandas/NumPy: rint(x * 10^p) / 10^p (1.015 -> 1.01)."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
