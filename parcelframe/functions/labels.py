"""Lookups and category rules for boroughs, seasons, price bands and classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelframe.functions.text import strip

# Borough codes of the sales file and their names.
BOROUGH_NAMES = {1: "Manhattan", 2: "Bronx", 3: "Brooklyn", 4: "Queens", 5: "Staten Island"}

# The order boroughs are shown in on charts and in pairwise tests.
BOROUGH_CHART_ORDER = ["Staten Island", "Bronx", "Queens", "Brooklyn", "Manhattan"]

# Meteorological seasons by calendar month.
SEASON_BY_MONTH = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring",
                   5: "Spring", 6: "Summer", 7: "Summer", 8: "Summer", 9: "Fall",
                   10: "Fall", 11: "Fall"}

# Price bands: right-closed intervals (lower, upper] and their labels.
PRICE_BANDS = [
    (0.0, 300_000.0, "Low (<$300K)"),
    (300_000.0, 600_000.0, "Mid-Low ($300K-$600K)"),
    (600_000.0, 1_000_000.0, "Mid-High ($600K-$1M)"),
    (1_000_000.0, float("inf"), "High (>$1M)"),
]


def _literal_map(mapping: dict) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def borough_name(col: Column | str) -> Column:
    """Borough name for codes 1..5; any other value or null gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(_literal_map(BOROUGH_NAMES), c.try_cast("int"))


def sale_season(month: Column | str) -> Column:
    c = F.col(month) if isinstance(month, str) else month
    return F.try_element_at(_literal_map(SEASON_BY_MONTH), c.cast("int"))


def price_band(price: Column | str) -> Column:
    """Right-closed bands; 0, negative or null prices get no band."""
    c = F.col(price) if isinstance(price, str) else price
    expr = None
    for lo, hi, label in PRICE_BANDS:
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def class_label(col: Column | str) -> Column:
    """Building-class label as the catalog spells it: stripped, inner spaces collapsed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(strip(c), r"\s+", " ")
