"""Strict date-time reading and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TS_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):[0-5][0-9]$"


def parse_timestamp(col: Column | str) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text naming a real date-time as timestamp_ntz.

    Built from the parts with ``try_make_timestamp_ntz`` so that impossible
    dates such as 2017-02-30 give null and the result does not depend on the
    session time zone.  Text with white space around the date is not read;
    callers that accept it strip it first.
    """
    s = F.col(col) if isinstance(col, str) else col

    def part(pos: int, length: int) -> Column:
        # The pattern check fixes every field's position.
        return F.substring(s, pos, length).cast("int")

    return F.when(s.rlike(_TS_PATTERN),
                  F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                           part(18, 2).cast("decimal(8,6)")))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def quarter_label(col: Column | str) -> Column:
    """'Q1'..'Q4' of a date or timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("Q"), F.quarter(c).cast("string"))
