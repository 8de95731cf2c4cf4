"""Version history of every sale in the feed, and the sales as they stood at an earlier time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.operators.feed import with_identity
from parcelframe.schema import FEED_RAW_COLUMNS

HISTORY_COLUMNS = ["feed_offset", "version", "valid_from", "valid_to", "is_current", *FEED_RAW_COLUMNS]


def version_history(feed: DataFrame) -> DataFrame:
    """One row per version of a sale: the feed row that opened it, its number and its validity period.

    The rows of a sale are ordered by arrival.  A row opens a version when any raw column differs from the row just
    before it, so repeats add nothing and going back to earlier values is a version of its own.  Both windows
    share one shuffle and one sort, and stream through the rows of a sale without holding them.  A version that is
    replaced at the instant it arrives keeps an empty period.
    """
    arrival = Window.partitionBy("__id").orderBy("received_at", "feed_offset")
    values = F.struct(*FEED_RAW_COLUMNS)
    rows = with_identity(feed).withColumns({"__before": F.lag(values).over(arrival), "__first": F.row_number().over(arrival) == 1})
    opened = rows.where(F.col("__first") | ~F.col("__before").eqNullSafe(values))
    until = F.lead("received_at").over(arrival)
    return opened.withColumns({
        "version": F.row_number().over(arrival), "valid_from": F.col("received_at"), "valid_to": until,
        "is_current": F.lead("feed_offset").over(arrival).isNull()}).select(*HISTORY_COLUMNS)


def sales_at(history: DataFrame, time: datetime) -> DataFrame:
    """The raw columns of all sales as they stood at ``time``."""
    valid = (F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time)))
    return history.where(valid).select(*FEED_RAW_COLUMNS)
