"""The stored version history of the sales in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelframe.operators.history import version_history
from parcelframe.plans import inputs
from parcelframe.plans.feed import _IDENTITY_SQL, _TEXT_SQL
from parcelframe.schema import FEED_RAW_COLUMNS
from parcelframe.session import run_folder
from parcelframe.sources.files import write_parquet


def build_history(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Write the history of ``feed`` to ``path``, overwriting, and return it read back."""
    write_parquet(version_history(feed), path)
    return spark.read.parquet(path)


def sales_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of every sale, with the periods in which they were valid."""
    return build_history(spark, inputs.feed(spark, folder), f"{run_folder(spark, 'history')}/versions")


SALES_HISTORY_SQL = f"""
WITH k AS (
  SELECT *, {_TEXT_SQL} AS txt, lag({_TEXT_SQL}) OVER (PARTITION BY {_IDENTITY_SQL} ORDER BY received_at, feed_offset) AS prev
  FROM sales_feed),
v AS (SELECT * FROM k WHERE prev IS NULL OR prev <> txt)
SELECT feed_offset, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, lead(feed_offset) OVER w IS NULL AS is_current, {", ".join(FEED_RAW_COLUMNS)}
FROM v WINDOW w AS (PARTITION BY {_IDENTITY_SQL} ORDER BY received_at, feed_offset)"""
