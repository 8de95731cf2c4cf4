"""Loading the sales tables of a folder and the shared derived tables.

The typed, analysis and strict tables are each derived from the raw file by
several passes (medians, trim bounds, fences).  Queries read them as
written Parquet tables instead of re-deriving them: the first use in a
session parses the raw file once and writes the table below the checkpoint
folder; later uses read the columnar copy with column pruning and filter
pushdown.  A table is rebuilt when files at its source are
added, removed or changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators.cleaning import typed_sales
from parcelframe.operators.features import analysis_table, market_rows
from parcelframe.session import run_folder
from parcelframe.sources.files import (path_exists, read_class_catalog, read_sales_feed, read_sales_raw,
                                       table_path, write_parquet)

_WRITTEN: dict[tuple, str] = {}


def _stamp(spark: SparkSession, path: str) -> tuple:
    """Number, total size and newest time of all files at or below ``path``; Spark lists them and reads none."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return tuple(files.agg(F.count("*"), F.sum("length"), F.max("modificationTime")).first())


def materialized(spark: SparkSession, source: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``build()`` written once per (session, source file version, name) and read back."""
    key = (spark.sparkContext.applicationId, source, name, _stamp(spark, source))
    path = _WRITTEN.get(key)
    if path is None or not path_exists(spark, f"{path}/_SUCCESS"):
        path = run_folder(spark, name)
        write_parquet(build(), path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_sales_raw(spark, table_path(folder, "sales_raw"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer partitions.

    A raw file stored as one or two large row groups would otherwise be parsed
    by one or two tasks.  Inputs of many files already have more partitions
    than cores and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores // 2 else df


def typed(spark: SparkSession, folder: str) -> DataFrame:
    return materialized(spark, table_path(folder, "sales_raw"), "typed",
                        lambda: typed_sales(spread(raw(spark, folder))))


def analysis(spark: SparkSession, folder: str) -> DataFrame:
    return materialized(spark, table_path(folder, "sales_raw"), "analysis",
                        lambda: analysis_table(typed(spark, folder)))


def market(spark: SparkSession, folder: str) -> DataFrame:
    return market_rows(analysis(spark, folder))


def strict(spark: SparkSession, folder: str) -> DataFrame:
    from parcelframe.plans.strict import clean_strict
    return materialized(spark, table_path(folder, "sales_raw"), "strict",
                        lambda: clean_strict(typed(spark, folder)))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_class_catalog(spark, table_path(folder, "class_catalog"))


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_sales_feed(spark, table_path(folder, "sales_feed"))


# DuckDB SQL of the typed table, used as an independent oracle in tests.  It
# reads the view ``sales_raw`` and applies the same reading rules: commas
# removed, white space stripped, numbers only when the whole text is a
# (signed, optionally fractional) decimal, whole numbers for bigint columns,
# and strict 'yyyy-MM-dd HH:mm:ss' date-times that name a real instant.
def _strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _double_sql(col: str) -> str:
    s = _strip_sql(f"replace({col}, ',', '')")
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({s} AS DOUBLE) END"


def _long_sql(col: str) -> str:
    s = _strip_sql(f"replace({col}, ',', '')")
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN CAST(regexp_extract({s}, '^[+-]?[0-9]+') AS BIGINT) END")


def _ts_sql(s: str) -> str:
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END")


def _typed_select() -> str:
    from parcelframe.schema import DOUBLE_COLUMNS, LONG_COLUMNS, TYPED_COLUMNS
    cols = []
    for c in TYPED_COLUMNS:
        if c in LONG_COLUMNS:
            cols.append(f"{_long_sql(c)} AS {c}")
        elif c in DOUBLE_COLUMNS:
            cols.append(f"{_double_sql(c)} AS {c}")
        elif c == "sale_date":
            cols.append(f"{_ts_sql(c)} AS {c}")
        else:
            cols.append(c)
    return "SELECT " + ", ".join(cols) + " FROM sales_raw"


TYPED_SALES_SQL = _typed_select()

# The analysis table: zero years and areas to null, features, market flag and
# the outlier flag from the market rows' log10 price quartiles.
ANALYSIS_CTE = f"""typed AS ({TYPED_SALES_SQL}),
a0 AS (
  SELECT * REPLACE (NULLIF(year_built, 0) AS year_built, NULLIF(gross_square_feet, 0) AS gross_square_feet,
                    NULLIF(land_square_feet, 0) AS land_square_feet)
  FROM typed),
a1 AS (
  SELECT *,
    CASE borough WHEN 1 THEN 'Manhattan' WHEN 2 THEN 'Bronx' WHEN 3 THEN 'Brooklyn' WHEN 4 THEN 'Queens'
                 WHEN 5 THEN 'Staten Island' END AS borough_name,
    CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
    sale_price / gross_square_feet AS price_per_sqft,
    CAST(year(sale_date) AS DOUBLE) - year_built AS building_age,
    CASE WHEN sale_price > 0 THEN log10(sale_price) END AS log10_sale_price,
    COALESCE(sale_price >= 100, false) AS is_market_sale
  FROM a0),
fences AS (
  SELECT quantile_cont(log10_sale_price, 0.25) AS q1, quantile_cont(log10_sale_price, 0.75) AS q3
  FROM a1 WHERE is_market_sale),
analysis AS (
  SELECT a1.*, COALESCE(is_market_sale AND (log10_sale_price < q1 - 1.5 * (q3 - q1)
                                            OR log10_sale_price > q3 + 1.5 * (q3 - q1)), false) AS is_outlier_price
  FROM a1, fences),
market AS (SELECT * FROM analysis WHERE is_market_sale)"""
