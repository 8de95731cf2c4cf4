"""The flagged analysis table that exploration, tests, models and dashboards read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators import profiling
from parcelframe.operators.cleaning import cap, keep_top_categories, sample_rows
from parcelframe.operators.features import capped_p99
from parcelframe.functions.text import strip
from parcelframe.plans import inputs
from parcelframe.session import run_folder
from parcelframe.sources.files import write_parquet


def build_analysis_table(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Write the analysis table as Parquet (overwriting) and return it read back."""
    from parcelframe.operators.cleaning import typed_sales
    from parcelframe.operators.features import analysis_table
    from parcelframe.sources.files import read_sales_raw
    write_parquet(typed_sales(inputs.spread(read_sales_raw(spark, raw_path))), f"{out_path}_typed")
    write_parquet(analysis_table(spark.read.parquet(f"{out_path}_typed")), out_path)
    return spark.read.parquet(out_path)


def analysis_table_build(spark: SparkSession, folder: str) -> DataFrame:
    from parcelframe.sources.files import table_path
    return build_analysis_table(spark, table_path(folder, "sales_raw"), f"{run_folder(spark, 'analysis')}/table")


def market_split(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.market_split(inputs.analysis(spark, folder))


def sample_sales(spark: SparkSession, folder: str, n: int = 20_000, seed: int = 42) -> DataFrame:
    mk = inputs.market(spark, folder).where((F.col("gross_square_feet") > 100) & (F.col("sale_price") > 10_000))
    return sample_rows(mk.select("borough_name", "gross_square_feet", "sale_price"), n, seed)


def top_class_rows(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    return keep_top_categories(inputs.market(spark, folder), strip("building_class_category"), n, "class")


def capped_values(spark: SparkSession, folder: str) -> DataFrame:
    mk = capped_p99(inputs.market(spark, folder), "sale_price", "capped_price")
    return mk.select("sale_price", "residential_units", "total_units", "capped_price",
                     cap("residential_units", F.lit(20).cast("bigint")).alias("capped_residential_units"),
                     cap("total_units", F.lit(20).cast("bigint")).alias("capped_total_units"))


MARKET_SPLIT_SQL = """WITH {analysis}
SELECT count(*) AS all_rows, count(*) FILTER (WHERE is_market_sale) AS market_rows,
       (count(*) FILTER (WHERE is_market_sale)) / count(*) AS market_share,
       count(*) - count(*) FILTER (WHERE is_market_sale) AS deed_transfers
FROM analysis"""


def _with_analysis(sql: str) -> str:
    from parcelframe.plans.inputs import ANALYSIS_CTE
    return sql.replace("{analysis}", ANALYSIS_CTE)


MARKET_SPLIT_SQL = _with_analysis(MARKET_SPLIT_SQL)

ANALYSIS_TABLE_SQL = _with_analysis("WITH {analysis} SELECT * FROM analysis")

CAPPED_VALUES_SQL = _with_analysis("""WITH {analysis},
p AS (SELECT quantile_cont(sale_price, 0.99) AS p99 FROM market)
SELECT sale_price, residential_units, total_units,
       CASE WHEN sale_price > p99 THEN p99 ELSE sale_price END AS capped_price,
       CASE WHEN residential_units > 20 THEN 20 ELSE residential_units END AS capped_residential_units,
       CASE WHEN total_units > 20 THEN 20 ELSE total_units END AS capped_total_units
FROM market, p""")

TOP_CLASS_ROWS_SQL = _with_analysis("""WITH {analysis},
m AS (SELECT *, regexp_replace(building_class_category, '^\\s+|\\s+$', '', 'g') AS class FROM market),
top AS (SELECT class FROM m WHERE class IS NOT NULL GROUP BY class ORDER BY count(*) DESC, class LIMIT 4)
SELECT * FROM m WHERE class IN (SELECT class FROM top)""")
