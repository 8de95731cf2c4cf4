"""Second cleaning job: area outliers cut by IQR fences, duplicates kept, written as CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelframe.operators import profiling
from parcelframe.operators.cleaning import trim_iqr, typed_sales
from parcelframe.operators.features import with_building_age, with_date_parts, with_unit_price
from parcelframe.plans import inputs
from parcelframe.plans.strict import area_rows, through_zero_area
from parcelframe.schema import TYPED_COLUMNS
from parcelframe.session import run_folder
from parcelframe.sources.files import read_sales_raw, table_path, write_csv, write_parquet


def clean_iqr(typed: DataFrame) -> DataFrame:
    """Strict steps 1-5, then gross area within 1.5 IQR fences; adds age, unit price, year, month."""
    out = trim_iqr(through_zero_area(typed), "gross_square_feet", 1.5, area_rows(typed))
    out = with_date_parts(out)
    out = with_building_age(out, floor_zero=False)
    out = with_unit_price(out)
    return out.select(*TYPED_COLUMNS, "building_age", "price_per_sqft", "sale_year", "sale_month")


@dataclass
class IqrRun:
    cleaned: DataFrame
    quality: DataFrame


def run_iqr_job(spark: SparkSession, raw_path: str, out_dir: str) -> IqrRun:
    """Audit the typed rows, clean, write the CSV folder, and report quality figures of the output."""
    raw = read_sales_raw(spark, raw_path)
    write_parquet(typed_sales(inputs.spread(raw)), f"{out_dir}/typed")
    typed = spark.read.parquet(f"{out_dir}/typed")
    write_parquet(profiling.schema_audit(typed).coalesce(1), f"{out_dir}/audit/schema")
    write_parquet(profiling.null_counts(typed).coalesce(1), f"{out_dir}/audit/nulls")
    write_parquet(profiling.placeholder_counts(raw).coalesce(1), f"{out_dir}/audit/placeholders")
    write_parquet(clean_iqr(typed), f"{out_dir}/cleaned")
    cleaned = spark.read.parquet(f"{out_dir}/cleaned")
    write_csv(cleaned, f"{out_dir}/cleaned_csv")
    write_parquet(profiling.quality_report(cleaned).coalesce(1), f"{out_dir}/quality")
    return IqrRun(cleaned, spark.read.parquet(f"{out_dir}/quality"))


def iqr_clean_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_iqr_job(spark, table_path(folder, "sales_raw"), run_folder(spark, "iqr")).cleaned


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.quality_report(clean_iqr(inputs.typed(spark, folder)))


def _iqr_sql() -> str:
    from parcelframe.plans.strict import _strict_sql
    base = _strict_sql()
    base = base[:base.index("b AS (")]
    return base + """f AS (SELECT quantile_cont(gross_square_feet, 0.25) AS q1, quantile_cont(gross_square_feet, 0.75) AS q3
      FROM s5),
iqr AS (
  SELECT s5.* , CAST(year(sale_date) AS DOUBLE) - year_built AS building_age,
         sale_price / gross_square_feet AS price_per_sqft,
         CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month
  FROM s5, f WHERE gross_square_feet BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))"""


IQR_CLEAN_RUN_SQL = f"WITH {_iqr_sql()} SELECT * FROM iqr"

QUALITY_REPORT_SQL = f"""WITH {_iqr_sql()}
SELECT count(*) AS rows, 23 AS columns,
       CAST(sum(""" + " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in TYPED_COLUMNS + [
    "building_age", "price_per_sqft", "sale_year", "sale_month"]) + """) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM iqr)) AS duplicate_rows,
       min(sale_price) AS min_price, max(sale_price) AS max_price,
       min(year_built) AS min_year_built, max(year_built) AS max_year_built
FROM iqr"""
