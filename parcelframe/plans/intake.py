"""Intake: audit the raw sales file, freeze it as a snapshot, and CSV round trips."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.numbers import parse_long
from parcelframe.functions.labels import borough_name
from parcelframe.operators import profiling
from parcelframe.plans import inputs
from parcelframe.schema import RAW_COLUMNS
from parcelframe.session import run_folder
from parcelframe.sources.files import read_raw_csv, write_csv, write_parquet, write_snapshot


@dataclass
class IntakeRun:
    snapshot: DataFrame
    schema_audit: DataFrame
    overview: DataFrame
    borough_counts: DataFrame


def borough_value_counts(raw: DataFrame) -> DataFrame:
    """Rows per decoded borough name (a helper column that is not kept in the snapshot)."""
    return (raw.withColumn("borough_name", borough_name(parse_long("borough")))
            .groupBy("borough_name").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "borough_name"))


def run_intake(spark: SparkSession, raw: DataFrame, out_dir: str) -> IntakeRun:
    """Audit the raw rows, then write them unchanged (22 text columns) as the Parquet snapshot."""
    write_parquet(profiling.schema_audit(raw).coalesce(1), f"{out_dir}/schema_audit")
    write_parquet(profiling.table_overview(raw).coalesce(1), f"{out_dir}/overview")
    write_parquet(borough_value_counts(raw).coalesce(1), f"{out_dir}/borough_counts")
    write_snapshot(raw.select(*RAW_COLUMNS), f"{out_dir}/snapshot")
    read = spark.read.parquet
    return IntakeRun(read(f"{out_dir}/snapshot"), read(f"{out_dir}/schema_audit"), read(f"{out_dir}/overview"),
                     read(f"{out_dir}/borough_counts"))


def raw_audit_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return run_intake(spark, inputs.raw(spark, folder), run_folder(spark, "intake")).snapshot


def sales_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw table as a headed CSV folder and read it back with the all-text schema."""
    path = f"{run_folder(spark, 'csv')}/sales_raw_csv"
    write_csv(inputs.raw(spark, folder), path)
    return read_raw_csv(spark, path)


def schema_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.schema_audit(inputs.raw(spark, folder))


def schema_audit_typed(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.schema_audit(inputs.typed(spark, folder))


def approx_schema_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_schema_audit(inputs.raw(spark, folder))


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.table_overview(inputs.raw(spark, folder))


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_columns(inputs.typed(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(inputs.typed(spark, folder))


def placeholder_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.placeholder_counts(inputs.raw(spark, folder))


def blank_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.blank_counts(inputs.typed(spark, folder))


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.category_levels(inputs.typed(spark, folder))


def unit_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.unit_consistency(inputs.typed(spark, folder))


def typed_sales(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.typed(spark, folder)


def clean_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    from parcelframe.operators.cleaning import clean_text_fields as clean
    return clean(inputs.typed(spark, folder)).select(
        "block", "lot", "sale_price", "neighborhood", "building_class_category", "address")


def impute_year_built(spark: SparkSession, folder: str) -> DataFrame:
    from parcelframe.operators.cleaning import impute_group_median
    return impute_group_median(inputs.typed(spark, folder), "year_built", "borough")


def sale_features(spark: SparkSession, folder: str) -> DataFrame:
    from parcelframe.operators.features import priced_with_area, sale_features as features
    return features(priced_with_area(inputs.typed(spark, folder)))


def class_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw class text with its catalog short label and group (fallback: 15 characters)."""
    from parcelframe.functions.labels import class_label
    raw = inputs.raw(spark, folder)
    cat = inputs.catalog(spark, folder).withColumnRenamed("category", "label")
    texts = (raw.where(F.col("building_class_category").isNotNull())
             .groupBy(F.col("building_class_category").alias("category_text"))
             .agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("label", class_label("category_text")))
    out = texts.join(F.broadcast(cat), "label", "left")
    return out.select("category_text", "label",
                      F.coalesce("short_label", F.substring("category_text", 1, 15)).alias("short_label"),
                      "property_group", F.col("rows").cast("bigint")).orderBy("category_text")


PLACEHOLDER_COUNTS_SQL = """
SELECT 'sale_price' AS column_name,
       count(*) FILTER (WHERE regexp_replace(sale_price, '^\\s+|\\s+$', '', 'g') = '-') AS placeholder_count
FROM sales_raw
UNION ALL
SELECT 'gross_square_feet',
       count(*) FILTER (WHERE regexp_replace(gross_square_feet, '^\\s+|\\s+$', '', 'g') = '-') FROM sales_raw
UNION ALL
SELECT 'land_square_feet',
       count(*) FILTER (WHERE regexp_replace(land_square_feet, '^\\s+|\\s+$', '', 'g') = '-') FROM sales_raw"""

TABLE_OVERVIEW_SQL = """
SELECT count(*) AS rows, 22 AS columns,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_raw)) AS duplicate_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (export_index) FROM sales_raw))
         AS duplicate_rows_without_index
FROM sales_raw"""

CATEGORY_LEVELS_SQL = """
WITH lv AS (
  SELECT regexp_replace(tax_class_at_present, '^\\s+|\\s+$', '', 'g') AS level FROM sales_raw)
SELECT level, CAST(row_number() OVER (ORDER BY level) AS INTEGER) AS position, rows
FROM (SELECT level, count(*) AS rows FROM lv WHERE level IS NOT NULL AND level NOT IN ('', 'nan') GROUP BY level)"""


def _with_typed(sql: str) -> str:
    from parcelframe.plans.inputs import TYPED_SALES_SQL
    return sql.replace("{typed}", TYPED_SALES_SQL)


UNIT_CONSISTENCY_SQL = _with_typed("""WITH typed AS ({typed})
SELECT borough, count(*) AS rows,
       count(*) FILTER (WHERE residential_units IS NULL OR commercial_units IS NULL OR total_units IS NULL)
         AS filled_nulls,
       count(*) FILTER (WHERE COALESCE(total_units, 0) <> COALESCE(residential_units, 0)
                                                      + COALESCE(commercial_units, 0)) AS inconsistent,
       (count(*) FILTER (WHERE COALESCE(total_units, 0) <> COALESCE(residential_units, 0)
                                                       + COALESCE(commercial_units, 0))) / count(*)
         AS inconsistent_share
FROM typed GROUP BY borough""")

IMPUTE_YEAR_BUILT_SQL = _with_typed("""WITH typed AS ({typed}),
med AS (SELECT borough, median(year_built) AS m FROM typed
        WHERE borough IS NOT NULL AND year_built IS NOT NULL AND year_built <> 0 GROUP BY borough)
SELECT typed.* REPLACE (CASE WHEN year_built IS NOT NULL AND year_built <> 0 THEN year_built ELSE med.m END
                        AS year_built)
FROM typed LEFT JOIN med ON typed.borough = med.borough""")


SALE_FEATURES_SQL = _with_typed("""WITH typed AS ({typed})
SELECT *,
  CASE borough WHEN 1 THEN 'Manhattan' WHEN 2 THEN 'Bronx' WHEN 3 THEN 'Brooklyn' WHEN 4 THEN 'Queens'
               WHEN 5 THEN 'Staten Island' END AS borough_name,
  CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
  sale_price / gross_square_feet AS price_per_sqft,
  CASE WHEN year(sale_date) - year_built < 0 THEN 0.0 ELSE year(sale_date) - year_built END AS building_age,
  CASE WHEN month(sale_date) IN (12, 1, 2) THEN 'Winter' WHEN month(sale_date) IN (3, 4, 5) THEN 'Spring'
       WHEN month(sale_date) IN (6, 7, 8) THEN 'Summer' WHEN month(sale_date) IN (9, 10, 11) THEN 'Fall'
  END AS sale_season,
  CASE WHEN sale_price > 0 AND sale_price <= 300000 THEN 'Low (<$300K)'
       WHEN sale_price > 300000 AND sale_price <= 600000 THEN 'Mid-Low ($300K-$600K)'
       WHEN sale_price > 600000 AND sale_price <= 1000000 THEN 'Mid-High ($600K-$1M)'
       WHEN sale_price > 1000000 THEN 'High (>$1M)' END AS price_category
FROM typed WHERE sale_price IS NOT NULL AND gross_square_feet IS NOT NULL AND gross_square_feet <> 0""")

_COLLAPSE = "regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"

CLEAN_TEXT_FIELDS_SQL = _with_typed("""WITH typed AS ({typed})
SELECT block, lot, sale_price, """ + ", ".join(
    _COLLAPSE.format(c=c) + f" AS {c}" for c in ("neighborhood", "building_class_category", "address")) + """
FROM typed""")

CLASS_LABELS_SQL = """
WITH t AS (
  SELECT building_class_category AS category_text, count(*) AS rows FROM sales_raw
  WHERE building_class_category IS NOT NULL GROUP BY 1)
SELECT category_text, """ + _COLLAPSE.format(c="category_text") + """ AS label,
       COALESCE(c.short_label, substr(category_text, 1, 15)) AS short_label, c.property_group, rows
FROM t LEFT JOIN class_catalog c ON c.category = """ + _COLLAPSE.format(c="category_text")

BLANK_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) "
    f"AS blank_count FROM sales_raw) WHERE blank_count > 0"
    for c in ("neighborhood", "building_class_category", "tax_class_at_present", "building_class_at_present",
              "address", "building_class_at_time_of_sale"))


def _null_counts_sql() -> str:
    from parcelframe.schema import TYPED_COLUMNS
    parts = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
             f"(count(*) FILTER (WHERE {c} IS NULL)) / count(*) AS null_share FROM typed" for c in TYPED_COLUMNS]
    return _with_typed("WITH typed AS ({typed}) SELECT * FROM (" + " UNION ALL ".join(parts)
                       + ") WHERE null_count > 0")


NULL_COUNTS_SQL = _null_counts_sql()

RAW_AUDIT_SNAPSHOT_SQL = "SELECT * FROM sales_raw"

SALES_CSV_ROUNDTRIP_SQL = "SELECT * FROM sales_raw"


def _schema_audit_sql() -> str:
    from parcelframe.schema import RAW_COLUMNS
    parts = []
    for i, c in enumerate(RAW_COLUMNS):
        parts.append(f"""SELECT '{c}' AS column_name, 'string' AS data_type, count(DISTINCT {c}) AS distinct_values,
       count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT {c} AS v FROM sales_raw WHERE {c} IS NOT NULL
                                        ORDER BY v LIMIT 2)) AS samples
FROM sales_raw""")
    return "\nUNION ALL\n".join(parts)


SCHEMA_AUDIT_SQL = _schema_audit_sql()


def _describe_sql() -> str:
    from parcelframe.schema import DOUBLE_COLUMNS, LONG_COLUMNS, TEXT_COLUMNS, TYPED_COLUMNS
    parts = []
    for c in TYPED_COLUMNS:
        if c in LONG_COLUMNS + DOUBLE_COLUMNS:
            v = f"CAST({c} AS DOUBLE)"
            parts.append(f"""SELECT '{c}' AS column_name, 'numeric' AS kind, count({c}) AS count, avg({v}) AS mean,
       stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50,
       quantile_cont({v}, 0.75) AS q75, max({v}) AS max, NULL::BIGINT AS distinct, NULL::VARCHAR AS top,
       NULL::BIGINT AS top_freq FROM typed""")
        elif c in TEXT_COLUMNS:
            parts.append(f"""SELECT '{c}', 'text', (SELECT count({c}) FROM typed), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       (SELECT count(DISTINCT {c}) FROM typed), v, n
FROM (SELECT {c} AS v, count(*) AS n FROM typed WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)""")
    return _with_typed("WITH typed AS ({typed}) " + "\nUNION ALL\n".join(parts))


DESCRIBE_COLUMNS_SQL = _describe_sql()
