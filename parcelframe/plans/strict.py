"""The main batch job: raw sales to a strictly cleaned, de-duplicated, enriched table.

Order matters: blank tax classes go first, so
imputation medians are taken over all remaining prices; the area trim bounds
are taken after the price and area filters but before duplicates are
removed; duplicates are only visible once the export index is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.text import strip
from parcelframe.operators import kpis
from parcelframe.operators.cleaning import (drop_blank, drop_duplicates, drop_missing, filter_min,
                                            filter_positive, impute_group_median, trim_percentile,
                                            typed_sales)
from parcelframe.operators.cube import FILTERS, filter_cube, filter_values
from parcelframe.operators.features import sale_features
from parcelframe.operators.quantiles import scalar_quantiles
from parcelframe.plans import inputs
from parcelframe.plans.outputs import write_all
from parcelframe.session import run_folder
from parcelframe.sources.files import read_raw_csv, read_sales_raw, write_csv, write_parquet

PRICE_FLOOR = 10_000
AREA = "gross_square_feet"


def priced_and_sized(df: DataFrame) -> DataFrame:
    """Steps 3-5: price floor, missing and zero area."""
    return filter_positive(drop_missing(filter_min(df, "sale_price", PRICE_FLOOR), [AREA, "land_square_feet"]), AREA)


def through_zero_area(typed: DataFrame) -> DataFrame:
    """Steps 1-5: blank tax class, year imputation, price floor, missing and zero area."""
    return priced_and_sized(impute_group_median(drop_blank(typed, "tax_class_at_present"), "year_built", "borough"))


def area_rows(typed: DataFrame) -> DataFrame:
    """The rows of steps 1-5 for area bounds: imputed years don't change them, so years are not imputed again."""
    return priced_and_sized(drop_blank(typed, "tax_class_at_present"))


def clean_strict(typed: DataFrame) -> DataFrame:
    """All eight steps: the strict table, 26 columns, one row per distinct surviving sale."""
    out = trim_percentile(through_zero_area(typed), AREA, 0.01, 0.99, area_rows(typed))
    return sale_features(drop_duplicates(out))


def cleaning_funnel(typed: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Rows left and removed by each strict step, with the figures each step logs.

    Steps 0-6 are cumulative predicates counted in one aggregation over the
    typed rows (imputation changes no row count); step 7 is a distinct count
    of the trimmed rows, or the row count of ``cleaned`` when the job has
    already written the strict table.  Trim bounds come from the step-5 rows.
    """
    tax = strip("tax_class_at_present")
    k1 = tax.isNotNull() & ~tax.isin("", "nan")
    price = F.col("sale_price")
    k3 = k1 & (price >= PRICE_FLOOR)
    k4 = k3 & F.col(AREA).isNotNull() & F.col("land_square_feet").isNotNull()
    k5 = k4 & (F.col(AREA) > 0)
    step5 = typed.where(k5)
    bounds = scalar_quantiles(step5, {"lower": (AREA, 0.01), "upper": (AREA, 0.99)})
    k6 = k5 & F.col(AREA).between(F.col("lower"), F.col("upper"))
    counts = typed.crossJoin(F.broadcast(bounds)).agg(
        F.count(F.lit(1)).alias("r0"), F.count_if(k1).alias("r1"), F.count_if(k3).alias("r3"),
        F.count_if(k4).alias("r4"), F.count_if(k5).alias("r5"), F.count_if(k6).alias("r6"),
        F.count_if(k1 & (F.col("year_built") == 0)).alias("zero_years"),
        F.count_if(k1 & (price == 0)).alias("zero_prices"),
        F.count_if(k1 & price.isNull()).alias("null_prices"),
        F.count_if(k1 & (price < PRICE_FLOOR)).alias("low_prices"),
        F.count_if(k3 & F.col(AREA).isNull()).alias("null_gross"),
        F.count_if(k3 & F.col("land_square_feet").isNull()).alias("null_land"),
        F.first("lower").alias("lower"), F.first("upper").alias("upper"))
    final = cleaned if cleaned is not None else drop_duplicates(
        trim_percentile(through_zero_area(typed), AREA, 0.01, 0.99, area_rows(typed)))
    distinct_rows = final.agg(F.count(F.lit(1)).alias("r7"))
    row = counts.crossJoin(distinct_rows)

    def detail(**figures):
        if not figures:
            return F.create_map().cast("map<string,double>")
        items = []
        for name, col in figures.items():
            items += [F.lit(name), F.col(col).cast("double")]
        return F.create_map(*items)

    steps = [
        (0, "load", "r0", None, detail()),
        (1, "blank_tax_class", "r1", "r0", detail()),
        (2, "impute_year_built", "r1", None, detail(zero_years="zero_years")),
        (3, "price_floor", "r3", "r1", detail(zero_prices="zero_prices", null_prices="null_prices",
                                             low_prices="low_prices")),
        (4, "missing_area", "r4", "r3", detail(null_gross="null_gross", null_land="null_land")),
        (5, "zero_area", "r5", "r4", detail()),
        (6, "area_trim", "r6", "r5", detail(lower="lower", upper="upper")),
        (7, "duplicates", "r7", "r6", detail()),
    ]
    structs = [F.struct(F.lit(i).cast("int").alias("step"), F.lit(name).alias("name"),
                        F.col(left).cast("bigint").alias("rows_left"),
                        (F.col(prev) - F.col(left) if prev else F.lit(0)).cast("bigint").alias("rows_removed"),
                        d.alias("detail"))
               for i, name, left, prev, d in steps]
    return row.select(F.inline(F.array(*structs)))


@dataclass
class StrictRun:
    cleaned: DataFrame
    funnel: DataFrame
    summary: DataFrame
    out_dir: str


def run_strict_job(spark: SparkSession, raw_path: str, out_dir: str, fmt: str = "parquet") -> StrictRun:
    """Run the strict job end to end and write every output below ``out_dir``.

    The cleaned table is computed once and written as Parquet, which cuts the
    lineage: the CSV copy, the three KPI tables, the extract, the funnel and
    the summary all read the written table, and a lost executor recomputes
    from it rather than from the raw file.  KPI tables are small (one row
    per group) and are written as single CSV files.
    """
    raw = read_raw_csv(spark, raw_path) if fmt == "csv" else read_sales_raw(spark, raw_path)
    write_parquet(typed_sales(inputs.spread(raw)), f"{out_dir}/typed")
    typed = spark.read.parquet(f"{out_dir}/typed")
    write_parquet(clean_strict(typed), f"{out_dir}/cleaned")
    cleaned = spark.read.parquet(f"{out_dir}/cleaned")
    write_all(spark, {
        "cleaned_csv": lambda: write_csv(cleaned, f"{out_dir}/cleaned_csv"),
        "kpi_borough": lambda: write_csv(kpis.kpi_borough(cleaned).coalesce(1), f"{out_dir}/kpi_borough"),
        "kpi_neighborhood": lambda: write_csv(kpis.kpi_neighborhood(cleaned).coalesce(1),
                                              f"{out_dir}/kpi_neighborhood"),
        "kpi_monthly": lambda: write_csv(kpis.kpi_monthly(cleaned).coalesce(1), f"{out_dir}/kpi_monthly"),
        "extract": lambda: write_csv(kpis.strict_dashboard_extract(cleaned), f"{out_dir}/dashboard_extract"),
        "funnel": lambda: write_parquet(cleaning_funnel(typed, cleaned).coalesce(1), f"{out_dir}/cleaning_funnel"),
        "summary": lambda: write_parquet(kpis.strict_run_summary(cleaned).coalesce(1), f"{out_dir}/run_summary"),
    })
    return StrictRun(cleaned, spark.read.parquet(f"{out_dir}/cleaning_funnel"),
                     spark.read.parquet(f"{out_dir}/run_summary"), out_dir)


# Query functions: (spark, folder) -> DataFrame.

def strict_table(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.strict(spark, folder)


def strict_clean_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole strict job into a fresh run folder; return the written cleaned table."""
    from parcelframe.sources.files import table_path
    return run_strict_job(spark, table_path(folder, "sales_raw"), run_folder(spark, "strict")).cleaned


def kpi_borough(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_borough(strict_table(spark, folder))


def kpi_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_neighborhood(strict_table(spark, folder))


def kpi_neighborhood_approx(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_neighborhood_approx(strict_table(spark, folder))


def kpi_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_monthly(strict_table(spark, folder))


def strict_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.strict_run_summary(strict_table(spark, folder))


def borough_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.borough_breakdown(strict_table(spark, folder))


def borough_breakdown_market(spark: SparkSession, folder: str) -> DataFrame:
    """The same breakdown over the market rows of the analysis table."""
    return kpis.borough_breakdown(inputs.market(spark, folder))


def dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.dashboard_totals(strict_table(spark, folder), inputs.catalog(spark, folder))


def dashboard_filter_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Figures for every combination of the dashboard's five filters."""
    return filter_cube(filter_values(strict_table(spark, folder), inputs.catalog(spark, folder)))


def strict_dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.strict_dashboard_extract(strict_table(spark, folder))


def cleaning_funnel_query(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_funnel(inputs.typed(spark, folder))


def _strict_sql() -> str:
    from parcelframe.plans.inputs import TYPED_SALES_SQL
    return f"""typed AS ({TYPED_SALES_SQL}),
s1 AS (SELECT * REPLACE (regexp_replace(tax_class_at_present, '^\\s+|\\s+$', '', 'g') AS tax_class_at_present)
       FROM typed),
s1f AS (SELECT * FROM s1 WHERE tax_class_at_present IS NOT NULL AND tax_class_at_present NOT IN ('', 'nan')),
med AS (SELECT borough, median(year_built) AS m FROM s1f
        WHERE borough IS NOT NULL AND year_built IS NOT NULL AND year_built <> 0 GROUP BY borough),
s2 AS (SELECT s1f.* REPLACE (CASE WHEN year_built IS NOT NULL AND year_built <> 0 THEN year_built ELSE med.m END
                             AS year_built)
       FROM s1f LEFT JOIN med ON s1f.borough = med.borough),
s5 AS (SELECT * FROM s2 WHERE sale_price >= 10000 AND gross_square_feet IS NOT NULL
                          AND land_square_feet IS NOT NULL AND gross_square_feet > 0),
b AS (SELECT quantile_cont(gross_square_feet, 0.01) AS lo, quantile_cont(gross_square_feet, 0.99) AS hi FROM s5),
s7 AS (SELECT DISTINCT s5.* FROM s5, b WHERE gross_square_feet BETWEEN lo AND hi),
strict AS (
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
  FROM s7)"""


KPI_BOROUGH_SQL = f"""WITH {_strict_sql()},
overall AS (SELECT median(sale_price) AS mp FROM strict),
g AS (
  SELECT borough_name,
         round_even(median(sale_price) * 100, 0) / 100 AS median_sale_price,
         round_even(avg(sale_price) * 100, 0) / 100 AS mean_sale_price,
         round_even(median(price_per_sqft) * 100, 0) / 100 AS median_price_per_sqft,
         count(sale_price) AS transaction_volume,
         round_even(median(gross_square_feet) * 100, 0) / 100 AS avg_gross_sqft,
         round_even(avg(building_age) * 100, 0) / 100 AS avg_building_age,
         round_even(COALESCE(sum(sale_price), 0) * 100, 0) / 100 AS total_sales_value
  FROM strict WHERE borough_name IS NOT NULL GROUP BY borough_name)
SELECT g.*, round_even(median_sale_price / mp * 1000, 0) / 1000 AS affordability_index FROM g, overall"""

KPI_MONTHLY_SQL = f"""WITH {_strict_sql()}
SELECT sale_year, sale_month, round_even(median(sale_price) * 100, 0) / 100 AS median_sale_price,
       count(sale_price) AS transaction_volume,
       round_even(COALESCE(sum(sale_price), 0) * 100, 0) / 100 AS total_sales_value,
       make_date(sale_year, sale_month, 1) AS period
FROM strict WHERE sale_year IS NOT NULL GROUP BY sale_year, sale_month"""

STRICT_ROW_COUNT_SQL = f"WITH {_strict_sql()} SELECT count(*) AS rows FROM strict"

STRICT_CLEAN_RUN_SQL = f"WITH {_strict_sql()} SELECT * FROM strict"

STRICT_DASHBOARD_EXTRACT_SQL = f"WITH {_strict_sql()} SELECT " + ", ".join(kpis.STRICT_EXTRACT_COLUMNS) + \
    " FROM strict"

KPI_NEIGHBORHOOD_SQL = f"""WITH {_strict_sql()},
overall AS (SELECT median(sale_price) AS mp FROM strict),
g AS (
  SELECT borough_name, neighborhood,
         round_even(median(sale_price) * 100, 0) / 100 AS median_sale_price,
         round_even(median(price_per_sqft) * 100, 0) / 100 AS median_price_per_sqft,
         count(sale_price) AS transaction_volume,
         round_even(median(gross_square_feet) * 100, 0) / 100 AS avg_gross_sqft,
         round_even(avg(building_age) * 100, 0) / 100 AS avg_building_age
  FROM strict WHERE borough_name IS NOT NULL AND neighborhood IS NOT NULL GROUP BY ALL)
SELECT g.*, round_even(median_sale_price / mp * 1000, 0) / 1000 AS affordability_index
FROM g, overall WHERE transaction_volume >= 20"""

STRICT_RUN_SUMMARY_SQL = f"""WITH {_strict_sql()}
SELECT count(*) AS total_transactions, count(DISTINCT borough_name) AS boroughs,
       count(DISTINCT neighborhood) AS neighborhoods, CAST(min(sale_date) AS DATE) AS first_sale_date,
       CAST(max(sale_date) AS DATE) AS last_sale_date, median(sale_price) AS median_price,
       median(price_per_sqft) AS median_ppsf, 26 AS columns
FROM strict"""

BOROUGH_BREAKDOWN_SQL = f"""WITH {_strict_sql()}
SELECT borough_name, count(sale_price) AS sales, median(sale_price) AS median_price,
       median(price_per_sqft) AS median_ppsf
FROM strict WHERE borough_name IS NOT NULL GROUP BY borough_name"""

DASHBOARD_TOTALS_SQL = f"""WITH {_strict_sql()},
j AS (
  SELECT strict.*, c.property_group FROM strict LEFT JOIN class_catalog c
    ON c.category = regexp_replace(regexp_replace(building_class_category, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')),
d AS (
  SELECT 'borough' AS dimension, borough_name AS value, sale_price FROM j
  UNION ALL SELECT 'property_group', property_group, sale_price FROM j
  UNION ALL SELECT 'season', sale_season, sale_price FROM j
  UNION ALL SELECT 'price_band', price_category, sale_price FROM j
  UNION ALL SELECT 'quarter', 'Q' || CAST(quarter(sale_date) AS VARCHAR), sale_price FROM j)
SELECT dimension, value, count(*) AS sales, round_even(COALESCE(sum(sale_price), 0) * 100, 0) / 100 AS total_price,
       round_even(avg(sale_price) * 100, 0) / 100 AS mean_price
FROM d WHERE value IS NOT NULL GROUP BY dimension, value"""


# Every selection of filters: a filter that is set must have a value, and null means that it is not set.
DASHBOARD_FILTER_CUBE_SQL = f"""WITH {_strict_sql()},
x AS (
  SELECT borough_name AS borough, c.property_group, sale_season AS season, price_category AS price_band,
         'Q' || CAST(quarter(sale_date) AS VARCHAR) AS quarter, sale_price
  FROM strict LEFT JOIN class_catalog c
    ON c.category = regexp_replace(regexp_replace(building_class_category, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
SELECT {", ".join(FILTERS)}, count(*) AS sales, round_even(sum(sale_price) * 100, 0) / 100 AS total_price,
       round_even(avg(sale_price) * 100, 0) / 100 AS mean_price, round_even(median(sale_price) * 100, 0) / 100 AS median_price
FROM x GROUP BY CUBE ({", ".join(FILTERS)})
HAVING {" AND ".join(f"(grouping({f}) = 1 OR {f} IS NOT NULL)" for f in FILTERS)}"""


def _market_breakdown_sql() -> str:
    from parcelframe.plans.inputs import ANALYSIS_CTE
    return f"""WITH {ANALYSIS_CTE}
SELECT borough_name, count(sale_price) AS sales, median(sale_price) AS median_price,
       median(price_per_sqft) AS median_ppsf
FROM market WHERE borough_name IS NOT NULL GROUP BY borough_name"""


BOROUGH_BREAKDOWN_MARKET_SQL = _market_breakdown_sql()
