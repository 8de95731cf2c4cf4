"""The exploratory job: every table behind the exploratory charts, from the market rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelframe.operators import explore, inference, kpis
from parcelframe.plans import inputs
from parcelframe.plans.outputs import write_all
from parcelframe.session import run_folder
from parcelframe.sources.files import write_parquet


def eda_tables(market: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    nbhd_map = kpis.market_map(market)
    matrix = inference.spearman_matrix(market)
    return {
        "central_tendency": explore.central_tendency(market),
        "spread_stats": explore.spread_stats(market),
        "distribution_shape": explore.distribution_shape(market),
        "log_outlier_report": explore.log_outlier_report(market),
        "histograms": explore.histograms(market),
        "unit_count_summary": explore.unit_count_summary(market),
        "value_counts_top": explore.value_counts_top(market),
        "spearman_matrix": matrix,
        "price_correlations": inference.price_correlations(matrix),
        "loglog_correlation": inference.loglog_correlation(market),
        "age_bin_medians": explore.age_bin_medians(market),
        "box_stats": explore.box_stats(market),
        "borough_class_crosstab": explore.borough_class_crosstab(market),
        "tax_class_shares": explore.tax_class_shares(market),
        "class_unit_price": explore.class_unit_price(market, catalog),
        "monthly_volume_pivot": explore.monthly_volume_pivot(market),
        "monthly_borough_trend": explore.monthly_borough_trend(market),
        "neighborhood_market_map": nbhd_map,
        "top_neighborhoods_per_borough": explore.top_neighborhoods_per_borough(nbhd_map),
        "borough_level_order": explore.borough_level_order(market),
        "borough_breakdown": kpis.borough_breakdown(market),
    }


def run_eda(spark: SparkSession, analysis: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write every exploratory table below ``out_dir``; return an index of (table, rows).

    The market rows are written once and every table reads that copy.
    """
    from pyspark.sql import functions as F
    write_parquet(analysis.where(F.col("is_market_sale")), f"{out_dir}/_market")
    market = spark.read.parquet(f"{out_dir}/_market")
    tables = eda_tables(market, catalog)
    write_all(spark, {name: (lambda t=table, n=name: write_parquet(t, f"{out_dir}/{n}"))
               for name, table in tables.items()})
    index = [(name, spark.read.parquet(f"{out_dir}/{name}").count()) for name in tables]
    return spark.createDataFrame(index, "table string, rows bigint")


def eda_report_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_eda(spark, inputs.analysis(spark, folder), inputs.catalog(spark, folder), run_folder(spark, "eda"))


def _market_query(builder):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return builder(inputs.market(spark, folder))
    query.__doc__ = builder.__doc__
    query.__name__ = builder.__name__
    return query


central_tendency = _market_query(explore.central_tendency)
spread_stats = _market_query(explore.spread_stats)
distribution_shape = _market_query(explore.distribution_shape)
log_outlier_report = _market_query(explore.log_outlier_report)
histograms = _market_query(explore.histograms)
unit_count_summary = _market_query(explore.unit_count_summary)
value_counts_top = _market_query(explore.value_counts_top)
spearman_matrix = _market_query(inference.spearman_matrix)
loglog_correlation = _market_query(inference.loglog_correlation)
age_bin_medians = _market_query(explore.age_bin_medians)
box_stats = _market_query(explore.box_stats)
borough_class_crosstab = _market_query(explore.borough_class_crosstab)
tax_class_shares = _market_query(explore.tax_class_shares)
monthly_volume_pivot = _market_query(explore.monthly_volume_pivot)
monthly_borough_trend = _market_query(explore.monthly_borough_trend)
borough_level_order = _market_query(explore.borough_level_order)


def price_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return inference.price_correlations(inference.target_correlations(inputs.market(spark, folder)))


def class_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return explore.class_unit_price(inputs.market(spark, folder), inputs.catalog(spark, folder))


def top_neighborhoods_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_neighborhoods_per_borough(kpis.market_map(inputs.market(spark, folder)))


def _with_analysis(sql: str) -> str:
    from parcelframe.plans.inputs import ANALYSIS_CTE
    return sql.replace("{analysis}", ANALYSIS_CTE)


MONTHLY_VOLUME_PIVOT_SQL = _with_analysis("""WITH {analysis},
b AS (SELECT * FROM (VALUES ('Staten Island', 1), ('Bronx', 2), ('Queens', 3), ('Brooklyn', 4), ('Manhattan', 5))
      AS t(borough_name, pos)),
c AS (SELECT borough_name, month(sale_date) AS m, count(*) AS n FROM market
      WHERE borough_name IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT b.borough_name,
""" + ",\n".join(f"  max(CASE WHEN m = {m} THEN n END) AS m{m:02d}" for m in range(1, 13)) + """
FROM b LEFT JOIN c ON b.borough_name = c.borough_name GROUP BY b.borough_name""")

LOG_OUTLIER_REPORT_SQL = _with_analysis("""WITH {analysis},
q AS (SELECT quantile_cont(log10_sale_price, 0.25) AS q1, quantile_cont(log10_sale_price, 0.75) AS q3 FROM market),
f AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT q1, q3, iqr, lower, upper, pow(10, lower) AS lower_usd, pow(10, upper) AS upper_usd,
       count(*) FILTER (WHERE log10_sale_price < lower OR log10_sale_price > upper) AS outliers,
       (count(*) FILTER (WHERE log10_sale_price < lower OR log10_sale_price > upper)) / count(*) AS outlier_share
FROM market, f WHERE log10_sale_price IS NOT NULL GROUP BY ALL""")

TAX_CLASS_SHARES_SQL = _with_analysis("""WITH {analysis},
c AS (SELECT borough_name, tax_class_at_present AS tax_class, count(*) AS rows FROM market
      WHERE borough_name IS NOT NULL AND tax_class_at_present IS NOT NULL GROUP BY ALL),
g AS (SELECT DISTINCT b.borough_name, t.tax_class FROM c b, c t)
SELECT g.borough_name, g.tax_class, COALESCE(c.rows, 0) AS rows,
       COALESCE(c.rows, 0) / sum(COALESCE(c.rows, 0)) OVER (PARTITION BY g.borough_name) AS share
FROM g LEFT JOIN c ON g.borough_name = c.borough_name AND g.tax_class = c.tax_class""")

_MEASURES_UNPIVOT = """long AS (
  SELECT * FROM (SELECT sale_price, gross_square_feet, land_square_feet, building_age, price_per_sqft FROM market)
  UNPIVOT (value FOR measure IN (sale_price, gross_square_feet, land_square_feet, building_age, price_per_sqft))),
names AS (SELECT * FROM (VALUES ('sale_price', 1), ('gross_square_feet', 2), ('land_square_feet', 3),
                                ('building_age', 4), ('price_per_sqft', 5)) AS t(measure, pos))"""

CENTRAL_TENDENCY_SQL = _with_analysis("""WITH {analysis}, """ + _MEASURES_UNPIVOT + """,
c AS (SELECT measure, value, count(*) AS n FROM long GROUP BY ALL),
mo AS (SELECT measure, min(value) AS mode FROM c
       WHERE (measure, n) IN (SELECT (measure, max(n)) FROM c GROUP BY measure) GROUP BY measure),
s AS (SELECT measure, avg(value) AS mean, median(value) AS median FROM long GROUP BY measure)
SELECT names.measure, round_even(mean * 100, 0) / 100 AS mean, round_even(median * 100, 0) / 100 AS median,
       round_even(mode * 100, 0) / 100 AS mode, round_even(mean / median * 100, 0) / 100 AS mean_median_ratio
FROM names LEFT JOIN s ON names.measure = s.measure LEFT JOIN mo ON names.measure = mo.measure""")

SPREAD_STATS_SQL = _with_analysis("""WITH {analysis}, """ + _MEASURES_UNPIVOT + """,
s AS (SELECT measure, min(value) AS mn, max(value) AS mx, stddev_samp(value) AS sd,
             quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
             quantile_cont(value, 0.99) / greatest(quantile_cont(value, 0.01), 1) AS tail
      FROM long GROUP BY measure)
SELECT names.measure, round_even(mn * 100, 0) / 100 AS min, round_even(mx * 100, 0) / 100 AS max,
       round_even((mx - mn) * 100, 0) / 100 AS value_range, round_even(sd * 100, 0) / 100 AS std,
       round_even(iqr * 100, 0) / 100 AS iqr, round_even(tail * 10, 0) / 10 AS p99_p1
FROM names LEFT JOIN s ON names.measure = s.measure""")

DISTRIBUTION_SHAPE_SQL = _with_analysis("""WITH {analysis}, """ + _MEASURES_UNPIVOT + """,
s AS (SELECT measure, count(*) AS n, var_pop(value) AS v, skewness(value) AS sk, kurtosis(value) AS ku,
             skewness(log10(greatest(value, 1e-6))) AS lsk, var_pop(log10(greatest(value, 1e-6))) AS lv
      FROM long GROUP BY measure),
t AS (SELECT measure,
        CASE WHEN n < 3 THEN NULL WHEN v <= 0 THEN 0.0 ELSE sk END AS skew,
        CASE WHEN n < 4 THEN NULL WHEN v <= 0 THEN 0.0 ELSE ku END AS kurt,
        CASE WHEN n < 3 THEN NULL WHEN lv <= 0 THEN 0.0 ELSE lsk END AS lskew
      FROM s)
SELECT names.measure, round_even(skew * 1000, 0) / 1000 AS skewness, round_even(kurt * 1000, 0) / 1000 AS kurtosis,
       round_even(lskew * 1000, 0) / 1000 AS log10_skew,
       CASE WHEN skew > 2 THEN 'extremely right-skewed' WHEN skew > 1 THEN 'strongly right-skewed'
            WHEN skew > 0.5 THEN 'moderately right-skewed' WHEN skew < -1 THEN 'strongly left-skewed'
            WHEN skew < -0.5 THEN 'moderately left-skewed' ELSE 'approximately symmetric' END AS label
FROM names LEFT JOIN t ON names.measure = t.measure""")

UNIT_COUNT_SUMMARY_SQL = _with_analysis("""WITH {analysis},
long AS (SELECT * FROM (SELECT CAST(residential_units AS DOUBLE) AS residential_units,
                               CAST(commercial_units AS DOUBLE) AS commercial_units,
                               CAST(total_units AS DOUBLE) AS total_units FROM market)
         UNPIVOT (value FOR column_name IN (residential_units, commercial_units, total_units)))
SELECT column_name, round_even(avg(value) * 100, 0) / 100 AS mean, round_even(median(value) * 100, 0) / 100 AS median,
       round_even(stddev_samp(value) * 100, 0) / 100 AS std, round_even(min(value) * 100, 0) / 100 AS min,
       round_even(max(value) * 100, 0) / 100 AS max
FROM long GROUP BY column_name""")

MONTHLY_BOROUGH_TREND_SQL = _with_analysis("""WITH {analysis}
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS period, borough_name, count(*) AS rows,
       median(sale_price) AS median_price
FROM market WHERE sale_date IS NOT NULL AND borough_name IS NOT NULL GROUP BY ALL""")

_MARKET_MAP = """map AS (
  SELECT * FROM (
    SELECT borough_name, neighborhood, count(*) AS sales, median(sale_price) AS median_price,
           median(price_per_sqft) AS median_price_per_sqft
    FROM market WHERE sale_price IS NOT NULL AND price_per_sqft IS NOT NULL AND borough_name IS NOT NULL
                  AND neighborhood IS NOT NULL GROUP BY ALL)
  WHERE sales >= 50 AND median_price_per_sqft BETWEEN 50 AND 3000)"""

TOP_NEIGHBORHOODS_PER_BOROUGH_SQL = _with_analysis("""WITH {analysis}, """ + _MARKET_MAP + """
SELECT borough_name, CAST(rank AS INTEGER) AS rank, neighborhood, sales, median_price, median_price_per_sqft
FROM (SELECT *, row_number() OVER (PARTITION BY borough_name ORDER BY median_price DESC, neighborhood) AS rank
      FROM map) WHERE rank <= 2""")

BOROUGH_LEVEL_ORDER_SQL = _with_analysis("""WITH {analysis},
names AS (SELECT * FROM (VALUES ('Staten Island', 1), ('Bronx', 2), ('Queens', 3), ('Brooklyn', 4), ('Manhattan', 5))
          AS t(borough_name, fixed_position)),
p AS (SELECT quantile_cont(price_per_sqft, 0.99) AS p99 FROM market),
s AS (SELECT borough_name, count(*) AS rows, median(log10_sale_price) AS median_log_price,
             median(CASE WHEN price_per_sqft BETWEEN 20 AND p99 THEN price_per_sqft END) AS median_ppsf
      FROM market, p WHERE borough_name IS NOT NULL GROUP BY borough_name)
SELECT names.borough_name, CAST(fixed_position AS INTEGER) AS fixed_position, COALESCE(rows, 0) AS rows,
       median_log_price, median_ppsf,
       CAST(row_number() OVER (ORDER BY median_ppsf ASC NULLS LAST, names.borough_name) AS INTEGER) AS ppsf_position
FROM names LEFT JOIN s ON names.borough_name = s.borough_name""")

BOROUGH_CLASS_CROSSTAB_SQL = _with_analysis("""WITH {analysis},
top AS (SELECT building_class_category, substr(building_class_category, 1, 22) AS class_label FROM (
          SELECT building_class_category, count(*) AS n FROM market WHERE building_class_category IS NOT NULL
          GROUP BY 1 ORDER BY n DESC, building_class_category LIMIT 5)),
names AS (SELECT * FROM (VALUES ('Staten Island'), ('Bronx'), ('Queens'), ('Brooklyn'), ('Manhattan')) AS t(borough_name)),
grid AS (SELECT DISTINCT borough_name, class_label FROM names, top),
c AS (SELECT borough_name, class_label, count(*) AS rows FROM market JOIN top USING (building_class_category)
      GROUP BY ALL)
SELECT grid.borough_name, grid.class_label, COALESCE(c.rows, 0) AS rows
FROM grid LEFT JOIN c ON grid.borough_name = c.borough_name AND grid.class_label = c.class_label""")

CLASS_UNIT_PRICE_SQL = _with_analysis("""WITH {analysis},
top AS (SELECT building_class_category FROM market WHERE building_class_category IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, building_class_category LIMIT 3),
sub AS (SELECT * FROM market WHERE building_class_category IN (SELECT * FROM top) AND price_per_sqft IS NOT NULL),
p AS (SELECT quantile_cont(price_per_sqft, 0.99) AS p99 FROM sub),
k AS (SELECT sub.*, COALESCE(c.short_label, substr(building_class_category, 1, 15)) AS label
      FROM sub CROSS JOIN p LEFT JOIN class_catalog c
        ON c.category = regexp_replace(building_class_category, '^\\s+|\\s+$', '', 'g')
      WHERE price_per_sqft BETWEEN 20 AND p99)
SELECT borough_name, label, count(*) AS rows, median(price_per_sqft) AS median_ppsf
FROM k WHERE borough_name IS NOT NULL GROUP BY ALL""")

AGE_BIN_MEDIANS_SQL = _with_analysis("""WITH {analysis},
b AS (SELECT *, ceil(building_age / 20) * 20 - 20 AS bin_lo FROM market
      WHERE building_age IS NOT NULL AND sale_price IS NOT NULL AND borough_name IS NOT NULL
        AND building_age > 0 AND building_age <= 160)
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS borough_name, CAST(bin_lo AS DOUBLE) AS bin_lo,
       CAST(bin_lo + 20 AS DOUBLE) AS bin_hi, CAST(bin_lo + 10 AS DOUBLE) AS bin_mid, count(*) AS rows,
       median(sale_price) AS median_price
FROM b GROUP BY bin_lo
UNION ALL
SELECT 'borough', borough_name, CAST(bin_lo AS DOUBLE), CAST(bin_lo + 20 AS DOUBLE), CAST(bin_lo + 10 AS DOUBLE),
       count(*), median(sale_price)
FROM b GROUP BY borough_name, bin_lo""")

VALUE_COUNTS_TOP_SQL = _with_analysis("""WITH {analysis},
long AS (
  SELECT 'borough_name' AS column_name, borough_name AS value, NULL::BIGINT AS num FROM market
  UNION ALL SELECT 'building_class_category', regexp_replace(building_class_category, '^\\s+|\\s+$', '', 'g'), NULL
            FROM market
  UNION ALL SELECT 'tax_class_at_present', tax_class_at_present, NULL FROM market
  UNION ALL SELECT 'residential_units', CAST(residential_units AS VARCHAR), residential_units FROM market
  UNION ALL SELECT 'commercial_units', CAST(commercial_units AS VARCHAR), commercial_units FROM market
  UNION ALL SELECT 'total_units', CAST(total_units AS VARCHAR), total_units FROM market),
c AS (SELECT column_name, value, num, count(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, num NULLS LAST, value) AS rank,
             count(*) OVER (PARTITION BY column_name) AS distinct_values FROM c),
t AS (SELECT count(*) AS total FROM market)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows, round_even(rows / total * 100 * 10, 0) / 10 AS pct,
       distinct_values AS distinct
FROM r, t WHERE rank <= 8""")


def _spearman_sql() -> str:
    from parcelframe.operators.inference import SPEARMAN_COLUMNS
    parts = []
    for a in SPEARMAN_COLUMNS:
        for b in SPEARMAN_COLUMNS:
            parts.append(f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS rows,
       CASE WHEN count(*) >= 2 AND stddev_samp(ra) > 0 AND stddev_samp(rb) > 0 THEN corr(ra, rb) END AS rho
FROM (SELECT rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2.0 AS rb
      FROM market WHERE {a} IS NOT NULL AND {b} IS NOT NULL)""")
    return "spearman AS (" + "\nUNION ALL\n".join(parts) + ")"


SPEARMAN_MATRIX_SQL = _with_analysis("WITH {analysis}, " + _spearman_sql() + " SELECT * FROM spearman")

PRICE_CORRELATIONS_SQL = _with_analysis("WITH {analysis}, " + _spearman_sql() + """
SELECT col_b AS column_name, round_even(rho * 1000, 0) / 1000 AS rho,
       CAST(row_number() OVER (ORDER BY rho DESC NULLS LAST, col_b) AS INTEGER) AS rank
FROM spearman WHERE col_a = 'sale_price' AND col_b <> 'sale_price'""")

LOGLOG_CORRELATION_SQL = _with_analysis("""WITH {analysis},
k AS (SELECT gross_square_feet AS g, sale_price AS p FROM market WHERE gross_square_feet > 100 AND sale_price > 10000),
r AS (SELECT g, p, rank() OVER (ORDER BY g) + (count(*) OVER (PARTITION BY g) - 1) / 2.0 AS rg,
             rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS rp FROM k)
SELECT count(*) AS rows,
       CASE WHEN count(*) >= 2 AND stddev_samp(log10(g)) > 0 AND stddev_samp(log10(p)) > 0
            THEN corr(log10(g), log10(p)) END AS pearson_log,
       CASE WHEN count(*) >= 2 AND stddev_samp(rg) > 0 AND stddev_samp(rp) > 0 THEN corr(rg, rp) END AS spearman_raw
FROM r""")

BOX_STATS_SQL = _with_analysis("""WITH {analysis},
p AS (SELECT quantile_cont(price_per_sqft, 0.99) AS p99 FROM market),
top6 AS (SELECT building_class_category FROM market WHERE building_class_category IS NOT NULL GROUP BY 1
         ORDER BY count(*) DESC, building_class_category LIMIT 6),
long AS (
  SELECT 'log_price_by_borough' AS series, borough_name AS grp, log10_sale_price AS v FROM market
  UNION ALL
  SELECT 'ppsf_by_borough', borough_name, price_per_sqft FROM market, p WHERE price_per_sqft BETWEEN 20 AND p99
  UNION ALL
  SELECT 'log_price_by_class', substr(building_class_category, 1, 30), log10_sale_price FROM market
  WHERE building_class_category IN (SELECT * FROM top6)),
l AS (SELECT * FROM long WHERE grp IS NOT NULL AND v IS NOT NULL),
q AS (SELECT series, grp, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY ALL)
SELECT q.series, q.grp, n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
FROM q JOIN l ON q.series = l.series AND q.grp = l.grp GROUP BY q.series, q.grp, n, q1, median, q3""")

HISTOGRAMS_SQL = _with_analysis("""WITH {analysis},
p AS (SELECT quantile_cont(price_per_sqft, 0.99) AS ppsf99, quantile_cont(sale_price, 0.99) AS price99 FROM market),
long AS (
  SELECT 'log_price' AS series, log10_sale_price AS x FROM market
  UNION ALL SELECT 'log_gross', CASE WHEN gross_square_feet > 100 THEN log10(gross_square_feet) END FROM market
  UNION ALL SELECT 'age', CASE WHEN building_age >= 0 AND building_age <= 200 THEN building_age END FROM market
  UNION ALL SELECT 'log_ppsf', CASE WHEN price_per_sqft > 10 AND price_per_sqft < ppsf99 THEN log10(price_per_sqft) END
            FROM market, p
  UNION ALL SELECT 'capped_price', CASE WHEN sale_price > price99 THEN price99 ELSE sale_price END FROM market, p
  UNION ALL SELECT 'residential_units', CAST(CASE WHEN residential_units > 20 THEN 20 ELSE residential_units END
                                             AS DOUBLE) FROM market),
l AS (SELECT * FROM long WHERE x IS NOT NULL),
conf AS (SELECT * FROM (VALUES ('log_price', 60, NULL, NULL), ('log_gross', 60, NULL, NULL), ('age', 50, NULL, NULL),
                               ('log_ppsf', 60, NULL, NULL), ('capped_price', 60, NULL, NULL),
                               ('residential_units', 21, -0.5, 20.5)) AS t(series, bins, flo, fhi)),
st AS (SELECT series, min(x) AS mn, max(x) AS mx, median(x) AS median FROM l GROUP BY series),
r AS (SELECT conf.series, bins, median,
             COALESCE(CAST(flo AS DOUBLE), CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) AS lo,
             COALESCE(CAST(fhi AS DOUBLE), CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END) AS hi
      FROM conf LEFT JOIN st ON conf.series = st.series),
c AS (SELECT l.series, least(CAST(floor((x - lo) / ((hi - lo) / bins)) AS INTEGER) + 1, bins) AS bin, count(*) AS n
      FROM l JOIN r ON l.series = r.series WHERE x >= lo AND x <= hi GROUP BY ALL),
g AS (SELECT r.*, CAST(b AS INTEGER) AS bin FROM r, generate_series(1, bins) AS t(b) WHERE lo IS NOT NULL)
SELECT g.series, g.bin, lo + (g.bin - 1) * ((hi - lo) / bins) AS bin_lo,
       CASE WHEN g.bin = bins THEN hi ELSE lo + g.bin * ((hi - lo) / bins) END AS bin_hi,
       COALESCE(c.n, 0) AS count, median
FROM g LEFT JOIN c ON g.series = c.series AND g.bin = c.bin""")
