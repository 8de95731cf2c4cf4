"""The statistics job: hypothesis tests, price regressions, monthly forecasts and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelframe.operators import forecast, inference, regression, segments
from parcelframe.operators.estimates import price_estimates
from parcelframe.operators.regression import PriceModels
from parcelframe.plans import inputs
from parcelframe.plans.outputs import write_all
from parcelframe.session import run_folder
from parcelframe.sources.files import table_path, write_parquet


def _market_query(builder):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return builder(inputs.market(spark, folder))
    query.__doc__ = builder.__doc__
    query.__name__ = builder.__name__
    return query


anova_borough = _market_query(inference.anova)
kruskal_wallis_tests = _market_query(inference.kruskal_wallis)
mann_whitney_pairs = _market_query(inference.mann_whitney_pairs)
monthly_price_range = _market_query(inference.monthly_price_range)
age_price_correlation = _market_query(inference.age_price_correlation)
partial_correlation = _market_query(inference.partial_correlation)
chi_square_borough_class = _market_query(inference.chi_square)


def _split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows with their split, written once for all regression queries."""
    return inputs.materialized(spark, table_path(folder, "sales_raw"), "model_split",
                               lambda: regression.train_test_split(regression.model_rows(inputs.market(spark, folder))))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return _split_rows(spark, folder).select("block", "lot", "sale_date", "sale_price", "is_test")


def simple_regression(spark: SparkSession, folder: str) -> DataFrame:
    return PriceModels(_split_rows(spark, folder)).simple()


def multiple_regression(spark: SparkSession, folder: str) -> DataFrame:
    return PriceModels(_split_rows(spark, folder)).multiple()


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return PriceModels(_split_rows(spark, folder)).metrics()


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    return PriceModels(_split_rows(spark, folder)).comparison()


def sale_price_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated market prices of all sales of known size, age and borough."""
    return price_estimates(inputs.analysis(spark, folder))


def forecast_baselines(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_baselines(forecast.monthly_series(inputs.market(spark, folder)))


def holt_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.holt_forecast(forecast.monthly_series(inputs.market(spark, folder)))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    series = forecast.monthly_series(inputs.market(spark, folder))
    return forecast.forecast_backtest(forecast.forecast_baselines(series), forecast.holt_forecast(series))


def _segment_table(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    return inputs.materialized(spark, table_path(folder, "sales_raw"), name, build)


def segment_features(spark: SparkSession, folder: str) -> DataFrame:
    return _segment_table(spark, folder, "segment_features", lambda: segments.segment_features(inputs.market(spark, folder)))


def segment_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_matrix(segment_features(spark, folder))


class Segmentation:
    """Segment features written once, k chosen by silhouette, then the final k-means partition."""

    def __init__(self, spark: SparkSession, market: DataFrame, out_dir: str, k: int | None = None):
        write_parquet(segments.segment_features(market), f"{out_dir}/features")
        self.features = spark.read.parquet(f"{out_dir}/features")
        self.matrix = segments.segment_matrix(self.features)
        self.selection = segments.select_k(self.matrix) if k is None else None
        self.k = k if k is not None else segments.chosen_k(self.selection)
        write_parquet(segments.kmeans_segments(self.matrix, self.k), f"{out_dir}/clusters")
        self.clusters = spark.read.parquet(f"{out_dir}/clusters")


def select_k(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and silhouette for each number of clusters; searched once for all queries on segments."""
    return _segment_table(spark, folder, "segment_selection", lambda: segments.select_k(segment_matrix(spark, folder)))


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each neighborhood's cluster; the queries below read the same stored labels."""
    return _segment_table(spark, folder, "segment_labels", lambda: segments.kmeans_segments(
        segment_matrix(spark, folder), segments.chosen_k(select_k(spark, folder))))


def segment_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_silhouette(segment_matrix(spark, folder), kmeans_segments(spark, folder))


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    return segments.cluster_profile(segment_features(spark, folder), kmeans_segments(spark, folder))


def cluster_exemplars(spark: SparkSession, folder: str) -> DataFrame:
    return segments.cluster_exemplars(segment_features(spark, folder), kmeans_segments(spark, folder))


def run_statistics(spark: SparkSession, analysis: DataFrame, out_dir: str) -> DataFrame:
    """Run every test, both models, the forecasts and the segmentation; write each table.

    Returns an index of (table, rows).
    """
    from pyspark.sql import functions as F
    write_parquet(analysis.where(F.col("is_market_sale")), f"{out_dir}/_market")
    market = spark.read.parquet(f"{out_dir}/_market")
    write_parquet(regression.train_test_split(regression.model_rows(market)), f"{out_dir}/_split")
    models = PriceModels(spark.read.parquet(f"{out_dir}/_split"))
    series = forecast.monthly_series(market)
    baselines = forecast.forecast_baselines(series)
    holt = forecast.holt_forecast(series)
    seg = Segmentation(spark, market, f"{out_dir}/segments")
    tables = {
        "anova_borough": inference.anova(market),
        "kruskal_wallis_tests": inference.kruskal_wallis(market),
        "mann_whitney_pairs": inference.mann_whitney_pairs(market),
        "monthly_price_range": inference.monthly_price_range(market),
        "age_price_correlation": inference.age_price_correlation(market),
        "partial_correlation": inference.partial_correlation(market),
        "chi_square_borough_class": inference.chi_square(market),
        "simple_regression": models.simple(),
        "multiple_regression": models.multiple(),
        "regression_metrics": models.metrics(),
        "compare_models": models.comparison(),
        "forecast_baselines": baselines,
        "holt_forecast": holt,
        "forecast_backtest": forecast.forecast_backtest(baselines, holt),
        "select_k": seg.selection,
        "kmeans_segments": seg.clusters,
        "segment_silhouette": segments.segment_silhouette(seg.matrix, seg.clusters),
        "cluster_profile": segments.cluster_profile(seg.features, seg.clusters),
        "cluster_exemplars": segments.cluster_exemplars(seg.features, seg.clusters),
    }
    write_all(spark, {name: (lambda t=table, n=name: write_parquet(t.coalesce(1), f"{out_dir}/{n}"))
               for name, table in tables.items()})
    index = [(name, spark.read.parquet(f"{out_dir}/{name}").count()) for name in tables]
    return spark.createDataFrame(index, "table string, rows bigint")


def inference_models_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_statistics(spark, inputs.analysis(spark, folder), run_folder(spark, "statistics"))


def _with_analysis(sql: str) -> str:
    from parcelframe.plans.inputs import ANALYSIS_CTE
    return sql.replace("{analysis}", ANALYSIS_CTE)


_AGE_ROWS = """rows_ AS (
  SELECT building_age AS x, log10_sale_price AS y, log10(gross_square_feet) AS z FROM market
  WHERE building_age IS NOT NULL AND gross_square_feet IS NOT NULL AND log10_sale_price IS NOT NULL
    AND building_age BETWEEN 0 AND 150 AND gross_square_feet > 100)"""

AGE_PRICE_CORRELATION_SQL = _with_analysis("""WITH {analysis}, """ + _AGE_ROWS + """,
r AS (SELECT x, y,
        rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM rows_)
SELECT count(*) AS rows,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END AS pearson,
       CASE WHEN count(*) >= 2 AND stddev_samp(rx) > 0 AND stddev_samp(ry) > 0 THEN corr(rx, ry) END AS spearman
FROM r""")

PARTIAL_CORRELATION_SQL = _with_analysis("""WITH {analysis}, """ + _AGE_ROWS + """,
c AS (SELECT count(*) AS rows, corr(x, y) AS r_xy, corr(x, z) AS r_xz, corr(y, z) AS r_yz FROM rows_)
SELECT rows, r_xy, r_xz, r_yz,
       CASE WHEN (1 - r_xz * r_xz) * (1 - r_yz * r_yz) > 0
            THEN (r_xy - r_xz * r_yz) / sqrt((1 - r_xz * r_xz) * (1 - r_yz * r_yz)) END AS partial
FROM c""")

MONTHLY_PRICE_RANGE_SQL = _with_analysis("""WITH {analysis},
m AS (SELECT CAST(month(sale_date) AS INTEGER) AS month, median(sale_price) AS med FROM market
      WHERE sale_date IS NOT NULL GROUP BY 1 HAVING median(sale_price) IS NOT NULL)
SELECT CAST(count(*) AS INTEGER) AS months, arg_min(month, (med, month)) AS min_month, min(med) AS min_median,
       arg_max(month, (med, -month)) AS max_month, max(med) AS max_median,
       (max(med) / min(med) - 1) * 100 AS range_pct
FROM m""")

SEGMENT_FEATURES_SQL = _with_analysis("""WITH {analysis}
SELECT * FROM (
  SELECT neighborhood, median(sale_price) AS median_price, median(price_per_sqft) AS median_ppsqft,
         median(gross_square_feet) AS median_sqft, median(building_age) AS median_age, count(*) AS n_sales,
         avg(CASE WHEN COALESCE(residential_units > 2, false) THEN 1.0 ELSE 0.0 END) AS share_multi
  FROM market WHERE neighborhood IS NOT NULL GROUP BY neighborhood)
WHERE median_price IS NOT NULL AND median_ppsqft IS NOT NULL AND median_sqft IS NOT NULL
  AND median_age IS NOT NULL AND share_multi IS NOT NULL AND n_sales >= 50""")

FORECAST_BASELINES_SQL = _with_analysis("""WITH {analysis},
long AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS period, 'all' AS series, sale_price FROM market
  WHERE sale_date >= DATE '2016-09-01' AND sale_date < DATE '2017-09-01'
  UNION ALL
  SELECT CAST(date_trunc('month', sale_date) AS DATE), borough_name, sale_price FROM market
  WHERE sale_date >= DATE '2016-09-01' AND sale_date < DATE '2017-09-01' AND borough_name IS NOT NULL),
med AS (SELECT series, period, median(sale_price) AS y,
               (year(period) - 2016) * 12 + month(period) - 8 AS t FROM long GROUP BY ALL
        HAVING median(sale_price) IS NOT NULL),
full_ AS (SELECT series FROM med GROUP BY series HAVING count(*) = 12),
s AS (SELECT * FROM med WHERE series IN (SELECT series FROM full_)),
b AS (SELECT series, max(CASE WHEN t = 9 THEN y END) AS last_value, avg(y) AS train_mean FROM s WHERE t <= 9
      GROUP BY series)
SELECT s.series, period, CAST(t - 9 AS INTEGER) AS horizon, y AS actual, last_value, train_mean
FROM s JOIN b USING (series) WHERE t > 9""")

SEGMENT_MATRIX_SQL = SEGMENT_FEATURES_SQL.replace("WITH ", "WITH f0 AS (WITH ", 1) + """),
f AS (SELECT neighborhood, log10(greatest(median_price, 1)) AS a, log10(greatest(median_ppsqft, 1)) AS b,
             log10(greatest(median_sqft, 1)) AS c, median_age AS d, share_multi AS e FROM f0),
s AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(b) AS mb, stddev_pop(b) AS sb, avg(c) AS mc, stddev_pop(c) AS sc,
             avg(d) AS md, stddev_pop(d) AS sd, avg(e) AS me, stddev_pop(e) AS se FROM f)
SELECT neighborhood,
       CASE WHEN sa > 0 THEN (a - ma) / sa ELSE 0.0 END AS z_price,
       CASE WHEN sb > 0 THEN (b - mb) / sb ELSE 0.0 END AS z_ppsqft,
       CASE WHEN sc > 0 THEN (c - mc) / sc ELSE 0.0 END AS z_sqft,
       CASE WHEN sd > 0 THEN (d - md) / sd ELSE 0.0 END AS z_age,
       CASE WHEN se > 0 THEN (e - me) / se ELSE 0.0 END AS z_multi
FROM f, s"""


# Monthly series of the forecasts: 'all' and each borough, 2016-09 to 2017-08, complete series only.
_SERIES_CTE = """long AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS period, 'all' AS series, sale_price FROM market
  WHERE sale_date >= DATE '2016-09-01' AND sale_date < DATE '2017-09-01'
  UNION ALL
  SELECT CAST(date_trunc('month', sale_date) AS DATE), borough_name, sale_price FROM market
  WHERE sale_date >= DATE '2016-09-01' AND sale_date < DATE '2017-09-01' AND borough_name IS NOT NULL),
med AS (SELECT series, period, median(sale_price) AS y,
               (year(period) - 2016) * 12 + month(period) - 8 AS t FROM long GROUP BY ALL
        HAVING median(sale_price) IS NOT NULL),
s AS (SELECT * FROM med WHERE series IN (SELECT series FROM med GROUP BY series HAVING count(*) = 12))"""

# Holt's linear trend by a recursive fold over the nine training months for
# every (alpha, beta) of the 0.05 grid; the lowest one-step squared error wins.
_HOLT_CTE = _SERIES_CTE + """,
grid AS (SELECT CAST(a AS DOUBLE) / 20 AS alpha, CAST(b AS DOUBLE) / 20 AS beta
              FROM range(1, 20) r1(a), range(1, 20) r2(b)),
fit AS (
  SELECT s1.series, alpha, beta, 1 AS t, s1.y AS l, s2.y - s1.y AS b, CAST(0 AS DOUBLE) AS sse
  FROM s s1 JOIN s s2 ON s1.series = s2.series AND s1.t = 1 AND s2.t = 2, grid
  UNION ALL
  SELECT fit.series, alpha, beta, fit.t + 1,
         alpha * s.y + (1 - alpha) * (fit.l + fit.b),
         beta * ((alpha * s.y + (1 - alpha) * (fit.l + fit.b)) - fit.l) + (1 - beta) * fit.b,
         fit.sse + (s.y - (fit.l + fit.b)) * (s.y - (fit.l + fit.b))
  FROM fit JOIN s ON s.series = fit.series AND s.t = fit.t + 1
  WHERE fit.t < 9),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series ORDER BY sse, alpha, beta) AS rn
                 FROM fit WHERE t = 9) WHERE rn = 1),
holt AS (
  SELECT s.series, s.period, CAST(s.t - 9 AS INTEGER) AS horizon, alpha, beta, l + (s.t - 9) * b AS forecast,
         s.y AS actual
  FROM best JOIN s ON s.series = best.series AND s.t > 9)"""

HOLT_FORECAST_SQL = _with_analysis("WITH RECURSIVE {analysis}, " + _HOLT_CTE + " SELECT * FROM holt")

FORECAST_BACKTEST_SQL = _with_analysis("WITH RECURSIVE {analysis}, " + _HOLT_CTE + """,
base AS (SELECT series, max(CASE WHEN t = 9 THEN y END) AS last_value, avg(y) AS train_mean FROM s WHERE t <= 9
         GROUP BY series),
f AS (
  SELECT s.series, 'naive_last' AS method, s.y AS actual, last_value AS forecast FROM s JOIN base USING (series)
  WHERE s.t > 9
  UNION ALL
  SELECT s.series, 'mean', s.y, train_mean FROM s JOIN base USING (series) WHERE s.t > 9
  UNION ALL
  SELECT series, 'holt', actual, forecast FROM holt),
m AS (SELECT series, method, CAST(count(*) AS INTEGER) AS test_months,
             avg(abs((actual - forecast) / actual) * 100) AS mape FROM f GROUP BY ALL)
SELECT series, method, test_months, mape, mape = min(mape) OVER (PARTITION BY series) AS best FROM m""")
