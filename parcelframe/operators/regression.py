"""Price regressions by distributed normal equations.

The design matrix is never materialized on one machine: one aggregation
computes X'X, X'y and y'y over all training rows (a p x p result with p <= 8),
and only that small system is solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.operators.cleaning import expand_repeats, hash_fraction
from parcelframe.operators.quantiles import scalar_quantiles

MODEL_COLUMNS = ["block", "lot", "sale_date", "sale_price", "gross_square_feet", "borough_name", "building_age"]


def model_rows(market: DataFrame) -> DataFrame:
    """Complete rows with area > 100 and age 0..200, with y = log10 price and log_sqft."""
    df = market.where(F.col("sale_price").isNotNull() & F.col("gross_square_feet").isNotNull()
                      & F.col("borough_name").isNotNull() & F.col("building_age").isNotNull()
                      & (F.col("gross_square_feet") > 100) & F.col("building_age").between(0, 200))
    return df.select(*MODEL_COLUMNS).withColumns({"y": F.log10("sale_price"),
                                                  "log_sqft": F.log10("gross_square_feet")})


def train_test_split(rows: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: true with probability ``test``, from a hash of the row and its copy number.

    Identical rows are numbered (see ``expand_repeats``), so each copy is an
    independent draw; the assignment is the same on any cluster layout.
    """
    cols = rows.columns
    expanded = expand_repeats(rows, cols)
    return expanded.withColumn("is_test", hash_fraction(seed, *cols, "__dup") < F.lit(test)).drop("__dup")


def borough_terms(rows: DataFrame) -> list[str]:
    """Dummy terms for every borough present except the alphabetically first (the baseline)."""
    levels = sorted(r[0] for r in rows.select("borough_name").distinct().collect())
    return levels[1:]


def design(rows: DataFrame, boroughs: list[str] | None) -> list[tuple[str, Column]]:
    """Model terms as expressions: intercept and log area, plus age and borough indicators.

    ``boroughs`` are the indicator levels (the baseline already left out, as
    ``features.one_hot`` does with ``drop_first``).
    """
    terms = [("intercept", F.lit(1.0)), ("log_sqft", F.col("log_sqft"))]
    if boroughs is not None:
        terms.append(("building_age", F.col("building_age")))
        terms += [(f"bor_{b}", (F.col("borough_name") == F.lit(b)).cast("double")) for b in boroughs]
    return terms


def cross_products(train: DataFrame, terms: list[tuple[str, Column]], y: str = "y") -> tuple[np.ndarray, np.ndarray, int]:
    """X'X, X'y and the number of rows, from one aggregation."""
    cols = [c for _, c in terms]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(cols)):
        aggs.append(F.sum(cols[i] * F.col(y)).alias(f"xy{i}"))
        for j in range(i, len(cols)):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx{i}_{j}"))
    row = train.agg(*aggs).first()
    p = len(cols)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        xty[i] = row[f"xy{i}"] or 0.0
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"] or 0.0
    return xtx, xty, int(row["n"])


def fit_ols(train: DataFrame, terms: list[tuple[str, Column]], y: str = "y") -> tuple[list[str], np.ndarray, int]:
    """Least squares with the given terms: one aggregation of cross products, solved locally."""
    xtx, xty, n = cross_products(train, terms, y)
    beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return [name for name, _ in terms], beta, n


def prediction(terms: list[tuple[str, Column]], beta: np.ndarray) -> Column:
    expr = F.lit(0.0)
    for (_, c), b in zip(terms, beta):
        expr = expr + c * F.lit(float(b))
    return expr


def coefficients_frame(spark, names: list[str], beta: np.ndarray, train_rows: int | None = None) -> DataFrame:
    if train_rows is None:
        return spark.createDataFrame([(n, float(b)) for n, b in zip(names, beta)], "term string, coefficient double")
    return spark.createDataFrame([(n, float(b), train_rows) for n, b in zip(names, beta)],
                                 "term string, coefficient double, train_rows bigint")


def score(test: DataFrame, pred: Column, model: str) -> DataFrame:
    """Held-out R-squared, mean absolute log error and median absolute dollar error."""
    df = test.withColumn("__pred", pred)
    err = F.col("y") - F.col("__pred")
    sums = df.agg(F.count(F.lit(1)).alias("test_rows"), F.sum(err * err).alias("sse"),
                  F.var_pop("y").alias("vy"), F.avg(F.abs(err)).alias("mae_log"))
    usd = scalar_quantiles(df.withColumn("__usd", F.abs(F.pow(10.0, F.col("y")) - F.pow(10.0, F.col("__pred")))),
                           {"median_abs_usd": ("__usd", 0.5)})
    r2 = 1 - F.try_divide(F.col("sse"), F.col("vy") * F.col("test_rows"))
    return sums.crossJoin(usd).select(F.lit(model).alias("model"), F.col("test_rows").cast("bigint"),
                                      r2.alias("r2"), "mae_log", "median_abs_usd")


def compare_models(multiple: DataFrame, metrics: DataFrame) -> DataFrame:
    """Full-model coefficients by absolute size, and the R-squared gain over the baseline."""
    from pyspark.sql import Window
    from parcelframe.functions.numbers import round_half_even
    coef = multiple.where(F.col("term") != "intercept")
    pos = F.row_number().over(Window.orderBy(F.desc(F.abs("coefficient")), F.asc("term")))
    coef = coef.select(F.lit("coefficient").alias("kind"), "term",
                       round_half_even(F.col("coefficient"), 4).alias("value"), pos.cast("int").alias("position"))
    r2 = metrics.groupBy().pivot("model", ["simple", "multiple"]).agg(F.first("r2"))
    gain = r2.select(F.inline(F.array(
        F.struct(F.lit("gain").alias("kind"), F.lit("r2_points").alias("term"),
                 ((F.col("multiple") - F.col("simple")) * 100).alias("value"),
                 F.lit(None).cast("int").alias("position")),
        F.struct(F.lit("gain").alias("kind"), F.lit("r2_percent").alias("term"),
                 (F.try_divide(F.col("multiple") - F.col("simple"), F.col("simple")) * 100).alias("value"),
                 F.lit(None).cast("int").alias("position")))))
    return coef.unionByName(gain)


class PriceModels:
    """Both price models fitted on one shared split of the model rows.

    ``rows`` is the result of :func:`train_test_split`, best read from a written table, as fitting and scoring each
    read it.  The simple model's terms come first in the full model, so one set of cross products serves both.
    """

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self.rows = rows
        self.test = self.rows.where(F.col("is_test"))
        self.simple_terms = design(self.rows, None)
        self.multiple_terms = design(self.rows, borough_terms(self.rows))
        xtx, xty, self.train_rows = cross_products(self.rows.where(~F.col("is_test")), self.multiple_terms)
        p = len(self.simple_terms)
        self.simple_beta, *_ = np.linalg.lstsq(xtx[:p, :p], xty[:p], rcond=None)
        self.multiple_beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)

    def split(self) -> DataFrame:
        return self.rows.select("block", "lot", "sale_date", "sale_price", "is_test")

    def simple(self) -> DataFrame:
        return coefficients_frame(self.spark, [n for n, _ in self.simple_terms], self.simple_beta, self.train_rows)

    def multiple(self) -> DataFrame:
        return coefficients_frame(self.spark, [n for n, _ in self.multiple_terms], self.multiple_beta)

    def metrics(self) -> DataFrame:
        return score(self.test, prediction(self.simple_terms, self.simple_beta), "simple").unionByName(
            score(self.test, prediction(self.multiple_terms, self.multiple_beta), "multiple"))

    def comparison(self) -> DataFrame:
        return compare_models(self.multiple(), self.metrics())
