"""Monthly median-price series and their forecasts: naive baselines and Holt's linear trend.

Series are tiny (12 points each), one per borough plus the whole city, so
after the distributed median aggregation each series is folded with SQL
higher-order functions: the smoothing grid search is a join of series with
the 361 (alpha, beta) pairs, and each fit is an ``aggregate`` over the
series' sorted array.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.dates import month_start
from parcelframe.operators.quantiles import group_quantiles

FIRST_MONTH = dt.date(2016, 9, 1)
MONTHS = 12
TRAIN = 9
GRID = [i / 20 for i in range(1, 20)]  # 0.05, 0.10, ..., 0.95


def monthly_series(market: DataFrame, first: dt.date = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """(series, period, t, y): median sale price per month for 'all' and each borough.

    Only series with every one of the ``months`` months are kept.
    """
    last = dt.date(first.year + (first.month - 1 + months) // 12, (first.month - 1 + months) % 12 + 1, 1)
    df = market.where(F.col("sale_date").isNotNull()).withColumn("period", month_start("sale_date")).where(
        (F.col("period") >= F.lit(first)) & (F.col("period") < F.lit(last)))
    pairs = F.array(F.struct(F.lit("all").alias("series"), F.col("sale_price").alias("p")),
                    F.struct(F.col("borough_name").alias("series"), F.col("sale_price").alias("p")))
    long = df.select("period", F.inline(pairs)).where(F.col("series").isNotNull())
    med = group_quantiles(long, ["series", "period"], {"y": ("p", 0.5)}).where(F.col("y").isNotNull())
    med = med.withColumn("t", (F.months_between("period", F.lit(first)).cast("int") + 1))
    full = med.groupBy("series").agg(F.count(F.lit(1)).alias("__m")).where(F.col("__m") == months)
    return med.join(full.select("series"), "series", "left_semi")


def _arrays(series: DataFrame) -> DataFrame:
    s = series.groupBy("series").agg(F.sort_array(F.collect_list(F.struct("t", "y", "period"))).alias("pts"))
    return s.select("series", F.transform("pts", lambda p: p["y"]).alias("ys"),
                    F.transform("pts", lambda p: p["period"]).alias("periods"))


def forecast_baselines(series: DataFrame, train: int = TRAIN) -> DataFrame:
    stats = series.where(F.col("t") <= train).groupBy("series").agg(
        F.max_by("y", "t").alias("last_value"), F.avg("y").alias("train_mean"))
    test = series.where(F.col("t") > train)
    return test.join(stats, "series").select(
        "series", "period", (F.col("t") - train).cast("int").alias("horizon"), F.col("y").alias("actual"),
        "last_value", "train_mean").orderBy("series", "period")


def holt_forecast(series: DataFrame, train: int = TRAIN, grid: list[float] = GRID) -> DataFrame:
    """Additive-trend Holt forecasts with (alpha, beta) chosen on one-step errors of the training months."""
    spark = series.sparkSession
    arr = _arrays(series)
    params = spark.createDataFrame([(a, b) for a in grid for b in grid], "alpha double, beta double")
    fits = arr.crossJoin(F.broadcast(params))
    ys = F.col("ys")
    init = F.struct(F.element_at(ys, 1).alias("l"), (F.element_at(ys, 2) - F.element_at(ys, 1)).alias("b"),
                    F.lit(0.0).alias("sse"))

    def step(state, y):
        a, c = F.col("alpha"), F.col("beta")
        pred = state["l"] + state["b"]
        level = a * y + (1 - a) * pred
        trend = c * (level - state["l"]) + (1 - c) * state["b"]
        return F.struct(level.alias("l"), trend.alias("b"), (state["sse"] + (y - pred) * (y - pred)).alias("sse"))

    fitted = fits.withColumn("st", F.aggregate(F.slice(ys, 2, train - 1), init, step))
    best = fitted.groupBy("series").agg(
        F.min_by(F.struct("alpha", "beta", "st", "ys", "periods"),
                 F.struct(F.col("st.sse"), F.col("alpha"), F.col("beta"))).alias("b"))
    out = best.select("series", F.col("b.alpha").alias("alpha"), F.col("b.beta").alias("beta"),
                      F.col("b.st.l").alias("l"), F.col("b.st.b").alias("tr"),
                      F.posexplode(F.slice(F.arrays_zip(F.col("b.periods").alias("period"), F.col("b.ys").alias("y")),
                                           F.lit(train + 1), F.size("b.ys"))).alias("i", "pt"))
    h = F.col("i") + 1
    return out.select("series", F.col("pt.period").alias("period"), h.cast("int").alias("horizon"), "alpha", "beta",
                      (F.col("l") + h * F.col("tr")).alias("forecast"), F.col("pt.y").alias("actual")).orderBy(
        "series", "period")


def forecast_backtest(baselines: DataFrame, holt: DataFrame) -> DataFrame:
    """MAPE of the naive-last, mean and Holt forecasts per series; the lowest is best (ties all best)."""
    from pyspark.sql import Window
    b = baselines.select("series", "period", "actual", F.inline(F.array(
        F.struct(F.lit("naive_last").alias("method"), F.col("last_value").alias("forecast")),
        F.struct(F.lit("mean").alias("method"), F.col("train_mean").alias("forecast")))))
    h = holt.select("series", "period", "actual", F.lit("holt").alias("method"), "forecast")
    allf = b.unionByName(h)
    ape = F.abs(F.try_divide(F.col("actual") - F.col("forecast"), F.col("actual"))) * 100
    m = allf.groupBy("series", "method").agg(F.count(F.lit(1)).cast("int").alias("test_months"),
                                              F.avg(ape).alias("mape"))
    best = F.col("mape") == F.min("mape").over(Window.partitionBy("series"))
    return m.select("series", "method", "test_months", "mape", F.coalesce(best, F.lit(False)).alias("best")).orderBy(
        "series", "method")
