"""Exploratory summaries over market rows: the tables behind the distribution,
correlation, crosstab and trend charts.

Multi-measure summaries unpivot the measures into (measure, value) rows and
aggregate once per table; level lists (top classes, the five boroughs) are
bounded and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.functions.dates import month_start
from parcelframe.functions.labels import BOROUGH_CHART_ORDER
from parcelframe.functions.numbers import round_half_even
from parcelframe.functions.stats import corrected_kurtosis, corrected_skewness
from parcelframe.functions.text import strip
from parcelframe.operators.cleaning import cap, iqr_fences, top_values
from parcelframe.operators.features import fixed_bins, log10_floor
from parcelframe.operators.quantiles import group_quantiles, join_on_keys, scalar_quantiles

MEASURES = ["sale_price", "gross_square_feet", "land_square_feet", "building_age", "price_per_sqft"]
UNIT_COLUMNS = ["residential_units", "commercial_units", "total_units"]


def _r(c: Column | str, places: int) -> Column:
    return round_half_even(F.col(c) if isinstance(c, str) else c, places)


def unpivot(df: DataFrame, cols: Iterable[str], name: str = "measure", cast: str = "double") -> DataFrame:
    """(name, value) rows for the non-null values of ``cols``."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(cast).alias("value")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def _levels(df: DataFrame, name: str, values: list) -> DataFrame:
    return df.sparkSession.createDataFrame([(v, i + 1) for i, v in enumerate(values)],
                                           f"{name} string, __pos int")


def smallest_mode(long: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Most frequent value per key, the smallest among equally frequent ones.

    Value counts are combined map-side; the winner is found with a grouped max
    and a filtered min, so no key's values are gathered into one buffer.
    """
    counts = long.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    best = counts.groupBy(*keys).agg(F.max("__n").alias("__best"))
    return (join_on_keys(counts, best, keys).where(F.col("__n") == F.col("__best"))
            .groupBy(*keys).agg(F.min(value).alias("mode")))


def central_tendency(market: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    long = unpivot(market, measures)
    stats = group_quantiles(long, ["measure"], {"median": ("value", 0.5)}, [F.avg("value").alias("mean")])
    modes = smallest_mode(long, ["measure"])
    out = _levels(market, "measure", measures).join(stats, "measure", "left").join(modes, "measure", "left")
    return out.orderBy("__pos").select(
        "measure", _r("mean", 2).alias("mean"), _r("median", 2).alias("median"), _r("mode", 2).alias("mode"),
        _r(F.try_divide(F.col("mean"), F.col("median")), 2).alias("mean_median_ratio"))


def spread_stats(market: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    long = unpivot(market, measures)
    stats = group_quantiles(long, ["measure"],
                            {"q1": ("value", 0.25), "q3": ("value", 0.75), "p1": ("value", 0.01),
                             "p99": ("value", 0.99)},
                            [F.min("value").alias("min"), F.max("value").alias("max"),
                             F.stddev_samp("value").alias("std"), F.count("value").alias("n")])
    out = _levels(market, "measure", measures).join(stats, "measure", "left")
    return out.orderBy("__pos").select(
        "measure", _r("min", 2).alias("min"), _r("max", 2).alias("max"),
        _r(F.col("max") - F.col("min"), 2).alias("value_range"),
        _r(F.when(F.col("n") >= 2, F.col("std")), 2).alias("std"),
        _r(F.col("q3") - F.col("q1"), 2).alias("iqr"),
        _r(F.col("p99") / F.greatest(F.col("p1"), F.lit(1.0)), 1).alias("p99_p1"))


def _moment_aggs(value: Column, prefix: str) -> list[Column]:
    return [F.count(value).alias(f"{prefix}n"), F.var_pop(value).alias(f"{prefix}m2"),
            F.skewness(value).alias(f"{prefix}g1"), F.kurtosis(value).alias(f"{prefix}g2")]


def skew_label(skew: Column) -> Column:
    return (F.when(skew > 2, "extremely right-skewed").when(skew > 1, "strongly right-skewed")
            .when(skew > 0.5, "moderately right-skewed").when(skew < -1, "strongly left-skewed")
            .when(skew < -0.5, "moderately left-skewed").otherwise("approximately symmetric"))


def distribution_shape(market: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis, skew of log10(max(x, 1e-6)), and a label.

    Spark's skewness/kurtosis are the population forms g1, g2; the sample
    corrections are applied on the one-row-per-measure result.
    """
    long = unpivot(market, measures)
    agg = long.groupBy("measure").agg(*_moment_aggs(F.col("value"), ""),
                                      *_moment_aggs(log10_floor("value", 1e-6), "l_"))

    def skew(p: str) -> Column:
        return corrected_skewness(F.col(f"{p}n"), F.col(f"{p}m2"), F.col(f"{p}g1"))

    def kurt(p: str) -> Column:
        return corrected_kurtosis(F.col(f"{p}n"), F.col(f"{p}m2"), F.col(f"{p}g2"))

    out = _levels(market, "measure", measures).join(agg, "measure", "left")
    return out.orderBy("__pos").select(
        "measure", _r(skew(""), 3).alias("skewness"), _r(kurt(""), 3).alias("kurtosis"),
        _r(skew("l_"), 3).alias("log10_skew"), skew_label(skew("")).alias("label"))


def log_outlier_report(market: DataFrame, col: str = "log10_sale_price", k: float = 1.5) -> DataFrame:
    fences = iqr_fences(market, col, k)
    counted = market.where(F.col(col).isNotNull()).crossJoin(F.broadcast(fences)).agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if((F.col(col) < F.col("lower")) | (F.col(col) > F.col("upper"))).alias("outliers"))
    return fences.crossJoin(counted).select(
        "q1", "q3", "iqr", "lower", "upper", F.pow(F.lit(10.0), F.col("lower")).alias("lower_usd"),
        F.pow(F.lit(10.0), F.col("upper")).alias("upper_usd"), F.col("outliers").cast("bigint"),
        F.try_divide(F.col("outliers"), F.col("values")).cast("double").alias("outlier_share"))


# Histogram series: name, bin count, and fixed (lo, hi) edges or None for min..max.
HISTOGRAM_SERIES = [("log_price", 60, None), ("log_gross", 60, None), ("age", 50, None),
                    ("log_ppsf", 60, None), ("capped_price", 60, None), ("residential_units", 21, (-0.5, 20.5))]


def histograms(market: DataFrame) -> DataFrame:
    """Equal-width bin counts (empty bins included) and the median of each chart series.

    All six series come from one pass: each row is unpivoted into its series
    values, the two P99 bounds are a broadcast one-row table, and per-series
    ranges are a six-row table joined back.
    """
    p99 = scalar_quantiles(market, {"__ppsf99": ("price_per_sqft", 0.99), "__price99": ("sale_price", 0.99)})
    df = market.crossJoin(F.broadcast(p99))
    ppsf = F.col("price_per_sqft")
    age = F.col("building_age")
    series = {
        "log_price": F.col("log10_sale_price"),
        "log_gross": F.when(F.col("gross_square_feet") > 100, F.log10("gross_square_feet")),
        "age": F.when((age >= 0) & (age <= 200), age),
        "log_ppsf": F.when((ppsf > 10) & (ppsf < F.col("__ppsf99")), F.log10(ppsf)),
        "capped_price": cap("sale_price", F.col("__price99")),
        "residential_units": cap("residential_units", F.lit(20)).cast("double"),
    }
    pairs = F.array(*[F.struct(F.lit(n).alias("series"), c.cast("double").alias("x")) for n, c in series.items()])
    long = df.select(F.inline(pairs)).where(F.col("x").isNotNull())
    conf = market.sparkSession.createDataFrame(
        [(n, b, e[0] if e else None, e[1] if e else None) for n, b, e in HISTOGRAM_SERIES],
        "series string, bins int, fix_lo double, fix_hi double")
    stats = group_quantiles(long, ["series"], {"median": ("x", 0.5)},
                            [F.min("x").alias("__min"), F.max("x").alias("__max")])
    ranges = conf.join(stats, "series", "left").select(
        "series", "bins", "median",
        F.coalesce("fix_lo", F.when(F.col("__min") == F.col("__max"), F.col("__min") - 0.5)
                   .otherwise(F.col("__min"))).alias("lo"),
        F.coalesce("fix_hi", F.when(F.col("__min") == F.col("__max"), F.col("__max") + 0.5)
                   .otherwise(F.col("__max"))).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    # The quotient can fall on the wrong side of an edge, so it is set right by comparing with the edges.
    near = F.floor((F.col("x") - F.col("lo")) / width).cast("int")
    near = near + F.when(F.col("x") >= F.col("lo") + (near + 1) * width, 1).when(F.col("x") < F.col("lo") + near * width, -1).otherwise(0)
    idx = F.least(near + 1, F.col("bins"))
    counts = (long.join(F.broadcast(ranges), "series")
              .where((F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))
              .groupBy("series", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.where(F.col("lo").isNotNull()).select(
        "series", "lo", "hi", "bins", "median", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.col("bins")
    return (grid.join(counts, ["series", "bin"], "left")
            .select("series", "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
                    F.when(F.col("bin") == F.col("bins"), F.col("hi"))
                    .otherwise(F.col("lo") + F.col("bin") * w).alias("bin_hi"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "median")
            .orderBy("series", "bin"))


def unit_count_summary(market: DataFrame, cols: list[str] = UNIT_COLUMNS) -> DataFrame:
    long = unpivot(market, cols, "column_name")
    stats = group_quantiles(long, ["column_name"], {"median": ("value", 0.5)},
                            [F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                             F.count("value").alias("n"), F.min("value").alias("min"),
                             F.max("value").alias("max")])
    out = _levels(market, "column_name", cols).join(stats, "column_name", "left")
    return out.orderBy("__pos").select(
        "column_name", _r("mean", 2).alias("mean"), _r("median", 2).alias("median"),
        _r(F.when(F.col("n") >= 2, F.col("std")), 2).alias("std"), _r("min", 2).alias("min"),
        _r("max", 2).alias("max"))


def value_counts_top(market: DataFrame, k: int = 8) -> DataFrame:
    """Top ``k`` values per column by rows (ties by the smaller value), with shares of all rows."""
    text_cols = {"borough_name": F.col("borough_name"),
                 "building_class_category": strip("building_class_category"),
                 "tax_class_at_present": F.col("tax_class_at_present")}
    structs = [F.struct(F.lit(n).alias("column_name"), c.alias("value"),
                        F.lit(None).cast("bigint").alias("num")) for n, c in text_cols.items()]
    structs += [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                         F.col(c).cast("bigint").alias("num")) for c in UNIT_COLUMNS]
    long = market.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value", "num").agg(F.count(F.lit(1)).alias("rows"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    total = market.agg(F.count(F.lit(1)).alias("__all"))
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc_nulls_last("num"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(distinct, "column_name").crossJoin(F.broadcast(total))
            .select("column_name", F.col("rank").cast("int"), "value", F.col("rows").cast("bigint"),
                    _r(F.col("rows") / F.col("__all") * 100, 1).alias("pct"),
                    F.col("distinct").cast("bigint"))
            .orderBy("column_name", "rank"))


def age_bin_medians(market: DataFrame, lo: float = 0.0, hi: float = 160.0, width: float = 20.0) -> DataFrame:
    df = market.where(F.col("building_age").isNotNull() & F.col("sale_price").isNotNull()
                      & F.col("borough_name").isNotNull() & F.col("building_age").between(lo, hi))
    b_lo, b_hi, b_mid = fixed_bins("building_age", lo, hi, width)
    df = df.withColumns({"bin_lo": b_lo, "bin_hi": b_hi, "bin_mid": b_mid}).where(F.col("bin_lo").isNotNull())
    keys = ["bin_lo", "bin_hi", "bin_mid"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    q = {"median_price": ("sale_price", 0.5)}
    all_ = group_quantiles(df, keys, q, aggs).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("borough_name"), *keys, "rows", "median_price")
    per = group_quantiles(df, ["borough_name"] + keys, q, aggs).select(
        F.lit("borough").alias("scope"), "borough_name", *keys, "rows", "median_price")
    return all_.unionByName(per).orderBy("scope", "borough_name", "bin_lo")


def _whiskers(long: DataFrame, keys: list[str]) -> DataFrame:
    """Quartiles and 1.5-IQR whiskers per group of (keys, v)."""
    q = group_quantiles(long, keys, {"q1": ("v", 0.25), "median": ("v", 0.5), "q3": ("v", 0.75)},
                        [F.count(F.lit(1)).alias("n")])
    # One row per chart group (five boroughs, at most six classes).
    fenced = join_on_keys(long, F.broadcast(q.select(*keys, "q1", "q3")), keys)
    iqr = F.col("q3") - F.col("q1")
    w = fenced.groupBy(*keys).agg(
        F.min(F.when(F.col("v") >= F.col("q1") - 1.5 * iqr, F.col("v"))).alias("whisker_lo"),
        F.max(F.when(F.col("v") <= F.col("q3") + 1.5 * iqr, F.col("v"))).alias("whisker_hi"))
    return join_on_keys(q, w, keys)


def box_stats(market: DataFrame) -> DataFrame:
    """Box-plot figures: log price by borough and by top-six class, trimmed unit price by borough."""
    p99 = scalar_quantiles(market, {"__p99": ("price_per_sqft", 0.99)})
    top6 = top_values(market, "building_class_category", 6).select("building_class_category")
    by_class = (market.join(F.broadcast(top6), "building_class_category", "left_semi")
                .select(F.lit("log_price_by_class").alias("series"),
                        F.substring("building_class_category", 1, 30).alias("grp"),
                        F.col("log10_sale_price").alias("v")))
    by_borough = market.select(F.lit("log_price_by_borough").alias("series"), F.col("borough_name").alias("grp"),
                               F.col("log10_sale_price").alias("v"))
    ppsf = (market.crossJoin(F.broadcast(p99))
            .where(F.col("price_per_sqft").between(F.lit(20.0), F.col("__p99")))
            .select(F.lit("ppsf_by_borough").alias("series"), F.col("borough_name").alias("grp"),
                    F.col("price_per_sqft").alias("v")))
    long = by_borough.unionByName(ppsf).unionByName(by_class).where(
        F.col("grp").isNotNull() & F.col("v").isNotNull())
    out = _whiskers(long, ["series", "grp"])
    return out.select("series", "grp", F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_lo",
                      "whisker_hi").orderBy("series", "grp")


def borough_class_crosstab(market: DataFrame, top: int = 5, width: int = 22) -> DataFrame:
    """Market rows by borough and top class label, every combination present, zero-filled."""
    winners = top_values(market, "building_class_category", top).select(
        "building_class_category", F.substring("building_class_category", 1, width).alias("class_label"))
    counts = (market.join(F.broadcast(winners), "building_class_category")
              .groupBy("borough_name", "class_label").agg(F.count(F.lit(1)).alias("rows")))
    grid = _levels(market, "borough_name", BOROUGH_CHART_ORDER).crossJoin(
        F.broadcast(winners.select("class_label").distinct()))
    return (grid.join(counts, ["borough_name", "class_label"], "left")
            .select("borough_name", "class_label", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
            .orderBy("borough_name", "class_label"))


def tax_class_shares(market: DataFrame) -> DataFrame:
    df = market.where(F.col("borough_name").isNotNull() & F.col("tax_class_at_present").isNotNull())
    counts = df.groupBy("borough_name", F.col("tax_class_at_present").alias("tax_class")).agg(
        F.count(F.lit(1)).alias("rows"))
    boroughs = counts.select("borough_name").distinct()
    classes = counts.select("tax_class").distinct()
    # Both level lists come from the data, so the join strategy is left to AQE's size check.
    grid = boroughs.crossJoin(classes)
    full = grid.join(counts, ["borough_name", "tax_class"], "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("borough_name"))
    return full.select("borough_name", "tax_class", "rows", share.alias("share")).orderBy("borough_name", "tax_class")


def class_unit_price(market: DataFrame, catalog: DataFrame, top: int = 3) -> DataFrame:
    winners = top_values(market, "building_class_category", top).select("building_class_category")
    df = market.join(F.broadcast(winners), "building_class_category", "left_semi").where(
        F.col("price_per_sqft").isNotNull())
    p99 = scalar_quantiles(df, {"__p99": ("price_per_sqft", 0.99)})
    df = df.crossJoin(F.broadcast(p99)).where(F.col("price_per_sqft").between(F.lit(20.0), F.col("__p99")))
    cat = catalog.select(F.col("category").alias("__cat"), "short_label")
    df = (df.withColumn("__cat", strip("building_class_category"))
          .join(F.broadcast(cat), "__cat", "left")
          .withColumn("label", F.coalesce("short_label", F.substring("building_class_category", 1, 15))))
    out = group_quantiles(df.where(F.col("borough_name").isNotNull()), ["borough_name", "label"],
                          {"median_ppsf": ("price_per_sqft", 0.5)}, [F.count(F.lit(1)).alias("rows")])
    return out.select("borough_name", "label", F.col("rows").cast("bigint"), "median_ppsf").orderBy(
        "borough_name", "label")


def monthly_volume_pivot(market: DataFrame) -> DataFrame:
    """Market sales per borough and calendar month; the five boroughs always present, empty cells null."""
    df = market.where(F.col("borough_name").isNotNull() & F.col("sale_date").isNotNull())
    piv = (df.withColumn("__m", F.month("sale_date")).groupBy("borough_name")
           .pivot("__m", list(range(1, 13))).count())
    out = _levels(market, "borough_name", BOROUGH_CHART_ORDER).join(piv, "borough_name", "left")
    return out.orderBy("__pos").select(
        "borough_name", *[F.when(F.col(str(m)) > 0, F.col(str(m))).cast("bigint").alias(f"m{m:02d}")
                          for m in range(1, 13)])


def monthly_borough_trend(market: DataFrame) -> DataFrame:
    df = market.where(F.col("sale_date").isNotNull() & F.col("borough_name").isNotNull()).withColumn(
        "period", month_start("sale_date"))
    out = group_quantiles(df, ["period", "borough_name"], {"median_price": ("sale_price", 0.5)},
                          [F.count(F.lit(1)).alias("rows")])
    return out.select("period", "borough_name", F.col("rows").cast("bigint"), "median_price").orderBy(
        "period", "borough_name")


def top_per_group(df: DataFrame, by: str, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows of each group by ``order``, numbered ``rank`` from 1.

    Spark plans ``row_number() <= k`` as a window group limit, computing a
    partial top-k per partition before the shuffle.
    """
    w = Window.partitionBy(by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_neighborhoods_per_borough(nbhd_map: DataFrame, k: int = 2) -> DataFrame:
    out = top_per_group(nbhd_map, "borough_name", [F.desc("median_price"), F.asc("neighborhood")], k)
    return out.select("borough_name", F.col("rank").cast("int"), "neighborhood", "sales", "median_price",
                      "median_price_per_sqft").orderBy("borough_name", "rank")


def borough_level_order(market: DataFrame) -> DataFrame:
    """The five boroughs in chart order, with rows, medians, and a data-driven position."""
    p99 = scalar_quantiles(market, {"__p99": ("price_per_sqft", 0.99)})
    df = market.where(F.col("borough_name").isNotNull()).crossJoin(F.broadcast(p99))
    trimmed = F.when(F.col("price_per_sqft").between(F.lit(20.0), F.col("__p99")), F.col("price_per_sqft"))
    stats = group_quantiles(df.withColumn("__ppsf", trimmed), ["borough_name"],
                            {"median_log_price": ("log10_sale_price", 0.5), "median_ppsf": ("__ppsf", 0.5)},
                            [F.count(F.lit(1)).alias("rows")])
    out = _levels(market, "borough_name", BOROUGH_CHART_ORDER).join(stats, "borough_name", "left")
    pos = F.row_number().over(Window.orderBy(F.asc_nulls_last("median_ppsf"), F.asc("borough_name")))
    return out.select("borough_name", F.col("__pos").alias("fixed_position"),
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "median_log_price", "median_ppsf",
                      pos.cast("int").alias("ppsf_position")).orderBy("fixed_position")
