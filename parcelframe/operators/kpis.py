"""Median-based KPI tables for the strict job and the dashboard.

Measures are rounded half-to-even to 2 places; an affordability index is a
group's rounded median over the unrounded median of all input rows (null-key
and low-volume groups included), rounded to 3 places.  Each table is one
grouped aggregation plus a one-row table of overall medians broadcast into
it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.labels import class_label
from parcelframe.functions.numbers import round_half_even
from parcelframe.functions.text import strip
from parcelframe.operators.cleaning import top_values
from parcelframe.operators.quantiles import approx_group_quantiles, group_quantiles, scalar_quantiles


def _r(c: str, places: int = 2) -> Column:
    return round_half_even(F.col(c), places)


def kpi_table(df: DataFrame, keys: list[str], quantiles: Mapping[str, tuple[str, float]],
              aggs: Iterable[Column] = (), rounded: Iterable[str] = (),
              min_n: int | None = None, volume: str = "transaction_volume",
              indices: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Grouped KPI table: exact quantiles and aggregates per non-null key, rounded.

    ``indices`` maps an index column to (rounded measure, value column); the
    denominator is the median of the value column over all of ``df``.
    """
    grouped = df.where(" and ".join(f"`{k}` is not null" for k in keys)) if keys else df
    out = group_quantiles(grouped, keys, quantiles, aggs)
    out = out.withColumns({c: _r(c) for c in rounded})
    if min_n is not None:
        out = out.where(F.col(volume) >= F.lit(min_n))
    if indices:
        overall = scalar_quantiles(df, {f"__all_{name}": (value, 0.5)
                                        for name, (_, value) in indices.items()})
        out = out.crossJoin(F.broadcast(overall))
        for name, (measure, _) in indices.items():
            out = out.withColumn(name, round_half_even(
                F.try_divide(F.col(measure), F.col(f"__all_{name}")), 3))
        out = out.drop(*[f"__all_{name}" for name in indices])
    return out


def kpi_borough(strict: DataFrame) -> DataFrame:
    """Borough KPIs of the strict job, by median price descending."""
    out = kpi_table(
        strict, ["borough_name"],
        {"median_sale_price": ("sale_price", 0.5), "median_price_per_sqft": ("price_per_sqft", 0.5),
         "avg_gross_sqft": ("gross_square_feet", 0.5)},
        [F.avg("sale_price").alias("mean_sale_price"),
         F.count("sale_price").alias("transaction_volume"),
         F.avg("building_age").alias("avg_building_age"),
         F.coalesce(F.sum("sale_price"), F.lit(0.0)).alias("total_sales_value")],
        rounded=["median_sale_price", "mean_sale_price", "median_price_per_sqft", "avg_gross_sqft",
                 "avg_building_age", "total_sales_value"],
        indices={"affordability_index": ("median_sale_price", "sale_price")})
    return out.select("borough_name", "median_sale_price", "mean_sale_price", "median_price_per_sqft",
                      "transaction_volume", "avg_gross_sqft", "avg_building_age", "total_sales_value",
                      "affordability_index").orderBy(F.desc("median_sale_price"), "borough_name")


def kpi_neighborhood(strict: DataFrame, min_n: int = 20) -> DataFrame:
    """Neighborhood KPIs of the strict job for groups with at least ``min_n`` sales."""
    out = kpi_table(
        strict, ["borough_name", "neighborhood"],
        {"median_sale_price": ("sale_price", 0.5), "median_price_per_sqft": ("price_per_sqft", 0.5),
         "avg_gross_sqft": ("gross_square_feet", 0.5)},
        [F.count("sale_price").alias("transaction_volume"),
         F.avg("building_age").alias("avg_building_age")],
        rounded=["median_sale_price", "median_price_per_sqft", "avg_gross_sqft", "avg_building_age"],
        min_n=min_n, indices={"affordability_index": ("median_sale_price", "sale_price")})
    return out.select("borough_name", "neighborhood", "median_sale_price", "median_price_per_sqft",
                      "transaction_volume", "avg_gross_sqft", "avg_building_age",
                      "affordability_index").orderBy(F.desc("median_price_per_sqft"), "borough_name",
                                                     "neighborhood")


def kpi_neighborhood_approx(strict: DataFrame, min_n: int = 20, accuracy: int = 1000) -> DataFrame:
    """As :func:`kpi_neighborhood` with sketch medians: bounded memory per group,
    each median a group value within count/accuracy ranks of the middle."""
    grouped = strict.where(F.col("borough_name").isNotNull() & F.col("neighborhood").isNotNull())
    out = approx_group_quantiles(
        grouped, ["borough_name", "neighborhood"],
        {"median_sale_price": ("sale_price", 0.5), "median_price_per_sqft": ("price_per_sqft", 0.5)},
        [F.count("sale_price").alias("transaction_volume")], accuracy)
    out = out.where(F.col("transaction_volume") >= min_n)
    return out.select("borough_name", "neighborhood", _r("median_sale_price").alias("median_sale_price"),
                      _r("median_price_per_sqft").alias("median_price_per_sqft"), "transaction_volume")


def kpi_monthly(strict: DataFrame) -> DataFrame:
    """Monthly series of the strict job; months without sales are absent."""
    out = kpi_table(
        strict, ["sale_year", "sale_month"], {"median_sale_price": ("sale_price", 0.5)},
        [F.count("sale_price").alias("transaction_volume"),
         F.coalesce(F.sum("sale_price"), F.lit(0.0)).alias("total_sales_value")],
        rounded=["median_sale_price", "total_sales_value"])
    return (out.withColumn("period", F.make_date("sale_year", "sale_month", F.lit(1)))
            .select("sale_year", "sale_month", "median_sale_price", "transaction_volume",
                    "total_sales_value", "period").orderBy("period"))


def strict_run_summary(strict: DataFrame, columns: int = 26) -> DataFrame:
    """Size, coverage, date range and citywide medians of the strict output."""
    out = scalar_quantiles(
        strict, {"median_price": ("sale_price", 0.5), "median_ppsf": ("price_per_sqft", 0.5)},
        [F.count(F.lit(1)).alias("total_transactions"),
         F.count_distinct("borough_name").alias("boroughs"),
         F.count_distinct("neighborhood").alias("neighborhoods"),
         F.min("sale_date").cast("date").alias("first_sale_date"),
         F.max("sale_date").cast("date").alias("last_sale_date")])
    return out.select("total_transactions", "boroughs", "neighborhoods", "first_sale_date",
                      "last_sale_date", "median_price", "median_ppsf",
                      F.lit(columns).cast("int").alias("columns"))


def borough_breakdown(df: DataFrame) -> DataFrame:
    """Per-borough sale count, median price and median unit price, unrounded."""
    out = group_quantiles(df.where(F.col("borough_name").isNotNull()), ["borough_name"],
                          {"median_price": ("sale_price", 0.5), "median_ppsf": ("price_per_sqft", 0.5)},
                          [F.count("sale_price").alias("sales")])
    return out.select("borough_name", "sales", "median_price", "median_ppsf").orderBy("borough_name")


def kpi_borough_extended(market: DataFrame) -> DataFrame:
    """Dashboard borough KPIs over market rows, with price spread and two indices."""
    out = kpi_table(
        market, ["borough_name"],
        {"median_sale_price": ("sale_price", 0.5), "median_price_per_sqft": ("price_per_sqft", 0.5),
         "__q1": ("sale_price", 0.25), "__q3": ("sale_price", 0.75),
         "median_gross_sqft": ("gross_square_feet", 0.5), "median_building_age": ("building_age", 0.5)},
        [F.count("sale_price").alias("transaction_volume"),
         F.coalesce(F.sum("sale_price"), F.lit(0.0)).alias("total_sales_value")])
    out = out.withColumn("price_iqr", F.col("__q3") - F.col("__q1")).drop("__q1", "__q3")
    out = out.withColumns({c: _r(c) for c in ["median_sale_price", "median_price_per_sqft", "price_iqr",
                                              "median_gross_sqft", "median_building_age", "total_sales_value"]})
    out = _add_indices(out, market, {"affordability_index": ("median_sale_price", "sale_price"),
                                     "affordability_ppsqft_idx": ("median_price_per_sqft", "price_per_sqft")})
    return out.select("borough_name", "median_sale_price", "median_price_per_sqft", "transaction_volume",
                      "price_iqr", "median_gross_sqft", "median_building_age", "total_sales_value",
                      "affordability_index", "affordability_ppsqft_idx").orderBy(
        F.desc("median_sale_price"), "borough_name")


def _add_indices(out: DataFrame, base: DataFrame, indices: Mapping[str, tuple[str, str]]) -> DataFrame:
    overall = scalar_quantiles(base, {f"__all_{n}": (v, 0.5) for n, (_, v) in indices.items()})
    out = out.crossJoin(F.broadcast(overall))
    for name, (measure, _) in indices.items():
        out = out.withColumn(name, round_half_even(F.try_divide(F.col(measure), F.col(f"__all_{name}")), 3))
    return out.drop(*[f"__all_{n}" for n in indices])


def kpi_neighborhood_extended(market: DataFrame, min_n: int = 20) -> DataFrame:
    out = kpi_table(
        market, ["borough_name", "neighborhood"],
        {"median_sale_price": ("sale_price", 0.5), "median_price_per_sqft": ("price_per_sqft", 0.5),
         "median_gross_sqft": ("gross_square_feet", 0.5), "median_building_age": ("building_age", 0.5),
         "__q1": ("sale_price", 0.25), "__q3": ("sale_price", 0.75)},
        [F.count("sale_price").alias("transaction_volume")], min_n=min_n)
    out = out.withColumn("price_iqr", F.col("__q3") - F.col("__q1")).drop("__q1", "__q3")
    out = out.withColumns({c: _r(c) for c in ["median_sale_price", "median_price_per_sqft",
                                              "median_gross_sqft", "median_building_age", "price_iqr"]})
    out = _add_indices(out, market, {"affordability_index": ("median_sale_price", "sale_price")})
    return out.select("borough_name", "neighborhood", "median_sale_price", "median_price_per_sqft",
                      "transaction_volume", "median_gross_sqft", "median_building_age", "price_iqr",
                      "affordability_index").orderBy(F.desc("median_price_per_sqft"), "borough_name",
                                                     "neighborhood")


def kpi_building_class(market: DataFrame, min_n: int = 20) -> DataFrame:
    df = market.withColumn("building_class", strip("building_class_category"))
    out = kpi_table(
        df, ["building_class"],
        {"median_sale_price": ("sale_price", 0.5), "median_price_per_sqft": ("price_per_sqft", 0.5),
         "median_gross_sqft": ("gross_square_feet", 0.5), "median_building_age": ("building_age", 0.5)},
        [F.count("sale_price").alias("transaction_volume")],
        rounded=["median_sale_price", "median_price_per_sqft", "median_gross_sqft", "median_building_age"],
        min_n=min_n, indices={"affordability_index": ("median_sale_price", "sale_price")})
    return out.select("building_class", "median_sale_price", "median_price_per_sqft", "transaction_volume",
                      "median_gross_sqft", "median_building_age", "affordability_index").orderBy(
        F.desc("transaction_volume"), "building_class")


def kpi_monthly_extended(market: DataFrame) -> DataFrame:
    out = kpi_table(
        market, ["sale_year", "sale_month"],
        {"median_sale_price": ("sale_price", 0.5), "median_price_per_sqft": ("price_per_sqft", 0.5)},
        [F.count("sale_price").alias("transaction_volume"),
         F.coalesce(F.sum("sale_price"), F.lit(0.0)).alias("total_value")],
        rounded=["median_sale_price", "median_price_per_sqft", "total_value"])
    return (out.withColumn("period", F.make_date("sale_year", "sale_month", F.lit(1)))
            .select("sale_year", "sale_month", "median_sale_price", "median_price_per_sqft",
                    "transaction_volume", "total_value", "period").orderBy("period"))


def kpi_borough_class(market: DataFrame, top: int = 4, width: int = 25) -> DataFrame:
    """Borough by class KPIs for the ``top`` most frequent stripped classes.

    Class labels are cut to ``width`` characters after the top classes are
    chosen and before grouping, so classes sharing a prefix merge.
    """
    df = market.withColumn("building_class", strip("building_class_category"))
    winners = top_values(df, "building_class", top).select("building_class")
    df = df.join(F.broadcast(winners), "building_class", "left_semi")
    df = df.withColumn("bcc_short", F.substring("building_class", 1, width))
    out = kpi_table(
        df, ["borough_name", "bcc_short"],
        {"median_sale_price": ("sale_price", 0.5), "median_price_per_sqft": ("price_per_sqft", 0.5)},
        [F.count("sale_price").alias("transaction_volume")],
        rounded=["median_sale_price", "median_price_per_sqft"])
    return out.select("borough_name", "bcc_short", "median_sale_price", "median_price_per_sqft",
                      "transaction_volume").orderBy("borough_name", "bcc_short")


def headline_kpis(analysis: DataFrame) -> DataFrame:
    """Market and excluded counts, citywide medians, mean price and date range."""
    market = F.col("is_market_sale")
    counts = analysis.agg(
        F.count_if(market).alias("market_transactions"),
        F.count_if(~market).alias("deed_transfers_excluded"))
    mk = analysis.where(market)
    figures = scalar_quantiles(
        mk, {"citywide_median_price": ("sale_price", 0.5), "citywide_median_ppsf": ("price_per_sqft", 0.5)},
        [F.avg("sale_price").alias("mean_price"), F.min("sale_date").cast("date").alias("first_date"),
         F.max("sale_date").cast("date").alias("last_date")])
    return counts.crossJoin(figures).select(
        "market_transactions", "deed_transfers_excluded", "citywide_median_price", "citywide_median_ppsf",
        "mean_price", "first_date", "last_date")


def market_map(market: DataFrame, min_n: int = 50, lo: float = 50.0, hi: float = 3000.0) -> DataFrame:
    """Neighborhood medians of price and unit price with at least ``min_n`` sales."""
    df = market.where(F.col("sale_price").isNotNull() & F.col("price_per_sqft").isNotNull()
                      & F.col("borough_name").isNotNull() & F.col("neighborhood").isNotNull())
    out = group_quantiles(df, ["borough_name", "neighborhood"],
                          {"median_price": ("sale_price", 0.5),
                           "median_price_per_sqft": ("price_per_sqft", 0.5)},
                          [F.count(F.lit(1)).alias("sales")])
    out = out.where((F.col("sales") >= min_n) & F.col("median_price_per_sqft").between(lo, hi))
    return out.select("borough_name", "neighborhood", "sales", "median_price", "median_price_per_sqft")


def _ranked_list(df: DataFrame, name: str, value: str, volume: str, k: int, ascending: bool) -> DataFrame:
    order = F.asc(value) if ascending else F.desc(value)
    top = df.orderBy(order, "borough_name", "neighborhood").limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(order, "borough_name", "neighborhood")
    return top.select(F.lit(name).alias("list_name"), F.row_number().over(w).alias("rank"),
                      "borough_name", "neighborhood", F.col(value).cast("double").alias("value"),
                      F.col(volume).cast("bigint").alias("volume"))


def neighborhood_rankings(nbhd_kpis: DataFrame, nbhd_map: DataFrame) -> DataFrame:
    """Top and bottom neighborhood lists for the dashboard (top-k, ties by name)."""
    return (_ranked_list(nbhd_kpis, "top_ppsf", "median_price_per_sqft", "transaction_volume", 10, False)
            .unionByName(_ranked_list(nbhd_kpis.where(F.col("transaction_volume") >= 100), "best_value",
                                      "median_price_per_sqft", "transaction_volume", 10, True))
            .unionByName(_ranked_list(nbhd_map, "top_price", "median_price", "sales", 5, False))
            .unionByName(_ranked_list(nbhd_map.where(F.col("sales") >= 200), "cheapest_ppsf",
                                      "median_price_per_sqft", "sales", 5, True)))


def dashboard_totals(strict: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count, total and mean price sliced by borough, property group, season, band and quarter.

    One pass over the rows: each row is exploded into its five (dimension,
    value) pairs and a single grouped aggregation computes all slices.  The
    26-row class lookup is broadcast.
    """
    cat = catalog.select(F.col("category").alias("__label"), "property_group")
    df = (strict.withColumn("__label", class_label("building_class_category"))
          .join(F.broadcast(cat), "__label", "left"))
    pairs = F.array(
        F.struct(F.lit("borough").alias("dimension"), F.col("borough_name").alias("value")),
        F.struct(F.lit("property_group").alias("dimension"), F.col("property_group").alias("value")),
        F.struct(F.lit("season").alias("dimension"), F.col("sale_season").alias("value")),
        F.struct(F.lit("price_band").alias("dimension"), F.col("price_category").alias("value")),
        F.struct(F.lit("quarter").alias("dimension"),
                 F.concat(F.lit("Q"), F.quarter("sale_date").cast("string")).alias("value")))
    exploded = df.select("sale_price", F.inline(pairs)).where(F.col("value").isNotNull())
    out = exploded.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("sale_price"), F.lit(0.0)).alias("total_price"),
        F.avg("sale_price").alias("mean_price"))
    return out.select("dimension", "value", "sales", _r("total_price").alias("total_price"),
                      _r("mean_price").alias("mean_price")).orderBy("dimension", "value")


STRICT_EXTRACT_COLUMNS = [
    "borough", "borough_name", "neighborhood", "building_class_category", "tax_class_at_present",
    "address", "zip_code", "residential_units", "commercial_units", "total_units", "gross_square_feet",
    "land_square_feet", "year_built", "building_age", "sale_price", "price_per_sqft", "price_category",
    "sale_date", "sale_year", "sale_month", "sale_season"]


def strict_dashboard_extract(strict: DataFrame) -> DataFrame:
    """The 21-column row-level extract of the strict job, in fixed order; absent columns skipped."""
    return strict.select(*[c for c in STRICT_EXTRACT_COLUMNS if c in strict.columns])


def dashboard_extract(market: DataFrame) -> DataFrame:
    """The 19-column row-level dashboard extract with dashboard names."""
    return market.select(
        "borough", "borough_name", "neighborhood",
        strip("building_class_category").alias("building_class"),
        F.col("tax_class_at_present").alias("tax_class"), "zip_code", "address", "residential_units",
        "commercial_units", "total_units", "gross_square_feet", "land_square_feet", "year_built",
        "building_age", "sale_price", "price_per_sqft", "sale_date", "sale_year", "sale_month")
