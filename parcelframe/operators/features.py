"""Derived sale features and the market / outlier flags of the analysis table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.dates import month_start, quarter_label
from parcelframe.functions.labels import borough_name, price_band, sale_season
from parcelframe.operators.cleaning import iqr_fences
from parcelframe.operators.quantiles import scalar_quantiles


def with_borough_name(df: DataFrame, col: str = "borough", name: str = "borough_name") -> DataFrame:
    return df.withColumn(name, borough_name(col))


def with_date_parts(df: DataFrame, col: str = "sale_date") -> DataFrame:
    return df.withColumns({"sale_year": F.year(col), "sale_month": F.month(col)})


def with_unit_price(df: DataFrame, num: str = "sale_price", den: str = "gross_square_feet",
                    name: str = "price_per_sqft") -> DataFrame:
    """Price over area; null when either side is null or the area is 0."""
    return df.withColumn(name, F.try_divide(F.col(num), F.col(den)))


def with_building_age(df: DataFrame, floor_zero: bool, name: str = "building_age") -> DataFrame:
    """Sale year minus year built; optionally raised to 0 when negative."""
    age = F.col("sale_year") - F.col("year_built")
    if floor_zero:
        age = F.when(age < 0, F.lit(0.0)).otherwise(age)
    return df.withColumn(name, age.cast("double"))


def sale_features(df: DataFrame) -> DataFrame:
    """Add the seven dashboard features: borough name, year, month, unit price,
    floored age, season and price band."""
    out = with_borough_name(df)
    out = with_date_parts(out)
    out = with_unit_price(out)
    out = with_building_age(out, floor_zero=True)
    return out.withColumns({"sale_season": sale_season("sale_month"),
                            "price_category": price_band("sale_price")})


def priced_with_area(df: DataFrame) -> DataFrame:
    """Rows with a price and a non-zero gross area: those a unit price exists for."""
    return df.where(F.col("sale_price").isNotNull() & F.col("gross_square_feet").isNotNull()
                    & (F.col("gross_square_feet") != 0))


def zero_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c) != 0, F.col(c)) for c in cols})


def log10_floor(col: Column | str, floor: float) -> Column:
    """log10(max(x, floor)); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.log10(F.when(c < F.lit(floor), F.lit(floor)).otherwise(c))


def flag_market_sale(df: DataFrame, floor: float = 100.0, col: str = "sale_price",
                     name: str = "is_market_sale") -> DataFrame:
    """True when the price is at least ``floor``; a missing price is not a market sale."""
    return df.withColumn(name, F.coalesce(F.col(col) >= F.lit(floor), F.lit(False)))


def flag_price_outlier(df: DataFrame, k: float = 1.5, col: str = "log10_sale_price",
                       market: str = "is_market_sale", name: str = "is_outlier_price") -> DataFrame:
    """True for market rows whose ``col`` lies strictly outside the market rows' IQR fences.

    The fences are a one-row table broadcast into the row table.
    """
    fences = iqr_fences(df.where(F.col(market)), col, k).select(
        F.col("lower").alias("__lo"), F.col("upper").alias("__hi"))
    outside = (F.col(col) < F.col("__lo")) | (F.col(col) > F.col("__hi"))
    return (df.crossJoin(F.broadcast(fences))
            .withColumn(name, F.coalesce(F.col(market) & outside, F.lit(False)))
            .drop("__lo", "__hi"))


def one_hot(df: DataFrame, col: str, levels: list[str], prefix: str, drop_first: bool = True) -> DataFrame:
    """One 0/1 double column per level (``prefix`` + level); the first level is the baseline when dropped."""
    kept = levels[1:] if drop_first else levels
    return df.withColumns({f"{prefix}{lv}": (F.col(col) == F.lit(lv)).cast("double") for lv in kept})


def analysis_table(typed: DataFrame, market_floor: float = 100.0, k: float = 1.5) -> DataFrame:
    """The flagged analysis table: every typed row, features, market and outlier flags.

    Zero years and areas become null; age is not floored; a sale is a market
    sale when its price is at least ``market_floor``; an outlier when its
    log10 price lies strictly outside the IQR fences of all market rows.  The
    fences are one row, broadcast into the row table.
    """
    out = zero_to_null(typed, ["year_built", "gross_square_feet", "land_square_feet"])
    out = with_borough_name(out)
    out = with_date_parts(out)
    out = with_unit_price(out)
    out = with_building_age(out, floor_zero=False)
    out = out.withColumn("log10_sale_price", F.when(F.col("sale_price") > 0, F.log10("sale_price")))
    out = flag_market_sale(out, market_floor)
    return flag_price_outlier(out, k)


def market_rows(analysis: DataFrame) -> DataFrame:
    return analysis.where(F.col("is_market_sale"))


def with_period(df: DataFrame, col: str = "sale_date", name: str = "period") -> DataFrame:
    return df.withColumn(name, month_start(col))


def with_quarter(df: DataFrame, col: str = "sale_date", name: str = "sale_quarter") -> DataFrame:
    return df.withColumn(name, quarter_label(col))


def fixed_bins(col: Column | str, lo: float, hi: float, width: float) -> tuple[Column, Column, Column]:
    """Right-closed bins (lo, lo+width], ..., (hi-width, hi]: (bin_lo, bin_hi, bin_mid).

    Values at or below ``lo`` or above ``hi`` get no bin (null).
    """
    c = F.col(col) if isinstance(col, str) else col
    idx = F.ceil((c - F.lit(lo)) / F.lit(width))
    inside = (c > F.lit(lo)) & (c <= F.lit(hi))
    b_lo = F.when(inside, F.lit(lo) + (idx - 1) * F.lit(width)).cast("double")
    b_hi = F.when(inside, F.lit(lo) + idx * F.lit(width)).cast("double")
    return b_lo, b_hi, (b_lo + b_hi) / 2


def standardize(df: DataFrame, cols: Iterable[str], prefix: str = "z_",
                names: dict[str, str] | None = None) -> DataFrame:
    """Z-scores with the population standard deviation; a constant column gives 0."""
    cols = list(cols)
    stats = df.agg(*[F.avg(c).alias(f"__m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"__s_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        name = (names or {}).get(c, f"{prefix}{c}")
        s = F.col(f"__s_{c}")
        out = out.withColumn(name, F.when(s > 0, (F.col(c) - F.col(f"__m_{c}")) / s).otherwise(F.lit(0.0)))
    return out.drop(*[f"__m_{c}" for c in cols], *[f"__s_{c}" for c in cols])


def capped_p99(df: DataFrame, col: str, name: str, q: float = 0.99) -> DataFrame:
    """Add ``name`` = ``col`` capped at its exact ``q`` quantile over ``df``."""
    bound = scalar_quantiles(df, {"__cap": (col, q)})
    out = df.crossJoin(F.broadcast(bound))
    return out.withColumn(name, F.when(F.col(col) > F.col("__cap"), F.col("__cap")).otherwise(F.col(col))).drop("__cap")
