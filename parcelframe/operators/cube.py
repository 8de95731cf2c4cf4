"""Dashboard figures for every combination of filters, rolled up from counts of prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.dates import quarter_label
from parcelframe.functions.labels import class_label
from parcelframe.functions.numbers import round_half_even
from parcelframe.operators.quantiles import cumulative_counts

FILTERS = ["borough", "property_group", "season", "price_band", "quarter"]


def filter_values(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """The value of each filter and the price of every sale; a class that the catalog lacks has no property group."""
    groups = catalog.select(F.col("category").alias("__label"), "property_group")
    return sales.withColumn("__label", class_label("building_class_category")).join(F.broadcast(groups), "__label", "left").select(
        F.col("borough_name").alias("borough"), "property_group", F.col("sale_season").alias("season"),
        F.col("price_category").alias("price_band"), quarter_label("sale_date").alias("quarter"), "sale_price")


def filter_cube(rows: DataFrame, filters: list[str] = FILTERS, value: str = "sale_price") -> DataFrame:
    """Sales, total, mean and median of ``value`` for every choice of filters to set; null means not set.

    The rows are read once, to count how often each value occurs beside which filter values.  Counts of
    different cells can be added, which sums and exact medians need and medians themselves do not allow, so all
    combinations come from this far smaller table.  A row without a value for a filter counts only where that filter
    is not set.  Null values of ``value`` are left out.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*filters, value).agg(F.count("*").alias("n"))
    for name in filters:
        choices = F.when(F.col(name).isNotNull(), F.array(F.col(name), F.lit(None))).otherwise(F.array(F.col(name)))
        counts = counts.withColumn(name, F.explode(choices))
    counts = counts.groupBy(*filters, value).agg(F.sum("n").alias("n"))
    placed = cumulative_counts(counts, filters, value, "n")
    middle = (F.col("_total") - 1) / 2

    def at(position: F.Column) -> F.Column:
        return F.max(F.when((F.col("_below") <= position) & (position < F.col("_below") + F.col("n")), F.col(value)))

    total = F.sum(F.col(value) * F.col("n"))
    return placed.groupBy(*filters).agg(
        F.sum("n").alias("sales"), round_half_even(total, 2).alias("total_price"),
        round_half_even(total / F.sum("n"), 2).alias("mean_price"),
        round_half_even((at(F.floor(middle)) + at(F.ceil(middle))) / 2, 2).alias("median_price"))
