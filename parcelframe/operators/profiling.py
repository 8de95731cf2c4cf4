"""Profiling and data-quality reports.

Per-column reports unpivot the table into (column_name, value) pairs and
aggregate once, so 22 columns cost one scan and one shuffle of distinct
values rather than 22 jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.text import is_blank, strip
from parcelframe.operators.quantiles import group_quantiles
from parcelframe.schema import DOUBLE_COLUMNS, LONG_COLUMNS, TEXT_COLUMNS


def _long_form(df: DataFrame, cols: Iterable[str], cast: str = "string") -> DataFrame:
    """Unpivot ``cols`` into (column_name, value) rows, value cast to ``cast``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value"))
                      for c in cols])
    return df.select(F.inline(pairs))


def schema_audit(df: DataFrame) -> DataFrame:
    """Per column: stored type, distinct non-null count, null count, two smallest values as text.

    Distinct values per column are found by one grouped count over the
    unpivoted table (combined map-side); the two smallest values per column
    come from a min and a min above it, never a sort of a whole column.
    """
    types = dict(df.dtypes)
    distinct = _long_form(df, df.columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    summary = distinct.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.min("value").alias("s1"))
    second = (distinct.join(F.broadcast(summary.select("column_name", "s1")), "column_name")
              .where(F.col("value") > F.col("s1")).groupBy("column_name")
              .agg(F.min("value").alias("s2")))
    out = summary.join(second, "column_name", "left")
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    order_map = F.create_map(*[x for i, c in enumerate(df.columns) for x in (F.lit(c), F.lit(i))])
    samples = F.filter(F.array("s1", "s2"), lambda x: x.isNotNull())
    return out.select("column_name", F.element_at(type_map, F.col("column_name")).alias("data_type"),
                      F.col("distinct_values").cast("bigint"), F.col("null_count").cast("bigint"),
                      samples.alias("samples")).orderBy(F.element_at(order_map, F.col("column_name")))


def approx_schema_audit(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Per column: exact null count and a HyperLogLog++ distinct estimate.

    The table is unpivoted to (column_name, value) so each column is one
    group with one bounded sketch (a single wide aggregation buffer holding
    22 sketches is slow to generate code for).  Columns whose estimate is
    below ``exact_below`` are recounted exactly; they have few distinct
    values, so the recount is cheap and small counts are exact.
    """
    cols = df.columns
    long = _long_form(df, cols)
    est = long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.approx_count_distinct("value", rsd).alias("estimate")).collect()
    found = {r["column_name"]: r for r in est}
    small = [c for c in cols if c in found and found[c]["estimate"] < exact_below]
    exact = {}
    if small:
        exact = {r[0]: r[1] for r in long.where(F.col("column_name").isin(*small) & F.col("value").isNotNull())
                 .groupBy("column_name").agg(F.count_distinct("value")).collect()}
    data = [(c, int(found[c]["null_count"]) if c in found else 0,
             float(exact.get(c, found[c]["estimate"] if c in found else 0))) for c in cols]
    return df.sparkSession.createDataFrame(data, "column_name string, null_count bigint, approx_distinct double")


def table_overview(raw: DataFrame, index_col: str = "export_index") -> DataFrame:
    """Rows, columns and copies after the first, with and without the index column.

    Rows are told apart by the index and a SHA-256 digest of the other columns, so that the grouped
    counts shuffle digests and not whole rows.  Distinct rows without the index come from a second
    grouping of the distinct rows.  In the digested text every value stands after its length, and a
    null is a dash, so different rows never have the same text.
    """
    others = [F.col(c).cast("string") for c in raw.columns if c != index_col]
    text = F.concat(*[F.coalesce(F.concat(F.char_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in others])
    index = F.col(index_col) if index_col in raw.columns else F.lit(None).cast("string")
    rows = raw.select(index.alias("index"), F.unhex(F.sha2(text, 256)).alias("digest"))
    full = rows.groupBy("index", "digest").agg(F.count(F.lit(1)).alias("n"))
    reduced = full.groupBy("digest").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("d_full"))
    agg = reduced.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                      F.coalesce(F.sum("d_full"), F.lit(0)).alias("distinct_full"),
                      F.count(F.lit(1)).alias("distinct_others"))
    return agg.select(F.col("rows").cast("bigint"), F.lit(len(raw.columns)).cast("int").alias("columns"),
                      (F.col("rows") - F.col("distinct_full")).cast("bigint").alias("duplicate_rows"),
                      (F.col("rows") - F.col("distinct_others")).cast("bigint").alias("duplicate_rows_without_index"))


def describe_columns(typed: DataFrame) -> DataFrame:
    """Moments and quartiles of numeric columns; distinct count and top value of text columns."""
    numeric = [c for c in typed.columns if c in LONG_COLUMNS + DOUBLE_COLUMNS]
    text = [c for c in typed.columns if c in TEXT_COLUMNS]
    parts = []
    if numeric:
        parts.append(_describe_numeric(typed, numeric))
    if text:
        parts.append(_describe_text(typed, text))
    if not parts:
        raise ValueError("no numeric or text columns to describe")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _describe_numeric(typed: DataFrame, numeric: list[str]) -> DataFrame:
    long_num = _long_form(typed, numeric, "double")
    num = group_quantiles(
        long_num, ["column_name"],
        {"q25": ("value", 0.25), "q50": ("value", 0.5), "q75": ("value", 0.75)},
        [F.count("value").alias("count"), F.avg("value").alias("mean"),
         F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max")])
    num = num.select("column_name", F.lit("numeric").alias("kind"), F.col("count").cast("bigint"),
                     "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q25", "q50",
                     "q75", "max", F.lit(None).cast("bigint").alias("distinct"),
                     F.lit(None).cast("string").alias("top"), F.lit(None).cast("bigint").alias("top_freq"))
    return num


def _describe_text(typed: DataFrame, text: list[str]) -> DataFrame:
    counts = (_long_form(typed, text).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    per_col = counts.groupBy("column_name").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct"),
                                                F.max("n").alias("top_freq"))
    tops = (counts.join(F.broadcast(per_col.select("column_name", "top_freq")), "column_name")
            .where(F.col("n") == F.col("top_freq")).groupBy("column_name").agg(F.min("value").alias("top")))
    txt = per_col.join(tops, "column_name", "left")
    all_text = typed.sparkSession.createDataFrame([(c,) for c in text], "column_name string")
    txt = all_text.join(txt, "column_name", "left")
    txt = txt.select("column_name", F.lit("text").alias("kind"),
                     F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                     *[F.lit(None).cast("double").alias(c) for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]],
                     F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"), "top",
                     F.col("top_freq").cast("bigint"))
    return txt


def null_counts(df: DataFrame) -> DataFrame:
    """Null cells per column and their share of rows; only columns with any nulls."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count")) for c in cols])
    out = row.select("__rows", F.inline(pairs)).where(F.col("null_count") > 0)
    return out.select("column_name", F.col("null_count").cast("bigint"),
                      (F.col("null_count") / F.col("__rows")).alias("null_share"))


def placeholder_counts(raw: DataFrame, cols: Iterable[str] = ("sale_price", "gross_square_feet", "land_square_feet"),
                       token: str = "-") -> DataFrame:
    """Cells whose stripped text equals ``token`` (a dash hiding a missing number)."""
    cols = list(cols)
    row = raw.agg(*[F.count_if(strip(c) == F.lit(token)).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("placeholder_count"))
                      for c in cols])
    return row.select(F.inline(pairs))


def blank_counts(df: DataFrame, cols: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Empty or white-space-only text cells per column; nulls do not count; zero counts omitted."""
    cols = [c for c in cols if c in df.columns]
    row = df.agg(*[F.count_if(is_blank(c)).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("blank_count"))
                      for c in cols])
    return row.select(F.inline(pairs)).where(F.col("blank_count") > 0)


def category_levels(df: DataFrame, col: str = "tax_class_at_present") -> DataFrame:
    """Distinct stripped levels (null, empty and 'nan' removed), rows and code-point position."""
    from pyspark.sql import Window
    level = strip(col)
    counts = (df.select(level.alias("level")).where(F.col("level").isNotNull() & ~F.col("level").isin("", "nan"))
              .groupBy("level").agg(F.count(F.lit(1)).alias("rows")))
    return counts.select("level", F.row_number().over(Window.orderBy("level")).alias("position"), "rows")


def quality_report(df: DataFrame) -> DataFrame:
    """Shape, null cells, duplicate rows and price and year ranges of a cleaned table."""
    cols = df.columns
    nulls = sum((F.col(c).isNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("null_cells"),
                 F.min("sale_price").alias("min_price"), F.max("sale_price").alias("max_price"),
                 F.min("year_built").alias("min_year_built"), F.max("year_built").alias("max_year_built"))
    distinct = df.groupBy(*cols).count().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return agg.crossJoin(distinct).select(
        F.col("rows").cast("bigint"), F.lit(len(cols)).cast("int").alias("columns"),
        F.coalesce(F.col("null_cells"), F.lit(0)).cast("bigint").alias("null_cells"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        "min_price", "max_price", "min_year_built", "max_year_built")


def market_split(analysis: DataFrame) -> DataFrame:
    agg = analysis.agg(F.count(F.lit(1)).alias("all_rows"), F.count_if("is_market_sale").alias("market_rows"))
    return agg.select(F.col("all_rows").cast("bigint"), F.col("market_rows").cast("bigint"),
                      F.try_divide(F.col("market_rows"), F.col("all_rows")).cast("double").alias("market_share"),
                      (F.col("all_rows") - F.col("market_rows")).cast("bigint").alias("deed_transfers"))


def unit_consistency(typed: DataFrame) -> DataFrame:
    """Per borough: rows, rows with a missing unit count (read as 0), and rows where
    total units differ from residential plus commercial after the fill."""
    r, c, t = (F.coalesce(F.col(x), F.lit(0)) for x in ("residential_units", "commercial_units", "total_units"))
    any_null = (F.col("residential_units").isNull() | F.col("commercial_units").isNull()
                | F.col("total_units").isNull())
    out = typed.groupBy("borough").agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("filled_nulls"),
                                       F.count_if(t != r + c).alias("inconsistent"))
    return out.select("borough", F.col("rows").cast("bigint"), F.col("filled_nulls").cast("bigint"),
                      F.col("inconsistent").cast("bigint"),
                      (F.col("inconsistent") / F.col("rows")).alias("inconsistent_share")).orderBy("borough")


def fill_units(typed: DataFrame) -> DataFrame:
    """Missing unit counts become 0."""
    return typed.na.fill(0, subset=["residential_units", "commercial_units", "total_units"])
