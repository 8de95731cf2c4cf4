"""Repair, filter and trim operators for raw sales records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.dates import parse_timestamp
from parcelframe.functions.numbers import parse_double, parse_long
from parcelframe.functions.text import collapse_spaces, strip
from parcelframe.operators.quantiles import group_quantiles, join_on_keys, scalar_quantiles
from parcelframe.schema import DROPPED_COLUMNS, TYPED_COLUMNS, typed_type
from pyspark.sql import types as T


#: Most groups whose medians are looked up in a broadcast table.
MOST_BROADCAST_GROUPS = 10_000


def normalize_names(df: DataFrame) -> DataFrame:
    """Strip, lower-case and turn each space into '_' in every column name; hyphens stay."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def drop_columns(df: DataFrame, cols: Iterable[str] = DROPPED_COLUMNS) -> DataFrame:
    """Drop the given columns where present (absent ones are ignored)."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present)


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast raw text to the typed schema; unreadable values become null and rows stay."""
    out = []
    for c in TYPED_COLUMNS:
        t = typed_type(c)
        if isinstance(t, T.LongType):
            out.append(parse_long(c).alias(c))
        elif isinstance(t, T.DoubleType):
            out.append(parse_double(c).alias(c))
        elif isinstance(t, T.TimestampNTZType):
            out.append(parse_timestamp(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def typed_sales(raw: DataFrame) -> DataFrame:
    """Raw sales text to 19 typed snake_case columns; every row is kept."""
    return coerce_types(drop_columns(normalize_names(raw)))


def drop_blank(df: DataFrame, col: str = "tax_class_at_present",
               tokens: Iterable[str] = ("", "nan")) -> DataFrame:
    """Strip ``col`` and drop rows where it is then null or one of ``tokens``."""
    stripped = strip(col)
    return df.withColumn(col, stripped).where(F.col(col).isNotNull() & ~F.col(col).isin(*tokens))


def impute_group_median(df: DataFrame, col: str = "year_built", by: str = "borough",
                        sentinel: float = 0.0) -> DataFrame:
    """Replace ``sentinel`` or null in ``col`` by the exact median of valid values of its group.

    Groups with no valid value, and rows with a null group, leave unknown values
    null.  Valid values never change.  The medians are computed at once: up to
    ``MOST_BROADCAST_GROUPS`` of them are sent to every task, so the rows stay where
    they are; more are joined by a shuffle.
    """
    valid = F.col(col).isNotNull() & (F.col(col) != F.lit(sentinel))
    medians = group_quantiles(df.where(valid & F.col(by).isNotNull()), [by],
                              {"__median": (col, 0.5)})
    known = medians.limit(MOST_BROADCAST_GROUPS + 1).collect()
    if len(known) <= MOST_BROADCAST_GROUPS:
        medians = F.broadcast(df.sparkSession.createDataFrame(known, medians.schema))
    joined = join_on_keys(df.withColumn("__valid", valid), medians, [by], "left")
    filled = F.when(F.col("__valid"), F.col(col)).otherwise(F.col("__median"))
    return joined.withColumn(col, filled).drop("__valid", "__median").select(*df.columns)


def filter_min(df: DataFrame, col: str = "sale_price", floor: float = 10_000) -> DataFrame:
    """Keep rows with ``col >= floor``; null goes."""
    return df.where(F.col(col) >= F.lit(floor))


def drop_missing(df: DataFrame, cols: Iterable[str] = ("gross_square_feet", "land_square_feet")) -> DataFrame:
    return df.na.drop(subset=list(cols))


def filter_positive(df: DataFrame, col: str = "gross_square_feet") -> DataFrame:
    return df.where(F.col(col) > 0)


def trim_percentile(df: DataFrame, col: str, lo: float = 0.01, hi: float = 0.99,
                    source: DataFrame | None = None) -> DataFrame:
    """Keep rows whose ``col`` lies within its [P_lo, P_hi] (exact, linear), bounds included.

    ``source`` may give the same values of ``col`` from a cheaper plan than that of ``df``.
    """
    bounds = scalar_quantiles(df if source is None else source, {"__lo": (col, lo), "__hi": (col, hi)})
    return (df.crossJoin(F.broadcast(bounds))
            .where(F.col(col).between(F.col("__lo"), F.col("__hi")))
            .drop("__lo", "__hi"))


def iqr_fences(df: DataFrame, col: Column | str, k: float = 1.5) -> DataFrame:
    """One row: q1, q3, iqr, lower and upper fences of ``col`` (exact quartiles)."""
    q = scalar_quantiles(df, {"q1": (col, 0.25), "q3": (col, 0.75)})
    return (q.withColumn("iqr", F.col("q3") - F.col("q1"))
             .withColumn("lower", F.col("q1") - F.lit(k) * F.col("iqr"))
             .withColumn("upper", F.col("q3") + F.lit(k) * F.col("iqr")))


def trim_iqr(df: DataFrame, col: str, k: float = 1.5, source: DataFrame | None = None) -> DataFrame:
    """Keep rows with ``col`` in [Q1 - k*IQR, Q3 + k*IQR], bounds included; ``source`` as for :func:`trim_percentile`."""
    fences = iqr_fences(df if source is None else source, col, k).select(F.col("lower").alias("__lo"), F.col("upper").alias("__hi"))
    return (df.crossJoin(F.broadcast(fences))
            .where(F.col(col).between(F.col("__lo"), F.col("__hi")))
            .drop("__lo", "__hi"))


def filter_range(df: DataFrame, col: str, lo: float | None = None, hi: float | None = None,
                 inclusive: bool = True) -> DataFrame:
    """Keep rows with ``col`` within (lo, hi), bounds included when ``inclusive``; null goes."""
    c = F.col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & ((c >= lo) if inclusive else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if inclusive else (c < hi))
    return df.where(cond)


def drop_duplicates(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Remove exact copies (null equals null)."""
    return df.dropDuplicates(list(cols) if cols else None)


def cap(col: Column | str, upper: Column | float) -> Column:
    """Limit a value from above; null stays null (unlike ``least`` with a null bound)."""
    c = F.col(col) if isinstance(col, str) else col
    u = upper if isinstance(upper, Column) else F.lit(upper)
    return F.when(c > u, u).otherwise(c)


def clean_text_fields(df: DataFrame, cols: Iterable[str] = ("building_class_category", "address", "neighborhood")) -> DataFrame:
    """Strip and collapse inner white space in text fields; idempotent."""
    return df.withColumns({c: collapse_spaces(c) for c in cols})


def keep_top_categories(df: DataFrame, col: Column | str, n: int, name: str = "class") -> DataFrame:
    """Keep rows whose category is among the ``n`` most frequent (ties by text).

    The ranking is a grouped count; the at most ``n`` winners are broadcast
    into a semi join, so the row table is never shuffled for it.
    """
    c = F.col(col) if isinstance(col, str) else col
    tagged = df.withColumn(name, c)
    top = top_values(tagged, name, n)
    return tagged.join(F.broadcast(top.select(name)), name, "left_semi").select(*df.columns, name)


def top_values(df: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` most frequent non-null values of ``col`` with their row counts (ties by value)."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc(col)).limit(n))


def hash_fraction(seed: int, *cols: Column | str) -> Column:
    """A repeatable uniform number in [0, 1) from a row's values and a seed.

    xxhash64 of the seed and the row's values; the same on every cluster
    layout, unlike ``rand()``, whose stream depends on partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


COPY_CHUNK = 1_000_000


def expand_repeats(df: DataFrame, cols: Iterable[str] | None = None, chunk: int = COPY_CHUNK) -> DataFrame:
    """Collapse identical rows to one with a count, then re-expand with a copy number ``__dup``.

    Identical rows are indistinguishable, so numbering the copies gives every
    row its own identity without a window over the whole table; the grouped
    count is combined map-side before the shuffle.  A row repeated more than
    ``chunk`` times is first split into chunks of copy numbers that are
    spread over tasks by a shuffle, so no task generates all copies of a
    heavily repeated row.
    """
    cols = list(cols) if cols else df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    plain = (counted.where(F.col("__copies") <= chunk)
             .select(*cols, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__dup")))
    first = F.col("__chunk") * chunk + 1
    heavy = (counted.where(F.col("__copies") > chunk)
             .select(*cols, "__copies",
                     F.explode(F.sequence(F.lit(0), F.floor((F.col("__copies") - 1) / chunk).cast("int")))
                     .alias("__chunk"))
             .repartition(*[F.col(c) for c in cols], F.col("__chunk"))
             .select(*cols, F.explode(F.sequence(first.cast("bigint"),
                                                 F.least(first + chunk - 1, F.col("__copies")).cast("bigint")))
                     .alias("__dup")))
    return plain.unionByName(heavy.withColumn("__dup", F.col("__dup").cast("int")))


def sample_rows(df: DataFrame, n: int = 20_000, seed: int = 42) -> DataFrame:
    """Repeatable sample of min(n, rows) rows of ``df`` without replacement, equal chances.

    Each row (copies numbered by :func:`expand_repeats`) gets a hash score
    from its values, copy number and the seed; the n smallest scores win.
    Rows scoring above a threshold a few standard deviations beyond n/N are
    discarded map-side first, so the final top-n sort sees about n rows, not
    n rows per partition.
    """
    cols = df.columns
    scored = expand_repeats(df).withColumn("__score", hash_fraction(seed, *cols, "__dup"))
    total = df.agg(F.count(F.lit(1)).alias("__N"))
    keep = F.lit(float(n + 10 * n ** 0.5 + 100)) / F.col("__N")
    candidates = scored.crossJoin(F.broadcast(total)).where(F.col("__score") < keep)
    return candidates.orderBy("__score", *cols, "__dup").limit(n).select(*cols)
