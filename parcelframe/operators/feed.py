"""Monthly release feed: validation, change classification and the latest-wins merge.

A sale's identity is (borough, block, lot, apartment_number, sale_date),
each stripped, null equal to null.  The merge keeps, per identity, the row
with the latest ``received_at`` (then the higher ``feed_offset``).  That
rule is associative and commutative, so the result depends only on the set
of rows merged, never on run boundaries or arrival order, and it is a
plain grouped ``max_by`` - partial aggregation, no window over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.functions.dates import parse_timestamp
from parcelframe.functions.numbers import parse_double
from parcelframe.functions.text import strip
from parcelframe.schema import FEED_META_COLUMNS, FEED_RAW_COLUMNS

IDENTITY = ["borough", "block", "lot", "apartment_number", "sale_date"]
FEED_COLUMNS = FEED_META_COLUMNS + FEED_RAW_COLUMNS
_PRICE_TEXT = r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?$"


def with_identity(feed: DataFrame) -> DataFrame:
    return feed.withColumn("__id", F.struct(*[strip(c).alias(c) for c in IDENTITY]))


def validation_failures(feed: DataFrame) -> DataFrame:
    """One row per failed check (feed_offset, reason): unreadable borough, price or date."""
    return split_valid(feed)[1].select("feed_offset", F.explode("reasons").alias("reason"))


def split_valid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, failed rows with their ``reasons``): rows with any failure are held back from the merge."""
    b = strip("borough")
    p = strip("sale_price")
    checks = [
        ("borough", F.coalesce(~b.isin("1", "2", "3", "4", "5"), F.lit(True))),
        ("sale_price", F.coalesce(~((p == "-") | p.rlike(_PRICE_TEXT)), F.lit(True))),
        ("sale_date", parse_timestamp(strip("sale_date")).isNull()),
    ]
    checked = feed.withColumn("reasons", F.array_compact(F.array(*[F.when(failed, name) for name, failed in checks])))
    return checked.where(F.size("reasons") == 0).drop("reasons"), checked.where(F.size("reasons") > 0)


def quality_by_release(feed: DataFrame) -> DataFrame:
    """Per release: rows, failed rows, failures of each check and the share of failed rows."""
    valid, failed = split_valid(feed)
    checked = failed.select("release_month", "reasons").unionByName(
        valid.select("release_month", F.array().cast("array<string>").alias("reasons")))
    bad = F.count_if(F.size("reasons") > 0)
    return checked.groupBy("release_month").agg(
        F.count("*").alias("rows"), bad.alias("failed_rows"),
        *[F.count_if(F.array_contains("reasons", c)).alias(f"bad_{c}") for c in ("borough", "sale_price", "sale_date")],
        (bad / F.count("*")).alias("failed_share"))


def merge_latest(rows: DataFrame) -> DataFrame:
    """Latest row per identity plus ``versions`` (rows seen for it).

    ``rows`` may carry a ``versions`` column from an earlier merge (stored
    state); plain feed rows count as one version each.  All other columns are
    kept, so a caller that needs few of them passes only those.
    """
    columns = [c for c in rows.columns if c != "versions"]
    if "versions" not in rows.columns:
        rows = rows.withColumn("versions", F.lit(1).cast("bigint"))
    keyed = with_identity(rows)
    order = F.struct("received_at", "feed_offset")
    latest = keyed.groupBy("__id").agg(
        F.max_by(F.struct(*columns), order).alias("__row"), F.sum("versions").alias("versions"))
    return latest.select("__row.*", F.col("versions").cast("bigint"))


def current_sales(feed: DataFrame) -> DataFrame:
    """The whole-feed answer: one current row per sale."""
    return merge_latest(feed.select(*FEED_COLUMNS))


def release_changes(feed: DataFrame, late_days: int = 62) -> DataFrame:
    """Per release: rows that are new sales, unchanged repeats or revisions, and late rows.

    Each row is compared with the previous arrival of its identity (a window
    per identity: one to a few rows each).
    """
    keyed = with_identity(feed)
    text = F.array(*[F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n")) for c in FEED_RAW_COLUMNS])
    w = Window.partitionBy("__id").orderBy("received_at", "feed_offset")
    prev = F.lag(text).over(w)
    status = F.when(prev.isNull(), "new").when(prev == text, "same").otherwise("revised")
    sale_day = parse_timestamp(strip("sale_date")).cast("date")
    # UTC calendar date of the arrival instant, whatever the session time zone.
    received_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("received_at")) / 86400).cast("int"))
    late = F.coalesce(F.datediff(received_day, sale_day) > late_days, F.lit(False))
    rows = keyed.select("release_month", status.alias("status"), late.alias("late"))
    out = rows.groupBy("release_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") == "new").alias("new_sales"),
        F.count_if(F.col("status") == "same").alias("same_rows"),
        F.count_if(F.col("status") == "revised").alias("revised_rows"), F.count_if("late").alias("late_rows"))
    return out.select("release_month", *[F.col(c).cast("bigint") for c in
                                         ["rows", "new_sales", "same_rows", "revised_rows", "late_rows"]]) \
        .orderBy("release_month")


def typed_price_date(df: DataFrame) -> DataFrame:
    return df.withColumns({"__price": parse_double("sale_price"), "__date": parse_timestamp(strip("sale_date"))})


def monthly_price_kpis(current: DataFrame, floor: float = 10_000) -> DataFrame:
    """Monthly median price, volume and total over current rows with a date and price >= floor."""
    from parcelframe.functions.numbers import round_half_even
    from parcelframe.operators.quantiles import group_quantiles
    df = typed_price_date(current).where(F.col("__date").isNotNull() & (F.col("__price") >= floor))
    df = df.withColumn("period", F.trunc(F.col("__date").cast("date"), "month"))
    out = group_quantiles(df, ["period"], {"median_sale_price": ("__price", 0.5)},
                          [F.count(F.lit(1)).alias("transaction_volume"), F.sum("__price").alias("total_sales_value")])
    return out.select("period", round_half_even(F.col("median_sale_price"), 2).alias("median_sale_price"),
                      F.col("transaction_volume").cast("bigint"),
                      round_half_even(F.col("total_sales_value"), 2).alias("total_sales_value"))
