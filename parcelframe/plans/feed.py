"""Feed jobs: validation with quarantine, the restartable release merge, the change report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators import feed as ops
from parcelframe.plans import inputs
from parcelframe.plans.inputs import spread
from parcelframe.session import run_folder
from parcelframe.sources.files import list_folders, path_exists, touch, write_parquet


def _committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def with_period(rows: DataFrame) -> DataFrame:
    """Add the partition column ``period``: first day of the typed sale month (null if unreadable).

    A sale's identity includes its sale date, so all versions of a sale live
    in one period partition.
    """
    from parcelframe.functions.dates import parse_timestamp
    from parcelframe.functions.text import strip
    return rows.withColumn("period", F.trunc(parse_timestamp(strip("sale_date")).cast("date"), "month"))


def touched_filter(periods: list) -> "F.Column":
    """Predicate selecting the given period partitions (a None entry selects the null partition)."""
    dated = [p for p in periods if p is not None]
    cond = F.col("period").isin(*dated) if dated else F.lit(False)
    if any(p is None for p in periods):
        cond = cond | F.col("period").isNull()
    return cond


def replace_partitions(source: DataFrame, target: str) -> None:
    """Overwrite only the ``period`` partitions present in ``source`` below ``target``."""
    (source.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(target))


def staged_periods(spark: SparkSession, staging: str) -> list:
    """Periods present in a staged, period-partitioned folder, read from its partition folder names."""
    import datetime as dt
    out = []
    for name in list_folders(spark, staging):
        if name.startswith("period="):
            value = name.split("=", 1)[1]
            out.append(None if value == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(value))
    return out


def apply_rows(spark: SparkSession, rows: DataFrame, table_dir: str, step: str) -> list:
    """Merge ``rows`` into the period-partitioned table at ``table_dir/state``, exactly once.

    Only the periods the rows touch are read and rewritten: the old rows come
    from a semi join on the partition column with the rows' distinct periods,
    which Spark turns into partition pruning of the state scan.  The merged
    partitions are first written to ``staging/<step>`` (a pure function of
    the state before this step and the rows); the state is then overwritten
    from that copy, and the marker ``applied/<step>`` records the step.  A
    restart skips applied steps, re-copies a committed staging folder and
    recomputes an uncommitted one, so no row is applied twice or lost.
    Returns the touched periods.
    """
    state = f"{table_dir}/state"
    staging = f"{table_dir}/staging/{step}"
    marker = f"{table_dir}/applied/{step}"
    if path_exists(spark, marker):
        return []
    if not _committed(spark, staging):
        tagged = with_period(rows)
        batch = tagged.drop("period").withColumn("versions", F.lit(1).cast("bigint"))
        if path_exists(spark, state):
            touched = tagged.select("period").distinct()
            stored = spark.read.parquet(state)
            old = stored.join(F.broadcast(touched.where(F.col("period").isNotNull())), "period", "left_semi")
            old = old.unionByName(stored.where(F.col("period").isNull()))
            batch = old.select(*batch.columns).unionByName(batch)
        write_parquet(with_period(ops.merge_latest(batch)), staging, partition_by=["period"])
    replace_partitions(spark.read.parquet(staging), state)
    touch(spark, marker)
    return staged_periods(spark, staging)


def _finish_staged(spark: SparkSession, table_dir: str) -> None:
    """Complete steps that stopped after their merged partitions were staged."""
    for step in list_folders(spark, f"{table_dir}/staging"):
        if _committed(spark, f"{table_dir}/staging/{step}") and not path_exists(spark, f"{table_dir}/applied/{step}"):
            replace_partitions(spark.read.parquet(f"{table_dir}/staging/{step}"), f"{table_dir}/state")
            touch(spark, f"{table_dir}/applied/{step}")


def quarantine(spark: SparkSession, failures: DataFrame, folder: str) -> None:
    """Add the failed rows that ``folder`` lacks as one more batch; a batch that a stopped run left unfinished is written again."""
    batches = [b for b in list_folders(spark, folder) if _committed(spark, f"{folder}/{b}")]
    if batches:
        known = spark.read.schema("feed_offset bigint").parquet(*[f"{folder}/{b}" for b in batches])
        failures = failures.join(known, "feed_offset", "left_anti").select(*failures.columns)
    if not batches or not failures.isEmpty():
        write_parquet(failures, f"{folder}/batch={len(batches):06d}")


def run_feed_merge(spark: SparkSession, feed: DataFrame, table_dir: str, validate: bool = False) -> DataFrame:
    """Apply each release, oldest first, as a merge into the stored current-sales table.

    Each step records the feed offsets that it applies, and a later run merges only rows whose
    offset is new.  So the feed may be split into runs anywhere, also within a release.

    The table is partitioned by sale month, and each release rewrites only
    the months it touches (see :func:`apply_rows`).  Within a merge the
    latest ``received_at`` wins, so an older arrival never replaces a newer
    one.  With ``validate``, failing rows are added to ``quarantine``, each
    once, and only valid rows are merged.
    """
    rows = feed.select(*ops.FEED_COLUMNS)
    if validate:
        rows, failures = ops.split_valid(rows)
        quarantine(spark, failures, f"{table_dir}/quarantine")
    _finish_staged(spark, table_dir)
    steps = [s for s in list_folders(spark, f"{table_dir}/offsets") if path_exists(spark, f"{table_dir}/applied/{s}")]
    if steps:
        applied = spark.read.schema("feed_offset bigint").parquet(*[f"{table_dir}/offsets/{s}" for s in steps])
        rows = rows.join(applied, "feed_offset", "left_anti").select(*ops.FEED_COLUMNS)
    # One pass lays this run's feed out by release, so each merge step reads only
    # its own release's rows (partition pruning) instead of scanning the whole
    # feed.  The layout is rewritten on every run: it describes the input, not
    # the merged state, so a later run with more releases sees all of them.
    by_release = f"{table_dir}/releases"
    write_parquet(spread(rows), by_release, partition_by=["release_month"])
    releases = sorted(n.split("=", 1)[1] for n in list_folders(spark, by_release) if n.startswith("release_month="))
    laid_out = spark.read.schema(rows.schema).parquet(by_release).select(*ops.FEED_COLUMNS)
    for release in releases:
        step = f"release_{release}_{sum(s.startswith(f'release_{release}_') for s in steps):06d}"
        mine = laid_out.where(F.col("release_month") == release)
        write_parquet(mine.select("feed_offset"), f"{table_dir}/offsets/{step}")
        apply_rows(spark, mine, table_dir, step)
    if not path_exists(spark, f"{table_dir}/state"):
        return ops.current_sales(rows)
    return spark.read.parquet(f"{table_dir}/state").select(*ops.FEED_COLUMNS, "versions")


def sales_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return run_feed_merge(spark, inputs.feed(spark, folder), run_folder(spark, "feed-merge"))


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Failed checks per feed row.  Failed rows are quarantined with their reasons, and only valid ones merged."""
    out = run_folder(spark, "feed-validation")
    valid, failed = ops.split_valid(inputs.feed(spark, folder))
    write_parquet(failed, f"{out}/quarantine")
    write_parquet(ops.current_sales(valid), f"{out}/current")
    return spark.read.parquet(f"{out}/quarantine").select("feed_offset", F.explode("reasons").alias("reason"))


def feed_quality_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, failed rows and failures by reason of every release."""
    return ops.quality_by_release(inputs.feed(spark, folder))


def feed_release_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.release_changes(inputs.feed(spark, folder))


def feed_monthly_kpis_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the streaming KPIs: monthly figures of the current sales."""
    return ops.monthly_price_kpis(ops.current_sales(inputs.feed(spark, folder)))


# DuckDB oracle: failed checks per feed row.
FEED_VALIDATION_SQL = """
WITH f AS (
  SELECT feed_offset, regexp_replace(borough, '^\\s+|\\s+$', '', 'g') AS b,
         regexp_replace(sale_price, '^\\s+|\\s+$', '', 'g') AS p,
         regexp_replace(sale_date, '^\\s+|\\s+$', '', 'g') AS d
  FROM sales_feed)
SELECT feed_offset, 'borough' AS reason FROM f WHERE b IS NULL OR b NOT IN ('1', '2', '3', '4', '5')
UNION ALL
SELECT feed_offset, 'sale_price' FROM f
WHERE p IS NULL OR NOT (p = '-' OR regexp_full_match(p, '([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\\.[0-9]+)?'))
UNION ALL
SELECT feed_offset, 'sale_date' FROM f
WHERE d IS NULL OR NOT regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
   OR try_strptime(d, '%Y-%m-%d %H:%M:%S') IS NULL"""

# DuckDB oracle: latest row per sale identity and its version count.
SALES_FEED_UPSERT_SQL = """
WITH k AS (
  SELECT *,
    regexp_replace(borough, '^\\s+|\\s+$', '', 'g') AS i1, regexp_replace(block, '^\\s+|\\s+$', '', 'g') AS i2,
    regexp_replace(lot, '^\\s+|\\s+$', '', 'g') AS i3,
    regexp_replace(apartment_number, '^\\s+|\\s+$', '', 'g') AS i4,
    regexp_replace(sale_date, '^\\s+|\\s+$', '', 'g') AS i5
  FROM sales_feed),
r AS (
  SELECT *, row_number() OVER (PARTITION BY i1, i2, i3, i4, i5 ORDER BY received_at DESC, feed_offset DESC) AS rn,
         count(*) OVER (PARTITION BY i1, i2, i3, i4, i5) AS versions
  FROM k)
SELECT * EXCLUDE (rn, i1, i2, i3, i4, i5) FROM r WHERE rn = 1"""

_IDENTITY_SQL = ", ".join(f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')" for c in ops.IDENTITY)
_TEXT_SQL = "[" + ", ".join(f"COALESCE('v' || {c}, 'n')" for c in ops.FEED_RAW_COLUMNS) + "]"

# DuckDB oracle: per release, new, unchanged and revised rows and late rows.
FEED_RELEASE_CHANGES_SQL = f"""
WITH k AS (
  SELECT release_month, {_TEXT_SQL} AS txt,
         lag({_TEXT_SQL}) OVER (PARTITION BY {_IDENTITY_SQL} ORDER BY received_at, feed_offset) AS prev,
         try_strptime(regexp_replace(sale_date, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') AS sd,
         CAST(timezone('UTC', received_at) AS DATE) AS rd,
         regexp_full_match(regexp_replace(sale_date, '^\\s+|\\s+$', '', 'g'),
                           '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AS shaped
  FROM sales_feed)
SELECT release_month, count(*) AS rows, count(*) FILTER (WHERE prev IS NULL) AS new_sales,
       count(*) FILTER (WHERE prev = txt) AS same_rows,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> txt) AS revised_rows,
       count(*) FILTER (WHERE shaped AND sd IS NOT NULL AND date_diff('day', CAST(sd AS DATE), rd) > 62) AS late_rows
FROM k GROUP BY release_month"""

# DuckDB oracle: monthly KPIs of the current sales (latest arrival per identity).
FEED_MONTHLY_KPIS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY {_IDENTITY_SQL} ORDER BY received_at DESC, feed_offset DESC) AS rn
  FROM sales_feed),
c AS (
  SELECT regexp_replace(replace(sale_price, ',', ''), '^\\s+|\\s+$', '', 'g') AS p,
         regexp_replace(sale_date, '^\\s+|\\s+$', '', 'g') AS d
  FROM r WHERE rn = 1),
t AS (
  SELECT CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(p AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM c)
SELECT CAST(date_trunc('month', ts) AS DATE) AS period, round_even(median(price) * 100, 0) / 100 AS median_sale_price,
       count(*) AS transaction_volume, round_even(sum(price) * 100, 0) / 100 AS total_sales_value
FROM t WHERE ts IS NOT NULL AND price >= 10000 GROUP BY 1"""
