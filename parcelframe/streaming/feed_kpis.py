"""Streaming monthly price KPIs over the sales feed.

Each micro-batch is merged into a stored table of current sales,
partitioned by sale month (latest arrival per sale wins, so re-sent and
revised sales replace earlier versions).  Only the months the batch touches
are read, merged and rewritten, and only their KPI rows are recomputed;
late sales simply touch an old month - there is no watermark and nothing
is dropped.  The stored sales hold only what the merge and the KPIs read.

A batch can touch every month, however few rows it has.  So a stream that is
behind takes many files at once: it catches up in a fixed number of batches,
and the months are not rewritten once per file.

Exactly once: the merge of batch b is staged under the batch id and marked
applied when both the state and the KPI table have been replaced (see
``plans.feed.apply_rows``).  Spark's checkpoint replays an unfinished batch
with the same id and rows after a restart, and an applied batch is
skipped, so nothing is counted twice or lost.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators import feed as ops
from parcelframe.plans.feed import apply_rows, replace_partitions, staged_periods, touched_filter
from parcelframe.sources.files import is_folder, path_exists, table_path, touch, write_parquet

#: Columns of the stored current sales: the sale's identity, its arrival and its price.
STATE_COLUMNS = ["feed_offset", "received_at", *ops.IDENTITY, "sale_price"]
#: Most micro-batches for the files that are there when a stream starts.
CATCH_UP_BATCHES = 4
KPI_SCHEMA = "period date, median_sale_price double, transaction_volume bigint, total_sales_value double"


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    step = f"batch_{batch_id:09d}"
    if path_exists(spark, f"{out_dir}/kpi_applied/{step}"):
        return
    rows = batch.select(*STATE_COLUMNS)
    apply_rows(spark, rows, out_dir, step)
    periods = staged_periods(spark, f"{out_dir}/staging/{step}")
    state = spark.read.parquet(f"{out_dir}/state").where(touched_filter(periods))
    fresh = ops.monthly_price_kpis(state.drop("period")).withColumn("present", F.lit(True))
    # Touched months left without qualifying sales get an absent-marker row, so
    # the partition overwrite also clears their earlier figures.
    touched = spark.createDataFrame([(p,) for p in periods if p is not None], "period date")
    empty = (touched.join(fresh.select("period"), "period", "left_anti")
             .select("period", F.lit(None).cast("double").alias("median_sale_price"),
                     F.lit(0).cast("bigint").alias("transaction_volume"),
                     F.lit(None).cast("double").alias("total_sales_value"), F.lit(False).alias("present")))
    staged = f"{out_dir}/kpi_staging/{step}"
    write_parquet(fresh.unionByName(empty), staged)
    replace_partitions(spark.read.parquet(staged), f"{out_dir}/kpis")
    touch(spark, f"{out_dir}/kpi_applied/{step}")


def read_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    if not path_exists(spark, f"{out_dir}/kpis"):
        return spark.createDataFrame([], KPI_SCHEMA)
    return (spark.read.parquet(f"{out_dir}/kpis").where("present")
            .select("period", "median_sale_price", "transaction_volume", "total_sales_value").orderBy("period"))


def run_feed_kpi_stream(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """Stream the feed files in ``source_dir`` matching ``file_glob`` to completion.

    Files are taken in arrival order, ``max_files_per_trigger`` per
    micro-batch, by default so many that all files fit in
    ``CATCH_UP_BATCHES``; the final KPI table is returned.
    """
    if schema is None or max_files_per_trigger is None:
        found = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir)
        schema = schema or found.schema
        max_files_per_trigger = max_files_per_trigger or max(1, math.ceil(len(found.inputFiles()) / CATCH_UP_BATCHES))
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: process_batch(spark, df, bid, out_dir))
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_kpis(spark, out_dir)


def feed_monthly_kpis_stream(spark: SparkSession, folder: str) -> DataFrame:
    from parcelframe.session import run_folder
    path, out = table_path(folder, "sales_feed"), run_folder(spark, "feed-stream")
    if is_folder(spark, path):
        return run_feed_kpi_stream(spark, path, out)
    return run_feed_kpi_stream(spark, folder, out, "sales_feed.parquet")
