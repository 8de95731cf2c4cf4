"""Monthly refresh: new feed rows are checked, merged into the current sales, cleaned and published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelframe.functions.text import strip
from parcelframe.operators import kpis
from parcelframe.operators.cleaning import typed_sales
from parcelframe.plans import inputs
from parcelframe.plans.feed import run_feed_merge
from parcelframe.plans.outputs import write_all
from parcelframe.plans.strict import clean_strict
from parcelframe.session import run_folder
from parcelframe.sources.files import list_folders, path_exists, touch, write_parquet

KPI_TABLES = {"kpi_borough": kpis.kpi_borough, "kpi_neighborhood": kpis.kpi_neighborhood, "kpi_monthly": kpis.kpi_monthly}


def clean_current(current: DataFrame) -> DataFrame:
    """The strict table of the current sales; validation accepts dates with white space around them, so that goes first."""
    return clean_strict(typed_sales(current.withColumn("sale_date", strip("sale_date"))))


def run_refresh(spark: SparkSession, feed: DataFrame, table_dir: str) -> str:
    """Bring the tables below ``table_dir`` up to date with ``feed`` and return the folder of the published ones.

    ``quarantine`` and ``state`` take each feed row once, whatever runs it arrives in.  The published tables are a
    function of the state, so their folder is named after the merges that the state holds: a run without new valid
    rows finds it complete and changes nothing, and a run that stopped before publishing is made up for by the next.
    Readers of an older folder are not disturbed.
    """
    current = run_feed_merge(spark, feed, table_dir, validate=True)
    published = f"{table_dir}/published/{len(list_folders(spark, f'{table_dir}/staging')):06d}"
    if path_exists(spark, f"{published}/complete"):
        return published
    write_parquet(clean_current(current), f"{published}/cleaned")
    cleaned = spark.read.parquet(f"{published}/cleaned")
    write_all(spark, {name: (lambda build=build, name=name: write_parquet(build(cleaned).coalesce(1), f"{published}/{name}"))
                      for name, build in KPI_TABLES.items()})
    touch(spark, f"{published}/complete")
    return published


def feed_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh from the whole feed; return the cleaned current sales."""
    return spark.read.parquet(f"{run_refresh(spark, inputs.feed(spark, folder), run_folder(spark, 'refresh'))}/cleaned")
