"""Every published table from one headed CSV file, with a manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators import kpis
from parcelframe.operators.cleaning import typed_sales
from parcelframe.operators.features import analysis_table, market_rows
from parcelframe.plans.dashboard import KPI_TABLES
from parcelframe.plans.iqr import clean_iqr
from parcelframe.plans.outputs import write_all
from parcelframe.plans.strict import clean_strict
from parcelframe.sources.files import list_folders, path_exists, read_raw_csv, write_parquet, write_snapshot

MANIFEST = "manifest"


def published(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest complete version below ``out_dir``."""
    complete = [v for v in list_folders(spark, out_dir) if path_exists(spark, f"{out_dir}/{v}/{MANIFEST}/_SUCCESS")]
    return f"{out_dir}/{max(complete)}" if complete else None


def manifest(spark: SparkSession, folder: str, outputs: list[str]) -> DataFrame:
    """Rows, columns and total price of each output; tables without numeric prices have no total."""
    def line(name: str) -> DataFrame:
        table = spark.read.parquet(f"{folder}/{name}")
        priced = dict(table.dtypes).get("sale_price") == "double"
        total = F.coalesce(F.sum("sale_price"), F.lit(0.0)) if priced else F.lit(None).cast("double")
        return table.agg(F.lit(name).alias("output"), F.count("*").alias("rows"), F.lit(len(table.columns)).alias("columns"),
                         total.alias("total_price"))
    return reduce(DataFrame.unionByName, map(line, outputs))


def publish_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Run all jobs on the CSV file and publish their tables as a new version below ``out_dir``; return the manifest.

    The text is parsed once, and each table is written as soon as those it needs are.  The manifest is written last
    and marks the version as complete, so readers that ask for :func:`published` see all new tables or all old ones,
    and a run that stops leaves the old ones in place.
    """
    raw = read_raw_csv(spark, csv_path)
    known = list_folders(spark, out_dir)
    version = f"{out_dir}/{int(max(known, default='-1')) + 1:06d}"
    read = lambda name: spark.read.parquet(f"{version}/{name}")
    write = lambda df, name: write_parquet(df, f"{version}/{name}")

    write_snapshot(raw, f"{version}/raw_audit_snapshot")
    write(typed_sales(read("raw_audit_snapshot")), "typed")
    typed = read("typed")
    write_all(spark, {
        "strict_clean_run": lambda: write(clean_strict(typed), "strict_clean_run"),
        "iqr_clean_run": lambda: write(clean_iqr(typed), "iqr_clean_run"),
        "analysis_table_build": lambda: write(analysis_table(typed), "analysis_table_build"),
    })
    strict, market = read("strict_clean_run"), market_rows(read("analysis_table_build"))
    tables = {
        "kpi_borough": lambda: kpis.kpi_borough(strict),
        "kpi_neighborhood": lambda: kpis.kpi_neighborhood(strict),
        "kpi_monthly": lambda: kpis.kpi_monthly(strict),
        "strict_dashboard_extract": lambda: kpis.strict_dashboard_extract(strict),
        "dashboard_publish": lambda: kpis.dashboard_extract(market),
    } | {name: (lambda build=build: build(market)) for name, build in KPI_TABLES.items()}
    write_all(spark, {name: (lambda name=name, build=build: write(build(), name)) for name, build in tables.items()})
    outputs = ["raw_audit_snapshot", "strict_clean_run", "iqr_clean_run", "analysis_table_build", *tables]
    write(manifest(spark, version, outputs).coalesce(1), MANIFEST)
    return read(MANIFEST)
