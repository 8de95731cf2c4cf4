"""Compare queries with independent DuckDB statements over the same sf0.01 tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from parcelframe.oracles import ORACLE_SQL
from parcelframe.plans import analysis, exploration, feed, history, intake, iqr, statistics, strict
from parcelframe.streaming import feed_kpis

QUERIES = {
    "dashboard_filter_cube": strict.dashboard_filter_cube,
    "sales_history_build": history.sales_history_build,
    "typed_sales": intake.typed_sales,
    "sale_features": intake.sale_features,
    "impute_year_built": intake.impute_year_built,
    "clean_text_fields": intake.clean_text_fields,
    "class_labels": intake.class_labels,
    "unit_consistency": intake.unit_consistency,
    "placeholder_counts": intake.placeholder_counts,
    "blank_counts": intake.blank_counts,
    "null_counts": intake.null_counts,
    "table_overview": intake.table_overview,
    "category_levels": intake.category_levels,
    "analysis_table_build": analysis.analysis_table_build,
    "market_split": analysis.market_split,
    "capped_values": analysis.capped_values,
    "strict_clean_run": strict.strict_clean_run,
    "strict_dashboard_extract": strict.strict_dashboard_extract,
    "kpi_borough": strict.kpi_borough,
    "kpi_neighborhood": strict.kpi_neighborhood,
    "kpi_monthly": strict.kpi_monthly,
    "strict_run_summary": strict.strict_run_summary,
    "borough_breakdown": strict.borough_breakdown,
    "dashboard_totals": strict.dashboard_totals,
    "iqr_clean_run": iqr.iqr_clean_run,
    "quality_report": iqr.quality_report,
    "central_tendency": exploration.central_tendency,
    "spread_stats": exploration.spread_stats,
    "distribution_shape": exploration.distribution_shape,
    "log_outlier_report": exploration.log_outlier_report,
    "unit_count_summary": exploration.unit_count_summary,
    "value_counts_top": exploration.value_counts_top,
    "age_bin_medians": exploration.age_bin_medians,
    "borough_class_crosstab": exploration.borough_class_crosstab,
    "tax_class_shares": exploration.tax_class_shares,
    "class_unit_price": exploration.class_unit_price,
    "monthly_volume_pivot": exploration.monthly_volume_pivot,
    "monthly_borough_trend": exploration.monthly_borough_trend,
    "top_neighborhoods_per_borough": exploration.top_neighborhoods_per_borough,
    "borough_level_order": exploration.borough_level_order,
    "age_price_correlation": statistics.age_price_correlation,
    "partial_correlation": statistics.partial_correlation,
    "monthly_price_range": statistics.monthly_price_range,
    "segment_features": statistics.segment_features,
    "forecast_baselines": statistics.forecast_baselines,
    "holt_forecast": statistics.holt_forecast,
    "forecast_backtest": statistics.forecast_backtest,
    "feed_validation": feed.feed_validation,
    "sales_feed_upsert": feed.sales_feed_upsert,
    "raw_audit_snapshot": intake.raw_audit_snapshot,
    "sales_csv_roundtrip": intake.sales_csv_roundtrip,
    "schema_audit": intake.schema_audit,
    "describe_columns": intake.describe_columns,
    "top_class_rows": analysis.top_class_rows,
    "feed_release_changes": feed.feed_release_changes,
    "feed_monthly_kpis_stream": feed_kpis.feed_monthly_kpis_stream,
    "feed_monthly_kpis_batch": feed.feed_monthly_kpis_batch,
    "spearman_matrix": exploration.spearman_matrix,
    "price_correlations": exploration.price_correlations,
    "loglog_correlation": exploration.loglog_correlation,
    "box_stats": exploration.box_stats,
    "histograms": exploration.histograms,
    "segment_matrix": statistics.segment_matrix,
    "borough_breakdown_market": strict.borough_breakdown_market,
}


# DuckDB result types and the Spark types they must equal.
SPARK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean",
               "DATE": "date", "TIMESTAMP": "timestamp_ntz", "TIMESTAMP WITH TIME ZONE": "timestamp",
               "VARCHAR[]": "array<string>"}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def canon(rows):
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    folder = os.path.join(data_root, "sf0.01")
    for t in ("sales_raw", "sales_feed", "class_catalog"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, duck, data_root, name):
    df = QUERIES[name](spark, os.path.join(data_root, "sf0.01"))
    got = canon(df.collect())
    types = [SPARK_TYPES.get(str(t), str(t)) for t in duck.sql(ORACLE_SQL[name]).types]
    assert types == [t for _, t in df.dtypes]
    rel = duck.execute(ORACLE_SQL[name])
    cols = [d[0] for d in rel.description]
    assert cols == df.columns
    exp = canon(rel.fetchall())
    if name == "sales_feed_upsert":
        got = [(r[0], r[-1]) for r in got]
        exp = [(r[0], r[-1]) for r in exp]
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (name, g, e)
            else:
                assert a == b, (name, g, e)
