"""Independent SQL statements of query results, for DuckDB over the same tables.

Each statement reads views named after the stored tables (``sales_raw``,
``sales_feed``, ``class_catalog``).  They are kept beside the code of the
query they state and collected here by query name.
"""

from __future__ import annotations

from parcelframe.plans import analysis, exploration, feed, history, inputs, intake, iqr, statistics, strict

ORACLE_SQL = {
    "typed_sales": inputs.TYPED_SALES_SQL,
    "sale_features": intake.SALE_FEATURES_SQL,
    "impute_year_built": intake.IMPUTE_YEAR_BUILT_SQL,
    "clean_text_fields": intake.CLEAN_TEXT_FIELDS_SQL,
    "class_labels": intake.CLASS_LABELS_SQL,
    "unit_consistency": intake.UNIT_CONSISTENCY_SQL,
    "placeholder_counts": intake.PLACEHOLDER_COUNTS_SQL,
    "blank_counts": intake.BLANK_COUNTS_SQL,
    "null_counts": intake.NULL_COUNTS_SQL,
    "table_overview": intake.TABLE_OVERVIEW_SQL,
    "category_levels": intake.CATEGORY_LEVELS_SQL,
    "analysis_table_build": analysis.ANALYSIS_TABLE_SQL,
    "market_split": analysis.MARKET_SPLIT_SQL,
    "capped_values": analysis.CAPPED_VALUES_SQL,
    "strict_clean_run": strict.STRICT_CLEAN_RUN_SQL,
    "strict_dashboard_extract": strict.STRICT_DASHBOARD_EXTRACT_SQL,
    "kpi_borough": strict.KPI_BOROUGH_SQL,
    "kpi_neighborhood": strict.KPI_NEIGHBORHOOD_SQL,
    "kpi_monthly": strict.KPI_MONTHLY_SQL,
    "strict_run_summary": strict.STRICT_RUN_SUMMARY_SQL,
    "borough_breakdown": strict.BOROUGH_BREAKDOWN_SQL,
    "dashboard_totals": strict.DASHBOARD_TOTALS_SQL,
    "dashboard_filter_cube": strict.DASHBOARD_FILTER_CUBE_SQL,
    "sales_history_build": history.SALES_HISTORY_SQL,
    "iqr_clean_run": iqr.IQR_CLEAN_RUN_SQL,
    "quality_report": iqr.QUALITY_REPORT_SQL,
    "central_tendency": exploration.CENTRAL_TENDENCY_SQL,
    "spread_stats": exploration.SPREAD_STATS_SQL,
    "distribution_shape": exploration.DISTRIBUTION_SHAPE_SQL,
    "log_outlier_report": exploration.LOG_OUTLIER_REPORT_SQL,
    "unit_count_summary": exploration.UNIT_COUNT_SUMMARY_SQL,
    "value_counts_top": exploration.VALUE_COUNTS_TOP_SQL,
    "age_bin_medians": exploration.AGE_BIN_MEDIANS_SQL,
    "borough_class_crosstab": exploration.BOROUGH_CLASS_CROSSTAB_SQL,
    "tax_class_shares": exploration.TAX_CLASS_SHARES_SQL,
    "class_unit_price": exploration.CLASS_UNIT_PRICE_SQL,
    "monthly_volume_pivot": exploration.MONTHLY_VOLUME_PIVOT_SQL,
    "monthly_borough_trend": exploration.MONTHLY_BOROUGH_TREND_SQL,
    "top_neighborhoods_per_borough": exploration.TOP_NEIGHBORHOODS_PER_BOROUGH_SQL,
    "borough_level_order": exploration.BOROUGH_LEVEL_ORDER_SQL,
    "age_price_correlation": statistics.AGE_PRICE_CORRELATION_SQL,
    "partial_correlation": statistics.PARTIAL_CORRELATION_SQL,
    "monthly_price_range": statistics.MONTHLY_PRICE_RANGE_SQL,
    "segment_features": statistics.SEGMENT_FEATURES_SQL,
    "forecast_baselines": statistics.FORECAST_BASELINES_SQL,
    "holt_forecast": statistics.HOLT_FORECAST_SQL,
    "forecast_backtest": statistics.FORECAST_BACKTEST_SQL,
    "feed_validation": feed.FEED_VALIDATION_SQL,
    "sales_feed_upsert": feed.SALES_FEED_UPSERT_SQL,
    "raw_audit_snapshot": intake.RAW_AUDIT_SNAPSHOT_SQL,
    "sales_csv_roundtrip": intake.SALES_CSV_ROUNDTRIP_SQL,
    "schema_audit": intake.SCHEMA_AUDIT_SQL,
    "describe_columns": intake.DESCRIBE_COLUMNS_SQL,
    "top_class_rows": analysis.TOP_CLASS_ROWS_SQL,
    "feed_release_changes": feed.FEED_RELEASE_CHANGES_SQL,
    "feed_monthly_kpis_stream": feed.FEED_MONTHLY_KPIS_SQL,
    "feed_monthly_kpis_batch": feed.FEED_MONTHLY_KPIS_SQL,
    "spearman_matrix": exploration.SPEARMAN_MATRIX_SQL,
    "price_correlations": exploration.PRICE_CORRELATIONS_SQL,
    "loglog_correlation": exploration.LOGLOG_CORRELATION_SQL,
    "box_stats": exploration.BOX_STATS_SQL,
    "histograms": exploration.HISTOGRAMS_SQL,
    "segment_matrix": statistics.SEGMENT_MATRIX_SQL,
    "borough_breakdown_market": strict.BOROUGH_BREAKDOWN_MARKET_SQL,
}
