"""Column names and types of the raw sales file, the feed and the typed table."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw sales file header, in file order: 22 text columns.
RAW_COLUMNS = [
    "export_index", "borough", "neighborhood", "building_class_category",
    "tax_class_at_present", "block", "lot", "easement",
    "building_class_at_present", "address", "apartment_number", "zip_code",
    "residential_units", "commercial_units", "total_units", "land_square_feet",
    "gross_square_feet", "year_built", "tax_class_at_time_of_sale",
    "building_class_at_time_of_sale", "sale_price", "sale_date",
]

# Columns dropped by the repair step: an old row index and two near-empty fields.
DROPPED_COLUMNS = ["export_index", "easement", "apartment_number"]

LONG_COLUMNS = ["borough", "block", "lot", "zip_code", "residential_units",
                "commercial_units", "total_units", "tax_class_at_time_of_sale"]
DOUBLE_COLUMNS = ["land_square_feet", "gross_square_feet", "year_built", "sale_price"]
TEXT_COLUMNS = ["neighborhood", "building_class_category", "tax_class_at_present",
                "building_class_at_present", "address", "building_class_at_time_of_sale"]

TYPED_COLUMNS = [c for c in RAW_COLUMNS if c not in DROPPED_COLUMNS]

# Feed rows carry 20 raw columns (no export index, no easement) after three feed columns.
FEED_META_COLUMNS = ["feed_offset", "release_month", "received_at"]
FEED_RAW_COLUMNS = [c for c in RAW_COLUMNS if c not in ("export_index", "easement")]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])


def typed_type(column: str) -> T.DataType:
    if column in LONG_COLUMNS:
        return T.LongType()
    if column in DOUBLE_COLUMNS:
        return T.DoubleType()
    if column == "sale_date":
        return T.TimestampNTZType()
    return T.StringType()


TYPED_SCHEMA = T.StructType([T.StructField(c, typed_type(c), True) for c in TYPED_COLUMNS])

# Seven derived dashboard features added by the strict job.
FEATURE_COLUMNS = ["borough_name", "sale_year", "sale_month", "price_per_sqft",
                   "building_age", "sale_season", "price_category"]
STRICT_COLUMNS = TYPED_COLUMNS + FEATURE_COLUMNS

ANALYSIS_COLUMNS = TYPED_COLUMNS + [
    "borough_name", "sale_year", "sale_month", "price_per_sqft", "building_age",
    "log10_sale_price", "is_market_sale", "is_outlier_price"]
