import datetime as dt
import math

import numpy as np
import pytest

from parcelframe.operators import explore


def market_frame(spark, rows):
    """rows of (borough_name, class, value); value is used as log price and as sale price."""
    data = [(b, c, float(v), float(v), dt.datetime(2017, 1, 1)) for b, c, v in rows]
    return spark.createDataFrame(data, "borough_name string, building_class_category string, "
                                       "log10_sale_price double, sale_price double, sale_date timestamp_ntz")


def test_mode_is_smallest_of_ties(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (5.0,), (5.0,)], "x double")
    row = explore.central_tendency(df, ["x"]).first()
    assert row["mode"] == 1.0 and row["median"] == 3.0 and row["mean"] == 3.0


def test_spread_and_shape(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 4, 10, 50]], "x double")
    spread = explore.spread_stats(df, ["x"]).first()
    assert spread["iqr"] == round(8.5 - 2, 2)
    shape = explore.distribution_shape(df, ["x"]).first()
    assert shape["skewness"] == 2.301 and shape["kurtosis"] == 5.377
    assert shape["label"] == "extremely right-skewed"
    const = spark.createDataFrame([(3.0,)] * 5, "x double")
    c = explore.distribution_shape(const, ["x"]).first()
    assert c["skewness"] == 0.0 and c["kurtosis"] == 0.0
