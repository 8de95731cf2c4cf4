import datetime as dt

from pyspark.sql import functions as F

from parcelframe.functions.dates import parse_timestamp
from parcelframe.functions.labels import borough_name, price_band, sale_season
from parcelframe.functions.numbers import parse_double, parse_long, round_half_even
from parcelframe.operators.features import fixed_bins


def col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_parse_numbers(spark):
    vals = ["1,250", " -  ", "-5", "12d", "nan", "inf", "", None, " 7 ", "3.5", "N/A", "$"]
    got = [r[0] for r in col(spark, vals).select(parse_double("v")).collect()]
    assert got == [1250.0, None, -5.0, None, None, None, None, None, 7.0, 3.5, None, None]
    longs = [r[0] for r in col(spark, ["1,250", "3.5", "4.0", "-2", " - "]).select(parse_long("v")).collect()]
    assert longs == [1250, None, 4, -2, None]


def test_parse_timestamp_is_strict(spark):
    vals = ["2017-02-28 13:05:09", "2017-02-30 00:00:00", "00/00/0000", "unknown", "31-13-2016", "", None,
            "2016-9-1 00:00:00"]
    got = [r[0] for r in col(spark, vals).select(parse_timestamp("v")).collect()]
    assert got == [dt.datetime(2017, 2, 28, 13, 5, 9)] + [None] * 7


def test_round_half_even(spark):
    got = [r[0] for r in col(spark, [0.125, 0.545, 1.015], "double").select(round_half_even("v", 2)).collect()]
    assert got == [0.12, 0.55, 1.01]


def test_price_band_is_right_closed(spark):
    got = [r[0] for r in col(spark, [0.0, 300000.0, 300001.0, 1000000.0, 1000001.0, None], "double")
           .select(price_band("v")).collect()]
    assert got == [None, "Low (<$300K)", "Mid-Low ($300K-$600K)", "Mid-High ($600K-$1M)", "High (>$1M)", None]


def test_season_and_borough(spark):
    months = [r[0] for r in col(spark, [12, 1, 3, 6, 9, 13], "int").select(sale_season("v")).collect()]
    assert months == ["Winter", "Winter", "Spring", "Summer", "Fall", None]
    names = [r[0] for r in col(spark, [1, 5, 6, None], "bigint").select(borough_name("v")).collect()]
    assert names == ["Manhattan", "Staten Island", None, None]


def test_fixed_bins(spark):
    lo, hi, mid = fixed_bins("v", 0, 160, 20)
    got = [r[0] for r in col(spark, [0.0, 20.0, 21.0, 160.0, 161.0], "double").select(mid).collect()]
    assert got == [None, 10.0, 30.0, 150.0, None]


def test_scale_conf_sizes_partitions():
    from parcelframe.session import scale_conf
    small = scale_conf(10 << 20)
    big = scale_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 200_000
    assert int(scale_conf(1 << 40)["spark.sql.shuffle.partitions"]) == 12289
