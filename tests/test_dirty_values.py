"""Values that raw files rarely hold.  All of them are made up for the tests."""

from pyspark.sql import functions as F

from parcelframe.functions.dates import parse_timestamp
from parcelframe.functions.labels import borough_name
from parcelframe.plans.inputs import materialized
from parcelframe.plans.intake import borough_value_counts


def test_borough_codes_that_are_no_small_number(spark):
    codes = spark.createDataFrame([(1,), (99999999999,), (None,)], "c bigint")
    assert [r[0] for r in codes.select(borough_name("c")).collect()] == ["Manhattan", None, None]
    raw = spark.createDataFrame([("1",), ("Q",), (None,)], "borough string")
    assert {r.borough_name: r.rows for r in borough_value_counts(raw).collect()} == {"Manhattan": 1, None: 2}


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("2017-01-01 00:00:60",), ("2017-01-01 00:00:59",)], "d string")
    assert [r[0] is None for r in df.select(parse_timestamp("d")).collect()] == [True, False]


def test_shared_table_follows_files_below_a_partition_folder(spark, scratch):
    path = f"{scratch}/t.parquet"
    spark.range(5).withColumn("p", F.lit(1)).write.partitionBy("p").parquet(path)
    read = lambda: materialized(spark, path, "copy", lambda: spark.read.parquet(path)).count()
    assert read() == 5
    spark.range(3).write.mode("append").parquet(f"{path}/p=1")
    assert read() == 8


def test_padded_dates_are_not_read(spark):
    # Made-up dates, as the raw file could hold them.
    from parcelframe.functions.dates import parse_timestamp
    rows = spark.createDataFrame([(t,) for t in ("2017-02-03 00:00:00", " 2017-02-03 00:00:00", "2017-02-03 00:00:00\t")], "d string")
    assert [r[0] is None for r in rows.select(parse_timestamp("d")).collect()] == [False, True, True]
