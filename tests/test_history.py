import datetime as dt

from pyspark.sql import functions as F

from parcelframe.operators import feed as ops
from parcelframe.operators.history import sales_at, version_history
from parcelframe.schema import FEED_RAW_COLUMNS
from tests.test_feed import feed_rows


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_versions_open_when_a_row_differs_from_the_one_before(spark):
    # Made-up rows: a repeat, a change, a change back, and two versions that arrive at the same instant.
    feed = feed_rows(spark, [
        (1, "2016-10", 3, "1", "10", "5", "100", "2016-09-10 00:00:00"), (2, "2016-10", 4, "1", "10", "5", "100", "2016-09-10 00:00:00"),
        (3, "2016-10", 5, " 1", "10", "5", "100", "2016-09-10 00:00:00"), (4, "2016-10", 6, "1", "10", "5", "100", "2016-09-10 00:00:00"),
        (5, "2016-10", 6, "1", "10", "5", None, "2016-09-10 00:00:00"), (6, "2016-10", 9, "1", "10", "5", None, "2016-09-10 00:00:00"),
        (7, "2016-10", 1, "2", "10", "5", None, None)])
    day = lambda n: dt.datetime(2016, 10, 1) + dt.timedelta(days=n)
    got = [tuple(r)[:5] for r in version_history(feed).orderBy("feed_offset").collect()]
    assert got == [(1, 1, day(3), day(5), False), (3, 2, day(5), day(6), False), (4, 3, day(6), day(6), False),
                   (5, 4, day(6), None, True), (7, 1, day(1), None, True)]


def test_history_gives_the_sales_of_any_time(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/sales_feed.parquet")
    history = version_history(feed).cache()
    first, last = feed.agg(F.min("received_at"), F.max("received_at")).first()
    for time in (first - dt.timedelta(days=1), first, first + (last - first) / 3, first + (last - first) / 2, last):
        then = ops.current_sales(feed.where(F.col("received_at") <= F.lit(time))).select(*FEED_RAW_COLUMNS)
        assert rows(sales_at(history, time)) == rows(then), time
    assert version_history(feed.limit(0)).count() == 0
