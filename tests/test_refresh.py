import pytest
from pyspark.sql import functions as F

from parcelframe.operators import feed as ops
from parcelframe.plans import refresh


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def feed(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/sales_feed.parquet").where(F.col("release_month") <= "2016-12")
    # Made-up later copies of some sales, whose borough or price can't be read.
    later = rows.where("feed_offset < 40").withColumn("feed_offset", F.col("feed_offset") + 10_000_000).withColumn(
        "received_at", F.expr("received_at + INTERVAL 90 DAYS"))
    return rows.unionByName(later.withColumn("borough", F.lit("9"))).unionByName(
        later.withColumns({"feed_offset": F.col("feed_offset") + 100, "sale_price": F.lit("12d")})).cache()


def tables(spark, table_dir, published):
    read = lambda name: rows(spark.read.parquet(f"{published}/{name}"))
    kept = spark.read.parquet(f"{table_dir}/quarantine").drop("batch")
    return [rows(kept), rows(spark.read.parquet(f"{table_dir}/state")), read("cleaned"), *map(read, refresh.KPI_TABLES)]


def test_tables_do_not_depend_on_how_the_feed_is_split(spark, scratch, feed):
    whole = tables(spark, f"{scratch}/whole", refresh.run_refresh(spark, feed, f"{scratch}/whole"))
    valid, failed = ops.split_valid(feed)
    assert whole[0] == rows(failed) and len(whole[0]) > 0
    assert whole[2] == rows(refresh.clean_current(ops.current_sales(valid))) and len(whole[2]) > 0
    part = F.pmod(F.xxhash64("feed_offset"), F.lit(3))
    for i in range(3):
        last = refresh.run_refresh(spark, feed.where(part == i), f"{scratch}/parts")
    assert tables(spark, f"{scratch}/parts", last) == whole
    # A run without new rows finds everything in place.
    assert refresh.run_refresh(spark, feed, f"{scratch}/parts") == last
    assert tables(spark, f"{scratch}/parts", last) == whole


def test_a_stop_before_publishing_is_made_up_for(spark, scratch, feed, monkeypatch):
    with monkeypatch.context() as m:
        m.setattr(refresh, "clean_current", lambda current: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.run_refresh(spark, feed, f"{scratch}/t")
    published = refresh.run_refresh(spark, feed, f"{scratch}/t")
    assert rows(spark.read.parquet(f"{published}/cleaned")) == rows(refresh.clean_current(ops.current_sales(ops.split_valid(feed)[0])))
