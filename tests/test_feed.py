import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from parcelframe.operators import feed as ops
from parcelframe.plans.feed import run_feed_merge
from parcelframe.schema import FEED_RAW_COLUMNS
from parcelframe.sources.files import table_path
from parcelframe.streaming.feed_kpis import run_feed_kpi_stream

SCHEMA = "feed_offset bigint, release_month string, received_at timestamp, " + \
    ", ".join(f"{c} string" for c in FEED_RAW_COLUMNS)


def feed_rows(spark, rows):
    """Made-up feed rows: (offset, release, received day, borough, block, lot, price, date)."""
    out = []
    for off, rel, day, bor, block, lot, price, date in rows:
        vals = {c: None for c in FEED_RAW_COLUMNS}
        vals.update(borough=bor, block=block, lot=lot, sale_price=price, sale_date=date, apartment_number=" ")
        out.append((off, rel, dt.datetime(2016, 10, 1) + dt.timedelta(days=day),
                    *[vals[c] for c in FEED_RAW_COLUMNS]))
    return spark.createDataFrame(out, SCHEMA)


ROWS = [
    (1, "2016-10", 3, "1", "10", "5", "0", "2016-09-10 00:00:00"),
    (2, "2016-10", 3, "2", "11", "6", "500,000", "2016-09-12 00:00:00"),
    (3, "2016-11", 33, " 1", "10", "5 ", "750,000", "2016-09-10 00:00:00"),
    (4, "2016-11", 33, "2", "11", "6", "500,000", "2016-09-12 00:00:00"),
    (5, "2016-12", 64, "3", "12", "7", "20,000", "2016-01-02 00:00:00"),
    (6, "2016-12", 20, "1", "10", "5", "1", "2016-09-10 00:00:00"),
]


def test_merge_latest_wins_and_counts_versions(spark):
    cur = {r["feed_offset"]: r["versions"] for r in ops.current_sales(feed_rows(spark, ROWS)).collect()}
    assert cur == {3: 3, 4: 2, 5: 1}


def test_release_merge_is_restartable(spark, scratch, monkeypatch):
    feed = feed_rows(spark, ROWS)
    whole = sorted(map(tuple, ops.current_sales(feed).collect()))
    table = os.path.join(scratch, "table")
    # A run that stopped after the first release.
    run_feed_merge(spark, feed.where(F.col("release_month") == "2016-10"), table)
    # A stop after the second release was staged but before the table was replaced.
    with monkeypatch.context() as m:
        m.setattr("parcelframe.plans.feed.replace_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_feed_merge(spark, feed.where(F.col("release_month") == "2016-11"), table)
    resumed = sorted(map(tuple, run_feed_merge(spark, feed, table).collect()))
    assert resumed == whole
    again = sorted(map(tuple, run_feed_merge(spark, feed, table).collect()))
    assert again == whole


def test_merge_does_not_depend_on_how_the_feed_is_split(spark, scratch):
    feed = feed_rows(spark, ROWS + [(7, "2016-10", 4, "2", "11", "6", "1", "2016-09-12 00:00:00")])
    whole = sorted(map(tuple, ops.current_sales(feed).collect()))
    for cut in (1, 3, 5):
        table = os.path.join(scratch, f"cut{cut}")
        run_feed_merge(spark, feed.where(F.col("feed_offset") <= cut), table)
        run_feed_merge(spark, feed.where(F.col("feed_offset") > cut), table)
        assert sorted(map(tuple, run_feed_merge(spark, feed, table).collect())) == whole


def test_failed_rows_are_quarantined_and_valid_ones_merged(spark, scratch):
    feed = feed_rows(spark, ROWS + [(8, "2016-12", 70, "9", "1", "1", "x", "2016-09-12 00:00:00")])
    merged = run_feed_merge(spark, feed, f"{scratch}/t", validate=True)
    assert 8 not in {r.feed_offset for r in merged.collect()}
    kept = spark.read.parquet(f"{scratch}/t/quarantine").collect()
    assert [(r.feed_offset, r.sale_price, r.reasons) for r in kept] == [(8, "x", ["borough", "sale_price"])]
    quality = {r.release_month: tuple(r)[1:] for r in ops.quality_by_release(feed).collect()}
    assert quality["2016-12"] == (3, 1, 1, 1, 0, 1 / 3) and quality["2016-10"] == (2, 0, 0, 0, 0, 0)


def test_stream_reads_a_table_of_part_files(spark, scratch):
    from parcelframe.streaming.feed_kpis import feed_monthly_kpis_stream
    feed = feed_rows(spark, ROWS)
    feed.repartition(3).write.parquet(f"{scratch}/sales_feed.parquet")
    assert feed_monthly_kpis_stream(spark, scratch).collect() == ops.monthly_price_kpis(ops.current_sales(feed)).orderBy("period").collect()


def test_stream_catches_up_in_few_batches(spark, scratch):
    feed = feed_rows(spark, [(i, "2016-10", i, "1", "10", str(i % 7), f"{i}0000", "2016-09-10 00:00:00") for i in range(1, 13)])
    feed.repartitionByRange(12, "feed_offset").write.parquet(f"{scratch}/src")
    got = run_feed_kpi_stream(spark, f"{scratch}/src", f"{scratch}/out").collect()
    assert got == ops.monthly_price_kpis(ops.current_sales(feed)).collect()
    assert len([f for f in os.listdir(f"{scratch}/out/kpi_applied") if f.startswith("batch_")]) <= 4


def test_release_changes(spark):
    rows = {r["release_month"]: r for r in ops.release_changes(feed_rows(spark, ROWS)).collect()}
    assert (rows["2016-10"]["new_sales"], rows["2016-11"]["revised_rows"], rows["2016-11"]["same_rows"]) == (2, 1, 1)
    assert rows["2016-12"]["late_rows"] == 1
    for r in rows.values():
        assert r["new_sales"] + r["same_rows"] + r["revised_rows"] == r["rows"]


def test_validation_reasons(spark):
    bad = feed_rows(spark, [(9, "2016-10", 1, "7", "1", "1", "12d", "2017-02-30 00:00:00"),
                            (10, "2016-10", 1, "2", "1", "2", " - ", "2017-02-03 00:00:00")])
    got = sorted(map(tuple, ops.validation_failures(bad).collect()))
    assert got == [(9, "borough"), (9, "sale_date"), (9, "sale_price")]


def test_stream_equals_batch_and_survives_restart(spark, scratch, data_root):
    feed = spark.read.parquet(table_path(os.path.join(data_root, "sf0.001"), "sales_feed"))
    src = os.path.join(scratch, "src")
    releases = sorted(r[0] for r in feed.select("release_month").distinct().collect())
    for i, rel in enumerate(releases[:4]):
        feed.where(F.col("release_month") == rel).coalesce(1).write.parquet(f"{src}/part_{i:02d}")
    out = os.path.join(scratch, "out")
    run_feed_kpi_stream(spark, f"{src}/part_*", out, file_glob="*.parquet")
    rest = feed.where(~F.col("release_month").isin(*releases[:4]))
    rest.coalesce(1).write.parquet(f"{src}/part_99")
    got = sorted(map(tuple, run_feed_kpi_stream(spark, f"{src}/part_*", out, file_glob="*.parquet").collect()))
    exp = sorted(map(tuple, ops.monthly_price_kpis(ops.current_sales(feed)).collect()))
    assert got == exp
