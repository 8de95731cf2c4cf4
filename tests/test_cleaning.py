from pyspark.sql import functions as F

from parcelframe.operators.cleaning import (drop_blank, drop_duplicates, impute_group_median, sample_rows,
                                            typed_sales)
from parcelframe.operators.features import analysis_table
from parcelframe.schema import RAW_COLUMNS


def raw_rows(spark, rows):
    """Raw sales rows made up for the tests; unspecified fields are null."""
    full = [{c: r.get(c) for c in RAW_COLUMNS} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in full],
                                 ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_drop_blank_tax_class(spark):
    df = spark.createDataFrame([(" ",), ("\t",), ("nan",), (None,), (" 2B ",)], "tax_class_at_present string")
    assert [r[0] for r in drop_blank(df).collect()] == ["2B"]


def test_impute_group_median(spark):
    df = spark.createDataFrame([(1, 1900.0), (1, 1901.0), (1, 0.0), (2, 0.0), (None, 1950.0), (None, 0.0)],
                               "borough bigint, year_built double")
    got = sorted(impute_group_median(df).collect(), key=lambda r: (r[0] is None, r[0] or 0, r[1] or 0))
    assert [tuple(r) for r in got] == [(1, 1900.0), (1, 1900.5), (1, 1901.0), (2, None), (None, None),
                                       (None, 1950.0)]


def test_duplicates_differ_only_in_index(spark):
    raw = raw_rows(spark, [{"export_index": "1", "borough": "1", "block": "5"},
                           {"export_index": "2", "borough": "1", "block": "5"}])
    assert drop_duplicates(typed_sales(raw)).count() == 1


def test_market_flag_and_floor(spark):
    raw = raw_rows(spark, [{"sale_price": p, "block": "1"} for p in ["99", "100", "9,999", "10,000", None]])
    a = analysis_table(typed_sales(raw)).orderBy(F.col("sale_price").asc_nulls_last()).collect()
    assert [r["is_market_sale"] for r in a] == [False, True, True, True, False]
    assert typed_sales(raw).where(F.col("sale_price") >= 10000).count() == 1


def test_sample_rows_is_repeatable_and_whole(spark):
    # Made-up rows with repeats: identical rows are separate candidates.
    df = spark.createDataFrame([(i % 7, float(i % 3)) for i in range(200)], "a int, b double")
    s1 = sorted(map(tuple, sample_rows(df, 50, 42).collect()))
    s2 = sorted(map(tuple, sample_rows(df.repartition(5), 50, 42).collect()))
    assert s1 == s2 and len(s1) == 50
    assert sorted(map(tuple, sample_rows(df, 500, 42).collect())) == sorted(map(tuple, df.collect()))
    assert s1 != sorted(map(tuple, sample_rows(df, 50, 7).collect()))


def test_expand_repeats_splits_heavy_rows(spark):
    from parcelframe.operators.cleaning import expand_repeats
    df = spark.createDataFrame([("a",)] * 25 + [("b",)] * 3, "k string")
    out = expand_repeats(df, chunk=4).collect()
    assert sorted((r["k"], r["__dup"]) for r in out) == \
        sorted([("a", i) for i in range(1, 26)] + [("b", i) for i in range(1, 4)])


def test_filter_range_and_one_hot(spark):
    from parcelframe.operators.cleaning import filter_range
    from parcelframe.operators.features import one_hot
    df = spark.createDataFrame([(0.0,), (150.0,), (160.0,), (None,), (-1.0,)], "age double")
    assert sorted(r[0] for r in filter_range(df, "age", 0, 160).collect()) == [0.0, 150.0, 160.0]
    assert sorted(r[0] for r in filter_range(df, "age", 0, 160, inclusive=False).collect()) == [150.0]
    b = spark.createDataFrame([("Bronx",), ("Queens",)], "borough_name string")
    out = one_hot(b, "borough_name", ["Bronx", "Queens"], "bor_").orderBy("borough_name").collect()
    assert [r["bor_Queens"] for r in out] == [0.0, 1.0] and "bor_Bronx" not in out[0].asDict()


def test_quarter_units_fill_and_standardize(spark):
    import datetime as dt
    from parcelframe.operators.features import standardize, with_quarter
    from parcelframe.operators.profiling import fill_units
    df = spark.createDataFrame([(dt.datetime(2017, 2, 1), None, 2, None), (dt.datetime(2017, 11, 30), 1, None, 3)],
                               "sale_date timestamp_ntz, residential_units bigint, commercial_units bigint, "
                               "total_units bigint")
    assert [r["sale_quarter"] for r in with_quarter(df).orderBy("sale_date").collect()] == ["Q1", "Q4"]
    filled = fill_units(df).orderBy("sale_date").collect()
    assert [(r[1], r[2], r[3]) for r in filled] == [(0, 2, 0), (1, 0, 3)]
    z = standardize(spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, c double"), ["a", "c"]).collect()
    assert sorted(r["z_a"] for r in z) == [-1.0, 1.0] and all(r["z_c"] == 0.0 for r in z)
