import pytest
from pyspark.sql import functions as F

from parcelframe.operators.cleaning import typed_sales
from parcelframe.plans import inputs, publish
from parcelframe.plans.strict import clean_strict
from parcelframe.schema import RAW_COLUMNS, TYPED_COLUMNS
from parcelframe.sources.files import read_csv_delivery, write_csv


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_all_tables_of_a_csv_file(spark, data_root, scratch, monkeypatch):
    raw = inputs.raw(spark, f"{data_root}/sf0.001")
    with pytest.raises(FileNotFoundError):
        publish.publish_csv(spark, f"{scratch}/absent", f"{scratch}/out")
    write_csv(raw, f"{scratch}/sales")
    first = {r.output: r for r in publish.publish_csv(spark, f"{scratch}/sales", f"{scratch}/out").collect()}
    assert len(first) == 14 and first["raw_audit_snapshot"][1:] == (raw.count(), 22, None)
    cleaned = clean_strict(typed_sales(raw))
    assert first["strict_clean_run"][1:] == (cleaned.count(), 26, cleaned.agg(F.sum("sale_price")).first()[0])
    old = publish.published(spark, f"{scratch}/out")
    assert rows(spark.read.parquet(f"{old}/strict_clean_run")) == rows(cleaned)
    # A run that stops leaves the old tables in place; the next one replaces all of them.
    with monkeypatch.context() as m:
        m.setattr(publish, "clean_iqr", lambda typed: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish.publish_csv(spark, f"{scratch}/sales", f"{scratch}/out")
    assert publish.published(spark, f"{scratch}/out") == old
    assert {r.output: r for r in publish.publish_csv(spark, f"{scratch}/sales", f"{scratch}/out").collect()} == first
    assert publish.published(spark, f"{scratch}/out") > old


def test_files_with_different_headers_are_one_delivery(spark, scratch):
    # Made-up values that tell which column they belong to.
    value = lambda c, i: None if i == 1 else " " if i == 2 else f" {c} {i},"
    table = lambda numbers, headers: spark.createDataFrame(
        [tuple(value(c, i) for c in headers) for i in numbers], ", ".join(f"`{h}` string" for h in headers.values()))
    write_csv(table([0, 1], {c: c for c in RAW_COLUMNS}), f"{scratch}/in/a")
    write_csv(table([2, 3], {c: f" {c.upper().replace('_', ' ')}  " for c in reversed(TYPED_COLUMNS)}).withColumn("more", F.lit("x")), f"{scratch}/in/b")
    got = read_csv_delivery(spark, f"{scratch}/in")
    assert got.columns == TYPED_COLUMNS
    assert rows(got) == sorted((tuple(value(c, i) for c in TYPED_COLUMNS) for i in range(4)), key=str)
    write_csv(table([4], {c: c for c in TYPED_COLUMNS if c != "sale_price"}), f"{scratch}/in/c")
    with pytest.raises(ValueError, match="sale_price"):
        read_csv_delivery(spark, f"{scratch}/in")
    with pytest.raises(FileNotFoundError):
        read_csv_delivery(spark, f"{scratch}/absent")
