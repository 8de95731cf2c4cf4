import os

import pytest

from parcelframe.schema import RAW_COLUMNS
from parcelframe.sources.files import read_parquet, read_raw_csv, read_sales_raw, write_csv


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up awkward field values.
    odd = [" -  ", "", None, "1,250", 'say "hi"', "a\tb", "line\nbreak", "ÑANDÚ AVENUE", "x" * 500, " pad "]
    rows = [tuple(odd[(i + j) % len(odd)] for j in range(len(RAW_COLUMNS))) for i in range(len(odd))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    back = read_raw_csv(spark, path)
    key = lambda r: tuple("\0" if v is None else v for v in r)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(rows, key=key)


def test_missing_input_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_raw_csv(spark, os.path.join(scratch, "absent"))
    with pytest.raises(FileNotFoundError):
        read_sales_raw(spark, os.path.join(scratch, "absent.parquet"))
    with pytest.raises(FileNotFoundError):
        read_parquet(spark, os.path.join(scratch, "absent.parquet"))


def test_csv_columns_are_found_by_header(spark, scratch):
    from parcelframe.schema import RAW_COLUMNS
    from parcelframe.sources.files import read_raw_csv
    row = {c: f"value of {c}" for c in RAW_COLUMNS}
    shuffled = spark.createDataFrame([tuple(row[c] for c in reversed(RAW_COLUMNS)) + ("more",)],
                                     [c.upper().replace("_", " ") for c in reversed(RAW_COLUMNS)] + ["OTHER"])
    shuffled.write.option("header", "true").csv(f"{scratch}/any_order")
    assert read_raw_csv(spark, f"{scratch}/any_order").first().asDict() == row
    shuffled.drop("BOROUGH").write.option("header", "true").csv(f"{scratch}/short")
    with pytest.raises(ValueError, match="borough"):
        read_raw_csv(spark, f"{scratch}/short")


def test_csv_partitions_become_files_of_bounded_length(spark, scratch, monkeypatch):
    monkeypatch.setattr("parcelframe.sources.files.CSV_FILE_ROWS", 10)
    write_csv(spark.range(35).coalesce(1), f"{scratch}/rows")
    assert len([f for f in os.listdir(f"{scratch}/rows") if f.endswith(".csv")]) == 4
    assert spark.read.option("header", "true").csv(f"{scratch}/rows").count() == 35
