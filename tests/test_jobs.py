import os

from parcelframe.operators.cleaning import typed_sales
from parcelframe.plans import inputs, intake, iqr, strict
from parcelframe.sources.files import path_exists, read_sales_raw, table_path


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_strict_job_writes_every_output(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "strict")
    run = strict.run_strict_job(spark, table_path(folder, "sales_raw"), out)
    for name in ("cleaned_csv", "kpi_borough", "kpi_neighborhood", "kpi_monthly", "dashboard_extract"):
        assert path_exists(spark, f"{out}/{name}/_SUCCESS")
    assert rows(run.cleaned) == rows(strict.clean_strict(typed_sales(read_sales_raw(spark, table_path(folder, "sales_raw")))))
    funnel = {r["step"]: r for r in run.funnel.collect()}
    assert funnel[7]["rows_left"] == run.cleaned.count()
    assert sum(funnel[i]["rows_removed"] for i in range(8)) + funnel[7]["rows_left"] == funnel[0]["rows_left"]
    assert run.summary.first()["total_transactions"] == run.cleaned.count()
    extract = spark.read.option("header", "true").csv(f"{out}/dashboard_extract")
    assert extract.columns[:3] == ["borough", "borough_name", "neighborhood"] and len(extract.columns) == 21


def test_iqr_job_and_quality(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    run = iqr.run_iqr_job(spark, table_path(folder, "sales_raw"), os.path.join(scratch, "iqr"))
    q = run.quality.first()
    assert q["rows"] == run.cleaned.count() and q["columns"] == 23
    assert rows(run.cleaned) == rows(iqr.clean_iqr(inputs.typed(spark, folder)))


def test_snapshot_is_unchanged_raw(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    run = intake.run_intake(spark, inputs.raw(spark, folder), os.path.join(scratch, "intake"))
    assert rows(run.snapshot) == rows(inputs.raw(spark, folder))
    assert run.overview.first()["rows"] == run.snapshot.count()
