from parcelframe.operators import profiling


def test_approx_audit_is_exact_for_small_and_close_for_large(spark):
    df = spark.createDataFrame([(str(i), str(i % 7) if i % 5 else None) for i in range(20000)], "a string, b string")
    got = {r["column_name"]: r for r in profiling.approx_schema_audit(df).collect()}
    assert got["b"]["approx_distinct"] == 7 and got["b"]["null_count"] == 4000
    assert abs(got["a"]["approx_distinct"] - 20000) / 20000 < 0.05


def test_schema_audit_samples_and_counts(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), (None,), (" a",)], "x string")
    row = profiling.schema_audit(df).first()
    assert (row["distinct_values"], row["null_count"], row["samples"]) == (3, 1, [" a", "a"])


def test_describe_text_top_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "neighborhood string")
    row = [r for r in profiling.describe_columns(df).collect() if r["column_name"] == "neighborhood"][0]
    assert (row["count"], row["distinct"], row["top"], row["top_freq"]) == (4, 2, "a", 2)


def test_blank_counts_skip_nulls(spark):
    df = spark.createDataFrame([(" ",), ("\t",), ("",), (None,), ("x",)], "address string")
    assert [tuple(r) for r in profiling.blank_counts(df).collect()] == [("address", 3)]


def test_overview_tells_rows_apart_by_digest(spark):
    rows = [("1", "ab", "c"), ("2", "a", "bc"), ("3", "a", "bc"), ("3", "a", "bc"), ("4", None, "x"), ("5", "", "x"), (None, "-", "x"), (None, "-", "x")]
    df = spark.createDataFrame(rows, "export_index string, a string, b string")
    out = profiling.table_overview(df)
    assert tuple(out.first()) == (8, 3, 2, 3)
    shuffled = [line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and all("digest" in line and "a#" not in line for line in shuffled)
