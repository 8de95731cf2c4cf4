"""The approximate queries keep their stated error bounds on real tables."""

import os

import duckdb
import numpy as np

from parcelframe.plans import intake, strict


def test_approx_medians_within_one_percent_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = {(r["borough_name"], r["neighborhood"]): r for r in strict.kpi_neighborhood_approx(spark, folder).collect()}
    exact = {(r["borough_name"], r["neighborhood"]): r for r in strict.kpi_neighborhood(spark, folder).collect()}
    assert set(approx) == set(exact)
    table = strict.strict_table(spark, folder).select("borough_name", "neighborhood", "sale_price").toPandas()
    for key, row in approx.items():
        assert row["transaction_volume"] == exact[key]["transaction_volume"]
        values = np.sort(table[(table.borough_name == key[0]) & (table.neighborhood == key[1])]
                         .sale_price.dropna().to_numpy())
        n = len(values)
        middle = (n - 1) / 2
        ranks = np.nonzero(np.isclose(values, row["median_sale_price"], rtol=0, atol=0.006))[0]
        assert len(ranks) and min(abs(ranks - middle)) <= max(1.0, 0.01 * n), key


def test_approx_audit_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["column_name"]: r for r in intake.approx_schema_audit(spark, folder).collect()}
    con = duckdb.connect()
    for c, r in got.items():
        exact, nulls = con.execute(
            f"SELECT count(DISTINCT {c}), count(*) FILTER (WHERE {c} IS NULL) "
            f"FROM read_parquet('{folder}/sales_raw.parquet')").fetchone()
        assert r["null_count"] == nulls
        if exact < 100:
            assert r["approx_distinct"] == exact, c
        else:
            assert abs(r["approx_distinct"] - exact) <= 0.05 * exact, c
