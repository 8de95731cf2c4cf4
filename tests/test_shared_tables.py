"""Queries that share a split or a segmentation read one stored copy of it."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelframe.operators import cleaning, segments
from parcelframe.plans import inputs, statistics


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_regression_queries_match_numpy_on_one_split(spark, folder):
    market = inputs.market(spark, folder)
    split = statistics._split_rows(spark, folder)
    rows = split.toPandas()
    shown = statistics.train_test_split(spark, folder)
    assert shown.columns == ["block", "lot", "sale_date", "sale_price", "is_test"]
    wanted = market.where("gross_square_feet > 100 AND borough_name IS NOT NULL AND building_age BETWEEN 0 AND 200")
    assert shown.count() == len(rows) == wanted.count()
    assert shown.where("is_test").count() == rows.is_test.sum() and abs(rows.is_test.mean() - 0.2) < 0.03

    boroughs = sorted(rows.borough_name.unique())[1:]
    x = np.column_stack([np.ones(len(rows)), rows.log_sqft, rows.building_age, *[rows.borough_name == b for b in boroughs]]).astype(float)
    y, test = rows.y.to_numpy(), rows.is_test.to_numpy()
    metrics = {r.model: r for r in statistics.regression_metrics(spark, folder).collect()}
    r2 = {}
    for name, query, terms in (("simple", statistics.simple_regression, 2), ("multiple", statistics.multiple_regression, x.shape[1])):
        beta, *_ = np.linalg.lstsq(x[~test, :terms], y[~test], rcond=None)
        got = query(spark, folder).collect()
        assert np.allclose([r.coefficient for r in got], beta, rtol=1e-6)
        assert name == "multiple" or got[0].train_rows == (~test).sum()
        pred = x[test, :terms] @ beta
        r2[name] = 1 - ((y[test] - pred) ** 2).sum() / ((y[test] - y[test].mean()) ** 2).sum()
        m = metrics[name]
        assert m.test_rows == test.sum() and np.isclose(m.r2, r2[name]) and np.isclose(m.mae_log, np.abs(y[test] - pred).mean())
        assert np.isclose(m.median_abs_usd, np.median(np.abs(10 ** y[test] - 10 ** pred)))
    compared = statistics.compare_models(spark, folder).collect()
    gain = {r.term: r.value for r in compared if r.kind == "gain"}
    assert np.isclose(gain["r2_points"], 100 * (r2["multiple"] - r2["simple"]))
    sizes = [abs(r.value) for r in compared if r.kind == "coefficient"]
    assert len(sizes) == x.shape[1] - 1 and sizes == sorted(sizes, reverse=True)


def test_segment_queries_search_once(spark, folder, monkeypatch):
    searches = []
    search = segments.select_k
    monkeypatch.setattr(segments, "select_k", lambda *a, **k: searches.append(1) or search(*a, **k))
    chosen = segments.chosen_k(statistics.select_k(spark, folder))
    labels = {r.neighborhood: r.cluster for r in statistics.kmeans_segments(spark, folder).collect()}
    assert statistics.segment_silhouette(spark, folder).first().k == chosen == len(set(labels.values()))
    assert statistics.cluster_profile(spark, folder).count() == chosen
    sales = {r.neighborhood: r.n_sales for r in statistics.segment_features(spark, folder).collect()}
    wanted = [(c, i + 1, n, sales[n]) for c in range(chosen) for i, n in
              enumerate(sorted((n for n in labels if labels[n] == c), key=lambda n: (-sales[n], n))[:5])]
    assert sorted(map(tuple, statistics.cluster_exemplars(spark, folder).collect())) == wanted
    assert len(searches) <= 1


def test_imputation_leaves_rows_where_they_are(spark, monkeypatch):
    rows = [(1, 1900.0), (1, 1950.0), (1, 0.0), (2, None), (None, 0.0), (None, 1999.0), (3, 1980.0), (3, None)]
    df = spark.createDataFrame(rows, "borough long, year_built double")
    key = lambda r: (r[0] or 0, r[1] or 0)
    wanted = sorted([(1, 1900.0), (1, 1950.0), (1, 1925.0), (2, None), (None, None), (None, 1999.0), (3, 1980.0), (3, 1980.0)], key=key)
    filled = cleaning.impute_group_median(df)
    assert "Exchange hashpartitioning" not in filled._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, filled.collect()), key=key) == wanted
    monkeypatch.setattr(cleaning, "MOST_BROADCAST_GROUPS", 1)
    assert sorted(map(tuple, cleaning.impute_group_median(df).collect()), key=key) == wanted
    assert cleaning.impute_group_median(df.where(F.lit(False))).count() == 0
