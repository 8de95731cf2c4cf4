import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from parcelframe.operators import forecast, segments
from parcelframe.operators.regression import fit_ols


def test_ols_matches_lstsq(spark):
    rng = np.random.default_rng(2)
    x1, x2 = rng.normal(size=300), rng.normal(size=300)
    y = 1.5 + 2 * x1 - 0.7 * x2 + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "a double, b double, y double")
    names, beta, n = fit_ols(df, [("intercept", F.lit(1.0)), ("a", F.col("a")), ("b", F.col("b"))])
    exp, *_ = np.linalg.lstsq(np.c_[np.ones(300), x1, x2], y, rcond=None)
    assert n == 300 and np.allclose(beta, exp)


def test_holt_on_a_line(spark):
    rows = [("s", dt.date(2016 + (8 + t) // 12, (8 + t) % 12 + 1, 1), t + 1, 10.0 * (t + 1)) for t in range(12)]
    series = spark.createDataFrame(rows, "series string, period date, t int, y double")
    got = [r["forecast"] for r in forecast.holt_forecast(series).collect()]
    assert np.allclose(got, [100, 110, 120])
    base = forecast.forecast_baselines(series).collect()
    assert [r["last_value"] for r in base] == [90.0] * 3 and base[0]["train_mean"] == 50.0


def _planted(spark):
    rng = np.random.default_rng(4)
    centers = np.array([[0, 0, 0, 0, 0], [8, 8, 0, 0, 0], [0, 8, 8, 8, 0]], dtype=float)
    rows = []
    for c in range(3):
        for i in range(15):
            rows.append((f"n{c}_{i}", *map(float, centers[c] + rng.normal(scale=0.2, size=5))))
    return spark.createDataFrame(rows, "neighborhood string, " + ", ".join(f"{z} double" for z in segments.Z_FEATURES))


def test_kmeans_finds_planted_clusters(spark):
    matrix = _planted(spark)
    sel = segments.select_k(matrix, ks=[2, 3, 4], starts=5)
    assert segments.chosen_k(sel) == 3
    labels = {r["neighborhood"]: r["cluster"] for r in segments.kmeans_segments(matrix, 3, starts=5).collect()}
    groups = {}
    for name, c in labels.items():
        groups.setdefault(name.split("_")[0], set()).add(c)
    assert all(len(v) == 1 for v in groups.values()) and len({min(v) for v in groups.values()}) == 3


def test_silhouette_matches_brute_force(spark):
    matrix = _planted(spark)
    pts = {r["neighborhood"]: np.array([r[z] for z in segments.Z_FEATURES]) for r in matrix.collect()}
    names = sorted(pts)
    lab = {n: (0 if n.startswith("n0") else 1) for n in names}
    lab[names[-1]] = 2  # a singleton cluster scores 0
    clusters = spark.createDataFrame([(n, lab[n]) for n in names], "neighborhood string, cluster int")
    got = segments.segment_silhouette(matrix, clusters).first()["silhouette"]
    s = []
    for n in names:
        same = [m for m in names if lab[m] == lab[n] and m != n]
        if not same:
            s.append(0.0)
            continue
        a = np.mean([np.linalg.norm(pts[n] - pts[m]) for m in same])
        b = min(np.mean([np.linalg.norm(pts[n] - pts[m]) for m in names if lab[m] == c])
                for c in set(lab.values()) if c != lab[n])
        s.append((b - a) / max(a, b))
    assert np.isclose(got, np.mean(s))
