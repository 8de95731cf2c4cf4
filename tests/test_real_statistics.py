"""Statistics on the sf0.01 tables against direct pandas / NumPy computations."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from parcelframe.functions.labels import BOROUGH_CHART_ORDER
from parcelframe.plans import inputs, statistics


@pytest.fixture(scope="module")
def market_pdf(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return inputs.market(spark, folder).select(
        "borough_name", "building_class_category", "log10_sale_price", "sale_date").toPandas()


def _kruskal(values, groups):
    df = pd.DataFrame({"v": values, "g": groups}).dropna()
    df["r"] = df["v"].rank(method="average")
    n = len(df)
    h = 12 / (n * (n + 1)) * sum(g["r"].sum() ** 2 / len(g) for _, g in df.groupby("g")) - 3 * (n + 1)
    t = df["v"].value_counts().to_numpy(dtype=float)
    return h / (1 - (t ** 3 - t).sum() / (n ** 3 - n))


def test_kruskal_wallis_matches_pandas(spark, data_root, market_pdf):
    got = {r["factor"]: r for r in statistics.kruskal_wallis_tests(spark, os.path.join(data_root, "sf0.01")).collect()}
    pdf = market_pdf.dropna(subset=["log10_sale_price"])
    b = pdf.dropna(subset=["borough_name"])
    assert math.isclose(got["borough"]["h_stat"], _kruskal(b.log10_sale_price, b.borough_name), rel_tol=1e-9)
    m = pdf.dropna(subset=["sale_date"])
    assert math.isclose(got["month"]["h_stat"], _kruskal(m.log10_sale_price, m.sale_date.dt.month), rel_tol=1e-9)


def test_mann_whitney_matches_pandas(spark, data_root, market_pdf):
    rows = statistics.mann_whitney_pairs(spark, os.path.join(data_root, "sf0.01")).collect()
    pdf = market_pdf.dropna(subset=["log10_sale_price", "borough_name"])
    for r in rows:
        a = pdf[pdf.borough_name == r["borough_a"]].log10_sale_price
        b = pdf[pdf.borough_name == r["borough_b"]].log10_sale_price
        pooled = pd.concat([a, b]).rank(method="average")
        u = pooled.iloc[:len(a)].sum() - len(a) * (len(a) + 1) / 2
        assert math.isclose(r["u_stat"], u, rel_tol=1e-12)
        n = len(a) + len(b)
        t = pd.concat([a, b]).value_counts().to_numpy(dtype=float)
        sd = math.sqrt(len(a) * len(b) / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
        z = (max(u, len(a) * len(b) - u) - len(a) * len(b) / 2 - 0.5) / sd
        assert math.isclose(r["p_value"], min(1.0, math.erfc(z / math.sqrt(2))), rel_tol=1e-6, abs_tol=1e-300)
    assert [(r["borough_a"], r["borough_b"]) for r in rows] == \
        [(BOROUGH_CHART_ORDER[i], BOROUGH_CHART_ORDER[j]) for i in range(5) for j in range(i + 1, 5)]


def test_chi_square_and_anova_match_numpy(spark, data_root, market_pdf):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["top_n"]: r for r in statistics.chi_square_borough_class(spark, folder).collect()}
    pdf = market_pdf.dropna(subset=["borough_name"])
    for top_n in (8, 5):
        counts = pdf.building_class_category.value_counts()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:top_n]
        sub = pdf[pdf.building_class_category.isin([k for k, _ in ranked])]
        o = pd.crosstab(sub.borough_name, sub.building_class_category).to_numpy(dtype=float)
        e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
        assert math.isclose(got[top_n]["chi2"], ((o - e) ** 2 / e).sum(), rel_tol=1e-9)
    a = statistics.anova_borough(spark, folder).first()
    v = market_pdf.dropna(subset=["borough_name", "log10_sale_price"])
    groups = [g.log10_sale_price.to_numpy() for _, g in v.groupby("borough_name")]
    allv = np.concatenate(groups)
    ssb = sum(len(g) * (g.mean() - allv.mean()) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    f = (ssb / (len(groups) - 1)) / (ssw / (len(allv) - len(groups)))
    assert math.isclose(a["f_stat"], f, rel_tol=1e-9)


def test_kmeans_is_a_fixed_point_with_exact_profile(spark, data_root, scratch):
    from parcelframe.operators import segments
    folder = os.path.join(data_root, "sf0.01")
    seg = statistics.Segmentation(spark, inputs.market(spark, folder), scratch)
    z = seg.matrix.toPandas().set_index("neighborhood")
    lab = seg.clusters.toPandas().set_index("neighborhood")["cluster"]
    x = z.loc[lab.index, segments.Z_FEATURES].to_numpy()
    k = seg.k
    assert sorted(lab.unique()) == list(range(k))
    means = np.array([x[lab.to_numpy() == c].mean(axis=0) for c in range(k)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), lab.to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert list(means[:, 0]) == sorted(means[:, 0])
    prof = {r["cluster"]: r for r in segments.cluster_profile(seg.features, seg.clusters).collect()}
    feats = seg.features.toPandas().set_index("neighborhood").loc[lab.index]
    for c in range(k):
        members = feats[lab.to_numpy() == c]
        assert prof[c]["n_hoods"] == len(members)
        assert prof[c]["median_price"] == round(float(members.median_price.median()), 2)


def test_silhouette_on_real_segments(spark, data_root, scratch):
    from parcelframe.operators import segments
    folder = os.path.join(data_root, "sf0.01")
    seg = statistics.Segmentation(spark, inputs.market(spark, folder), scratch, k=3)
    got = segments.segment_silhouette(seg.matrix, seg.clusters).first()
    z = seg.matrix.toPandas().set_index("neighborhood")
    lab = seg.clusters.toPandas().set_index("neighborhood")["cluster"]
    x = z.loc[lab.index, segments.Z_FEATURES].to_numpy()
    y = lab.to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(x)):
        same = (y == y[i])
        if same.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, y == c].mean() for c in set(y) if c != y[i])
        s.append((b - a) / max(a, b))
    assert got["k"] == 3 and got["neighborhoods"] == len(x)
    assert math.isclose(got["silhouette"], float(np.mean(s)), rel_tol=1e-9)
