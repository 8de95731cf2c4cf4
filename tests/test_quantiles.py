import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from parcelframe.operators.quantiles import group_quantiles, midranks


def _data(spark):
    rng = np.random.default_rng(3)
    # One hot key holding most rows, ties, and nulls.
    keys = np.where(rng.random(3000) < 0.6, "hot", rng.choice(["a", "b", "c"], 3000))
    vals = np.round(rng.lognormal(3, 1, 3000), 1)
    vals[::17] = np.nan
    pdf = pd.DataFrame({"k": keys, "v": vals})
    return pdf, spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "k string, v double")


def test_strategies_agree_with_pandas(spark):
    pdf, df = _data(spark)
    specs = {"q1": ("v", 0.25), "med": ("v", 0.5), "p99": ("v", 0.99)}
    exp = pdf.groupby("k")["v"].quantile([0.25, 0.5, 0.99]).unstack()
    for strategy in ("aggregate", "ranked"):
        got = {r["k"]: r for r in group_quantiles(df, ["k"], specs, strategy=strategy, buckets=4).collect()}
        for k in exp.index:
            assert np.isclose(got[k]["q1"], exp.loc[k, 0.25])
            assert np.isclose(got[k]["med"], exp.loc[k, 0.5])
            assert np.isclose(got[k]["p99"], exp.loc[k, 0.99])


def test_midranks_match_pandas(spark):
    pdf, df = _data(spark)
    ranks = midranks(df, ["k"], "v", buckets=8).collect()
    got = {(r["k"], r["_v"]): r["midrank"] for r in ranks}
    clean = pdf.dropna()
    clean = clean.assign(r=clean.groupby("k")["v"].rank(method="average"))
    for row in clean.drop_duplicates(["k", "v"]).itertuples():
        assert got[(row.k, row.v)] == row.r


def test_kpi_table_same_under_both_strategies(spark, data_root):
    import os
    from parcelframe.operators import kpis
    from parcelframe.plans import inputs
    from parcelframe.session import QUANTILE_STRATEGY_CONF
    market = inputs.market(spark, os.path.join(data_root, "sf0.001"))
    exact = sorted(map(tuple, kpis.kpi_borough_extended(market).collect()))
    spark.conf.set(QUANTILE_STRATEGY_CONF, "ranked")
    try:
        ranked = sorted(map(tuple, kpis.kpi_borough_extended(market).collect()))
    finally:
        spark.conf.unset(QUANTILE_STRATEGY_CONF)
    assert ranked == exact


def test_auto_strategy_switches_on_distinct_count(spark):
    from parcelframe.operators.quantiles import choose_strategy
    from parcelframe.session import QUANTILE_AUTO_LIMIT_CONF
    df = spark.range(20_000_000).where("id % 400 = 0").selectExpr("id % 3 as k", "cast(id as double) as v")
    assert choose_strategy(df, ["k"], ["v"]) == "aggregate"
    spark.conf.set(QUANTILE_AUTO_LIMIT_CONF, "1000")
    try:
        assert choose_strategy(df, ["k"], ["v"]) == "ranked"
        assert sorted(map(tuple, group_quantiles(df, ["k"], {"m": ("v", 0.5)}).collect())) == \
            sorted(map(tuple, group_quantiles(df, ["k"], {"m": ("v", 0.5)}, strategy="aggregate").collect()))
    finally:
        spark.conf.set(QUANTILE_AUTO_LIMIT_CONF, "2000000")


def test_input_size_comes_from_the_optimizer(spark, data_root):
    from parcelframe.operators.quantiles import small_input
    assert small_input(spark.read.parquet(f"{data_root}/sf0.001/sales_raw.parquet").groupBy("borough").count())
    assert not small_input(spark.range(100_000_000))
    unknown = spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "v long")
    assert not small_input(unknown)


def test_ranks_of_a_large_input_use_several_buckets(spark):
    df = spark.range(20_000_000).where("id % 10007 = 0").selectExpr("id % 2 as k", "cast(id div 100000 as double) as v")
    ranked = {(r.k, r._v): r.midrank for r in midranks(df, ["k"], "v").collect()}
    assert ranked == {(r.k, r._v): r.midrank for r in midranks(df, ["k"], "v", buckets=1).collect()}


def test_only_values_near_a_quantile_are_ranked(spark, monkeypatch):
    from parcelframe.operators import quantiles
    df = spark.range(400_000).selectExpr("if(id % 4 = 0, null, id % 2) as k", "cast(pmod(hash(id), 1000003) as double) as v",
                                         "if(id % 2 = 0, 7L, null) as same")
    specs = {"first": ("v", 0.0), "low": ("v", 0.0003), "q1": ("v", 0.25), "q99": ("v", 0.99), "last": ("v", 1.0), "tied": ("same", 0.5)}
    ranked = []
    cumulative = quantiles.cumulative_counts
    monkeypatch.setattr(quantiles, "cumulative_counts", lambda counts, *a, **k: ranked.append(counts) or cumulative(counts, *a, **k))
    for keys in ([], ["k"]):
        got, exact = ({r[:len(keys)]: r[len(keys):] for r in group_quantiles(df, keys, specs, strategy=s).collect()} for s in ("ranked", "aggregate"))
        assert got.keys() == exact.keys()
        for k, row in exact.items():
            assert [x is None for x in got[k]] == [x is None for x in row]
            assert np.allclose([x or 0 for x in got[k]], [x or 0 for x in row], rtol=1e-12)
    assert all(counts.count() < 4_000 for counts in ranked)
    monkeypatch.setattr(quantiles, "MOST_BROADCAST_GROUPS", 1)
    assert {r[0]: r[1] for r in group_quantiles(df, ["k"], {"m": ("v", 0.25)}, strategy="ranked").collect()} == {k[0]: row[2] for k, row in exact.items()}
    assert group_quantiles(df.where("false"), [], {"m": ("v", 0.5)}, strategy="ranked").collect() == [(None,)]
