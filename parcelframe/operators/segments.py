"""Neighborhood segmentation: profile table, scaled matrix, k-means and silhouettes.

K-means runs Lloyd's algorithm for many (k, start) runs at once: each
iteration is one Spark job that assigns every point of every run to its
nearest center (centers are a small table joined by run id) and averages
the members per (run, cluster).  Only the centers - runs x k x 5 numbers -
return to the driver between iterations, as in MLlib.

The Euclidean silhouette needs all point-to-point distances.  Points are
hashed into blocks; each point meets every block's member list through an
equi-join on the block number, and distances are summed per cluster inside
the JVM with higher-order functions.  Memory per row is one block, and no
pair is ever materialized as a row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.numbers import round_half_even
from parcelframe.operators.explore import top_per_group
from parcelframe.operators.features import log10_floor, standardize
from parcelframe.operators.quantiles import group_quantiles

FEATURES = ["median_price", "median_ppsqft", "median_sqft", "median_age", "share_multi"]
Z_FEATURES = ["z_price", "z_ppsqft", "z_sqft", "z_age", "z_multi"]


def segment_features(market: DataFrame, min_n: int = 50) -> DataFrame:
    """Per neighborhood name: medians of price, unit price, area and age, sales and multi-unit share."""
    df = market.where(F.col("neighborhood").isNotNull())
    multi = F.coalesce(F.col("residential_units") > 2, F.lit(False)).cast("double")
    out = group_quantiles(df, ["neighborhood"],
                          {"median_price": ("sale_price", 0.5), "median_ppsqft": ("price_per_sqft", 0.5),
                           "median_sqft": ("gross_square_feet", 0.5), "median_age": ("building_age", 0.5)},
                          [F.count(F.lit(1)).alias("n_sales"), F.avg(multi).alias("share_multi")])
    out = out.na.drop(subset=FEATURES + ["n_sales"]).where(F.col("n_sales") >= min_n)
    return out.select("neighborhood", *FEATURES[:4], F.col("n_sales").cast("bigint"), "share_multi")


def segment_matrix(features: DataFrame) -> DataFrame:
    """log10(max(x, 1)) of the first three features, then population z-scores of all five."""
    logged = features.withColumns({c: log10_floor(c, 1.0) for c in FEATURES[:3]})
    scaled = standardize(logged, FEATURES, names=dict(zip(FEATURES, Z_FEATURES)))
    return scaled.select("neighborhood", *Z_FEATURES)


def _sqdist(x: Column, c: Column) -> Column:
    return F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)


def _nearest(x: Column, centers: Column) -> Column:
    """struct(cluster, d2) of the nearest center; ties go to the lower cluster number."""
    init = F.struct(F.lit(-1).alias("cluster"), F.lit(float("inf")).alias("d2"))

    def pick(best, c):
        d = _sqdist(x, c["x"])
        return F.when(d < best["d2"], F.struct(c["cluster"].alias("cluster"), d.alias("d2"))).otherwise(best)

    return F.aggregate(centers, init, pick)


def lloyd_runs(points: DataFrame, runs: list[tuple[int, int, int]], seed: int = 42,
               max_iter: int = 300, tol: float = 1e-12) -> tuple[dict[int, list[list[float]]], DataFrame]:
    """Run Lloyd's k-means for every (run_id, k, start) at once on (neighborhood, x array).

    Returns the converged centers per run and the final assignment table
    (run_id, neighborhood, cluster, d2, x).
    """
    spark = points.sparkSession
    run_ids = [r for r, _, _ in runs]
    ks = {r: k for r, k, _ in runs}
    starts = {r: s for r, _, s in runs}
    pts = points.select("neighborhood", "x").persist()
    tagged = pts.select("neighborhood", "x", F.explode(F.array(*[F.lit(r) for r in run_ids])).alias("run_id"))
    score = F.xxhash64(F.lit(seed), F.col("run_id"), F.element_at(F.array(*[F.lit(starts[r]) for r in run_ids]),
                                                                      F.col("run_id") + 1), F.col("neighborhood"))
    from pyspark.sql import Window
    k_of = F.element_at(F.array(*[F.lit(ks[r]) for r in run_ids]), F.col("run_id") + 1)
    init = (tagged.withColumn("__s", score)
            .withColumn("__i", F.row_number().over(Window.partitionBy("run_id").orderBy("__s", "neighborhood")))
            .where(F.col("__i") <= k_of).select("run_id", (F.col("__i") - 1).alias("cluster"), "x").collect())
    centers: dict[int, list[list[float]]] = {r: [None] * ks[r] for r in run_ids}
    for row in init:
        centers[row["run_id"]][row["cluster"]] = list(row["x"])

    def center_table() -> DataFrame:
        rows = [(r, [(i, c) for i, c in enumerate(cs) if c is not None]) for r, cs in centers.items()]
        return spark.createDataFrame(rows, "run_id int, centers array<struct<cluster:int, x:array<double>>>")

    def assign() -> DataFrame:
        joined = tagged.join(F.broadcast(center_table()), "run_id")
        return joined.select("run_id", "neighborhood", "x", _nearest(F.col("x"), F.col("centers")).alias("nn")) \
            .select("run_id", "neighborhood", "x", F.col("nn.cluster").alias("cluster"), F.col("nn.d2").alias("d2"))

    dim = len(Z_FEATURES)
    for _ in range(max_iter):
        assigned = assign()
        means = assigned.groupBy("run_id", "cluster").agg(
            *[F.avg(F.element_at("x", i + 1)).alias(f"m{i}") for i in range(dim)]).collect()
        changed = False
        for row in means:
            new = [row[f"m{i}"] for i in range(dim)]
            old = centers[row["run_id"]][row["cluster"]]
            if old is None or max(abs(a - b) for a, b in zip(old, new)) > tol:
                changed = True
            centers[row["run_id"]][row["cluster"]] = new
        if not changed:
            break
    else:
        raise RuntimeError(f"k-means still moves after {max_iter} iterations")
    final = assign()
    pts.unpersist()
    return centers, final


def best_partitions(points: DataFrame, ks: list[int], starts: int, seed: int = 42) -> dict[int, dict]:
    """Best run per k (lowest total squared distance among runs with no empty cluster).

    Clusters are renumbered 0..k-1 by ascending mean z_price (the first
    coordinate of the converged centers).
    """
    runs = [(i, k, s) for i, (k, s) in enumerate((k, s) for k in ks for s in range(starts))]
    centers, final = lloyd_runs(points, runs, seed)
    stats = final.groupBy("run_id").agg(F.sum("d2").alias("cost"),
                                        F.count_distinct("cluster").alias("used")).collect()
    best: dict[int, dict] = {}
    for row in stats:
        r = row["run_id"]
        k = runs[r][1]
        if row["used"] != k:
            continue
        if k not in best or (row["cost"], r) < (best[k]["cost"], best[k]["run_id"]):
            best[k] = {"run_id": r, "cost": row["cost"], "centers": centers[r]}
    for k, b in best.items():
        order = sorted(range(k), key=lambda i: (b["centers"][i][0], i))
        b["relabel"] = {old: new for new, old in enumerate(order)}
    best_runs = {b["run_id"]: b for b in best.values()}
    relabel = F.create_map(*[x for r, b in best_runs.items() for old, new in b["relabel"].items()
                             for x in (F.lit(f"{r}:{old}"), F.lit(new))])
    labels = (final.where(F.col("run_id").isin(list(best_runs)))
              .withColumn("k", F.element_at(F.array(*[F.lit(k) for _, k, _ in runs]), F.col("run_id") + 1))
              .withColumn("cluster", F.element_at(relabel, F.concat_ws(":", F.col("run_id").cast("string"),
                                                                       F.col("cluster").cast("string"))))
              .select("k", "neighborhood", "cluster", "x"))
    for b in best.values():
        b["labels"] = labels
    return best


def points_of(matrix: DataFrame) -> DataFrame:
    return matrix.select("neighborhood", F.array(*[F.col(c).cast("double") for c in Z_FEATURES]).alias("x"))


def kmeans_segments(matrix: DataFrame, k: int, starts: int = 20, seed: int = 42) -> DataFrame:
    best = best_partitions(points_of(matrix), [k], starts, seed)
    if k not in best:
        raise ValueError(f"no k-means run with {k} non-empty clusters")
    return best[k]["labels"].where(F.col("k") == k).select("neighborhood", F.col("cluster").cast("int"))


def silhouettes(labels: DataFrame, block_size: int = 2048) -> DataFrame:
    """Mean Euclidean silhouette per partition ``k`` of rows (k, neighborhood, cluster, x).

    Exact: every distance is computed, blockwise.  A member of a singleton
    cluster scores 0.
    """
    n = labels.groupBy("k").count().agg(F.max("count")).first()[0] or 0
    nb = max(1, math.ceil(n / block_size))
    kmax = labels.agg(F.max("cluster")).first()[0]
    kmax = (kmax or 0) + 1
    blk = F.pmod(F.xxhash64("neighborhood"), F.lit(nb)).cast("int")
    members = labels.withColumn("blk", blk).groupBy("k", "blk").agg(
        F.collect_list(F.struct("cluster", "x")).alias("members"))
    sources = labels.withColumn("blk", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))))
    joined = sources.join(members, ["k", "blk"])
    x = F.col("x")

    def add(acc, q):
        d = F.sqrt(_sqdist(x, q["x"]))
        return F.transform(acc, lambda s, i: s + F.when(q["cluster"] == i, d).otherwise(F.lit(0.0)))

    sums = joined.select("k", "neighborhood", "cluster",
                         F.aggregate("members", F.array_repeat(F.lit(0.0), kmax), add).alias("s"))
    per = (sums.select("k", "neighborhood", "cluster", F.posexplode("s").alias("other", "d"))
           .groupBy("k", "neighborhood", "cluster", "other").agg(F.sum("d").alias("d")))
    sizes = labels.groupBy("k", "cluster").agg(F.count(F.lit(1)).alias("size"))
    own_size = sizes.withColumnRenamed("size", "own")
    other_size = sizes.select("k", F.col("cluster").alias("other"), F.col("size").alias("osize"))
    per = per.join(own_size, ["k", "cluster"]).join(other_size, ["k", "other"])
    mean_d = F.when(F.col("other") == F.col("cluster"), F.try_divide(F.col("d"), F.col("own") - 1)) \
        .otherwise(F.col("d") / F.col("osize"))
    point = per.groupBy("k", "neighborhood", "cluster", "own").agg(
        F.max(F.when(F.col("other") == F.col("cluster"), mean_d)).alias("a"),
        F.min(F.when(F.col("other") != F.col("cluster"), mean_d)).alias("b"))
    s = F.when(F.col("own") <= 1, F.lit(0.0)).when(F.col("b").isNull(), F.lit(0.0)) \
        .otherwise(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")))
    return point.groupBy("k").agg(F.count(F.lit(1)).alias("neighborhoods"), F.avg(s).alias("silhouette"))


def select_k(matrix: DataFrame, ks: list[int] = list(range(2, 8)), starts: int = 10,
             seed: int = 42) -> DataFrame:
    """Mean silhouette of the best k-means partition per k; the first maximum is chosen."""
    best = best_partitions(points_of(matrix), ks, starts, seed)
    spark = matrix.sparkSession
    if not best:
        return spark.createDataFrame([], "k int, cost double, silhouette double, chosen boolean")
    labels = next(iter(best.values()))["labels"]
    sil = {r["k"]: r["silhouette"] for r in silhouettes(labels).collect()}
    rows = [(k, float(best[k]["cost"]), sil.get(k)) for k in sorted(best)]
    top = None
    for k, _, s in rows:
        if s is not None and (top is None or s > sil[top]):
            top = k
    return spark.createDataFrame([(k, c, s, k == top) for k, c, s in rows],
                                 "k int, cost double, silhouette double, chosen boolean")


def segment_silhouette(matrix: DataFrame, clusters: DataFrame) -> DataFrame:
    labels = points_of(matrix).join(clusters, "neighborhood").withColumn("k", F.lit(0))
    k = clusters.agg(F.count_distinct("cluster")).first()[0]
    out = silhouettes(labels.select("k", "neighborhood", "cluster", "x"))
    return out.select(F.lit(k).cast("int").alias("k"), F.col("neighborhoods").cast("bigint"), "silhouette")


def cluster_profile(features: DataFrame, clusters: DataFrame) -> DataFrame:
    df = features.join(clusters, "neighborhood")
    out = group_quantiles(df, ["cluster"], {c: (c, 0.5) for c in FEATURES},
                          [F.count(F.lit(1)).alias("n_hoods")])
    return out.select(F.col("cluster").cast("int"), *[round_half_even(F.col(c), 2).alias(c) for c in FEATURES],
                      F.col("n_hoods").cast("bigint")).orderBy("cluster")


def cluster_exemplars(features: DataFrame, clusters: DataFrame, k: int = 5) -> DataFrame:
    df = features.join(clusters, "neighborhood")
    out = top_per_group(df, "cluster", [F.desc("n_sales"), F.asc("neighborhood")], k)
    return out.select(F.col("cluster").cast("int"), F.col("rank").cast("int"), "neighborhood", "n_sales").orderBy(
        "cluster", "rank")


def chosen_k(selection: DataFrame, default: int = 4) -> int:
    row = selection.where("chosen").select("k").first()
    return int(row[0]) if row else default
