"""Exact quantiles, cumulative counts and midranks that scale past one task per group.

Spark's ``percentile`` aggregate is exact and interpolates linearly, as
pandas does, but its buffer holds every distinct value of a group, and the
final merge of a group happens in one task.  That is fine for moderate
groups ('aggregate' strategy).  For groups that hold a large share of all
rows (one neighborhood, one borough, or a global quantile over the whole
table) and many rows, the 'ranked' strategy brackets each quantile with a bounded-memory
sketch, counts the values below the bracket and ranks only those inside it,
about a thousandth of the rows.

Cumulative counts over all values, for midranks, come from these steps:

1. count rows per (keys, value), combined map-side before the shuffle;
2. split each key's distinct values into ordered buckets whose edges come
   from ``percentile_approx`` (a bounded-memory sketch);
3. take running sums inside each (key, bucket) window - no window ever
   spans a whole key - and add each bucket's offset, computed on the small
   table of bucket totals.

Small inputs (see :func:`small_input`) use one bucket per key, which needs
neither the sketch nor the bucket table: two windows over the key suffice.

The default 'auto' strategy first counts the values of each group and uses
'ranked' when one has more than ``spark.parcelframe.quantileAutoLimit``
(2,000,000 by default), else 'aggregate'.  Every partition hands its distinct
values to the aggregate's last task, so rows, not distinct values, bound that
task's work.

The cumulative counts give midranks (ties share the mean rank) for the
rank-based tests and Spearman correlations.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.session import quantile_auto_limit, quantile_strategy

#: Most buckets of a key: each value is compared with all bucket edges.
MOST_BUCKETS = 500
#: Most groups whose quantile bounds are sent to every task.
MOST_BROADCAST_GROUPS = 10_000
#: Accuracy of the sketch that brackets a quantile, and how many times its error the bracket reaches to each side.
SKETCH_ACCURACY = 10_000
MARGIN = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on key columns with null equal to null; with no keys, a one-row cross join."""
    if not keys:
        return left.crossJoin(right)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def cumulative_counts(counts: DataFrame, keys: list[str], value: str, weight: str | list[str],
                      buckets: int | None = None) -> DataFrame:
    """Add, per weight column w, ``_below_w`` (weight of smaller values in the same key)
    and ``_total_w``; with a single weight given as a string, ``_below`` and ``_total``.

    ``counts`` holds one row per (keys, value) with a non-null value.  See the
    module docstring for the plan.  ``buckets`` defaults to one bucket per key
    for small inputs (no sketch pass needed), otherwise to the session's number of
    shuffle partitions, up to ``MOST_BUCKETS``.
    """
    if buckets is None:
        buckets = 1 if small_input(counts) else default_buckets(counts)
    weights = [weight] if isinstance(weight, str) else list(weight)
    single = isinstance(weight, str)

    def below(w: str) -> str:
        return "_below" if single else f"_below_{w}"

    def total(w: str) -> str:
        return "_total" if single else f"_total_{w}"

    v = F.col(value)
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    if buckets <= 1:
        # One bucket per key: running sums and totals are two windows over the
        # same partitioning (one shuffle), with no bucket table to join back.
        prior = by_key.orderBy(v).rowsBetween(Window.unboundedPreceding, -1)
        out = counts
        for w in weights:
            out = out.withColumns({below(w): F.coalesce(F.sum(w).over(prior), F.lit(0)),
                                   total(w): F.sum(w).over(by_key)})
        return out
    probs = [i / buckets for i in range(1, buckets)]
    edges = counts.groupBy(*keys).agg(
        F.percentile_approx(v, F.array(*[F.lit(p) for p in probs]), 10000).alias("_edges"))
    x = join_on_keys(counts, edges, keys)
    x = x.withColumn("_bucket", F.size(F.filter("_edges", lambda e: e < v))).drop("_edges")
    within = Window.partitionBy(*keys, "_bucket").orderBy(v).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumns({f"_within_{w}": F.coalesce(F.sum(w).over(within), F.lit(0)) for w in weights})
    totals = x.groupBy(*keys, "_bucket").agg(*[F.sum(w).alias(f"_bn_{w}") for w in weights])
    prior = by_key.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    for w in weights:
        totals = (totals
                  .withColumn(f"_off_{w}", F.coalesce(F.sum(f"_bn_{w}").over(prior), F.lit(0)))
                  .withColumn(total(w), F.sum(f"_bn_{w}").over(by_key))
                  .drop(f"_bn_{w}"))
    x = join_on_keys(x, totals, keys + ["_bucket"])
    for w in weights:
        x = x.withColumn(below(w), F.col(f"_off_{w}") + F.col(f"_within_{w}")).drop(f"_off_{w}", f"_within_{w}")
    return x.drop("_bucket")


def value_counts(df: DataFrame, keys: list[str], value: Column | str, name: str = "_v") -> DataFrame:
    """One row per (keys, non-null value) with its row count ``_n``."""
    c = _col(value)
    return (df.where(c.isNotNull()).groupBy(*keys, c.alias(name))
            .agg(F.count(F.lit(1)).alias("_n")))


def midranks(df: DataFrame, keys: list[str], value: Column | str, name: str = "_v",
             buckets: int | None = None) -> DataFrame:
    """Per key, one row per distinct value: ``_n`` (ties), ``_below``, ``_total``, ``midrank``.

    midrank = rows below + (ties + 1) / 2, the mean of the 1-based ranks the ties occupy.
    """
    counts = value_counts(df, keys, value, name)
    cum = cumulative_counts(counts, keys, name, "_n", buckets)
    return cum.withColumn("midrank", F.col("_below") + (F.col("_n") + 1) / 2.0)


def _brackets(df: DataFrame, keys: list[str], columns: list[tuple[Column, dict[str, float]]]) -> DataFrame:
    """Per key and column i: ``__n{i}``, its values, and ``__b{i}``, a lower and an upper bound for each quantile.

    The sketch is off by at most one in ``SKETCH_ACCURACY`` ranks and the bounds are ``MARGIN`` times as far from the
    quantile.  Up to ``MOST_BROADCAST_GROUPS`` groups are computed at once and sent to every task, so that the rows
    stay where they are.
    """
    aggs = []
    for i, (col, probs) in enumerate(columns):
        sides = [min(1.0, max(0.0, p + d)) for p in probs.values() for d in (-MARGIN / SKETCH_ACCURACY, MARGIN / SKETCH_ACCURACY)]
        value = col.cast("double")
        aggs += [F.count(value).alias(f"__n{i}"),
                 F.percentile_approx(value, F.array(*[F.lit(x) for x in sides]), SKETCH_ACCURACY).alias(f"__b{i}")]
    bounds = df.groupBy(*keys).agg(*aggs)
    known = bounds.limit(MOST_BROADCAST_GROUPS + 1).collect()
    if len(known) > MOST_BROADCAST_GROUPS:
        return bounds
    return F.broadcast(df.sparkSession.createDataFrame(known, bounds.schema))


def _ranked(df: DataFrame, keys: list[str], columns: list[tuple[Column, dict[str, float]]], bounds: DataFrame,
            buckets: int | None) -> DataFrame:
    """Exact quantiles of several columns per key, from the values inside their ``bounds`` and the number below.

    A row gives one (quantile number, value) pair for each quantile whose upper bound it does not exceed.  Values
    under the lower bound become null, which sorts first, so that counting them needs no row of their own.
    """
    wanted = [(i, j, col, alias, float(p)) for i, (col, probs) in enumerate(columns)
              for j, (alias, p) in enumerate(probs.items())]
    pairs = []
    for q, (i, j, col, _, p) in enumerate(wanted):
        x, lo, hi = col.cast("double"), F.col(f"__b{i}")[2 * j], F.col(f"__b{i}")[2 * j + 1]
        # In a small group the bounds are less than a few ranks away, so all of its values are ranked.
        small = F.col(f"__n{i}") <= 2 * SKETCH_ACCURACY
        from_start, to_end = small | F.lit(p * SKETCH_ACCURACY <= MARGIN), small | F.lit((1 - p) * SKETCH_ACCURACY <= MARGIN)
        pairs.append(F.struct(F.lit(q).alias("__q"), ((F.col(f"__n{i}") - 1) * F.lit(p)).alias("__pos"),
                              F.when(from_start | (x >= lo), x).alias("__x"),
                              (x.isNotNull() & (to_end | (x <= hi))).alias("__in")))
    near = join_on_keys(df, bounds, keys).select(*keys, F.inline(F.array(*pairs))).where("__in")
    by = [*keys, "__q", "__pos"]
    cum = cumulative_counts(near.groupBy(*by, "__x").agg(F.count(F.lit(1)).alias("_n")), by, "__x", "_n", buckets or 1)
    pos = F.col("__pos")

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_n")), F.col("__x")))

    ends = cum.groupBy(*by).agg(at(F.floor(pos)).alias("lo"), at(F.ceil(pos)).alias("hi"))
    value = (F.when(F.col("lo").isNull() | F.col("hi").isNull(), F.raise_error(F.lit("a quantile lies outside its bounds")).cast("double"))
             .when(F.floor(pos) == F.ceil(pos), F.col("lo"))
             .otherwise((F.ceil(pos) - pos) * F.col("lo") + (pos - F.floor(pos)) * F.col("hi")))
    return ends.withColumn("value", value).groupBy(*keys).agg(
        *[F.max(F.when(F.col("__q") == q, F.col("value"))).alias(alias) for q, (_, _, _, alias, _) in enumerate(wanted)])


def group_quantiles(df: DataFrame, keys: Iterable[str],
                    quantiles: Mapping[str, tuple[Column | str, float]],
                    aggs: Iterable[Column] = (), strategy: str | None = None,
                    buckets: int | None = None) -> DataFrame:
    """Group ``df`` by ``keys`` and compute exact linear-interpolation quantiles plus ``aggs``.

    ``quantiles`` maps an output name to (column, probability).  Nulls are
    ignored; a group with no values gets null.  With no keys the result is
    one row, even for empty input.
    """
    keys = list(keys)
    aggs = list(aggs)
    strategy = strategy or quantile_strategy(df.sparkSession)
    if strategy == "auto" and quantiles:
        strategy = choose_strategy(df, keys, [c for c, _ in quantiles.values()])
    if strategy in ("aggregate", "auto") or not quantiles:
        qs = [F.percentile(_col(c), F.lit(float(p))).alias(a) for a, (c, p) in quantiles.items()]
        return df.groupBy(*keys).agg(*aggs, *qs)
    if strategy != "ranked":
        raise ValueError(f"unknown quantile strategy {strategy!r}")
    by_column: dict[str, tuple[Column, dict[str, float]]] = {}
    for alias, (c, p) in quantiles.items():
        col = _col(c)
        key = str(col)
        by_column.setdefault(key, (col, {}))[1][alias] = p
    columns = list(by_column.values())
    bounds = _brackets(df, keys, columns)
    base = df.groupBy(*keys).agg(*aggs) if aggs else bounds.select(*keys, F.lit(1).alias("__rows"))
    out = join_on_keys(base, _ranked(df, keys, columns, bounds, buckets), keys, "left").drop("__rows")
    names = [a for a in quantiles]
    return out.select(*keys, *[c for c in out.columns if c not in keys and c not in names], *names)


SMALL_INPUT_BYTES = 64 << 20


def small_input(df: DataFrame) -> bool:
    """True when Spark puts the sources of ``df`` at under 64 MB together.

    Such an input cannot hold a group with millions of distinct values, so the
    sketch pass is skipped.  The sizes are those the optimizer already has; no file
    is listed and no job runs.  A source of unknown size counts as large.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())) < SMALL_INPUT_BYTES


def default_buckets(df: DataFrame) -> int:
    """Buckets per key for a large input: as many as the session shuffles into, within 2 and ``MOST_BUCKETS``."""
    return min(MOST_BUCKETS, max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def choose_strategy(df: DataFrame, keys: list[str], columns: list[Column | str]) -> str:
    """'ranked' when some group holds more values than the auto limit, else 'aggregate'.

    Small inputs go straight to the aggregate.  Otherwise the values of each
    (group, column) are counted, and only the largest count returns to the driver.
    """
    if small_input(df):
        return "aggregate"
    limit = quantile_auto_limit(df.sparkSession)
    cols = list({str(_col(c)): _col(c) for c in columns}.values())
    sizes = df.groupBy(*keys).agg(*[F.count(c).alias(f"__d{i}") for i, c in enumerate(cols)])
    largest = sizes.agg(F.greatest(*[F.max(f"__d{i}") for i in range(len(cols))], F.lit(0)).alias("m")).first()
    return "ranked" if largest is not None and (largest["m"] or 0) > limit else "aggregate"


def scalar_quantiles(df: DataFrame, quantiles: Mapping[str, tuple[Column | str, float]],
                     aggs: Iterable[Column] = (), strategy: str | None = None) -> DataFrame:
    """One-row table of whole-table quantiles (and ``aggs``), for a broadcast cross join."""
    return group_quantiles(df, [], quantiles, aggs, strategy)


def approx_group_quantiles(df: DataFrame, keys: Iterable[str],
                           quantiles: Mapping[str, tuple[Column | str, float]],
                           aggs: Iterable[Column] = (), accuracy: int = 1000) -> DataFrame:
    """Greenwald-Khanna quantiles: each result is a value of its group whose rank
    is within ``count / accuracy`` of the target rank; memory per group is bounded."""
    qs = [F.percentile_approx(_col(c), F.lit(float(p)), accuracy).cast("double").alias(a)
          for a, (c, p) in quantiles.items()]
    return df.groupBy(*list(keys)).agg(*list(aggs), *qs)
