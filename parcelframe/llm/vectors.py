"""Nearest neighbours through randomly rotated one-bit codes.

A vector is scaled to length one, rotated by a random orthogonal matrix and kept as the signs of its
coordinates.  Two correction scalars, its length and how well the signs align with it, turn the inner
product of a query with the signs into an unbiased estimate of the true one, with a known error
bound.  Only vectors whose upper bound reaches the k-th best lower bound are compared exactly.

Queries and vectors are dealt into blocks, and every pair of blocks is one small task, so neither
side ever has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.llm.common import table, written

VECTORS_PER_BLOCK = 16384
QUERIES_PER_BLOCK = 2048
#: Standard errors in the bound: a neighbour is missed about once in a thousand such comparisons.
CERTAINTY = 3.3


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def build_index(vectors: DataFrame, seed: int = 0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One-bit codes of all usable vectors: ``vec_id``, ``code``, ``length``, ``alignment`` and ``vector`` (packed floats).

    Null vectors, zero vectors, those with a null or non-finite component, rows without an id and vectors
    that are not as long as most take no part.
    """
    clean = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        F.col("vec_id").isNotNull() & (F.size("v") > 0) & F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usual = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return clean.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("code", "binary"), ("length", "double"), ("alignment", "double"), ("vector", "binary"))])
    turn = vectors.sparkSession.sparkContext.broadcast(rotation(usual.n, seed))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            v = rows.column(1).flatten().to_numpy().reshape(len(rows), -1)
            biggest = np.abs(v).max(axis=1, keepdims=True, initial=0)
            length = np.linalg.norm(v / biggest, axis=1) * biggest[:, 0]
            turned = (v / length[:, None]) @ turn.value.T
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([x.tobytes() for x in np.packbits(turned > 0, axis=1)], pa.binary()), pa.array(length),
                 pa.array(np.abs(turned).sum(axis=1) / np.sqrt(v.shape[1])), pa.array([x.tobytes() for x in v], pa.binary())],
                names=["vec_id", "code", "length", "alignment", "vector"])

    return clean.where(F.size("v") == usual.n).mapInArrow(
        code, "vec_id long, code binary, length double, alignment double, vector binary")


def _search(queries: pa.Table, vectors: pa.Table, k: int, seed: int) -> pa.Table:
    """The k best vectors of a block for each query of a block."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(queries) and len(vectors):
        unpack = lambda t, c, kind: np.frombuffer(b"".join(t.column(c).to_pylist()), kind).reshape(len(t), -1)
        ids, v = vectors.column("vec_id").to_numpy(), unpack(vectors, "vector", np.float64)
        size = v.shape[1]
        signs = np.unpackbits(unpack(vectors, "code", np.uint8), axis=1, count=size).astype(np.float32) * 2 - 1
        length, alignment = (vectors.column(c).to_numpy() for c in ("length", "alignment"))
        spread = length * np.sqrt(np.maximum(0, 1 - alignment ** 2) / max(1, size - 1)) / alignment
        turn = rotation(size, seed)
        for own, q in zip(queries.column("vec_id").to_pylist(), unpack(queries, "vector", np.float64)):
            scale = np.linalg.norm(q)
            estimate = (signs @ (turn @ (q / scale)).astype(np.float32)) * (length / alignment / np.sqrt(size))
            bound = CERTAINTY * spread + 1e-5 * length
            low = np.where(ids == own, -np.inf, estimate - bound)
            least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            near = np.flatnonzero((estimate + bound >= least) & (ids != own))
            score = (v[near] * q).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(best), own), ids[near][best], score[best]))
    columns = [np.concatenate(x) for x in zip(*out)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                    names=["query_id", "vec_id", "score"])


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """The ``k`` vectors of ``index`` with the largest inner product for every row of ``queries``, itself rows of an index.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and the exact ``score``; equal scores are ordered by id.
    A query never finds its own id.  Queries with one id are one query; a vector that is repeated is found
    repeatedly.
    """
    n, m = index.count(), queries.count()
    blocks, groups = -(-n // VECTORS_PER_BLOCK) or 1, -(-m // QUERIES_PER_BLOCK) or 1
    deal = lambda rows, own, into, other, others: rows.withColumns({
        own: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(into)), other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})
    left = deal(queries.select("vec_id", "vector").dropDuplicates(["vec_id"]), "group", groups, "block", blocks)
    right = deal(index, "block", blocks, "group", groups)
    keys = [F.col("group").cast("long"), F.col("block").cast("long")]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda q, v: _search(q, v, k, seed), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose id is divisible by 20, among all embeddings."""
    index = written(build_index(table(spark, folder, "embeddings")), "vector-index")
    return nearest(index, index.where("vec_id % 20 = 0"))
