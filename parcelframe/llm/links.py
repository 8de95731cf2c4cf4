"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.llm.common import written


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``a`` and ``b``: one from each node to the smallest that it leads to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    to, old = np.arange(len(nodes)), None
    while old is None or (to != old).any():
        old, low = to.copy(), np.minimum(to[a], to[b])
        np.minimum.at(to, old[a], low)
        np.minimum.at(to, old[b], low)
        to = to[to]
    hung = to != np.arange(len(nodes))
    return nodes[hung], nodes[to[hung]]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every node in ``links`` (longs ``a``, ``b``).

    Each step hangs all neighbours of a node on the smallest of them, first the larger ones and then
    the smaller ones, until only stars are left.  That takes about as many steps as the logarithm of
    the longest chain.  Rows stay in Spark; each step is written to the shared work folder.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a != b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("to"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).where("a != b")
        links = written(smaller.union(least).distinct(), "links")
        roles = links.select("a", F.lit(1).alias("below")).union(links.select("b", F.lit(0)))
        crossed = roles.groupBy("a").agg(F.sum("below").alias("up"), F.min("below").alias("least")).where(
            "up > 1 OR up = 1 AND least = 0")
        if crossed.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
