"""Near-duplicate documents through a forest of sorted MinHash signatures.

A document is the set of its distinct five-word shingles.  Two documents are linked when at least
75 % of the shingles that either has are in both, and linked documents form a component.

1. Documents with equal sets are one from here on.
2. Each set gets a MinHash signature.  A tree of the forest is a table of all signatures sorted from
   another starting hash.  Rows next to each other share the longest prefix in their region, however
   deep that is: crowded regions are compared at a greater depth, sparse ones at a small depth.
   Neighbours whose signatures agree well enough are candidates.
3. Chains of candidates are groups within which every link must lie.  The full sets of a group are
   compared with one another exactly.  A group with too many shingles or documents for one task is cut
   into blocks.  Each block is first compared with itself and a few pivots, documents that all blocks of
   the group get, which joins most copies of a template.  Only documents outside the largest component
   found so far are then compared with all other blocks: those inside are joined already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.common import partitions, released, table, utf8_slices, written
from parcelframe.llm.links import components, stars

WORDS = 5
SIMILAR_PERCENT = 75
HASHES = 64
TREES = 16
#: Hashes of a sort key: the depth of a tree.
DEPTH = 6
#: Following rows that a row is compared with in each tree.
NEIGHBOURS = 4
#: Share of equal hashes that makes a candidate: over four standard errors below the threshold.
CANDIDATE = 0.5
#: Shingles of a group, or of a block of a larger group, that one task compares.
BLOCK_SHINGLES = 1 << 18
#: Documents of such a group or block.  A task holds tables of all its documents by all its documents.
BLOCK_DOCUMENTS = 2000
#: Documents of a large group that are compared with all others first.
PIVOTS = 8

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15
_PLACE = _RANDOM.integers(0, 1 << 64, WORDS, np.uint64) | np.uint64(1)
_MINHASH = _RANDOM.integers(0, 1 << 64, HASHES, np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles.

    Words are parted by ASCII white space and compare without regard to the case of A-Z.  Fewer than
    five words make one shingle; a null, empty or blank text has none.
    """
    for first, last, raw, bounds in utf8_slices(texts, 1 << 20):
        inside = ~_SPACE[raw]
        fresh = np.ones(len(raw) + 1, bool)
        fresh[1:-1] = ~inside[:-1]
        fresh[bounds] = True
        starts = np.flatnonzero(inside & fresh[:-1])
        ends = np.flatnonzero(inside & (~np.append(inside[1:], False) | np.isin(np.arange(1, len(raw) + 1), bounds))) + 1
        # A word's hash is its part of one running sum over the slice, brought back to the word's start.
        power = np.full(len(raw) + 1, _BASE, np.uint64)
        power[:1] = 1
        power = np.cumprod(power)
        total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[raw] * power[:-1])])
        back = np.full(len(raw) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        back[:1] = 1
        words = _mixed((total[ends] - total[starts]) * np.cumprod(back)[starts]) | np.uint64(1)
        # Four empty words after each text keep windows apart and fill up short texts.
        at = np.searchsorted(starts, bounds)
        padded = np.zeros(len(words) + (WORDS - 1) * (last - first + 1), np.uint64)
        padded[np.arange(len(words)) + (WORDS - 1) * np.repeat(np.arange(last - first), np.diff(at))] = words
        windows = _mixed(sum(padded[i:len(padded) - WORDS + 1 + i] * _PLACE[i] for i in range(WORDS)))
        for row, (a, b) in enumerate(zip(at, at[1:])):
            begin = a + (WORDS - 1) * row
            yield np.unique(windows[begin:begin + max(min(b - a, 1), b - a - WORDS + 1)])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        sizes, digests, signatures = [], [], []
        for shingles in shingle_sets(rows.column(1)):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None)
            least = np.full(HASHES, (1 << 64) - 1, np.uint64)
            for i in range(0, len(shingles), 4096):
                least = np.minimum(least, (shingles[i:i + 4096, None] * _MINHASH).min(axis=0))
            signatures.append((_mixed(least) >> np.uint64(32)).astype(">u4").tobytes())
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                          pa.array(signatures, pa.binary())], names=["doc_id", "n_shingles", "digest", "signature"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join candidates among the rows that follow each other in a tree.

    Only what they join matters, so a row has one link here and not one for each similar neighbour.
    """
    kept: pa.Table | None = None
    for rows in batches:
        here = pa.Table.from_batches([rows])
        here = here if kept is None else pa.concat_tables([kept, here]).combine_chunks()
        kept = here.slice(max(0, len(here) - NEIGHBOURS))
        ids, tree = here.column("doc_id").to_numpy(), here.column("tree").to_numpy()
        top = np.frombuffer(b"".join(here.column("key").to_pylist()), ">u4").reshape(len(here), -1)[:, 0]
        low = np.frombuffer(b"".join(here.column("low").to_pylist()), np.uint8).reshape(len(here), -1)
        pairs = []
        for step in range(1, min(NEIGHBOURS, len(here) - 1) + 1):
            i = np.flatnonzero((tree[:-step] == tree[step:]) & (top[:-step] == top[step:]))
            i = i[(low[i] == low[i + step]).mean(axis=1) >= CANDIDATE]
            pairs.append((ids[i], ids[i + step]))
        a, b = stars(*(np.concatenate(x) for x in zip(*pairs))) if pairs else (ids[:0], ids[:0])
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _exact_links(group: pa.Table) -> pa.Table:
    """Hang every document of the group on the smallest one that its links lead to."""
    ids = group.column("doc_id").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    column, owner = (np.cumsum(times > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, (1 << 23) // len(sets)))
    for first in range(0, columns, width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    linked = 100 * common.astype(np.float64) >= SIMILAR_PERCENT * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    to, old = ids.copy(), None
    while old is None or (to != old).any():
        old, to = to, np.array([to[row].min() for row in linked])
    return pa.table([pa.array(ids[to != ids]), pa.array(to[to != ids])], names=["a", "b"])


def _blocks(documents: Column, shingles: Column) -> Column:
    """Number of blocks for so many documents and shingles."""
    return F.ceil(F.greatest(shingles / BLOCK_SHINGLES, documents / BLOCK_DOCUMENTS)).cast("long")


def _first_tasks() -> Column:
    """A document's own block; for pivots, which together are no more than about one block, all blocks of the group."""
    pivot = F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.greatest("blocks", F.ceil(F.col("documents") / PIVOTS))) == 0
    return F.when(pivot, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks"))))


def _apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of groups that are not one component yet, with the tasks that compare the rest with all of the group.

    The documents outside a group's largest component fill its first blocks.  A task is a pair of blocks,
    of which one is among those.
    """
    placed = members.join(found.select(F.col("node").alias("doc_id"), F.col("component").alias("part")), "doc_id", "left").select(
        "component", "doc_id", "n_shingles", F.coalesce("part", "doc_id").alias("part"))
    parts = placed.groupBy("component", "part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    groups = parts.groupBy("component").agg(F.max(F.struct("n", "part", "s")).alias("main"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    cut = groups.where("n > main.n").select(
        "component", F.col("main.part").alias("main"), _blocks(F.col("main.n"), F.col("main.s")).alias("joined"),
        _blocks(F.col("n") - F.col("main.n"), F.col("s") - F.col("main.s")).alias("rest"))
    number = F.xxhash64("doc_id")
    own = F.when(F.col("part") == F.col("main"), F.col("rest") + F.pmod(number, F.col("joined"))).otherwise(F.pmod(number, F.col("rest")))
    blocks = F.col("rest") + F.col("joined")
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("own") < F.col("rest"), blocks).otherwise(F.col("rest")) - 1)
    return placed.join(cut, "component").withColumn("own", own).select("doc_id", "component", F.transform(
        others, lambda other: F.least("own", other) * blocks + F.greatest("own", other)).alias("tasks"))


def _links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the documents of a ``component`` that share one of their ``tasks``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            packed = pa.array([s.tobytes() for s in shingle_sets(rows.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns[:3], packed], names=["doc_id", "component", "tasks", "shingles"])

    full = texts.join(members, "doc_id").select("doc_id", "component", "tasks", "text").mapInArrow(
        lambda b: released(sets(b)), "doc_id long, component long, tasks array<long>, shingles binary")
    return full.withColumn("task", F.explode("tasks")).drop("tasks").groupBy("component", "task").applyInArrow(
        _exact_links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the document that has it.
    A text without words is linked with nothing.  A row without an id has no component and isn't kept.
    Rows that share an id count as one document; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = written(texts.mapInArrow(lambda b: released(_signatures(b)),
                                      "doc_id long, n_shingles long, digest binary, signature binary"), "signatures")
    alike = signed.where("doc_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(
        F.min(F.struct("doc_id", "signature", "n_shingles")).alias("one")).select("digest", "one.*")
    alike = written(alike, "distinct-sets")

    around = F.concat("signature", "signature")
    key = lambda tree: F.substring(around, 4 * tree * (HASHES // TREES) + 1, 4 * DEPTH)
    low = F.concat(*[F.substring("signature", 4 * i + 4, 1) for i in range(HASHES)])
    trees = alike.select("doc_id", low.alias("low"), F.posexplode(F.array(*map(key, range(TREES)))).alias("tree", "key"))
    candidates = (trees.repartitionByRange(partitions(spark), "tree", "key").sortWithinPartitions("tree", "key")
                  .mapInArrow(lambda b: released(_neighbours(b)), "a long, b long"))
    # Each tree gives a document only a few links, so what they lead to fits one row and is hung on the smallest at once.
    candidates = candidates.groupBy("a").agg(F.collect_set("b").alias("to")).select(
        F.explode(F.concat(F.array("a"), "to")).alias("a"), F.array_min("to").alias("b"))
    groups = components(candidates).withColumnRenamed("node", "doc_id")

    sized = groups.dropDuplicates(["doc_id"]).join(alike.select("doc_id", "n_shingles"), "doc_id")
    sizes = sized.groupBy("component").agg(F.count("*").alias("documents"), _blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    members = written(sized.join(sizes, "component"), "candidate-groups")
    links = written(_links(texts, members.withColumn("tasks", _first_tasks())), "links")
    found = components(links)
    apart = written(_apart(members.where("blocks > 1"), found), "apart")
    if not apart.isEmpty():
        found = components(links.union(_links(texts, apart)))

    equal = alike.select("digest", F.col("doc_id").alias("node")).join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    return signed.join(equal, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"))
