"""Ranked lexical search that scores equal bags of words once.

To a set of items, a document is only the item words in it, how often each occurs, and its length.  Copies,
documents that differ in other words, and short ones agree in all of these, so they have equal scores:

1. Each text becomes the vector of its item words and their counts.
2. Documents with equal vectors and equal length weights are a class.  They are grouped by a hash and compared
   in full.  No item can show more than its number of results from a class, so only so many members are kept.
3. Each class is scored once, against all items.
4. The best classes of an item are replaced by their members in the order of document ids.

Items are read in blocks of bounded size, whose words are sent to every task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.llm.common import released, table, utf8_slices, written

BEST = 20
#: Bytes of item texts that are searched for at a time.
ITEM_BYTES = 16 << 20
#: Scores (documents times items) that a task computes at a time.
SCORES = 1 << 22

_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
#: Lower-cases A-Z and turns all other ASCII characters but letters and digits into spaces.
_PLAIN = bytes(c if c >= 128 or chr(c) in "0123456789" or c in _LETTERS else c + 32 if c + 32 in _LETTERS and c >= 65 else 32
               for c in range(256))


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_PLAIN).split()


def _vectors(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per text: its number of words, the item words in it in order of their numbers, and how often each occurs."""
    for rows in batches:
        for first, last, data, bounds in utf8_slices(rows.column("text")):
            found, sizes = [], []
            for i in range(last - first):
                text = words(data[bounds[i]:bounds[i + 1]].tobytes())
                sizes.append(len(text))
                known = np.fromiter((n for n in map(vocabulary.get, text) if n is not None), np.int64)
                found.append(i << 32 | known)
            entries, times = np.unique(np.concatenate(found), return_counts=True)
            starts = pa.array(np.searchsorted(entries >> 32, np.arange(last - first + 1)), pa.int32())
            lists = lambda values: pa.ListArray.from_arrays(starts, pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").slice(first, last - first), pa.array(sizes, pa.int64()),
                 lists(entries & 0xFFFFFFFF), lists(times)], names=["doc_id", "n", "terms", "times"])


def _best_classes(batches: Iterator[pa.RecordBatch], weights: np.ndarray, starts: np.ndarray, holders: np.ndarray,
                  repeats: np.ndarray, items: int, best: int) -> Iterator[pa.RecordBatch]:
    """The best classes of a task for every item.

    Word number w stands in the items ``holders[starts[w]:starts[w + 1]]``, ``repeats`` times in each.
    """
    top = np.zeros((4, 0), np.int64)  # item, score, smallest document id, class
    least = np.ones(items, np.int64)  # the score that a class needs to be among an item's best
    for rows in batches:
        lists = rows.column("terms")
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])
        terms, times = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        m, of = rows.column("m").to_numpy(), rows.column("class").to_numpy()
        doc_ids = rows.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        for first in range(0, rows.num_rows, step := max(1, SCORES // items)):
            last = min(first + step, rows.num_rows)
            part = slice(bounds[first], bounds[last])
            row = np.repeat(np.arange(last - first), np.diff(bounds[first:last + 1]))
            term, tf = terms[part], times[part]
            value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[first:last][row]))
            sizes = starts[term + 1] - starts[term]
            at = np.repeat(starts[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            scores = np.zeros((last - first) * items, np.int64)
            np.add.at(scores, np.repeat(row * items, sizes) + holders[at], np.repeat(value, sizes) * repeats[at])
            where = np.flatnonzero(scores >= np.tile(least, last - first))
            row, item = where // items + first, where % items
            top = np.concatenate([top, [item, scores[where], doc_ids[row], of[row]]], axis=1)
            top = top[:, np.lexsort((top[2], -top[1], top[0]))]
            begin = np.searchsorted(top[0], np.arange(items))
            top = top[:, np.arange(top.shape[1]) - begin[top[0]] < best]
            full, counts = np.unique(top[0], return_counts=True)
            full = full[counts == best]
            least[full] = top[1, np.searchsorted(top[0], full, "right") - 1]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in top], names=["item", "score", "least_id", "class"])


def _search_block(docs: DataFrame, texts: dict[object, set[str]], id_type: T.DataType, best: int) -> DataFrame:
    spark = docs.sparkSession
    bags = [Counter(w for text in some for w in words(text.encode())) for some in texts.values()]
    vocabulary = {w: n for n, w in enumerate(sorted(set().union(*bags)))}
    postings = np.array(sorted((vocabulary[w], i, k) for i, bag in enumerate(bags) for w, k in bag.items()), np.int64).reshape(-1, 3)
    starts = np.searchsorted(postings[:, 0], np.arange(len(vocabulary) + 1))
    known = spark.sparkContext.broadcast(vocabulary)

    vectors = written(docs.mapInArrow(lambda b: released(_vectors(b, known.value)), "doc_id long, n long, terms array<int>, times array<int>")
                      .withColumn("row", F.monotonically_increasing_id()), "word-vectors")
    n_docs, n_words = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    m = F.expr(f"75 + (25 * n * {n_docs}L) div {max(n_words, 1)}L")
    vectors = vectors.where(F.size("terms") > 0).withColumn("m", m).withColumn("hash", F.xxhash64("terms", "times", "m"))
    members = (Window.partitionBy("hash", "m", "terms", "times").orderBy(F.asc_nulls_last("doc_id"), "row")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    place = F.row_number().over(members)
    vector = lambda c: F.when(F.col("place") == 1, F.col(c)).alias(c)
    classes = written(vectors.select("*", place.alias("place"), F.first("row").over(members).alias("class")).where(F.col("place") <= best)
                      .select("class", "doc_id", "place", "m", vector("terms"), vector("times")), "word-classes")

    arrays = spark.sparkContext.broadcast((weights, starts, postings[:, 1], postings[:, 2]))
    n_items = len(texts)
    scored = classes.where("place = 1").mapInArrow(lambda b: released(_best_classes(b, *arrays.value, n_items, best)),
                                                   "item long, score long, least_id long, class long")
    first = Window.partitionBy("item").orderBy(F.desc("score"), "least_id")
    found = (scored.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best)
             .select("item", "score", "class").join(classes.select("class", "doc_id"), "class"))
    last = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ids = spark.createDataFrame(list(enumerate(texts)), T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", id_type)]))
    return (found.withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= best)
            .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``best`` documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Only documents that share a weighted word with the item are found; equal scores go by ascending document id, null
    ids last.  Repeated documents are all ranked.  Different texts under one item id are one item, repeated rows of it
    count once, and an item without words finds nothing.  Other columns are ignored, and empty tables give an empty result.
    """
    pairs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).distinct()
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    found = []
    for block in range(blocks):
        texts: dict[object, set[str]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            texts.setdefault(item, set()).add(text or "")
        found.append(_search_block(pairs, texts or {None: {""}}, asked.schema["id"].dataType, best))
    return reduce(DataFrame.unionByName, found)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
