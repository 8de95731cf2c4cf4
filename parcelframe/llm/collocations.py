"""Phrases whose words stand together more often than their parts suggest, counted in stripes.

A stripe belongs to two neighbouring words and counts what comes after them: the next word, or the end of the
piece.  Every word of the corpus starts exactly one such place, so the merged stripes hold all counts at once:

* an entry is how often three words follow each other,
* a stripe's total is how often its two words do,
* the totals of all stripes that start with a word are how often it occurs,
* a stripe's largest entry is the most frequent phrase that continues its two words.

Most neighbours meet only once or twice, and no frequent phrase contains them.  A first pass counts pairs by their
hashes and keeps the frequent ones as a bitmap of fixed size.  In the stripes, all rare successors of a word are one
entry, so totals stay exact and stripes short.

Each block of texts makes its own stripes.  A stripe travels whole to where stripes of the same words are added up,
entry by entry.  The stripes of the few pairs that hold a large share of the corpus are cut by next word, so that no
task gets all that follows such a pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.llm.common import partitions, released, table, utf8_slices, written

#: How often a phrase occurs at least.
LEAST = 10
#: Percentage of a phrase's places that a longer one may take before the shorter is dropped.
COVERED = 50
#: Phrases kept per language.
BEST = 2000
#: Stripes are cut for pairs with more than one in so many of all pairs' places; there are fewer such pairs than this number.
HOT = 10_000
#: Bytes of text that are counted at a time.
BLOCK_BYTES = 8 << 20
#: Hashes of pairs, and how many of them are counted together.
HASHES, TOGETHER = 1 << 27, 1 << 15

#: Numbers that stand for the end of a piece and for all rare successors.
END, OTHER = 0, 1

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


class _Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _places(texts: list[bytes]) -> tuple[_Numbers, np.ndarray, np.ndarray, np.ndarray]:
    """Numbered words, and each word of the texts with its two successors, END where the piece has no more."""
    numbers = _Numbers({b"\n": END, b"": OTHER})
    parts = [np.fromiter(map(numbers.__getitem__, text.translate(_LOWER).replace(b"\n", b" \n ").split(b" ")), np.int64)
             for text in texts]
    # Two ends after each text, so that every word has two successors.
    places = np.concatenate([x for part in parts for x in (part[part != OTHER], np.full(2, END))])
    first, second, third = places[:-2], places[1:-1], places[2:]
    return numbers, *(x[first != END] for x in (first, second, np.where(second == END, END, third)))


def _pair_hashes(lang: str, numbers: _Numbers, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash below HASHES of each pair of words in a language."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    words = np.array([zlib.crc32(w) for w in numbers], np.uint64)
    codes = (words[first] * factor + words[second]) * factor + np.uint64(zlib.crc32(lang.encode()))
    return ((codes ^ codes >> np.uint64(32)) * factor >> np.uint64(37)).astype(np.int64)


def _block_pairs(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """How often each hash of a pair occurs in some texts, in groups of near hashes."""
    numbers, first, second, _ = _places(texts)
    inside = second != END
    hashes, times = np.unique(_pair_hashes(lang, numbers, first[inside], second[inside]), return_counts=True)
    buckets, starts = np.unique(hashes // TOGETHER, return_index=True)
    lists = lambda values: pa.ListArray.from_arrays(pa.array([*starts, len(hashes)], pa.int32()), values)
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), lists(pa.array(hashes % TOGETHER, pa.int16())),
                                       lists(pa.array(times, pa.int32()))], names=["bucket", "at", "times"])


def _block_stripes(lang: str, texts: list[bytes], frequent: np.ndarray, hot: np.ndarray, parts: int) -> pa.RecordBatch:
    """Stripes of some texts: the language, two words and what follows them; null is a piece's end, "" all rare successors.

    ``part`` is 0, or tells the parts of a cut stripe apart.
    """
    numbers, first, second, third = _places(texts)

    def known(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = _pair_hashes(lang, numbers, a, b)
        return np.where((b == END) | (frequent[at >> 3] >> (at & 7) & 1 > 0), b, OTHER)

    third = known(second, third)
    second = known(first, second)
    third[second == OTHER] = OTHER
    pairs, pair = np.unique(first << 32 | second, return_inverse=True)
    entries, times = np.unique(pair << 32 | third, return_counts=True)
    of, after = entries >> 32, entries & 0xFFFFFFFF
    cut = np.isin(_pair_hashes(lang, numbers, pairs >> 32, pairs & 0xFFFFFFFF), hot)[of]
    part = np.where(cut, 1 + np.array([zlib.crc32(w) % parts for w in numbers], np.int64)[after], 0)
    order = np.lexsort((part, of))
    of, after, part, times = (x[order] for x in (of, after, part, times))
    starts = np.flatnonzero(np.diff(of, prepend=-1) | np.diff(part, prepend=0))
    words = pa.array(numbers, pa.binary()).cast(pa.string())
    word = lambda at: words.take(pa.array(at, mask=at == END))
    lists = lambda values: pa.ListArray.from_arrays(pa.array([*starts, len(of)], pa.int32()), values)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(starts), pa.string()), word(pairs[of[starts]] >> 32), word(pairs[of[starts]] & 0xFFFFFFFF),
         pa.array(part[starts], pa.int32()), lists(word(after)), lists(pa.array(times, pa.int64()))],
        names=["lang", "first", "second", "part", "next", "times"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language in blocks of bounded size; a longer text is a block of its own."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for rows in batches:
        langs = rows.column("lang").to_pylist()
        for first, last, data, bounds in utf8_slices(rows.column("text")):
            for i, lang in enumerate(langs[first:last]):
                waiting.setdefault(lang, []).append(data[bounds[i]:bounds[i + 1]].tobytes())
                sizes[lang] = sizes.get(lang, 0) + int(bounds[i + 1] - bounds[i])
                if sizes[lang] > BLOCK_BYTES:
                    yield lang, waiting.pop(lang)
                    del sizes[lang]
    yield from waiting.items()


def _entries(stripes: DataFrame, of: list[str], name: str, values: str) -> DataFrame:
    """Add up lists of the same keys, entry by entry.  Lists of equal keys are brought together first."""
    zipped = F.explode(F.arrays_zip(values, "times")).alias("e")
    return (stripes.repartition(*of).select(*of, zipped).select(*of, F.col(f"e.{values}").alias(name), F.col("e.times").alias("times"))
            .groupBy(*of, name).agg(F.sum("times").alias("times")))


def _frequent_pairs(texts: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap of the hashes that occur ``least`` times, and the few hashes that hold a large share of all places."""
    counted = texts.mapInArrow(lambda b: released(_block_pairs(*block) for block in _blocks(b)),
                               "bucket int, at array<smallint>, times array<int>")
    frequent = written(_entries(counted, ["bucket"], "place", "at").where(F.col("times") >= least), "frequent-pairs")
    bitmap = np.zeros((HASHES // TOGETHER, TOGETHER // 8), np.uint8)
    for bucket, bits in frequent.groupBy("bucket").agg(F.bitmap_construct_agg(F.col("place").cast("long"))).collect():
        bitmap[bucket] = np.frombuffer(bits, np.uint8)
    share = (frequent.agg(F.sum("times")).first()[0] or 0) / HOT
    hot = frequent.where(F.col("times") > share).select(F.col("bucket") * TOGETHER + F.col("place")).collect()
    return bitmap.ravel(), np.array([h for h, in hot], np.int64)


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST) -> DataFrame:
    """How often up to three words follow each other in a piece: ``lang``, ``first``, ``second``, ``third`` and ``times``.

    A null as second or third word stands for the end of the piece, and an empty one for all successors with
    which the word before occurs less than ``least`` times.  Texts are cut into pieces at punctuation and line breaks
    and into words at spaces and tabs; only A-Z are lower-cased.  A null language is ``und``.  Null, empty and blank
    texts add nothing, and repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    pairs, parts = spark.sparkContext.broadcast(_frequent_pairs(texts, least)), partitions(spark)
    stripes = texts.mapInArrow(lambda b: released(_block_stripes(*block, *pairs.value, parts) for block in _blocks(b)),
                               "lang string, first string, second string, part int, next array<string>, times array<bigint>")
    return _entries(stripes, ["lang", "first", "second", "part"], "third", "next").drop("part")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a² / (left right)), exact beyond 64 bits."""
    wide = lambda c: c.cast("decimal(38,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000).cast("decimal(38,0)"), wide(left) * wide(right))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                 covered: int = COVERED, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two and three words per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` are how often the two parts do at the cut where they suggest it most,
    and ``n`` counts the words of the language.  The score compares the phrase with its parts.  Phrases with ``covered``
    percent of their places inside a longer frequent phrase are left out.  See :func:`count_phrases` for odd rows; an empty
    table gives an empty result.
    """
    counts = written(count_phrases(docs, text_col, lang_col, least), "phrase-counts")
    pairs = written(counts.groupBy("lang", "first", "second").agg(
        F.sum("times").alias("times"), F.max(F.when((F.col("third") != "") & (F.col("times") >= least), F.col("times"))).alias("longest")), "pair-counts")
    words = written(pairs.groupBy("lang", "first").agg(F.sum("times").alias("times")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    frequent = pairs.where((F.col("second") != "") & (F.col("times") >= least))
    three = counts.where((F.col("third") != "") & (F.col("times") >= least)).withColumnRenamed("times", "a")

    def with_count(df: DataFrame, of: DataFrame, to: str, *columns: str) -> DataFrame:
        """Add how often the words in ``columns`` follow each other."""
        names = ["first", "second"][:len(columns)]
        found = of.select("lang", *[F.col(n).alias(c) for n, c in zip(names, columns)], F.col("times").alias(to))
        return df.join(found, ["lang", *columns])

    before = three.groupBy("lang", F.col("second").alias("first"), F.col("third").alias("second")).agg(F.max("a").alias("before"))
    inside = F.greatest("longest", "before")
    two = (frequent.withColumnRenamed("times", "a").join(before, ["lang", "first", "second"], "left")
           .where(inside.isNull() | (100 * inside < covered * F.col("a"))))
    two = with_count(with_count(two, words, "l", "first"), words, "r", "second").select(
        "lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score"))
    three = with_count(with_count(three, words, "l1", "first"), frequent, "r1", "second", "third")
    three = with_count(with_count(three, frequent, "l2", "first", "second"), words, "r2", "third")
    cut = lambda k: F.struct(_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"),
                             F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
    three = three.withColumn("cut", F.least(cut(1), cut(2))).select(
        "lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    # The best of many parts of a language come first, so that no task sorts all its phrases.
    order = lambda *keys: Window.partitionBy("lang", *keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(partitions(docs.sparkSession)))
    return (two.unionByName(three).withColumn("rank", F.row_number().over(order(part))).where(F.col("rank") <= best)
            .withColumn("rank", F.row_number().over(order())).where(F.col("rank") <= best)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return collocations(table(spark, folder, "documents"))
