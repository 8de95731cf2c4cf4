"""Finding benchmark passages in documents through a positional inverted index.

A benchmark item is cut into windows of consecutive words.  A window's rarest words in the corpus find
the places where it can stand:

1. Count how often the benchmark's words occur in the documents, and pick each window's rarest: two more
   than a proximity match may lack, so that any match has two of them.
2. Store the postings (document and position) of the picked words: the index.
3. Move each posting back by its word's place in the window.  Where two different words of a window then
   meet, or nearly so, they stand as far apart as in the window.
4. Compare the whole window there.  Equal words are an exact match; places that have most of the
   window's words nearby are proximity matches.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.llm.common import partitions, table, written

WINDOW = 10
#: Words by which two rare words of a proximity match may stand nearer or farther apart.
SLACK = 3
#: Share of a window's words that a proximity match has.
NEAR = 0.8
#: Up to so many words or document numbers are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Words of a text as 64-bit hashes: runs of digits, letters and characters beyond ASCII, whatever the case of A-Z.

    The text is read as one character per UTF-8 byte.  ``lower`` then changes no letters but A-Z, apart
    from exchanging some first bytes one to one, so words are equal exactly if they were equal before.
    """
    parts = F.split(F.lower(F.decode(F.col(text).cast("binary"), "ISO-8859-1")), _BREAKS)
    return F.coalesce(F.transform(F.array_remove(parts, ""), lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def windows(items: DataFrame, size: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``terms`` of every distinct window and the ``items`` (ids as strings) that have it.

    An item with fewer words than a window is one window; an item without words has none.
    """
    cut = items.select(F.col(id_col).cast("string").alias("item"), words(text_col).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - size + 1))
    return (cut.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("terms"))
            .groupBy("terms").agg(F.collect_set("item").alias("items")))


def _sized(small: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(small) if rows <= BROADCAST_ROWS else small


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``exact`` and ``near`` for every row of ``docs``.

    Both are lists of matches with ``start`` (word position from 0), ``length`` and ``items``; matches of the same
    items that overlap or touch are one.  A null or empty
    text has no words and no matches; ids may be null or repeated, and other columns are ignored.
    """
    spark = docs.sparkSession
    # Splitting is the dearest step, so it is done once.  Documents are told apart by row, as ids may be repeated or null.
    read = written(docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).cast("long").alias("doc_id"),
                               words(text_col).alias("w")).withColumn("n_words", F.size("w").cast("long")), "document-words")
    tokens = read.select("doc", F.posexplode("w").alias("position", "term"))

    phrases = written(windows(items, window).withColumn("phrase", F.monotonically_increasing_id()), "benchmark-windows")
    placed = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
    vocabulary = placed.select("term").distinct()
    counts = written(tokens.select("term").join(_sized(vocabulary, vocabulary.count()), "term", "left_semi")
                     .groupBy("term").agg(F.count("*").alias("times")), "benchmark-words")
    # Words that no document has are missing everywhere, which leaves fewer that a match may lack.
    ranked = (placed.groupBy("phrase", "term").agg(F.collect_list("offset").alias("offsets")).join(counts, "term", "left")
              .groupBy("phrase").agg(F.count("*").alias("of"), F.array_sort(F.collect_list(
                  F.when(F.col("times").isNotNull(), F.struct("times", "term", "offsets")))).alias("known")))
    needed = F.ceil(NEAR * F.col("of")).cast("int")
    rare = F.slice("known", 1, F.size("known") - needed + F.least(needed, F.lit(2)))
    # Any place of a repeated word may be the one that is left.  A window of a single word starts where that stands.
    offsets = F.when(F.col("of") > 1, F.col("r.offsets")).otherwise(F.array(F.array_min("r.offsets")))
    anchors = written(ranked.where(F.size("known") >= needed).select("phrase", "of", F.posexplode(rare).alias("which", "r"))
                      .select("phrase", "of", "which", "r.term", F.explode(offsets).alias("offset")), "rarest-words")
    picked = anchors.select("term").distinct()
    # A posting gives many places.  Dealt by document here, they are compared and collected where they arise.
    postings = tokens.join(_sized(picked, picked.count()), "term", "left_semi").repartition(partitions(spark), "doc")

    lists = postings.join(anchors, "term").select("phrase", "doc", "which", "of", (F.col("position") - F.col("offset")).alias("start"))
    beside = Window.partitionBy("phrase", "doc").orderBy("start").rangeBetween(-SLACK, SLACK)
    # Of the words that meet, the rarest tells where the window starts.
    places = (lists.withColumn("least", F.min("which").over(beside)).withColumn("most", F.max("which").over(beside))
              .where("which = least AND (least < most OR of = 1)").select("phrase", "doc", "start").distinct())
    # A repetitive text has a place for almost every word, so all that its places share is stored once.
    found = written(places.groupBy("phrase", "doc").agg(F.collect_list("start").alias("starts")).join(phrases, "phrase")
                    .groupBy("doc").agg(F.collect_list(F.struct("starts", "terms", "items")).alias("found")), "window-places")

    def matches(window: Column) -> Column:
        """The places of a window that match, in full or nearly so."""
        size = F.size(window.terms)
        exact = lambda start: F.coalesce((start >= 0) & (F.slice("w", F.greatest(start, F.lit(0)) + 1, size) == window.terms), F.lit(False))
        around = lambda start: F.slice("w", F.greatest(start - SLACK, F.lit(0)) + 1, size + start + SLACK - F.greatest(start - SLACK, F.lit(0)))
        close = lambda start: F.size(F.array_intersect(around(start), window.terms)) >= NEAR * F.size(F.array_distinct(window.terms))
        return F.struct(window["items"].alias("items"), size.alias("size"), F.filter(window.starts, exact).alias("exact"),
                        F.filter(window.starts, lambda start: ~exact(start) & close(start)).alias("near"))

    matched = (read.select("doc", "w").join(_sized(found.select("doc"), found.count()), "doc", "left_semi").join(found, "doc")
               .select("doc", F.explode(F.transform("found", matches)).alias("m")))
    hits = matched.select("doc", "m.items", "m.size", F.explode(F.map_from_arrays(
        F.array(F.lit("exact"), F.lit("near")), F.array("m.exact", "m.near"))).alias("kind", "starts")).select(
        "doc", "kind", "items", "size", F.explode("starts").alias("start"))
    # Matches of the same items that overlap or touch become one.
    along = Window.partitionBy("doc", "kind", "items").orderBy("start", "size")
    before = F.max(F.col("start") + F.col("size")).over(along.rowsBetween(Window.unboundedPreceding, -1))
    merged = (hits.withColumn("start", F.greatest("start", F.lit(0))).withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
              .withColumn("run", F.sum("new").over(along)).groupBy("doc", "kind", "items", "run")
              .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("end")))
    match = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "items")
    lists = merged.groupBy("doc").agg(*[F.collect_list(F.when(F.col("kind") == kind, match)).alias(kind) for kind in ("exact", "near")])
    none = F.array().cast("array<struct<start: int, length: int, items: array<string>>>")
    return read.select("doc", "doc_id", "n_words").join(lists, "doc", "left").select(
        "doc_id", "n_words", F.coalesce("exact", none).alias("exact"), F.coalesce("near", none).alias("near"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    # Matches of different items may overlap.
    ranges = F.array_sort(F.transform("exact", lambda m: F.struct(m.start.alias("start"), (m.start + m.length).alias("end"))))
    hit = F.aggregate(ranges, F.struct(F.lit(0).alias("at"), F.lit(0).alias("n")), lambda done, r: F.struct(
        F.greatest(done.at, r.end).alias("at"), (done.n + F.greatest(F.lit(0), r.end - F.greatest(done.at, r.start))).alias("n")),
        lambda done: done.n)
    items = lambda c: F.array_sort(F.array_distinct(F.flatten(F.transform(c, lambda m: m["items"]))))
    return found.select(
        "doc_id", "n_words", hit.cast("long").alias("n_hit"), F.size(items("exact")).cast("long").alias("n_items"),
        F.sha2(F.array_join(items("exact"), ","), 256).alias("items_sha256"), (F.size("exact") > 0).alias("contaminated"),
        F.size(F.array_except(items("near"), items("exact"))).cast("long").alias("n_near_items"))
