"""Clean a corpus for training: known language, no near copies, no benchmark passages, no personal data, tokens.

Each stage takes the documents that the stage before it kept.  All but the last return the columns of
``documents``; the last returns token ids and the text that they stand for.

Documents are told apart by row, so null and repeated ids are treated like any other: a row goes for its own text
only.  Null, empty and blank texts have no language and go first; near duplicates, equal rows included, leave
one document.  Further columns, whatever their names, stay as they are, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm import bpe, contamination, language, near_duplicates, private_data
from parcelframe.llm.common import table, written


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and that column's name.

    ``docs`` is a stored table, which gives its rows the same numbers whenever it is read.
    """
    name = "row"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def _without(docs: DataFrame, row: str, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows numbered in ``rejected``.

    The numbers are written first.  Spark then knows their size and moves the texts only if they are too many to broadcast.
    """
    return docs.join(written(rejected.select(F.col("doc_id").alias(row)), "rejected-rows"), row, "left_anti").drop(row)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, such as null texts and texts without letters."""
    labelled = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    rows, row = _numbered(docs)
    found = language.identify(rows, language.train(labelled.where(~language.held_out())), row)
    return _without(rows, row, found.where(F.col("lang_pred") == language.UNDETERMINED)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, null ids last."""
    rows, row = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows, row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    rows, row = _numbered(docs)
    found = contamination.find_passages(rows, table(spark, sf_dir, "benchmark"), id_col=row)
    return _without(rows, row, found.where(F.size("exact") > 0)).select(*docs.columns)


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = private_data.redact(docs, private_data.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    path = bpe.vocabulary_path()
    return bpe.decode(bpe.encode(docs, path), path)


STAGES = [
    ("known language", known_language),
    ("near duplicates", distinct_documents),
    ("benchmark passages", uncontaminated),
    ("personal data", redacted),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
