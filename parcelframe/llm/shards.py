"""Proportional stratified interleaving: cut a corpus into shards that all match its mixture of sources.

Rows are put in a seeded random order within each source.  A row's fractional rank says how far
along its source it stands, so sorting all rows by it interleaves the sources in proportion, and
every cut of the sorted rows has the mixture of the whole.

No window spans a whole source or the whole table.  Random keys and fractional ranks are spread
evenly, so equal ranges of them are equal buckets: rows are ranked within a bucket, and a small
table of bucket counts gives the rows before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.llm.common import partitions, table

SHARDS = 40


def _ranked(df: DataFrame, keys: list[str], bucket: Column, order: list[str]) -> DataFrame:
    """Add ``__rank`` (from 0) in the given order within ``keys``, and ``__of``, the rows of the key.
    A later bucket holds only later rows."""
    rows = df.withColumn("__bucket", bucket)
    prior = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*keys, "__bucket").agg(F.count("*").alias("__in")).select(
        *keys, "__bucket", F.coalesce(F.sum("__in").over(prior), F.lit(0)).alias("__before"),
        F.sum("__in").over(Window.partitionBy(*keys)).alias("__of"))
    within = Window.partitionBy(*keys, "__bucket").orderBy(*order)
    return (rows.withColumn("__row", F.row_number().over(within)).join(before, [*keys, "__bucket"])
            .withColumn("__rank", F.col("__before") + F.col("__row") - 1).drop("__before", "__row", "__bucket"))


def interleave(rows: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to every row.

    Shards differ by one row at most.  Within a source the order depends on the seed and the row's
    id alone.  A null source is a source of its own; rows with equal or null ids are ordered by
    their other columns' hash, so repeated rows are interchangeable.  With fewer rows than shards
    some shards stay empty.  Columns already named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    buckets = 4 * partitions(rows.sparkSession)
    keyed = rows.withColumns({"__source": F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")),
                              "__key": F.xxhash64(F.lit(seed), F.col(id_col)), "__tie": F.xxhash64(*rows.columns)})
    # The upper 32 bits of the key, from 0, cut into equal ranges.
    spread = F.shiftright((F.shiftright("__key", 32) + F.lit(1 << 31)) * buckets, 32)
    ranked = _ranked(keyed, ["__source"], spread, ["__key", "__tie"])
    mixed = (ranked.withColumns({"__part": (F.col("__rank") + 0.5) / F.col("__of"), "__all": F.lit(0)})
             .drop("__rank", "__of"))
    placed = _ranked(mixed, ["__all"], F.floor(F.col("__part") * buckets), ["__part", "__source", "__key", "__tie"])
    shard = F.expr(f"__rank * {shards} div __of")
    start = F.expr(f"(shard * __of + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("__rank") - start)
            .select(*rows.columns, "shard", "slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard as a folder ``shard=N`` of Parquet files whose rows are in slot order."""
    (placed.repartitionByRange(partitions(placed.sparkSession), "shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 40 shards of equal row counts, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
