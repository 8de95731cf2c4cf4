"""File sources and sinks.

Reads always take an explicit schema (no inference pass over the data) and
fail loudly on a missing path; writes overwrite their target folder.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.schema import RAW_COLUMNS, RAW_SCHEMA, TYPED_COLUMNS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory())


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders of ``root`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders), overwriting any earlier one."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(jpath, True).close()


def _require(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    _require(spark, path)
    return spark.read.parquet(path)


def read_sales_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw sales table, 22 nullable text columns, exactly as stored."""
    _require(spark, path)
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_sales_feed(spark: SparkSession, path: str) -> DataFrame:
    _require(spark, path)
    return spark.read.parquet(path)


def read_class_catalog(spark: SparkSession, path: str) -> DataFrame:
    _require(spark, path)
    return spark.read.parquet(path).select("category", "short_label", "property_group")


# CSV options that keep text byte for byte: empty text is written quoted so it
# reads back as empty rather than null, padding is not trimmed, and embedded
# quotes, commas and line breaks are quoted and escaped.
_CSV_WRITE = {
    "header": "true",
    "quoteAll": "false",
    "escape": '"',
    "emptyValue": '""',
    "nullValue": None,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Reading: an unquoted empty field is null and a quoted "" is empty text.  The
# parser reports the former as its null token, so that token must differ
# from empty text; a NUL character never occurs in the text fields.
_CSV_READ = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "emptyValue": "",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


#: Most rows of a CSV file.  A file whose fields may hold line breaks is read whole by one task.
CSV_FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, overwriting; a partition of over ``CSV_FILE_ROWS`` rows becomes several files."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", CSV_FILE_ROWS)
    for k, v in _CSV_WRITE.items():
        if v is not None:
            writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with an explicit schema; missing input fails."""
    _require(spark, path)
    reader = spark.read.schema(schema)
    for k, v in _CSV_READ.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw sales file as headed CSV text: 22 nullable text columns, found by their header names.

    Headers may stand in any order, in upper case and with spaces, and further columns are left out.  A
    missing column fails, and so does a folder whose files have different headers.
    """
    _require(spark, path)
    reader = spark.read.options(**_CSV_READ).option("enforceSchema", "false")
    found = reader.csv(path)
    headers = {re.sub(r"[^a-z0-9]+", "_", c.lower()).strip("_"): c for c in found.columns}
    if missing := [c for c in RAW_COLUMNS if c not in headers]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return found.select(*[found[f"`{headers[c]}`"].alias(c) for c in RAW_COLUMNS])


def read_csv_delivery(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The 19 sales columns, as text, of all headed CSV files at or below ``path``, whose headers may differ.

    A header's name is its text without white space at both ends, in lower case, with each space turned into '_'.
    Columns are matched by that name in every file; others are ignored, and files without content add nothing.
    A missing delivery fails, and so does a file that lacks one of the columns.  Only headers are read before the
    result is used, and files with equal headers are read together.  Where no field holds a line break,
    ``multi_line=False`` lets Spark split large files.
    """
    _require(spark, path)
    options = _CSV_READ | {"multiLine": str(multi_line).lower()}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, _ in sorted(files.where("length > 0").collect()):
        header = tuple(c.strip().lower().replace(" ", "_") for c in spark.read.options(**options).csv(file).columns)
        if missing := [c for c in TYPED_COLUMNS if c not in header]:
            raise ValueError(f"{file} has no column {', '.join(missing)}")
        by_header.setdefault(header, []).append(file)
    if not by_header:
        raise FileNotFoundError(f"no CSV files in {path}")
    parts = []
    for header, same in by_header.items():
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        parts.append(spark.read.schema(schema).options(**options).csv(same).select(
            *[F.col(f"c{header.index(c)}").alias(c) for c in TYPED_COLUMNS]))
    return reduce(DataFrame.unionByName, parts)


def write_snapshot(raw: DataFrame, path: str, helper_columns: list[str] | None = None) -> None:
    """Freeze the raw table unchanged as Parquet, overwriting, without helper columns made for audits."""
    write_parquet(raw.drop(*(helper_columns or [])), path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
