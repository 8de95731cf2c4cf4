"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parcelframe.session import run_folder
from parcelframe.sources.files import read_parquet, table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return read_parquet(spark, table_path(folder, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: later steps neither repeat nor depend on its tasks."""
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which grows with the data a session is set up for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def utf8_slices(texts: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of about ``most`` bytes, without making Python strings.

    Yields the first row, the row after the last, the slice's UTF-8 bytes and each row's
    bounds in them (one more than rows).  A null text is empty; a longer text is a slice of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, last, raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass ``batches`` on, then give freed memory back to the system.

    Python workers outlive their tasks and count towards an executor's memory; what the allocators
    keep from one task adds to the next.  Where the C library has no such call, only Arrow's pool is emptied.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
