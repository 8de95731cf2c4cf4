"""Byte-pair encoding through a distinct-word table, and decoding through an id-to-piece join.

A corpus repeats its words far more often than it adds new ones, so the tokenizer sees
each distinct word once:

1. Documents are split at ASCII white space, which no token of the vocabulary spans.  Each
   block of documents (a few MB) makes a list of its own distinct words.
2. The blocks' words are dealt out by word.  Whoever receives a word encodes it once and
   sends its ids back to every block that has it.
3. A second read of the documents stores each as positions in its block's list, and each
   block joins the ids back by position.

Neither a word's occurrences nor the whole word table ever meet in one task.  Reading the
texts twice costs less than keeping a copy of all positions between the steps.  Blocks are
named after their words, so a second read that differs from the first is an error, never a
wrong result.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from parcelframe.llm.common import partitions, released, table

VOCABULARY = "word_bpe_49k.json"
#: Bytes of text whose documents share one list of distinct words.
BLOCK_BYTES = 6 << 20
#: Ids that decoding joins with their pieces at a time.
JOINED_IDS = 1 << 18


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _pack(numbers: list[int] | np.ndarray) -> bytes:
    """Small numbers in few bytes: all lowest bytes, then all second ones and so on, compressed."""
    return zstandard.compress(np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch],
            block_bytes: int) -> Iterator[tuple[str, dict[bytes, int], list[int | None], list[np.ndarray]]]:
    """Per block: its name, its distinct words with their positions, and its documents' ids and word positions."""
    known: dict[bytes, int] = {}
    ids, positions = [], []
    size, number = 0, 0

    def name() -> str:
        return f"{TaskContext.get().partitionId()}-{number}-{zlib.crc32(b' '.join(known)):08x}"

    for rows in batches:
        for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).cast(pa.large_binary())):
            text = text.as_py() or b""
            if size and size + len(text) > block_bytes:
                yield name(), known, ids, positions
                known, ids, positions, size, number = {}, [], [], 0, number + 1
            size += len(text)
            ids.append(doc_id)
            positions.append(np.array([known.setdefault(w, len(known)) for w in text.split()], "<u4"))
    if ids:
        yield name(), known, ids, positions


def _block_words(batches: Iterator[pa.RecordBatch], buckets: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """The words of each block and their positions, packed by bucket."""
    for name, known, _, _ in _blocks(batches, block_bytes):
        by_bucket: dict[int, tuple[list[bytes], list[int]]] = {}
        for word, position in known.items():
            mine = by_bucket.setdefault(zlib.crc32(word) % buckets, ([], []))
            mine[0].append(word)
            mine[1].append(position)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(by_bucket), pa.string()), pa.array(list(by_bucket), pa.int32()),
             pa.array([_pack(np.diff(p, prepend=0)) for _, p in by_bucket.values()], pa.binary()),
             pa.array([zstandard.compress(b"\n".join(w)) for w, _ in by_bucket.values()], pa.binary())],
            names=["block", "bucket", "positions", "words"])


def _block_documents(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row per block: the ids of its documents, their numbers of words, and all words as positions."""
    for name, _, ids, positions in _blocks(batches, block_bytes):
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([ids], pa.list_(pa.int64())),
             pa.array([_pack([len(p) for p in positions])], pa.binary()),
             pa.array([_pack(np.concatenate(positions))], pa.binary())],
            names=["block", "doc_ids", "lengths", "positions"])


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer, built once in each Python worker: after use, its memory is not all given back."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """Ids of each packed word list.  A word is encoded when it is first seen; all its lists come to this task."""
    tokenizer = _tokenizer(tokenizer_json)
    table: dict[bytes, bytes] = {}
    for rows in batches:
        ids, counts = [], []
        for packed in rows.column("words").to_pylist():
            words = zstandard.decompress(packed).split(b"\n")
            new = [w for w in words if w not in table]
            for word, coded in zip(new, tokenizer.encode_batch([w.decode() for w in new], add_special_tokens=False)):
                table[word] = np.array(coded.ids, np.uint32).tobytes()
            found = [table[w] for w in words]
            ids.append(_pack(np.frombuffer(b"".join(found), np.uint32)))
            counts.append(_pack([len(i) // 4 for i in found]))
        yield pa.RecordBatch.from_arrays(
            [rows.column("block"), rows.column("positions"), pa.array(ids, pa.binary()), pa.array(counts, pa.binary())],
            names=["block", "positions", "ids", "counts"])


def _join_block(documents: pa.Table, words: pa.Table) -> pa.Table:
    """Put the words' ids back where their positions stand in the block's documents."""
    doc_ids, lengths, at = (documents.column(c).to_pylist() for c in ("doc_ids", "lengths", "positions"))
    if len(doc_ids) != 1 or (len(at := _unpack(at[0])) and not words.num_rows):
        raise ValueError("the documents changed between two reads; write them to a table before encoding")
    lists = {c: [_unpack(x) for x in words.column(c).to_pylist()] for c in ("positions", "ids", "counts")}
    lists["positions"] = [np.cumsum(x) for x in lists["positions"]]
    n = sum(map(len, lists["positions"]))
    starts, counts = np.zeros(n, np.int32), np.zeros(n, np.int32)
    flat = np.concatenate([np.zeros(0, np.uint32), *lists["ids"]]).view(np.int32)
    before = 0
    for positions, ids, sizes in zip(*lists.values()):
        starts[positions] = before + np.cumsum(sizes, dtype=np.int32) - sizes.view(np.int32)
        counts[positions] = sizes
        before += len(ids)
    lengths_at = counts[at]
    ends = np.concatenate([np.zeros(1, np.int32), np.cumsum(lengths_at, dtype=np.int32)])
    sources = np.repeat(starts[at] - ends[:-1], lengths_at)
    sources += np.arange(ends[-1], dtype=np.int32)
    ids = flat[sources]
    offsets = ends[np.concatenate([[0], np.cumsum(_unpack(lengths[0]), dtype=np.int64)])]
    return pa.table([pa.array(doc_ids[0], pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)],
                    names=["doc_id", "ids"])


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``, one row per input row, in no set order.

    The ids are those the tokenizer gives the whole text without special tokens added.  A null,
    empty or blank text has no ids.  Repeated rows give repeated results, ids may be null, other
    columns are ignored, and an empty table gives an empty result.  ``docs`` is read twice and must
    give the same rows in the same order, as a table does; write the result of a shuffle first.
    """
    spark = docs.sparkSession
    buckets = 2 * partitions(spark)  # a task holds all distinct words of its bucket
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = spark.sparkContext.broadcast(f.read())
    pairs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    words = (pairs.mapInArrow(lambda b: released(_block_words(b, buckets, block_bytes)),
                              "block string, bucket int, positions binary, words binary")
             .repartition(buckets, "bucket")
             .mapInArrow(lambda b: released(_encode_words(b, tokenizer_json.value)),
                         "block string, positions binary, ids binary, counts binary"))
    documents = pairs.mapInArrow(lambda b: released(_block_documents(b, block_bytes)),
                                 "block string, doc_ids array<long>, lengths binary, positions binary")
    return (documents.groupBy("block").cogroup(words.groupBy("block"))
            .applyInArrow(_join_block, "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text of each id list: the pieces of its ids, joined as the tokenizer joins them.

    The id-to-piece table is as large as the vocabulary, so it is sent to every task and each id
    finds its piece by position.  Null and empty lists give empty text; ids outside the vocabulary
    and null ids add nothing.  A column already named ``to`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    if json.loads(text)["decoder"] is not None:
        raise ValueError("only vocabularies without a decoder step are joined piece by piece")
    tokenizer = Tokenizer.from_str(text)
    pieces = encoded.sparkSession.sparkContext.broadcast(
        [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])
    kept = encoded.drop(to)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = pa.array(pieces.value, pa.string())
        for rows in batches:
            counts = pc.fill_null(pc.list_value_length(rows.column(ids_col)), 0).to_numpy(zero_copy_only=False)
            slices = np.cumsum(counts, dtype=np.int64) // JOINED_IDS
            for first, last in pairwise([0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(slices)]):
                part = rows.slice(first, last - first)
                ids = part.column(ids_col).flatten()
                known = pc.fill_null(pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(by_id))), False)
                before = np.concatenate([[0], np.cumsum(known.to_numpy(zero_copy_only=False))])
                bounds = before[np.concatenate([[0], np.cumsum(counts[first:last], dtype=np.int64)])]
                found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), by_id.take(ids.filter(known)))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(found, " ")],
                                                 names=[*rows.schema.names, to])

    return kept.mapInArrow(lambda b: released(join(b)), T.StructType([*kept.schema.fields, T.StructField(to, T.StringType())]))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents: token counts and SHA-256 digests of the ids and of the decoded texts."""
    path = vocabulary_path()
    return decode(encode(table(spark, folder, "documents"), path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
