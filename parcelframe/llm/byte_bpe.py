"""Byte-level BPE by a finite-state transducer that is built while it runs, and streaming decoding.

A sequence of tokens is what BPE makes of a text exactly if no merge would cross the border of two
neighbours.  So a text can be read from left to right, with several guesses at a time: each guess has chosen
a last token and is in the middle of a further one.  A set of guesses is a state of the transducer.  One guess
of each state ends a token there: the last one of what was read so far.  At the end of a text these tokens are
followed back to its beginning.

States and steps are worked out when a text first needs them, and looked up from then on.  When there are too
many, all steps are forgotten and built again as needed, so memory stays bounded whatever the texts hold.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.llm.common import released, table, utf8_slices

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How a text is split before it is encoded: contractions, then letters, digits or other signs with a space before them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States that a transducer keeps the steps of.
MOST_STATES = 250_000
#: Characters from which on a text is not split at once, and bytes from which on the tokens of a part are packed.
LONG_TEXT = 1 << 20
#: Neighbouring tokens, and halves of single ones, that a transducer remembers.
PAIRS = 100_000
#: Parts of texts whose ids a transducer remembers.
PARTS = 50_000
#: Ids that decoding turns into bytes at a time.
DECODED_IDS = 1 << 18


def ranks_path(folder: str | None = None) -> str:
    """The file of merge ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids, from lines of a base64 token and a rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class _State(dict):
    """Next state by byte; states that are missing are worked out.

    ``guesses`` alternates between the last token chosen (None at the start) and the bytes of the token begun.
    ``token`` is the last token of all that was read.
    """

    __slots__ = ("transducer", "guesses", "token")

    def __init__(self, transducer: Transducer, guesses: tuple):
        super().__init__()
        self.transducer, self.guesses, self.token = transducer, guesses, guesses[-2]

    def __missing__(self, byte: int) -> _State:
        state = self.transducer.step(self.guesses, byte)
        self[byte] = state
        return state


class Transducer:
    """Turns texts into ids, each text by itself, for a vocabulary that has every single byte."""

    def __init__(self, ranks: dict[bytes, int], most_states: int = MOST_STATES):
        self.ranks, self.most_states = ranks, most_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Each beginning is kept once, however many states have it.
        self.beginnings = {start: start for token in ranks for start in (token[:i] for i in range(len(token)))}
        self.states: dict[tuple, _State] = {}
        self.halves = lru_cache(PAIRS)(self._halves)
        self.apart = lru_cache(PAIRS)(self._apart)
        self.part = lru_cache(PARTS)(self._part)
        self.start = _State(self, (None, b""))

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts that are merged last into ``token``; None for single bytes and tokens that merges never make."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(pairwise(parts)))
            if rank == len(self.ranks):
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts) if len(parts) == 2 else None

    def _apart(self, left: int, right: bytes) -> bool:
        """Whether no merge crosses the border of two neighbouring tokens; of equal merges the left one comes first.

        Merges are undone from the last one on.  What then stands at the border must not have merged before.
        """
        left, until = self.tokens[left], len(self.ranks)
        while self.ranks.get(left + right, until) >= until:
            left_rank = self.ranks[left] if len(left) > 1 else -1
            right_rank = self.ranks[right] if len(right) > 1 else -1
            if left_rank > right_rank:
                left, until = self.halves(left)[1], left_rank
            elif right_rank >= 0:
                right, until = self.halves(right)[0], right_rank + 1
            else:
                return True
        return False

    def step(self, guesses: tuple, byte: int) -> _State:
        """The state after one more byte."""
        read, after, whole = bytes((byte,)), [], None
        for last, begun in zip(guesses[::2], guesses[1::2]):
            begun += read
            if (known := self.beginnings.get(begun)) is not None:
                after += last, known
            # Exactly one guess ends a token that can stand beside the one before.
            if (whole is None and (rank := self.ranks.get(begun)) is not None and (len(begun) == 1 or self.halves(begun))
                    and (last is None or self.apart(last, begun))):
                whole = rank
        guesses = (*after, whole, b"")
        if (state := self.states.get(guesses)) is None:
            if len(self.states) >= self.most_states:
                for old in [self.start, *self.states.values()]:
                    old.clear()
                self.states.clear()
            state = self.states[guesses] = _State(self, guesses)
        return state

    def _part(self, part: str) -> tuple[int, ...]:
        read = part.encode()
        if (rank := self.ranks.get(read)) is not None:  # a text that is itself a token stays whole
            return (rank,)
        state, last = self.start, [] if len(read) < LONG_TEXT else array("i")
        for byte in read:
            state = state[byte]
            last.append(state.token)
        ids, at = [], len(read)
        while at:
            ids.append(last[at - 1])
            at -= len(self.tokens[ids[-1]])
        return tuple(ids[::-1])

    def encode(self, parts: Iterable[str]) -> list[int]:
        """Ids of all parts, one after the other."""
        return list(chain.from_iterable(map(self.part, parts)))


@lru_cache(maxsize=1)
def _transducer(lines: bytes) -> Transducer:
    """The transducer of a Python worker, which keeps what it has built from task to task."""
    return Transducer(read_ranks(lines))


def _parts(split: regex.Pattern, text: str) -> Iterable[str]:
    """The matches in a text; those of a long one are found as they are used, as a list takes many times its memory."""
    return split.findall(text) if len(text) < LONG_TEXT else map(itemgetter(0), split.finditer(text))


def encode(docs: DataFrame, ranks_file: str, text_col: str = "text", to: str = "ids", pattern: str = PATTERN) -> DataFrame:
    """Add the token ids of every text, as an array of int.

    The text is split by ``pattern`` and each match encoded by itself, without special tokens.  Null and empty
    texts have no ids.  All rows and other columns stay as they are; a column already named ``to`` is replaced.
    """
    with open(ranks_file, "rb") as f:
        lines = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [f for f in docs.schema.fields if f.name != to]
    names = [f.name for f in kept]

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, split = _transducer(lines.value), regex.compile(pattern)
        for rows in batches:
            for first, last, _, _ in utf8_slices(rows.column(text_col)):
                part = rows.slice(first, last - first)
                found = pa.array([transducer.encode(_parts(split, text or "")) for text in part.column(text_col).to_pylist()],
                                 pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), found], names=[*names, to])

    return docs.mapInArrow(lambda b: released(ids(b)), T.StructType([*kept, T.StructField(to, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, ranks_file: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text of each id list.

    Ids become bytes in slices, and an incremental UTF-8 decoder carries a character that a slice cuts over to
    the next one.  Bytes that are no UTF-8 become U+FFFD.  Null and empty lists give empty text; ids outside the
    vocabulary and null ids add nothing.  A column already named ``to`` is replaced.
    """
    with open(ranks_file, "rb") as f:
        lines = encoded.sparkSession.sparkContext.broadcast(f.read())
    kept = [f for f in encoded.schema.fields if f.name != to]
    names = [f.name for f in kept]

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: token for token, rank in read_ranks(lines.value).items()}
        pieces = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())

        def text(ids: pa.Array) -> str:
            decoder, out = codecs.getincrementaldecoder("utf-8")("replace"), []
            for first in range(0, len(ids), DECODED_IDS):
                some = ids.slice(first, DECODED_IDS)
                some = some.filter(pc.and_(pc.greater_equal(some, 0), pc.less(some, len(pieces))))
                out.append(decoder.decode(pc.binary_join(pa.ListArray.from_arrays([0, len(some)], pieces.take(some)), b"")[0].as_py()))
            return "".join([*out, decoder.decode(b"", final=True)])

        for rows in batches:
            lists = rows.column(ids_col)
            sizes = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            for first, last in pairwise([0, *(np.flatnonzero(np.diff(sizes // (4 * DECODED_IDS))) + 1).tolist(), rows.num_rows]):
                part = rows.slice(first, last - first)
                found = [text(ids.values) if ids.is_valid else "" for ids in part.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(found, pa.string())],
                                                 names=[*names, to])

    return encoded.mapInArrow(lambda b: released(texts(b)), T.StructType([*kept, T.StructField(to, T.StringType())]))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents: token counts and SHA-256 digests of the ids and of the decoded texts."""
    path = ranks_path()
    encoded = encode(table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    return decode(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
