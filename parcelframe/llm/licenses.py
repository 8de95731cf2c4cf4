"""Fuzzy search for short license notices.

A notice that is matched with at most k errors and is cut into k + 1 pieces has a piece without any
error (the pigeonhole principle).  Exact search for the pieces finds all candidates fast; the
``regex`` library then matches the whole notice around each candidate with a bounded number of
errors and gives the span.

Notices of different licenses may differ in a single character.  So the words that tell them apart
allow no errors, and of several notices that fit at one place only the closest counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.common import table

#: Notices of which exact places are counted.
EXACT = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: All notices that are searched for, as lower-case words.
NOTICES = EXACT | {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "proprietary",
}
#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 8
#: Words that tell a notice from those of other licenses and allow no errors.  Numbers never do.
TELLING = frozenset({"mit", "nc"})
# A-Z in lower case; every other ASCII character but letters and digits parts words.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


_TOLD = re.compile(rb"\b([0-9]+|%s)\b" % "|".join(sorted(TELLING)).encode())


class Notice:
    """A notice, its allowed errors, the pieces of which one must be exact, and its pattern."""

    def __init__(self, words: str, label: str):
        self.text, self.label = words.encode(), label
        self.errors = len(words) // CHARS_PER_ERROR
        cuts = [len(words) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.pieces = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.letters = [(bytes([c]), n) for c, n in Counter(self.text).most_common()[::-1]]
        self.pattern = regex.compile(b"(?b)(?<= )%s(?= )" % b"".join(map(self._part, re.split(_TOLD, self.text))))

    def _part(self, part: bytes) -> bytes:
        """The pattern of a telling word or of what stands between two of them."""
        if part.isdigit():
            return b"(?<![0-9])%s(?![0-9])" % part
        if re.fullmatch(_TOLD, part):
            return b"(?<= )%s(?= )" % part
        return b"(?:%s){e<=%d}" % (regex.escape(part, literal_spaces=True), self.errors) if part else b""

    def _possible(self, around: bytes) -> bool:
        """Whether few enough characters of the notice are missing: each needs an error of its own."""
        missing = 0
        for letter, times in self.letters:
            missing += max(0, times - around.count(letter))
            if missing > self.errors:
                return False
        return True

    def matches(self, text: bytes) -> dict[int, tuple[int, int]]:
        """Start to (end, errors) of all matches in ``text``, whose words have single spaces around them."""
        found: dict[int, tuple[int, int]] = {}
        exact = set()
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                start = at - offset
                if start > 0 and text[start - 1:start + len(self.text) + 1] == b" " + self.text + b" ":
                    found[start] = (start + len(self.text), 0)
                    exact.add(start)
                elif start not in found:
                    low, high = max(0, start - self.errors - 1), start + len(self.text) + 2 * self.errors + 1
                    if self._possible(text[low:high]) and (m := self.pattern.search(text, low, high)) and sum(m.fuzzy_counts) <= self.errors:
                        found.setdefault(m.start(), (m.end(), sum(m.fuzzy_counts)))
                at = text.find(piece, at + 1)
        # An inexact match that overlaps an exact one is the same notice.
        return {s: f for s, f in found.items()
                if not f[1] or not any(e in exact for e in range(s - len(self.text) + 1, f[0]))}


def _closest(found: list[tuple[int, int, int, Notice]]) -> list[tuple[int, int, int, Notice]]:
    """Errors, start, end and notice of the matches that no match with fewer errors overlaps."""
    kept, taken = [], {}
    for match in sorted(found, key=lambda m: m[0]):
        errors, start, end, _ = match
        if all(taken.get(at, errors) >= errors for at in range(start, end)):
            kept.append(match)
            for at in range(start, end):
                taken.setdefault(at, errors)
    return kept


_MATCH = pa.struct([("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("errors", pa.int32())])


def _scan(batches: Iterator[pa.RecordBatch], notices: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    wanted = [Notice(*x) for x in notices.items()]
    for rows in batches:
        counts, found = [], []
        for text in rows.column(1).cast(pa.large_binary()):
            words = (text.as_py() or b"").translate(_FOLD).split()
            folded = b" " + b" ".join(words) + b" "
            counts.append(len(words))
            near = _closest([(errors, start, end, n) for n in wanted for start, (end, errors) in n.matches(folded).items()])
            found.append([{"label": n.label, "notice": n.text.decode(), "first_word": folded.count(b" ", 0, start) - 1,
                           "last_word": folded.count(b" ", 0, end) - 1, "errors": errors}
                          for errors, start, end, n in sorted(near, key=lambda m: (wanted.index(m[3]), m[1]))])
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(_MATCH))],
                                         names=["doc_id", "n_words", "matches"])


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word count and all notice matches of every text, with their label, first and last word (from 0) and errors.

    ``notices`` maps a notice in lower-case words to its label.  Words are runs of ASCII letters and
    digits and of all other characters beyond ASCII.  A null or empty text has no words and no matches;
    repeated rows give repeated results, ids may be null, and other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        lambda b: _scan(b, notices), "doc_id long, n_words long, matches array<struct<label: string, notice: string, "
        "first_word: bigint, last_word: bigint, errors: int>>")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document: exact places of the main notices, and labels of inexact ones as well.

    ``score`` is the share of characters that fit in the best match.
    """
    exact = F.filter("matches", lambda m: (m.errors == 0) & m.notice.isin(*EXACT))
    starts = F.transform(exact, lambda m: m.first_word)
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m.label))), ",")
    fit = F.transform("matches", lambda m: 1 - m.errors / F.length(m.notice))
    return find_notices(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(exact).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(fit), F.lit(0.0)).alias("score"), "matches")
