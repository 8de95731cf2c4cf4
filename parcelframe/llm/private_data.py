"""Personal data found by patterns and by a skip-chain conditional random field.

Patterns find well-formed e-mail and IP addresses, card and phone numbers.  Data that is repeated in
another form (a phone number without its prefix, a card number in a list) escapes them.  The random
field labels all tokens with a digit or an @ sign.  Besides a token's own features and its neighbours
in the text, tokens that repeat or resemble each other anywhere in the document share a potential, so
evidence at one place counts at the others.  Loopy message passing settles the labels of a document.

The field learns from what the patterns find.  As their finds all look well formed, it also sees them repeated in
other forms beside random numbers of the same forms, which only likeness to a find can tell apart.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.llm.common import table

KINDS = ("email", "ip", "card", "phone")
FEATURES = 1 << 12
#: Documents, on average, whose tokens the random field is trained on.
SAMPLE = 5000
#: Characters of each of these documents that it is trained on, from a random place on.
STRETCH = 5000
ROUNDS = 12
#: Weight of a label that a pattern has found.
SURE = 30.0
#: Probability from which a token counts as personal data.
CERTAIN = 0.9

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't start inside a run of digits: from the run's start it would have matched before.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\S+")

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of all well-formed personal data, by kind and then by start."""
    found = list(_emails(text))
    if _MARK.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


@dataclass
class Graph:
    """Tokens of one document: bounds, hashed features, and pairs that are next to or like each other.

    ``shares`` is 1 divided by the number of equal tokens: however often a token stands in a document, its looks count once.
    """

    spans: list[tuple[int, int]]
    features: list[list[int]]
    chain: list[tuple[int, int]]
    skip: list[tuple[int, int]]
    shares: list[float]


def _shape(token: str) -> str:
    return re.sub("[^\\W\\d_]", "a", re.sub("[0-9]", "9", token[:40]))


def token_graph(text: str) -> Graph:
    """Nodes and edges of a document.  Tokens without a digit or @ sign are context, not nodes."""
    graph = Graph([], [], [], [], [])
    if not _MARK.search(text):
        return graph
    alike: dict[str, list[int]] = {}
    cores: list[str] = []
    before, previous = "", -1
    for m in _TOKEN.finditer(text):
        token = m[0]
        if not _MARK.search(token):
            before, previous = token, -1
            continue
        core = token.strip(".,;:!?\"'<>[]{}|*#$%&=")
        start = m.start() + token.find(core)
        node, digits = len(graph.spans), _digits(core)
        shape = _shape(core)
        facts = ["", "shape " + shape, "form " + re.sub(r"(.)\1+", r"\1", shape), f"digits {min(len(digits), 20)}",
                 f"card {13 <= len(digits) <= 19 and luhn(digits)}", f"at {'@' in core}", f"plus {core[:1] == '+'}",
                 "after " + re.sub(r"(.)\1+", r"\1", _shape(before))]
        graph.spans.append((start, start + len(core)))
        graph.features.append([zlib.crc32(f.encode()) % FEATURES for f in facts])
        if previous >= 0:
            graph.chain.append((previous, node))
        alike.setdefault(core.lower() if "@" in core or len(digits) < 7 else digits[-7:], []).append(node)
        cores.append(core.lower())
        before, previous = token, node
    # Equal tokens and equal last seven digits tie tokens together: each to the longest, which tells most.
    for nodes in alike.values():
        hub = max(nodes, key=lambda n: (len(cores[n]), -n))
        graph.skip += [(hub, n) for n in nodes if n != hub]
    times = Counter(cores)
    graph.shares += [1 / times[c] for c in cores]
    return graph


def _flat(graphs: list[Graph]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Several documents as one graph: features and shares of all nodes, edges (two nodes and 0 for chain, 1 for skip), first nodes."""
    features = np.array([f for g in graphs for f in g.features], np.int64).reshape(-1, 8)
    first = np.cumsum([0, *(len(g.spans) for g in graphs)])
    edges = [(first[i] + a, first[i] + b, kind) for i, g in enumerate(graphs) for kind, pairs in enumerate((g.chain, g.skip)) for a, b in pairs]
    return features, np.array([x for g in graphs for x in g.shares]), np.array(edges, np.int64).reshape(-1, 3), first


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class Field:
    """Weights of features and labels, and of label pairs for chain and skip edges.  Label 0 is no personal data."""

    own: np.ndarray
    pairs: np.ndarray

    def beliefs(self, features: np.ndarray, shares: np.ndarray, edges: np.ndarray, given: np.ndarray) -> np.ndarray:
        """Label probabilities of every node by loopy message passing; labels above 0 in ``given`` are certain."""
        local = self.own[features].sum(axis=1) * shares[:, None]
        local[given > 0] = SURE * np.eye(len(KINDS) + 1)[given[given > 0]]
        source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
        potential = np.concatenate([self.pairs[edges[:, 2]], self.pairs[edges[:, 2]].transpose(0, 2, 1)])
        messages, back = np.zeros((len(source), len(KINDS) + 1)), np.roll(np.arange(len(source)), len(edges))
        total = local.copy()
        for _ in range(ROUNDS if len(edges) else 0):
            sent = (total[source] - messages[back])[:, :, None] + potential
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
            total = local.copy()
            np.add.at(total, target, messages)
        return _softmax(total)


def fit(graphs: list[Graph], labels: np.ndarray, steps: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> Field:
    """Weights that make each label likely, given its token and the labels next to it (pseudo-likelihood)."""
    features, shares, edges, _ = _flat(graphs)
    k = len(KINDS) + 1
    weights = [np.zeros((FEATURES, k)), np.zeros((2, k, k))]
    if not len(features):
        weights[0][:, 0] = 1
        return Field(*weights)
    truth = np.eye(k)[labels]
    a, b, kind = edges.T
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        own, pairs = weights
        score = own[features].sum(axis=1) * shares[:, None]
        np.add.at(score, b, pairs[kind, labels[a]])
        np.add.at(score, a, pairs[kind, :, labels[b]])
        error = (_softmax(score) - truth) / len(labels)
        slope = [penalty * own, penalty * pairs * np.array([1, 0.01])[:, None, None]]  # ties between like tokens may be strong
        np.add.at(slope[0], features, (error * shares[:, None])[:, None, :])
        np.add.at(slope[1], (kind, labels[a]), error[b])
        np.add.at(slope[1].transpose(0, 2, 1), (kind, labels[b]), error[a])
        # Likeness says that labels agree, not which: else many repeats of an ordinary number would add up to a find.
        slope[1][1] = np.eye(k) * np.trace(slope[1][1])
        for w, g, (m, v) in zip(weights, slope, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Field(*weights)


def _other_forms(digits: str) -> list[str]:
    """Ways to write a phone number that the pattern for it doesn't know."""
    area, middle, end = digits[-10:-7], digits[-7:-4], digits[-4:]
    return [digits, area + middle + end, f"{area}-{middle}-{end}", f"({area}) {middle}-{end}", f"{middle}-{end}", middle + end]


def _labels(graph: Graph, spans: list[Span]) -> list[int]:
    """Each token's kind by the first span that it overlaps, counted from 1; else 0."""
    spans = sorted(spans, key=lambda s: s[1])
    labels, at = [0] * len(graph.spans), 0
    for node, (start, end) in enumerate(graph.spans):
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        if at < len(spans) and spans[at][1] < end:
            labels[node] = 1 + KINDS.index(spans[at][0])
    return labels


def lesson(text: str, stretch: int = STRETCH) -> tuple[Graph, list[int]]:
    """Tokens of ``stretch`` characters from a random place of a text, and their labels (0: no personal data).

    Behind them, each phone number that was found is repeated in other forms, and a random number likewise.
    """
    chance = random.Random(zlib.crc32(text.encode()))
    start = chance.randrange(max(1, len(text) - stretch + 1))
    text = text[start:start + stretch]
    spans = pattern_spans(text)
    words = [w for w in text.split() if not _MARK.search(w)] or ["and"]
    for found in [text[s:e] for kind, s, e in spans if kind == "phone"]:
        digits = _digits(found)
        other = "".join(chance.choice("0123456789") for _ in digits)
        for form in chance.sample(range(6), 3):
            for number, private in ((digits, True), (other, False)):
                text += f" {chance.choice(words)} "
                written = _other_forms(number)[form]
                if private:
                    spans.append(("phone", len(text), len(text) + len(written)))
                text += f"{written} {chance.choice(words)}"
    graph = token_graph(text)
    labels = _labels(graph, spans)
    for hub, node in graph.skip + graph.skip:  # what repeats personal data is personal data, though no pattern finds it
        labels[hub] = labels[hub] or labels[node]
        labels[node] = labels[node] or labels[hub]
    return graph, labels


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE, stretch: int = STRETCH) -> Field:
    """A random field for the corpus, taught by what the patterns find in about ``sample`` documents.

    The documents are chosen by a hash of their id among those with a digit or an @ sign; of a longer text,
    ``stretch`` characters from a random place are used.  Without any such document, the field finds nothing.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, sample / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(0).to_pylist():
                graph, labels = lesson(text, stretch)
                out.append({"features": [f for fs in graph.features for f in fs], "labels": labels, "shares": graph.shares,
                            **{c: [x for p in getattr(graph, c) for x in p] for c in ("chain", "skip")}})
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [(c, pa.list_(pa.int32())) for c in ("features", "labels", "chain", "skip")] + [("shares", pa.list_(pa.float64()))]))

    found = chosen.select("text").mapInArrow(
        read, "features array<int>, labels array<int>, chain array<int>, skip array<int>, shares array<double>").collect()
    found.sort()
    pairs = lambda x: list(zip(x[::2], x[1::2]))
    graphs = [Graph([(0, 0)] * len(r.labels), [r.features[i:i + 8] for i in range(0, len(r.features), 8)],
                    pairs(r.chain), pairs(r.skip), r.shares) for r in found]
    return fit(graphs, np.array([x for r in found for x in r.labels], np.int64))


def all_spans(texts: list[str], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans of each text, and all spans: those and what the random field adds beside them."""
    graphs = [token_graph(t) for t in texts]
    features, shares, edges, first = _flat(graphs)
    patterns = [pattern_spans(t) for t in texts]
    given = np.array([x for graph, base in zip(graphs, patterns) for x in _labels(graph, base)], np.int64)
    beliefs = field.beliefs(features, shares, edges, given)
    out = []
    for i, (text, graph) in enumerate(zip(texts, graphs)):
        base = patterns[i]
        covered = sorted((s, e) for _, s, e in base)
        starts = np.array([s for s, _ in covered], np.int64)
        reach = np.maximum.accumulate(np.array([e for _, e in covered], np.int64)) if covered else starts
        added: list[Span] = []
        for (start, end), p in zip(graph.spans, beliefs[first[i]:first[i + 1]]):
            label = int(p.argmax())
            before = int(np.searchsorted(starts, end))
            if not label or p[label] < CERTAIN or before and reach[before - 1] > start:
                continue
            kind = KINDS[label - 1]
            if added and added[-1][0] == kind == "phone" and text[added[-1][2]:start] == " ":
                start = added.pop()[1]
            added.append((kind, start, end))
        out.append((base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), *s[1:]))))
    return out


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_SPANS_SQL = "array<struct<kind: string, start: bigint, end: bigint>>"


def _parts(batch: pa.RecordBatch, size: int = 500) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(batch), size):
        yield batch.slice(at, size)


def find_private(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` (kind, start, end in code points) of every row.

    ``base`` has what the patterns find, ``spans`` that and what the random field adds.  A null or empty text
    has none; repeated rows give repeated results, ids may be null, and other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(field)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in _parts(b)):
            found = all_spans([t.as_py() or "" for t in part.column(1)], known.value)
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in f[i]] for f in found], _SPANS) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", "base", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        find, f"doc_id long, base {_SPANS_SQL}, spans {_SPANS_SQL}")


def redact(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets; a null text stays null."""
    known = docs.sparkSession.sparkContext.broadcast(field)

    def clean(text: str, spans: list[Span]) -> str:
        out, done = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
            if start >= done:
                out += [text[done:start], f"<{kind.upper()}>"]
            done = max(done, end)
        return "".join(out) + text[done:]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in _parts(b)):
            at = part.schema.get_field_index(text_col)
            texts = part.column(at).to_pylist()
            found = all_spans([t or "" for t in texts], known.value)
            cleaned = pa.array([None if t is None else clean(t, spans) for t, (_, spans) in zip(texts, found)], pa.string())
            yield pa.RecordBatch.from_arrays([cleaned if i == at else c for i, c in enumerate(part.columns)], names=part.schema.names)

    return docs.mapInArrow(replace, T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema.fields]))


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = table(spark, folder, "documents")
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    told = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return find_private(docs, train(docs)).select(
        "doc_id", *map(count, KINDS),
        F.sha2(told("base"), 256).alias("base_sha256"), told("spans").alias("spans"))
