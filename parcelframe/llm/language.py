"""Language identification by sparse multinomial logistic regression on character n-grams.

A text's features are its hashed character 1- to 3-grams, weighted by TF-IDF.  Document
frequencies are counted over all labelled texts.  The weights are learned from a bounded sample by
the follow-the-regularised-leader rule, whose elastic-net penalty leaves most of them at zero, and
a temperature fitted on rows that training did not see turns scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.common import released, table

FEATURES = 1 << 15
#: Most labelled texts per language, on average, that the weights are fitted on.
SAMPLE = 1000
UNDETERMINED = "und"
#: Characters that are hashed at a time.
SLICE = 1 << 20


def _grams(text: str) -> Iterator[np.ndarray]:
    """Hashed 1-, 2- and 3-grams of the lower-case text, in slices that overlap by two characters."""
    text = text.lower()
    for at in range(0, len(text), SLICE):
        c = np.frombuffer(text[at:at + SLICE + 2].encode("utf-32-le", "replace"), np.uint32)
        one = c[:SLICE] * np.uint32(0x9E3779B1)
        two = (c[:-1][:SLICE] * np.uint32(0x85EBCA6B)) ^ (c[1:][:SLICE] * np.uint32(0xC2B2AE35))
        three = two[:max(0, len(c) - 2)] * np.uint32(0x27D4EB2F) + c[2:] * np.uint32(0x165667B1)
        yield np.concatenate([one, two * np.uint32(0x2545F491), three * np.uint32(0x9E3779B1)]) >> np.uint32(17)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FEATURES, np.int64)
    for rows in batches:
        for text in rows.column(0):
            seen = np.zeros(FEATURES, bool)
            for grams in _grams(text.as_py()):
                seen[grams] = True
            total += seen
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], names=["feature", "texts"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and term frequencies of each text."""
    for rows in batches:
        at, share = [], []
        for text in rows.column(1):
            counts = sum(np.bincount(g, minlength=FEATURES) for g in _grams(text.as_py()))
            mine = np.flatnonzero(counts)
            at.append(mine.astype(np.uint16).tobytes())
            share.append((counts[mine] / counts.sum()).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(at, pa.binary()), pa.array(share, pa.binary())],
                                         names=["lang", "at", "share"])


@dataclass
class Model:
    """Learned languages, weights that include the IDF (features x languages), biases and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for grams in _grams(text):
            total += np.bincount(grams, minlength=FEATURES) @ self.weights
            n += len(grams)
        p = _softmax((total / n + self.bias) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _learn(samples: list[tuple[int, np.ndarray, np.ndarray]], classes: int, epochs: int, rate: float,
           l1: float, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights by follow-the-regularised-leader over (class, features, values); feature ``FEATURES`` is the bias."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))
    solve = lambda z, n: np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(samples)):
            label, at, x = samples[i]
            w = solve(z[at], n[at])
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    w = solve(z, n)
    return w[:-1], w[-1]


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample: int = SAMPLE, epochs: int = 5, rate: float = 1.0, l1: float = 0.05, l2: float = 0.01) -> Model:
    """Fit a model on the rows with a text that has letters and a language.

    Weights are fitted on about ``sample`` texts per language, chosen by a hash of their id; a fifth
    of these only sets the temperature.  Without any labelled row the model knows no language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Model([], np.zeros((FEATURES, 0)), np.zeros(0), 1.0)
    languages = sorted(sizes)
    texts = sum(sizes.values())
    frequencies = (rows.select("text").mapInArrow(lambda b: released(_document_frequencies(b)), "feature long, texts long")
                   .groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas())
    idf = np.full(FEATURES, np.log(1 + texts))
    idf[frequencies.feature] = np.log((1 + texts) / (1 + frequencies.texts)) + 1
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))])
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    samples = []
    for r in chosen.select("lang", "text").mapInArrow(lambda b: released(_counted(b)), "lang string, at binary, share binary").collect():
        at = np.frombuffer(r.at, np.uint16).astype(np.int64)
        values = np.frombuffer(r.share, np.float32) * idf[at]
        norm = np.linalg.norm(values)
        samples.append((languages.index(r.lang), np.append(at, FEATURES), np.append(values / norm, 1.0), 1 / norm))
    samples.sort(key=lambda s: (s[0], len(s[1]), s[2].tobytes()))
    held = samples[::5] if len(samples) >= 50 else samples
    fitted = [s[:3] for i, s in enumerate(samples) if i % 5 or held is samples]
    weights, bias = _learn(fitted, len(languages), epochs, rate, l1, l2)
    # Prediction scales all texts alike, by the usual length of their feature vectors.
    scale = float(np.median([s[3] for s in samples]))
    scores = np.array([(x[:-1] / norm / 1.0) @ weights[at[:-1]] * scale + bias for _, at, x, norm in held])
    labels = np.array([s[0] for s in held])
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 20, 100), key=loss)
    return Model(languages, weights * idf[:, None] * scale, bias, float(temperature))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, predicted ``lang_pred`` and its probability ``score`` for every row.

    A null text, or one without any letter, is ``und`` with score 0.  Repeated rows give repeated
    results, ids may be null, and other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [known.value.predict(t.as_py()) for t in rows.column(1)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([p for _, p in found], pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        lambda b: released(predict(b)), "doc_id long, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training: a third of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never sees the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify(docs, train(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
