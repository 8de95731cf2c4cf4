import hashlib
import itertools
import re

import numpy as np
import pytest

from parcelframe.llm import private_data as private


def plain(text):
    """The patterns as written, without shortcuts."""
    out = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text or ""):
            d = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) \
                    or kind == "card" and 13 <= len(d) <= 19 and private.luhn(d) or kind == "phone" and 9 <= len(d) <= 15:
                out.append((kind, *m.span()))
    return out


# Made-up personal data.
ODD = ["a@b.c", "a@@b.c.d", "x@y@z.com", "@b.c", "a.b@c-d.e.f.", "1.2.3.4.5.6.7.8", "1.2.3.256", "001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112",
       "+1 (234) 555-7713 +49", "+12 345", "+1(((((9", "é 4111111111111111é", "", None, "a@b.c@d.e", "12345678901234567890123"]


def test_patterns_without_shortcuts():
    for text in ODD:
        assert private.pattern_spans(text or "") == plain(text), text
    assert private.pattern_spans("a" * 300000 + "@" + "1" * 300000) == []


def test_spans_of_documents(spark, data_root):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = private.document_spans(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(docs)
    added = 0
    for r in rows:
        base = plain(docs[r.doc_id])
        told = [":".join(map(str, s)) for s in base]
        assert r.base_sha256 == hashlib.sha256(",".join(told).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in base) for k in private.KINDS]
        assert set(told) <= set(r.spans.split(",")) | {""}
        added += len(r.spans.split(",")) - len(told) if r.spans else 0
    assert added < 30


def test_repeated_data_is_found_in_other_forms(spark):
    number = lambda i: f"({200 + i % 700}) 555-{1000 + 7 * i}"
    texts = [f"Call +1 {number(i)} today, or {number(i)} later. Room {i} has {i % 9} chairs." for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, "", "no data"])], "doc_id long, text string, spans string")
    field = private.train(docs)
    rows = {r.doc_id: r for r in private.find_private(docs, field).collect()}
    found = [[r.text[s.start:s.end] for s in rows[r.doc_id].spans] for r in docs.where("doc_id < 300").collect()]
    assert sum(len(f) > 1 and f[1].endswith(number(i)[-8:]) for i, f in enumerate(found)) > 280
    assert not any(str(i) in f for i, f in enumerate(found))
    assert [rows[i].spans for i in (300, 301, 302)] == [[], [], []]
    clean = {r.doc_id: r.text for r in private.redact(docs, field).collect()}
    assert clean[5].startswith("Call <PHONE> today, or") and clean[300] is None and clean[302] == "no data"
    nothing = private.train(docs.where("doc_id > 299"))
    assert private.find_private(docs.where("doc_id = 5"), nothing).first().spans == rows[5].base
    assert private.find_private(docs.where("false"), nothing).collect() == []


@pytest.fixture(scope="module")
def field():
    """Learned from made-up texts with phone numbers and ordinary ones."""
    lessons = [private.lesson(f"They rang +1 ({200 + i}) 555-{1000 + 7 * i} on day {i % 28} of {1990 + i % 30}, order {i * 7919 % 10 ** 7:07}.") for i in range(300)]
    return private.fit([g for g, _ in lessons], np.array([x for _, labels in lessons for x in labels]))


@pytest.mark.parametrize("form", ["2125557713", "212-555-7713", "555-7713", "5557713"])
def test_every_repeat_of_a_found_number_is_found(field, form):
    repeats = " ".join(f"then {form} came" for _ in range(50))
    for text in (f"Call +12125557713 now. {repeats} in 2019, order 5551234", f"In 2019, order 5551234, {repeats} Call +12125557713 now."):
        base, spans = private.all_spans([text], field)[0]
        assert len(base) == 1 and [text[s:e] for _, s, e in spans if (_, s, e) not in base] == [form] * 50
    # Without a number that a pattern finds, the same repeats are ordinary numbers.
    assert private.all_spans([f"Call home. {repeats}"], field)[0] == ([], [])


def test_beliefs_are_exact_on_trees(field):
    k = len(private.KINDS) + 1
    rng = np.random.default_rng(5)
    known = private.Field(rng.normal(size=(private.FEATURES, k)), rng.normal(size=(2, k, k)))
    features = rng.integers(0, private.FEATURES, (4, 8))
    shares, edges, given = np.array([1, 0.5, 0.5, 1]), np.array([[0, 1, 1], [0, 2, 1], [2, 3, 0]]), np.array([0, 0, 0, 4])
    own = known.own[features].sum(axis=1) * shares[:, None]
    own[3] = private.SURE * np.eye(k)[4]
    wanted = np.zeros((4, k))
    for labels in itertools.product(range(k), repeat=4):
        weight = np.exp(sum(own[n, x] for n, x in enumerate(labels)) + sum(known.pairs[t, labels[a], labels[b]] for a, b, t in edges))
        for n, x in enumerate(labels):
            wanted[n, x] += weight
    assert np.allclose(known.beliefs(features, shares, edges, given), wanted / wanted.sum(axis=1, keepdims=True), atol=0.01)


def test_lessons_come_from_anywhere_in_a_text():
    sizes = {len(private.lesson(f"{'word ' * 2000}{'1234 ' * 2000}{i}", 500)[0].spans) for i in range(30)}
    assert 0 in sizes and 100 <= max(sizes) <= 101
