import re

from parcelframe.llm import licenses

# Made-up notices, some with misspellings.
TEXTS = {
    1: "Released Under the MIT License.\nUnder the MIT license, under the mit licenses.",
    2: "Licenced under the Apache Licence, Version 2.0.",
    3: "CC BY-NC 4.0; cc by nc", 4: None, 5: "", 6: "--- !!", 7: "the under mit apache license by nc cc version",
    8: "übunder the mit license", 9: "word " * 40000 + "under the mit license",
    10: "licensed undr the MIT lcense today",
}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in licenses.EXACT.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def test_exact_and_inexact_notices(spark):
    docs = spark.createDataFrame([*TEXTS.items(), (1, TEXTS[1])], "doc_id long, text string")
    rows = licenses.find_notices(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    got = {r.doc_id: r for r in rows}
    for i, text in TEXTS.items():
        exact = sorted((m.first_word, m.label) for m in got[i].matches if m.errors == 0 and m.notice in licenses.EXACT)
        assert (got[i].n_words, exact) == places(text), i
    assert [(m.label, m.first_word, m.last_word) for m in got[2].matches] == [("apache-2", 3, 6)]
    assert [(m.label, m.first_word, m.last_word, m.errors) for m in got[10].matches] == [("mit", 1, 4, 2)]
    assert got[7].matches == []


def test_notices_of_other_licenses_are_told_apart(spark):
    # Made-up notices, some with misspellings.
    texts = {
        "the GNU General Public License, version 3": "gpl-3", "the GNU General Public Licence version 2 or later": "gpl-2",
        "GNU Genral Public License version3": "gpl-3", "General Public License version 2": "gpl-2",
        "GNU Lesser General Public License version 2.1": "lgpl", "GNU Affero General Public License version 3": "agpl",
        "under the MPL license": "", "under teh MIT license": "mit", "CC BY-ND 4.0": "", "CC BY-NC 4.0": "cc-by-nc", "CC B NC": "cc-by-nc",
        "Apache License, Version 1.1": "", "Apche License, Version 2.0": "apache-2", "Creative Commons Attribution-Non-Commercial": "cc-by-nc",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: ",".join(sorted({m.label for m in r.matches})) for r in licenses.find_notices(docs).collect()}
    assert {t: got[i] for i, t in enumerate(texts)} == texts


def test_labels_of_documents(spark, data_root):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = licenses.license_labels(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, found = places(docs[r.doc_id])
        assert (r.n_words, r.n_base, r.base_labels) == (n, len(found), ",".join(sorted({x for _, x in found})))
        assert (r.first_word, r.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
