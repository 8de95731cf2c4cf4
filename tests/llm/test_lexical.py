import math
import re
from collections import Counter, defaultdict

from parcelframe.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def bag(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or ""))


def brute(docs, items, best=20):
    """Score every document (id, text) for every item (id, text)."""
    bags = [(i, bag(text)) for i, text in docs]
    n = sum(1 for _, b in bags if b)
    total = sum(b.total() for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    holders = defaultdict(list)
    for at, (_, b) in enumerate(bags):
        for w, tf in b.items():
            holders[w].append((at, 1_000_000_000 * tf // (1000 * tf + 12 * (75 + 25 * b.total() * n // total))))
    out = []
    for item, text in items:
        scores = Counter()
        for w, k in bag(text).items():
            for at, value in holders.get(w, ()):
                scores[at] += k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * value
        ranked = sorted((-s, docs[at][0]) for at, s in scores.items() if s > 0)[:best]
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(ranked, 1)]
    return sorted(out)


def test_documents_of_benchmark_items(spark, data_root):
    rows = lambda name: [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet").selectExpr(
        "doc_id" if name == "documents" else "item_id", "text").collect()]
    got = lexical.ranked_documents(spark, f"{data_root}/sf0.01").collect()
    assert sorted(map(tuple, got)) == brute(rows("documents"), rows("benchmark"))


def test_copies_come_in_the_order_of_their_ids(spark, monkeypatch):
    # Made-up texts: many copies, equal vectors in other words, and odd rows.
    docs = [(i, "Red fox, " + ("brown" if i % 2 else "black") + " dog") for i in range(60, 0, -1)]
    docs += [(i, f"fox {'red ' * (i % 7)}x{i}") for i in range(100, 180)] + [(200, None), (201, ""), (202, "--"), (203, "É red" * 9000)]
    items = [("a", "RED fox"), ("b", "red red é"), ("c", None), ("d", "nowhere"), ("e", "dog brown"), ("a", "RED fox")]
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = lambda best=20: sorted(map(tuple, lexical.search(
        table([(i, t, 0) for i, t in docs], "doc_id int, text string, rank int"), table(items, "item_id string, text string"), best).collect()))
    assert found() == brute(docs, items[:-1])
    monkeypatch.setattr(lexical, "SCORES", 16)
    monkeypatch.setattr(lexical, "ITEM_BYTES", 12)
    assert found(3) == brute(docs, items[:-1], 3)


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox"), (5, "red fox"), (5, "red fox"), (9, "dog")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "fox")], "item_id int, text string")
    assert [(r["rank"], r.doc_id) for r in lexical.search(docs, items).orderBy("rank").collect()] == [(1, 5), (2, 5), (3, None)]
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0
