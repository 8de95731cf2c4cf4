import hashlib
import re

from parcelframe.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    words, hit, found = split(text), set(), set()
    places = {}
    for size in {min(10, len(split(t))) for t in items.values()} - {0}:
        for i in range(len(words) - size + 1):
            places.setdefault(tuple(words[i:i + size]), []).append(i)
    for item, t in items.items():
        w = split(t)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for at in places.get(tuple(w[i:i + size]), []):
                hit |= set(range(at, at + size))
                found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_passages_of_documents(spark, data_root):
    for size in ("sf0.01",):
        docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{size}/documents.parquet").collect()}
        items = {r.item_id: r.text for r in spark.read.parquet(f"{data_root}/{size}/benchmark.parquet").collect()}
        got = contamination.contaminated_documents(spark, f"{data_root}/{size}").collect()
        assert len(got) == len(docs) and any(r.contaminated for r in got)
        for r in got:
            assert tuple(r)[1:6] == brute(docs[r.doc_id], items), r


def test_odd_items_and_proximity(spark):
    # Made-up items: short, repetitive, equal and empty ones.
    long = "one two three four five six seven eight nine ten eleven twelve"
    items = {1: long, 2: "alpha beta", 3: "the the the the the the the the the the the", 4: None, 5: " ?", 6: "Alpha, BETA!", 7: "É"}
    docs = {1: "x " + long + " y", 2: "alpha-beta alpha beta", 3: "the " * 13, 4: None, 5: "", 6: "é É", 7: "one two three four five six seven EIGHT nine",
            8: "zero one two three four five six and seven eight nine ten", 9: "beta alpha " * 10000}
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs.items()] + [(None, "alpha beta", "x"), (1, docs[1], "x")], "doc_id long, text string, term string")
    rows = contamination.find_passages(frame, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert len(rows) == len(docs) + 2
    for r in rows:
        n, hits, count, _, _ = brute(docs.get(r.doc_id, "alpha beta"), items)
        assert (r.n_words, len({i for m in r.exact for i in range(m.start, m.start + m.length)}), len({i for m in r.exact for i in m["items"]})) == (n, hits, count), r.doc_id
    assert {i for r in rows if r.doc_id == 8 for m in r.near for i in m["items"]} == {"1"}
    none = contamination.find_passages(frame, spark.createDataFrame([], "item_id long, text string")).collect()
    assert len(none) == len(rows) and not any(r.exact for r in none)
    assert contamination.find_passages(frame.where("false"), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect() == []


def test_proximity_without_the_rarest_words(spark):
    # Made-up passages: two words of the item are replaced, and other documents have them.
    item = "one two three four five six seven eight nine ten"
    words = item.split()
    pairs = [(i, j) for i in range(10) for j in range(i)]
    docs = {k: " ".join("other" if n in p else w for n, w in enumerate(words)) for k, p in enumerate(pairs)}
    docs |= {100: "other " * 20 + "one two", 101: "one two three four five six seven", 102: "ten nine"}
    items = spark.createDataFrame([(1, item), (2, "red red blue green yellow red")], "item_id long, text string")
    docs |= {103: "red pink blue green yellow red", 104: "red red blue green"}
    rows = contamination.find_passages(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), items).collect()
    near = {r.doc_id: {i for m in r.near for i in m["items"]} for r in rows}
    assert near == {**{k: {"1"} for k in range(len(pairs))}, 100: set(), 101: set(), 102: set(), 103: {"2"}, 104: set()}


def test_long_repetitive_texts(spark):
    # Made-up texts that match a window at nearly every word.
    docs = spark.createDataFrame([(1, "so " * 600_000), (2, "and so " * 100_000 + "no"), (3, "so and")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "so " * 12), (2, "and so " * 6), (3, "so and")], "item_id long, text string")
    rows = {r.doc_id: r for r in contamination.find_passages(docs, items).collect()}
    found = lambda i: sorted((m.start, m.length, sorted(m["items"])) for m in rows[i].exact)
    assert found(1) == [(0, 600_000, ["1"])]
    assert found(2) == [(0, 200_000, ["2"]), (1, 199_998, ["3"])] and found(3) == [(0, 2, ["3"])]


def test_places_are_not_shuffled(spark, monkeypatch):
    plans, store = {}, contamination.written

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, name)
    monkeypatch.setattr(contamination, "written", noted)
    docs = spark.createDataFrame([(1, "one two three four"), (2, "four five")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "two three")], "item_id string, text string")
    assert {r.doc_id: len(r.exact) for r in contamination.find_passages(docs, items).collect()} == {1: 1, 2: 0}
    assert "hashpartitioning(doc" in plans["window-places"] and "hashpartitioning(phrase" not in plans["window-places"]
