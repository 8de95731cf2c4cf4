import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from parcelframe.llm import near_duplicates as near
from parcelframe.llm.links import components, stars


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    own, having = {i: i for i in texts}, {}
    for i, s in sets.items():
        for x in s:
            having.setdefault(x, []).append(i)

    def top(i):
        while own[i] != i:
            i = own[i]
        return i
    for i, s in sets.items():
        for j in {j for x in s for j in having[x] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= 75 * (len(s) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                own[b] = a
    return {i: (len(sets[i]), top(i)) for i in texts}


def test_shingle_sets_match_plain_python():
    texts = ["A b\tc d e f", "a B c", None, "", " \n", "x", "x", "é " * 10, "a b c d e f a b c d e f", "one two three four five"]
    got = list(near.shingle_sets(pa.array(texts)))
    assert [len(s) for s in got] == [len(shingles(t)) for t in texts]
    assert set(got[0]) & set(near.shingle_sets(pa.array(["z A B C d E"])).__next__())
    assert got[5].tolist() == got[6].tolist()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(9, 9)] + [(260, 161), (161, 162)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys([7, *range(200, 260)], 7), 161: 161, 162: 161, 260: 161}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_components_match_brute_force(spark, data_root, size):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{size}/documents.parquet").collect()}
    rows = near.document_components(spark, f"{data_root}/{size}").collect()
    assert len(rows) == len(texts)
    want = brute(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_odd_rows_and_a_group_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 300)
    base = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(base[:i % 50] + [f"x{i}"] + base[i % 50 + 1:]) for i in range(1, 60)}
    texts |= {70: None, 71: "", 72: "a b", 73: "A  B", 74: "long text " * 100000}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, "a b", "x"), (72, "a b", "x")]
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, digest string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == brute(texts)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, False)]
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_many_short_near_copies_are_shared_out(spark, monkeypatch):
    compare = near._exact_links

    def bounded(group):
        assert len(group) < 4500, "too many documents in one task"
        return compare(group)
    monkeypatch.setattr(near, "_exact_links", bounded)
    notice = " ".join(f"w{i}" for i in range(29))
    docs = spark.range(1, 5001).selectExpr("id AS doc_id", f"concat('{notice} ', id) AS text")
    assert {r.component_id for r in near.near_duplicates(docs).collect()} == {1}


def test_work_on_copies_of_a_template_grows_with_their_number(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_DOCUMENTS", 50)
    compare, compared = near._exact_links, spark.sparkContext.accumulator(0)

    def counted(group):
        compared.add(len(group))
        return compare(group)
    monkeypatch.setattr(near, "_exact_links", counted)
    notice = [f"w{i}" for i in range(40)]
    # A chain leads from the template to documents that no pivot is linked with.
    texts = {i: " ".join([*notice, str(i)]) for i in range(1, 2001)}
    texts |= {3000 + i: " ".join([*notice[2 * i:], *(f"x{j}" for j in range(2 * i))]) for i in range(1, 15)}
    got = near.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(texts)
    assert 2000 < compared.value < 4 * 2000


def test_candidate_links_grow_with_the_number_of_copies(spark, monkeypatch):
    taken = []

    def counted(links):
        taken.append(links.where("a != b").distinct().count())
        return components(links)
    monkeypatch.setattr(near, "components", counted)
    notice = " ".join(f"w{i}" for i in range(40))
    docs = spark.range(1, 1001).selectExpr("id AS doc_id", f"concat('{notice} ', id) AS text")
    assert {r.component_id for r in near.near_duplicates(docs).collect()} == {1}
    assert taken[0] < 2 * 1000


def test_stars_join_what_the_links_join():
    chance = np.random.default_rng(1)
    a, b = chance.integers(0, 300, (2, 200))
    own = {int(x): int(x) for x in (*a, *b)}
    for _ in own:
        for x, y in zip(a.tolist(), b.tolist()):
            own[x] = own[y] = min(own[x], own[y])
    assert dict(zip(*map(np.ndarray.tolist, stars(a, b)))) == {x: y for x, y in own.items() if x != y}


def test_small_groups_take_little_memory():
    words = np.arange(400, dtype=np.uint64)
    group = pa.table({"doc_id": [3, 5, 8], "shingles": [words.tobytes(), words[:320].tobytes(), words[:40].tobytes()]})
    tracemalloc.start()
    links = near._exact_links(group).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == [{"a": 5, "b": 3}] and peak < 1 << 20
