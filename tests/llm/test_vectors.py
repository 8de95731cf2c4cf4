import math

import numpy as np

from parcelframe.llm import vectors


def brute(rows, k):
    use = [(i, np.array(v, float)) for i, v in rows if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    out = {}
    for i, q in use:
        if i % 20 == 0:
            out[i] = sorted((-float((v * q).sum()), j) for j, v in use if j != i)[:k]
    return out


def test_neighbours_match_brute_force(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()]
    want = brute(rows, 20)
    got = {}
    for r in vectors.neighbour_lists(spark, f"{data_root}/sf0.1").collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert got.keys() == want.keys()
    hits = sum(len({j for _, j in want[q]} & {j for j, _ in got[q].values()}) for q in want)
    assert hits / sum(map(len, want.values())) > 0.99
    for q, found in got.items():
        assert sorted(found) == list(range(1, len(found) + 1))
    q, (_, best) = next((q, want[q][0]) for q in want)
    assert got[q][1][0] == best


def test_odd_vectors_ties_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 7)
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 2)
    nan, inf = float("nan"), float("inf")
    rng = np.random.default_rng(3)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(40)] + [(i, [float(x) for x in rng.normal(size=3)]) for i in range(41, 80)]
    odd = [(80, None), (100, [0.0] * 3), (120, [1.0, None, 2.0]), (140, [nan, 1.0, 1.0]), (160, [inf, 1.0, 1.0]), (180, []), (200, [1.0])]
    df = spark.createDataFrame(rows + odd + [(None, [1.0, 1.0, 1.0])], "vec_id long, embedding array<float>")
    index = vectors.build_index(df)
    got = {}
    for r in vectors.nearest(index, index.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = brute([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows], 5)
    assert got == {q: [j for _, j in x] for q, x in want.items()}
    assert vectors.nearest(vectors.build_index(df.where("vec_id = 100")), index).collect() == []
