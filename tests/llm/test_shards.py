from collections import Counter, defaultdict

from parcelframe.llm import shards


def test_every_shard_matches_the_mixture(spark):
    sources = ["big"] * 700 + ["mid"] * 200 + ["small"] * 90 + [None] * 10
    rows = spark.createDataFrame([(i, s, "old") for i, s in enumerate(sources)], "doc_id long, source string, shard string")
    got = shards.interleave(rows, 7).collect()
    assert sorted(r.doc_id for r in got) == list(range(1000))
    by = defaultdict(list)
    for r in got:
        by[r.shard].append(r)
    assert set(by) == set(range(7)) and {len(x) for x in by.values()} <= {142, 143}
    for x in by.values():
        assert sorted(r.slot for r in x) == list(range(len(x)))
        mix = Counter(r.source for r in x)
        for source, total in Counter(sources).items():
            assert abs(mix[source] - total / 7) < 2
    again = shards.interleave(rows.repartition(5), 7).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in got} == {(r.doc_id, r.shard, r.slot) for r in again}
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.source == "big"]
    assert order != sorted(order)


def test_repeated_rows_few_rows_and_no_rows(spark, scratch):
    schema = "doc_id long, source string"
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, "a")], schema)
    placed = shards.interleave(rows, 6)
    got = placed.collect()
    assert len(got) == 4 and len({(r.shard, r.slot) for r in got}) == 4 and max(Counter(r.shard for r in got).values()) == 1
    assert shards.interleave(spark.createDataFrame([], schema), 3).collect() == []
    shards.write_shards(placed, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 4


def test_plan_of_documents(spark, data_root):
    got = shards.shard_plan(spark, f"{data_root}/sf0.01").collect()
    assert len(got) == 1000 and set(Counter(r.shard for r in got).values()) == {25}
