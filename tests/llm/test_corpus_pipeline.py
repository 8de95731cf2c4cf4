"""The corpus pipeline on small made-up tables with null, repeated and clashing values."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, row string, component_id int"


def words(seed, n=60):
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abdeilmnorstu") for _ in range(chance.randint(3, 8))) for _ in range(n))


@pytest.fixture()
def folder(spark, scratch):
    leaked = words("benchmark", 12)
    near = words("copied").split()
    rows = [(i, words(i), "en", "web") for i in range(20)]
    rows += [(30, words("x"), "en", "web"), (30, words("y"), "en", "web"), (30, "12 34", "en", "web"), (30, f"{words('z')} {leaked}", "en", "web")]
    rows += [(None, words("u"), None, None), (None, words("v"), None, None), (None, None, None, None), (None, f"{leaked} {words('w')}", None, None)]
    rows += [(None, " ".join(near), "en", "web"), (42, " ".join(near), "en", "web"), (41, " ".join(near[:-1] + ["other"]), "en", "web"), (41, " ".join(near), "en", "web")]
    rows += [(50, "", "en", "web"), (51, f"{words('p')} +1 (212) 555-7713", "en", "web")]
    spark.createDataFrame([(*r, f"row {i}", i) for i, r in enumerate(rows)], SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("item", leaked)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_rows_go_for_their_own_text_only(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = {r.component_id for r in docs.collect()}
    everything = set(range(34))
    assert kept["known language"] == everything - {22, 26, 32}
    copies = {28, 29, 30, 31}
    assert len(kept["near duplicates"] & copies) == 1 and kept["near duplicates"] & copies <= {30, 31}
    assert kept["near duplicates"] - copies == kept["known language"] - copies
    assert kept["benchmark passages"] == kept["near duplicates"] - {23, 27} == kept["personal data"]
    assert docs.where("doc_id = 51").first().text.endswith(" <PHONE>")
    assert corpus_pipeline.run(spark, folder).count() == len(kept["personal data"])


def test_empty_table(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
