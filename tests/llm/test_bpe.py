import hashlib

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parcelframe.llm import bpe

# Made-up texts with characters that tokenizers treat in special ways.
TEXTS = [None, "", " \n\t ", "It's the dog's DAY, they'll say 123!", "a b c\x1cd\x85e", "é ́x İI ΣΑΣ ß",
         "x<|endoftext|>y <|startoftext|>", "word " * 3000 + "end", "日本語 текст 🙂🙂", "x" * 5000, "same text", "same text"]


def test_encode_and_decode_match_the_tokenizer(spark):
    docs = spark.createDataFrame([(i, t, "ignored") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    path = bpe.vocabulary_path()
    tok = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path, block_bytes=6000), path).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = tok.encode(text or "", add_special_tokens=False).ids
        assert list(got[i].ids) == ids, text
        assert got[i].decoded == tok.decode(ids, skip_special_tokens=False)


def test_empty_table_and_null_ids(spark):
    path = bpe.vocabulary_path()
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(none, path), path).collect() == []
    odd = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [list(r.ids) for r in bpe.encode(odd, path).collect()] == [[320, 321]] * 2
    lists = spark.createDataFrame([(1, None), (2, [320, None, -1, 999999, 321])], "k int, ids array<int>")
    assert {r.k: r.decoded for r in bpe.decode(lists, path).collect()} == {1: "", 2: "a</w> b</w>"}


def test_digests_of_documents(spark, data_root):
    tok = Tokenizer.from_file(bpe.vocabulary_path())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    rows = bpe.token_digests(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = tok.encode(texts[r.doc_id], add_special_tokens=False).ids
        text = tok.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_a_second_read_that_differs_is_an_error():
    words = pa.table({"positions": [b""], "ids": [b""], "counts": [b""]})
    none = pa.table({"doc_ids": pa.array([], pa.list_(pa.int64())), "lengths": pa.array([], pa.binary()),
                     "positions": pa.array([], pa.binary())})
    with pytest.raises(ValueError, match="changed between two reads"):
        bpe._join_block(none, words)
