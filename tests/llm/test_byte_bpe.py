import hashlib
import random
import tracemalloc

import pytest
import tiktoken

from parcelframe.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    with open(byte_bpe.ranks_path(), "rb") as f:
        return byte_bpe.read_ranks(f.read())


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_documents_are_encoded_as_by_the_tokenizer_library(spark, data_root, tokenizer):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    got = byte_bpe.token_digests(spark, f"{data_root}/sf0.01").collect()
    assert len(got) == len(docs)
    for r in got:
        ids = tokenizer.encode_ordinary(docs[r.doc_id])
        assert tuple(r)[1:4] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                 hashlib.sha256(docs[r.doc_id].encode()).hexdigest())


def test_odd_rows_keep_their_columns(spark, tokenizer):
    # Made-up texts: repetition, characters of several bytes, and none at all.
    texts = [None, "", " ", "a" * 5001, "aab" * 700, "=-" * 900 + "\n" * 77, "né 漢字 😀" * 40, "don't  stop", "don't  stop"]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "old") for i, t in enumerate(texts)], "id int, text string, ids string")
    got = byte_bpe.decode(byte_bpe.encode(docs, byte_bpe.ranks_path()), byte_bpe.ranks_path()).collect()
    assert sorted((r.text or "", r.ids, r.decoded) for r in got) == sorted(
        (t or "", tokenizer.encode_ordinary(t or ""), t or "") for t in texts)
    none = byte_bpe.decode(byte_bpe.encode(docs.limit(0), byte_bpe.ranks_path()), byte_bpe.ranks_path())
    assert none.columns == ["id", "text", "ids", "decoded"] and none.count() == 0


def test_forgotten_states_are_built_again(ranks, tokenizer):
    draw = random.Random(5)
    small = byte_bpe.Transducer(ranks, most_states=50)
    for _ in range(60):
        text = "".join(draw.choices("etaoinshr é漢", k=60))
        assert small.encode([text]) == tokenizer._encode_single_piece(text)
        assert len(small.states) <= 50


def test_new_words_take_little_memory(ranks):
    # Made-up words, nearly all of them different.
    draw = random.Random(7)
    words = [" " + "".join(draw.choices(["tion", "en", "the", "é", "qu", "eau", "st", "an"], k=5)) for _ in range(10_000)]
    transducer = byte_bpe.Transducer(ranks)
    tracemalloc.start()
    transducer.encode(words)
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert taken / len(words) < 320


def test_merges_of_equal_parts_go_left_first():
    # A made-up vocabulary in which merges compete for the same letters.
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"aa": 257, b"bb": 258, b"aab": 259, b"aaaa": 260, b"abab": 261}
    own = tiktoken.Encoding("small", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    transducer, draw = byte_bpe.Transducer(ranks), random.Random(2)
    for n in range(1, 400):
        text = "".join(draw.choices("abc", weights=(5, 3, n % 2), k=n % 40 + 1))
        assert transducer.encode([text]) == own.encode_ordinary(text), text


def test_decoding_carries_cut_characters(spark, ranks, monkeypatch):
    ids = [ranks[bytes([b])] for b in "né漢😀".encode()]
    monkeypatch.setattr(byte_bpe, "DECODED_IDS", 2)
    rows = spark.createDataFrame([(ids,), (ids[:-1],), ([*ids, None, -1, 10**6],), (None,), ([],)], "ids array<int>")
    assert [r.decoded for r in byte_bpe.decode(rows, byte_bpe.ranks_path()).collect()] == ["né漢😀", "né漢�", "né漢😀", "", ""]
