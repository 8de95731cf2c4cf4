import base64
import hashlib
import os
import zlib

from parcelframe.llm import warc


def pages_to_expect(pages, least=0):
    top = {}
    for i, html in pages:
        top[html or ""] = max(top.get(html or "", i), i)
    out = {}
    for i, html in pages:
        data = (html or "").encode()
        to = top[html or ""] if len(data) >= least else i
        out[i] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if to == i else "revisit", None if to == i else to)
    return out


def test_round_trip_of_all_pages(spark, data_root):
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()]
    got = warc.archived_pages(spark, f"{data_root}/sf0.01").collect()
    assert len(got) == len(pages)
    assert {r.page_id: tuple(r)[1:] for r in got} == pages_to_expect(pages)


def test_copies_and_odd_pages(spark, scratch):
    # Made-up pages; one quotes a record's version line.
    pages = [(1, "same"), (2, "same"), (3, "same"), (4, None), (5, ""), (6, "a\r\n\r\nWARC/1.1\r\nx"), (7, "ü" * 3_000_000), (8, "ab"), (9, "ab")]
    os.mkdir(f"{scratch}/in")
    spark.createDataFrame([(i, h, "http://a b/\n", "x") for i, h in pages], "page_id long, html string, url string, sha1 string").write.parquet(f"{scratch}/in/pages.parquet")
    assert {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, f"{scratch}/in").collect()} == pages_to_expect(pages)
    warc.write_archives(spark.read.parquet(f"{scratch}/in/pages.parquet"), f"{scratch}/large", revisit_from=3)
    kinds = warc.read_archives(spark, f"{scratch}/large").groupBy("record_type").count().collect()
    assert dict(map(tuple, kinds)) == {"response": 7, "revisit": 2}
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").collect() == []


def test_salvage_goes_on_after_damage():
    made = [warc.record(i, "http://x/", b"page %d " % i * 50, warc._sha1(b"page %d " % i * 50), None) for i in range(5)]
    for pack in (lambda x: x, warc._gzipped):
        parts = [pack(x) for x in made]
        starts = [sum(map(len, parts[:i])) for i in range(6)]
        damaged = bytearray(b"".join(parts))
        damaged[starts[1] + len(parts[1]) // 2] ^= 255
        del damaged[starts[4] + 100:]
        rows = list(warc.salvage(bytes(damaged)))
        assert [r["record_id"] for r in rows if "record_id" in r] == ["<urn:page:0>", "<urn:page:2>", "<urn:page:3>"]
        assert [(r["start"], r["stop"]) for r in rows if "problem" in r] == [(starts[1], starts[2]), (starts[4], starts[4] + 100)]
    assert [r["problem"] for r in warc.salvage(b"no archive")] == ["no version line"]
    assert list(warc.salvage(b"")) == []


def test_salvage_inside_a_gzip_member():
    # Made-up pages, packed as one member and then damaged on purpose.
    pages = ["".join(hashlib.sha256(b"%d %d" % (i, j)).hexdigest() for j in range(50)).encode() for i in range(5)]
    made = [warc.record(i, "http://x/", p, warc._sha1(p), None) for i, p in enumerate(pages)]
    ids = lambda rows: [r["record_id"][10:-1] if "record_id" in r else "gap" for r in rows]
    wrong = made[1].replace(pages[1][:20], b"x" * 20)
    whole, after = warc._gzipped(b"".join(made)), warc._gzipped(made[0])
    assert ids(warc.salvage(warc._gzipped(b"".join([made[0], wrong, *made[2:]])))) == ["0", "gap", "2", "3", "4"]
    cut = list(warc.salvage(whole[:len(whole) * 7 // 10]))
    assert ids(cut) == ["0", "1", "2", "gap"] and cut[2]["stop"] == cut[3]["start"] and cut[3]["stop"] == len(whole) * 7 // 10
    assert ids(warc.salvage(whole[:-8])) == ["0", "1", "2", "3", "4", "gap"]
    assert ids(warc.salvage(whole[:-8] + bytes(8) + after)) == ["0", "1", "2", "3", "4", "gap", "0"]
    stored = zlib.compressobj(0, zlib.DEFLATED, 31)
    plain = stored.compress(b"".join(made)) + stored.flush()
    assert ids(warc.salvage(plain[:-8] + bytes(8))) == ["0", "1", "2", "3", "4", "gap"]
