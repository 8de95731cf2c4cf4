"""Writing web pages to WARC archives, and reading archives that may be damaged.

The writer stores each payload once: further pages with the same payload become revisit records that
refer to it.  Every record is a gzip member of its own.

The reader checks each record's framing, checksums and digests.  Where a check fails it searches for
the next valid member or version line, also inside a gzip member, goes on from there and reports the bytes in between as a
quarantined gap, so damage costs only the records that it touches.
"""

from __future__ import annotations

import base64
import contextlib
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.common import table
from parcelframe.session import run_folder

DATE = "2024-01-01T00:00:00Z"
#: Records of an archive file.  A file is read by one task.
RECORDS_PER_ARCHIVE = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
_END = b"\r\n\r\n"
_MAGIC = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")


def _gzipped(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given."""
    block = _HTTP + payload
    lines = {"WARC-Type": "response" if refers_to is None else "revisit",
             "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
             "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""), "WARC-Payload-Digest": digest,
             "WARC-Block-Digest": _sha1(block), "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        lines |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines["Content-Length"] = str(len(block))
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in lines.items())]).encode() + _END + block + _END


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, date: str = DATE,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for every page to gzipped archives below ``path``.

    Of the pages with equal payloads of at least ``revisit_from`` bytes, the one with the largest id keeps
    the payload and the others revisit it.  A null payload is an empty one; a page without an id is always a
    response.  Repeated rows give repeated records, and an empty table gives no record.
    """
    body = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), body.alias("payload"),
                        F.sha1(body).alias("sha1"))
    known = rows.where(F.octet_length("payload") >= revisit_from).select("page_id", "sha1")
    first = known.groupBy("sha1").agg(F.max("page_id").alias("refers_to"))
    revisits = known.join(first, "sha1").where("page_id != refers_to").distinct()
    records = rows.join(revisits, ["page_id", "sha1"], "left").select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "sha1", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (r for part in range(0, len(batch), 100) for r in batch.slice(part, 100).to_pylist()):
                digest = "sha1:" + base64.b32encode(bytes.fromhex(r["sha1"])).decode()
                made = record(r["page_id"], r["url"], r["payload"] or b"", digest, r["refers_to"], date)
                yield pa.RecordBatch.from_arrays([pa.array([_gzipped(made)], pa.binary())], names=["member"])

    # Text files keep the bytes of a string as they are.  What ends each line is an empty gzip member.
    (records.mapInArrow(write, "member binary").select(F.col("member").cast("string")).write
     .option("encoding", "ISO-8859-1").option("lineSep", _gzipped(b"").decode("latin-1"))
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


class Damaged(Exception):
    """No valid record starts here."""


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content and end of the gzip member at ``at``; of a damaged one what can be unpacked, and the problem."""
    reader, out, end = zlib.decompressobj(31), [], at
    try:
        while not reader.eof:
            if end >= len(data):
                return b"".join(out), end, "truncated gzip member"
            out.append(reader.decompress(data[end:end + 65536]))
            end = min(len(data), end + 65536)
    except zlib.error as e:
        # A failed call returns nothing, so its bytes are unpacked again one by one.
        reader = zlib.decompressobj(31)
        out = [reader.decompress(data[at:end])]
        with contextlib.suppress(zlib.error):
            for i in range(end, min(len(data), end + 65536)):
                out.append(reader.decompress(data[i:i + 1]))
        return b"".join(out), end, f"gzip: {e}"
    return b"".join(out), end - len(reader.unused_data), None


def _packed_size(data: bytes, at: int, size: int) -> int:
    """Bytes of the gzip member at ``at`` that its first ``size`` bytes of content take."""
    reader, end, step = zlib.decompressobj(31), at, 65536
    while size:
        piece, before = data[end:end + step], reader.copy()
        try:
            size -= len(reader.decompress(piece, size))
        except zlib.error:  # the damage is in this piece, behind the content
            reader, step = before, 1
            continue
        end += len(piece) - len(reader.unconsumed_tail)
    return end - at


def _plain(data: bytes, at: int, digests: bool = False) -> tuple[dict, int]:
    """Record and end of the uncompressed record at ``at``, which must have a digest of its block if ``digests``."""
    if not _VERSION.match(data, at):
        raise Damaged("no version line")
    split = data.find(_END, at)
    if split < 0:
        raise Damaged("unfinished header")
    fields = dict((k.strip().lower(), v.strip()) for k, _, v in
                  (x.partition(":") for x in data[at:split].decode("utf-8", "replace").split("\r\n")[1:]))
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise Damaged("no valid length")
    end = split + 4 + int(fields["content-length"])
    block = data[split + 4:end]
    if data[end:end + 4] != _END:
        raise Damaged("no record end where the length says")
    payload = block.partition(_END)[2] if fields.get("content-type", "").startswith("application/http") else block
    if fields.get("warc-block-digest", "").startswith("sha1:") and fields["warc-block-digest"] != _sha1(block):
        raise Damaged("block digest")
    if digests and not fields.get("warc-block-digest", "").startswith("sha1:"):
        raise Damaged("no block digest in a damaged gzip member")
    digest = fields.get("warc-payload-digest")
    if fields.get("warc-type") != "revisit" and (digest or "").startswith("sha1:") and digest != _sha1(payload):
        raise Damaged("payload digest")
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"), "refers_to": fields.get("warc-refers-to"), "payload_digest": digest, "payload": payload}, end + 4


def _content(content: bytes, digests: bool) -> tuple[list[dict], int]:
    """Records and problems, in order, of what a gzip member holds, and where the last record ends.

    With ``digests``, a record counts only if it has a digest to prove it.
    """
    found, at, reach = [], 0, 0
    while at < len(content):
        problem = None
        while True:
            try:
                one, stop = _plain(content, at, digests)
                break
            except Damaged as e:
                problem = problem or str(e)
                further = _VERSION.search(content, at + 1)
                if not further:
                    return [*found, {"problem": problem}], reach
                at = further.start()
        found += [{"problem": problem}, one] if problem else [one]
        at = reach = stop
    return found, reach


def _read(data: bytes, at: int) -> tuple[list[dict], int, str | None]:
    """The records at ``at``, where they end, and what is wrong with the rest of their gzip member."""
    if not data.startswith(_MAGIC, at):
        found, end = _plain(data, at)
        return [found], end, None
    content, end, problem = _member(data, at)
    # A member that was cut short is right as far as it goes; in any other damaged one each byte may be wrong.
    found, reach = _content(content, bool(problem) and problem.startswith("gzip"))
    if not problem:
        return found, end, None
    if not reach:
        raise Damaged(problem)
    if "problem" in found[-1]:
        found.pop()
    return found, at + _packed_size(data, at, reach), problem


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive and, as rows with a ``problem``, the gaps between them.

    ``start`` and ``stop`` are bytes of the archive file.  Records and gaps inside a gzip member have those
    of the member, or of its readable part.
    """
    at, rest = 0, None
    while at < len(data):
        start, problem = at, rest
        while True:
            try:
                found, stop, rest = _read(data, at)
                break
            except Damaged as e:
                problem = problem or str(e)
                further = _RECORD_START.search(data, at + 1)
                if not further:
                    yield {"start": start, "stop": len(data), "problem": problem}
                    return
                at = further.start()
        if problem:
            yield {"start": start, "stop": at, "problem": problem}
        yield from ({"start": at, "stop": stop, **one} for one in found)
        at = stop
    if rest:
        yield {"start": at, "stop": at, "problem": rest}


_ROW = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("problem", pa.string()),
                  *((c, pa.string()) for c in ("record_type", "record_id", "url", "date", "refers_to", "payload_digest")),
                  ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all archives below ``path``, gzipped or plain, one row each.

    A gap has a ``problem`` and its byte range, and no other fields.  An archive file is held in memory
    by one task, so files should stay well below an executor's memory.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"archive": name.as_py(), **row})
                    size += len(row.get("payload") or b"")
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _ROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ROW)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        read, "archive string, start long, stop long, problem string, record_type string, record_id string, url string, "
        "date string, refers_to string, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and tell of each page where its payload is and what it measures."""
    path = run_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    number = lambda c: F.regexp_extract(c, "<urn:page:([0-9-]+)>", 1).try_cast("long")
    rows = read_archives(spark, path).where("problem IS NULL").select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))
    responses = rows.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("bytes").alias("full"))
    return rows.join(responses, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("full", "bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
