"""Web archives: captures written as WARC 1.1 records, and records assembled into captures again.

A capture is a transaction of three records: the response (or, for a payload that another response holds already, a
revisit), the request and the crawler's metadata.  The latter two name the first in WARC-Concurrent-To.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 22
_HEADERS = ("warc-type", "warc-record-id", "warc-concurrent-to", "warc-target-uri", "warc-date", "warc-payload-digest")
RECORD = (
    "type string, record_id string, concurrent_to string, target_uri string, date string, payload_digest string, "
    "http string, payload binary, payload_bytes long"
)


def write_captures(pages: DataFrame, path: str, date: str, least_revisit_bytes: int = 1000) -> None:
    """Writes the records of each page (page_id, url, html) to gzipped archives in a new folder.

    Of pages with equal payloads of `least_revisit_bytes` or more, the one with the largest page_id is the response and
    the others revisit it.  Rows that repeat that page_id and payload are responses too.  A null html is an empty
    payload; a null url or page_id is left out of its header.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("url"), body.alias("html"))
    pages = pages.withColumn("digest", F.sha1("html")).withColumn("size", F.octet_length("html"))
    first = pages.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(
        F.count("*").alias("n"), F.max("page_id").alias("first"), F.max_by("url", "page_id").alias("first_url")).where("n > 1").drop("n")
    pages = pages.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull()))
    pages = pages.withColumn("id", F.expr("uuid()"))

    kind = F.when(F.col("revisit"), "revisit").otherwise("response")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    capture = _record(kind, F.col("id"), date, "application/http; msgtype=response", F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html"))), [
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(F.col("revisit"), F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To-Date: {date}"), F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To-Target-URI: "), F.col("first_url")), F.lit("")))),
    ])
    beside = [F.concat(F.lit("WARC-Concurrent-To: <urn:uuid:"), F.col("id"), F.lit(">"))]
    request = F.concat(F.lit("GET "), F.coalesce(F.nullif(F.regexp_extract("url", r"^[^:]*://[^/?#]*([^#]*)", 1), F.lit("")), F.lit("/")),
                       F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")), F.lit("\r\n\r\n"))
    about = F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id"), F.lit("\r\n")), F.lit(""))
    records = F.concat(
        capture, F.lit("\n"), _record(F.lit("request"), F.expr("uuid()"), date, "application/http; msgtype=request", request, beside),
        F.lit("\n"), _record(F.lit("metadata"), F.expr("uuid()"), date, "application/warc-fields", about, beside))
    pages.select(records).write.option("compression", "gzip").text(path)


def _record(kind: Column, record_id: Column, date: str, content_type: str, block: Column, headers: list[Column]) -> Column:
    """One record without its last line feed, which the text writer adds."""
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), record_id, F.lit(">")),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), F.col("url")), *headers,
        F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under a path, plain or gzipped, with its payload unpacked from HTTP.

    `payload_bytes` is the payload's length, for a revisit the one that its HTTP header gives; `payload_digest` is the
    SHA-1 in hexadecimal, computed for a response and read from the header for others.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        kinds = [pa.string()] * 7 + [pa.binary(), pa.int64()]
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for record in parse(_inflated(content.as_buffer())):
                    held.append(record)
                    size += len(record[7] or b"") + 500
                    if size > _READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*held), kinds)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*held), kinds)], names)

    return files.mapInArrow(run, RECORD)


def _inflated(content: pa.Buffer) -> Iterator[bytes]:
    """The bytes of a file in pieces, through all members if it is gzipped."""
    view = memoryview(content)
    if bytes(view[:2]) != b"\x1f\x8b":
        yield from (bytes(view[at : at + _READ_BYTES]) for at in range(0, len(view), _READ_BYTES))
        return
    unzip = zlib.decompressobj(31)
    for at in range(0, len(view), _READ_BYTES):
        data = bytes(view[at : at + _READ_BYTES])
        while data:
            yield unzip.decompress(data)
            data = unzip.unused_data
            if unzip.eof:
                unzip = zlib.decompressobj(31)


def parse(pieces: Iterator[bytes]) -> Iterator[tuple]:
    """Records in the order of RECORD; a block is taken by its length, whatever it contains."""
    data, at = bytearray(), 0

    def more() -> bool:
        nonlocal data, at
        piece = next(pieces, None)
        if piece is None:
            return False
        data, at = data[at:] + piece, 0
        return True

    while True:
        while data[at : at + 1] in (b"\r", b"\n", b""):  # what ends the record before
            at += 1
            if at >= len(data) and not more():
                return
        while (end := data.find(b"\r\n\r\n", at)) < 0:
            if not more():
                return
        lines = bytes(data[at:end]).decode("utf-8", "replace").strip().split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        at, size = end + 4, int(headers["content-length"])
        while len(data) - at < size:
            if not more():
                raise ValueError("an archive ends within a record")
        yield _parsed(headers, bytes(data[at : at + size]))
        at += size


def _parsed(headers: dict[str, str], block: bytes) -> tuple:
    kind, record_id, beside, uri, date, digest = (headers.get(h) for h in _HEADERS)
    http, payload = "", block
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = head.decode("utf-8", "replace")
    size = len(payload)
    if kind == "revisit":
        length = re.search(r"(?im)^content-length:\s*(\d+)", http)
        size = int(length[1]) if length else None
        digest = _hexadecimal(digest)
    else:
        digest = hashlib.sha1(payload).hexdigest()
    return kind, record_id, beside, uri, date, digest, http, payload, size


def _hexadecimal(digest: str | None) -> str | None:
    """A labelled SHA-1, which archives give in base 32 or hexadecimal."""
    value = (digest or "").rpartition(":")[2]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower() or None


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: `capture` (its response or revisit), `request` and `metadata`, each a whole record.

    A request or metadata record belongs to the capture that it names as concurrent; of several the one with the
    smallest id is taken, and a capture without any has null.  Records that name no capture are left out.
    """
    whole = F.struct(*records.columns)
    captures = records.where("type in ('response', 'revisit')").select("record_id", whole.alias("capture"))
    for kind in ("request", "metadata"):
        beside = records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
        beside = beside.groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min_by(whole, "record_id").alias(kind))
        captures = captures.join(beside, "record_id", "left")
    return captures.drop("record_id")
