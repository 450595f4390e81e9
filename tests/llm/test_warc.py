import gzip
import hashlib
import os

from caseflow.llm import queries, warc

PAGES = "page_id long, url string, html string"


def held_plainly(rows):
    first = {}
    for page, _, html in rows:
        first[html or ""] = max(first.get(html or "", page), page)
    out = {}
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = len(data) >= 1000 and first[html] != page
        out[page] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", first[html] if revisit else None)
    return out


def archived(spark, folder, rows):
    spark.createDataFrame(rows, PAGES).write.parquet(f"{folder}/pages.parquet")
    return queries.archived_pages(spark, folder)


def test_pages_round_trip(spark, odd):
    rows = [(r["page_id"], r["url"], r["html"]) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    assert {r["page_id"]: tuple(r)[1:] for r in queries.archived_pages(spark, odd).collect()} == held_plainly(rows)


def test_revisits_and_odd_payloads(spark, scratch):
    big, fake = "é" * 500, "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
    rows = [(1, "http://a/b c?d", big), (2, None, big), (9, "http://a", big), (3, "u", None), (4, "://", ""), (5, "http://x", "s"), (6, "", "s"), (7, "http://y", fake), (8, "http://y", fake), (10, "z", "\n\r\n" + big)]
    assert {r["page_id"]: tuple(r)[1:] for r in archived(spark, scratch, rows).collect()} == held_plainly(rows)


def test_captures_hold_request_response_and_metadata(spark, scratch):
    warc.write_captures(spark.createDataFrame([(1, "http://a.b/c?d#e", "<p>"), (None, None, None)], PAGES), f"{scratch}/w", "2026-01-01T00:00:00Z")
    got = sorted(warc.assemble(warc.read_records(spark, f"{scratch}/w")).collect(), key=lambda r: r["capture"]["payload_bytes"])
    assert got[1]["capture"]["payload"] == b"<p>" and got[1]["request"]["http"] == "GET /c?d HTTP/1.1\r\nHost: a.b"
    assert got[1]["metadata"]["payload"] == b"page-id: 1\r\n" and got[0]["metadata"]["payload"] == b""


def test_archives_of_others(spark, scratch):
    """One gzip member per record, a digest in base 32, and captures without the records beside them."""
    record = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:0>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    os.mkdir(f"{scratch}/w")
    with open(f"{scratch}/w/a.warc.gz", "wb") as file:
        file.write(gzip.compress(info) + gzip.compress(record))
    (got,) = warc.assemble(warc.read_records(spark, f"{scratch}/w")).collect()
    assert got["capture"]["payload_digest"] == "0" * 40 and got["request"] is None and got["metadata"] is None


def test_no_pages(spark, scratch):
    assert archived(spark, scratch, []).count() == 0
