import hashlib
import re

from pyspark.sql import functions as F

from caseflow.llm import pii, queries


def passes_luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text):
    """The base formats by their plain patterns; failing matches are dropped afterwards."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    found = []
    for kind, pattern, valid in (
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)):
        found += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if valid(m)]
    return found


def base(spans):
    return [f"{s['kind']}:{s['start']}:{s['end']}" for s in spans if s["kind"] in ("email", "ip", "card", "phone")]


def test_base_formats_match_plain_patterns(spark, odd):
    want = {r["doc_id"]: plain_spans(r["text"] or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = {r["doc_id"]: r for r in queries.document_pii(spark, odd).collect()}
    assert got.keys() == want.keys() and any(want.values())
    for doc, spans in want.items():
        assert got[doc]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert got[doc]["n_card"] == sum(s.startswith("card") for s in spans)


def test_odd_texts_match_plain_patterns(texts):
    # made-up addresses and numbers
    rows = list(enumerate([
        None, "", "😀é a@b.c_d@e.f.g x@y x@y. z@-.1", "1.2.3.4.5.6.7.8 999.1.2.3.4 1.2.3 01.002.3.4 1.2.3.4.", "+1 (555) 010-99 99 +12 +1-- +123456789012345678",
        "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 1111 1111", "0" * 13 + " " + "0" * 20 + "x" + "0" * 19, "a" * 50_000 + "@", "1" * 50_000, "1-" * 30_000, "+1" + "(" * 20_000,
        "1 4111111111111111", "4111111111111111-", "a@b.c@d.e", "5.1.1.1.1@1.1.1.1"]))
    got = {r["doc_id"]: base(r["spans"]) for r in pii.find_pii(texts(rows)).collect()}
    assert got == {k: plain_spans(t or "") for k, t in rows}
    assert pii.find_pii(texts([])).count() == 0


def test_checksums_and_context(texts):
    rows = [(1, "Bank: GB82 WEST 1234 5698 7654 32."), (2, "GB82 WEST 1234 5698 7654 33"), (3, "my account 12345678"), (4, "order 12345678"), (5, "call +44 20 7946 0000"), (6, "+44 20 7946 0000")]
    got = {r["doc_id"]: [(s["kind"], round(s["score"], 1)) for s in r["spans"]] for r in pii.find_pii(texts(rows)).collect()}
    assert got == {1: [("iban", 1.0)], 2: [], 3: [("account", 0.6)], 4: [], 5: [("phone", 0.9)], 6: [("phone", 0.6)]}


def test_redaction(texts):
    frame = texts([(1, "é a@b.cd, 1.2.3.4@x.yz!"), (2, "none"), (3, "a@b.cd")])
    both = frame.select("doc_id", "text").join(pii.find_pii(frame), "doc_id")
    got = dict(both.select("doc_id", pii.redacted(F.col("text"), F.col("spans"))).collect())
    assert got == {1: "é <email>, <email>!", 2: "none", 3: "<email>"}
