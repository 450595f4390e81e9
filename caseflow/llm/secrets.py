"""Secret scanning: known token formats, and literals assigned to names that promise a secret.

Source and configuration lines are lexed into (name, literal) pairs.  A name assigned to another name hands
its literal on, so in `a = "..."; password = a` the literal counts as a password.  A literal is scored by the
most telling name it reaches and reported where it stands.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ASSIGN_VALUE = 12

# a name, perhaps with its type, and an operator of assignment
_TARGET = re.compile(
    r"""(?<![A-Za-z0-9_.-])([A-Za-z_][A-Za-z0-9_.-]*+)["']?[\x20\t]*+(?::[\x20\t]*+[A-Za-z_][\w.<>\[\]|,?\x20]{0,60}+=|:=|=>|[:=])(?!=)[\x20\t]*+""", re.A)
_STRING = re.compile(
    r'''(?:[rbfuRBFU]{1,2}(?=["']))?(?:"""((?:[^"\\]|\\.|"(?!""))*+)"""|\'\'\'((?:[^'\\]|\\.|'(?!\'\'))*+)\'\'\'|"((?:[^"\\]|\\.)*+)"|'((?:[^'\\]|\\.)*+)')''')
_JOIN = re.compile(r"[\x20\t]*+\+?[\x20\t]*+(?=[rbfuRBFU]{0,2}[\"'])")
_BARE = re.compile(r"""[^\s"',;(){}\[\]]++""")
# names, attributes and calls; a bare value of these is code, not a literal
_CODE = re.compile(r"[A-Za-z_]+\d?(?:\.[A-Za-z_]+\d?)*\Z")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER = re.compile(r"\$\{|<[^>]*>|%\(|(?i:example|changeme|placeholder|your[_-])|^(.)\1*$")

# How strongly a word in a name promises a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.8,
    "apikey": 0.9, "credential": 0.8, "credentials": 0.8, "private": 0.5, "key": 0.4, "auth": 0.4, "access": 0.3,
}


def find_secrets(documents: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id and spans, an array of (kind, start, end, name, score) by start, then kind.

    Positions are code points, the end exclusive.  Kinds: `assign` (a keyword and its value of 12 characters or
    more), `access` (access key ids), `hex` (runs of 16 hexadecimal digits or more) and `literal` (found by its
    name).  Null and empty texts have no spans; every row gives one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("name", pa.string()), ("score", pa.float64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "name", "score"), s)) for s in scan(t.as_py() or "", threshold)]
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, spans array<struct<kind: string, start: long, end: long, name: string, score: double>>")


def scan(text: str, threshold: float) -> list[tuple]:
    """All spans of one text, by start, then kind."""
    found = [("access", *m.span(), None, 1.0) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), None, 0.5) for m in _HEX.finditer(text)]
    lines = list(_assignment_lines(text))
    for start, end in lines:
        found += [("assign", *m.span(), m[1], 1.0) for m in _ASSIGN.finditer(text, start, end) if len(m[2]) >= _ASSIGN_VALUE]
    found += _named_literals(text, lines, threshold)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _assignment_lines(text: str) -> Iterator[tuple[int, int]]:
    """Only lines with `:` or `=` can hold an assignment; each line is looked at once."""
    at = {c: text.find(c) for c in ":="}
    while at := {c: p for c, p in at.items() if p >= 0}:
        first = min(at.values())
        end = text.find("\n", first)
        end = len(text) if end < 0 else end
        yield text.rfind("\n", 0, first) + 1, end
        at = {c: p if p >= end else text.find(c, end) for c, p in at.items()}


def _named_literals(text: str, lines: list[tuple[int, int]], threshold: float) -> list[tuple]:
    held: dict[str, tuple[int, int, str]] = {}  # name: where its literal stands, and its value
    best: dict[tuple[int, int], tuple[float, str]] = {}
    for at, end in lines:
        while m := _TARGET.search(text, at, end):
            literal, at = _literal(text, m.end(), end, held)
            if literal is None:
                held.pop(m[1], None)
                continue
            held[m[1]] = literal
            score = name_score(m[1])
            if score >= threshold and score > best.get(literal[:2], (0.0, ""))[0] and looks_secret(literal[2]):
                best[literal[:2]] = (score, m[1])
    return [("literal", *span, name, score) for span, (score, name) in best.items()]


def _literal(text: str, at: int, end: int, held: dict) -> tuple[tuple[int, int, str] | None, int]:
    """The literal that stands at a place or is held by the name there, if any; and where to read on.

    Strings that are joined, by `+` or by standing side by side, are one literal from the first to the last.
    """
    parts = []
    while m := _STRING.match(text, at, end):
        parts.append((*m.span(m.lastindex), m[m.lastindex]))
        at = m.end()
        if join := _JOIN.match(text, at, end):
            at = join.end()
    if parts:
        return (parts[0][0], parts[-1][1], re.sub(r"\\(.)", r"\1", "".join(p[2] for p in parts))), at
    m = _BARE.match(text, at, end)
    if not m:
        return None, at
    if m[0] in held:
        return held[m[0]], m.end()
    called = text[m.end() : m.end() + 1] in ("(", "[")
    return (None if called or _CODE.match(m[0]) else (*m.span(), m[0])), m.end()


def name_score(name: str) -> float:
    """The summed weight of a name's words (camelCase, snake_case or dotted), 1 at most."""
    words = [w.lower() for w in _WORDS.findall(name)]
    words += [a + b for a, b in zip(words, words[1:])]  # api_key is an apikey
    return min(1.0, sum(SENSITIVE.get(w, 0.0) for w in words))


def looks_secret(value: str) -> bool:
    """8 characters or more without white space, varied enough, and no placeholder."""
    if len(value) < 8 or re.search(r"\s", value) or _PLACEHOLDER.search(value):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) >= 2.5
