"""Personal data in texts: regular expressions propose, checksums confirm, nearby words adjust the score.

All of it is built-in Spark functions.  A pattern's matches and the gaps between them give each match's place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "account")

# `\G` and the look-behinds let a search start only where a match can begin, so a long run of word characters or
# digits is read once.  Possessive repeats keep long matches off the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
    "account": r"(?<![A-Za-z0-9.+-])[0-9]{8,12}+(?![A-Za-z0-9]|[.-][0-9])",
}
# What must occur in a text with a match: a cheap test before the pattern.
HINTS = {"email": "@", "phone": "+", "ip": "."}
# The score of a confirmed match without context, and words that raise it by 0.3 if near.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8, "account": 0.3}
CONTEXT = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": "server|host|client|address|login",
    "card": "card|visa|credit|karte|tarjeta|carte",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|bank|transfer|konto|cuenta|compte",
    "account": "account|iban|bank|konto|cuenta|compte",
}
NEAR = 40
_TEXT = "_pii_text"


def find_pii(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id and spans, an array of (kind, start, end, value, score) by kind as in KINDS, then start.

    Positions are code points, the end exclusive.  Emails, IPs, cards (Luhn) and international phone numbers are
    always reported; bank accounts need a valid checksum (iban) or a telling word within 40 characters before them.
    A null or empty text has no spans; every row gives one row.
    """
    return with_pii(documents.select("doc_id", "text"), "spans", threshold).select("doc_id", "spans")


def with_pii(documents: DataFrame, name: str, threshold: float = 0.5) -> DataFrame:
    """The documents with their spans as a further column of that name."""
    found = documents.withColumn(_TEXT, F.coalesce("text", F.lit("")))
    found = found.withColumns({_column(kind): _proposed(kind) for kind in KINDS})
    found = found.withColumns({_column(kind): _placed(kind) for kind in KINDS})
    return found.withColumn(name, F.concat(*(_scored(kind, threshold) for kind in KINDS))).drop(_TEXT, *map(_column, KINDS))


def _column(kind: str) -> str:
    return f"_pii_{kind}"


def _proposed(kind: str) -> Column:
    text = F.col(_TEXT)
    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    return F.when(F.contains(text, F.lit(HINTS[kind])), matches) if kind in HINTS else matches


def _placed(kind: str) -> Column:
    """The matches with their places, from the lengths of what lies between them."""
    matches = F.col(_column(kind))
    none = F.array().cast("array<struct<start: int, end: int, value: string>>")
    gaps = F.transform(F.split(_TEXT, PATTERNS[kind], -1), F.char_length)

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + pair["gap"]
        end = start + F.char_length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(so_far["spans"], span).alias("spans"))

    pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda x: x["spans"])
    return F.when(F.size(matches) > 0, spans).otherwise(none)


def _scored(kind: str, threshold: float) -> Column:
    def scored(span: Column) -> Column:
        start = F.greatest(span["start"] - NEAR, F.lit(0))
        before = F.substring(F.col(_TEXT), start + 1, span["start"] - start)
        near = before.rlike(f"(?i){CONTEXT[kind]}")
        score = F.lit(SCORES[kind]) + F.when(near, 0.3).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        span["value"].alias("value"), F.least(score, F.lit(1.0)).alias("score"))

    confirmed = F.transform(F.filter(F.col(_column(kind)), lambda span: _valid(kind, span["value"])), scored)
    return F.filter(confirmed, lambda span: span["score"] >= threshold)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod_97(F.translate(value, " ", ""))
    return F.lit(True)


def luhn(digits: Column) -> Column:
    """Whether up to 19 digits pass the Luhn check: every second digit from the right counts twice."""
    padded = F.lpad(digits, 20, "0")
    twice = F.translate(padded, "0123456789", "0246813579")  # the digit sum of the double
    return sum(F.substring(twice if k % 2 == 0 else padded, k + 1, 1).cast("int") for k in range(20)) % 10 == 0


def mod_97(code: Column) -> Column:
    """Whether an IBAN's remainder is 1, with its first four characters moved to the end and letters as 10 to 35."""
    moved = F.split(F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4)), "")

    def add(rest: Column, char: Column) -> Column:
        letter = char >= "A"
        return (rest * F.when(letter, 100).otherwise(10) + F.ascii(char) - F.when(letter, 55).otherwise(48)) % 97

    return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), add) == 1


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, such as `<email>`; of overlapping spans the first, then the longest counts."""

    def add(so_far: Column, span: Column) -> Column:
        kept = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        grown = F.struct(span["end"].alias("at"), F.concat(so_far["out"], kept, F.lit("<"), span["kind"], F.lit(">")).alias("out"))
        return F.when(span["start"] < so_far["at"], so_far).otherwise(grown)

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("longest"), s["end"].alias("end"), s["kind"].alias("kind"))))
    done = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                       lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
