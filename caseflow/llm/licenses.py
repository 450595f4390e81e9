"""Licence notices in documents, by a trained paragraph classifier that templates confirm.

Sparse logistic regressions over hashed words and word pairs, one for each licence family against the rest, score the
lines of a paragraph that hold what one of the family's templates says.  So one sentence can name several licences.
Their probabilities are calibrated on paragraphs that they weren't trained on.  A paragraph ends at a blank line, also
one with only comment marks, so that notices are found however they are wrapped.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.shingles import mix, placed_words

_SAMPLE_CHARS = 4000
_FEATURES = 1 << 15
_AROUND = 16  # words of its lines that are read on each side of what a template says
_TRAINING_WORDS = 64
_SCALE = np.float32(0.25)  # of a word's count; the same in short and long lines, so that neighbours don't dilute a notice

# Per family: its names, then sentences that its notice or text is known by.
TEMPLATES = {
    "apache": ("apache license version 2.0", "apache 2.0 license", "you may not use this file except in compliance with the license"),
    "mit": ("mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    "bsd": ("bsd license", "bsd 3-clause license", "bsd 2-clause license", "redistribution and use in source and binary forms with or without modification are permitted"),
    "gpl": ("gnu general public license", "gnu gpl", "gpl version 3", "gpl version 2"),
    "lgpl": ("gnu lesser general public license", "gnu lgpl", "lgpl version 3"),
    "agpl": ("gnu affero general public license", "gnu agpl", "agpl version 3"),
    "mpl": ("mozilla public license", "subject to the terms of the mozilla public license"),
    "isc": ("isc license", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    "cc-by": ("cc by 4.0", "creative commons attribution 4.0 international license"),
    "cc-by-sa": ("cc by-sa 4.0", "creative commons attribution-sharealike 4.0 international license"),
    "cc-by-nc": ("cc by-nc 4.0", "creative commons attribution-noncommercial 4.0 international license"),
    "cc0": ("cc0 1.0", "creative commons zero", "dedicated to the public domain"),
}
_OPENINGS = ("licensed under the", "licensed under", "released under the", "this work is licensed under the", "distributed under the terms of the",
             "this software is available under the", "the source code is covered by the", "see the", "")
_CLOSINGS = ("", "", "all rights reserved", "see the file for details", "version 2", "version 3")
# Sentences that speak of licences without granting one.
_OTHERWISE = ("a driving license is required", "the license fee is due in may", "she lost her fishing license", "general public transport", "terms of the agreement",
              "the mit campus", "the apache people", "public domain", "version 2.0 is out", "all rights reserved", "under the terms of the contract", "creative work")
_MARKS = bytes.maketrans(b".,;:!?\"'()[]{}<>|*#/-_%=~+", b" " * 26)


class Model(NamedTuple):
    families: list[str]
    weights: np.ndarray  # (feature, family)
    bias: np.ndarray
    templates: dict[int, list[tuple[int, np.ndarray]]]  # by the first word pair: family and hashed words


def _features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's feature, and that of the pair it begins with the next word."""
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
    return (words % np.uint64(_FEATURES)).astype(np.int64), (pairs % np.uint64(_FEATURES)).astype(np.int64)


def _words(text: str) -> np.ndarray:
    return placed_words(text.encode().translate(_MARKS))[0]


def train(unknown: list[str], seed: int = 0, rounds: int = 200) -> Model:
    """Fits the classifier to notices made from the templates, and to paragraphs without a licence."""
    draw = random.Random(seed)
    families = list(TEMPLATES)
    rows: list[tuple[list[int], str]] = []
    for k, family in enumerate(families):
        for t in TEMPLATES[family] * 24:
            rows.append(([k], f"{draw.choice(_OPENINGS)} {t} {draw.choice(_CLOSINGS)}"))
            other = draw.randrange(len(families))
            both = [t, draw.choice(TEMPLATES[families[other]])]
            draw.shuffle(both)
            rows.append(([k, other], f"{draw.choice(_OPENINGS)} {draw.choice(('', 'either of'))} {draw.choice((' or ', ' and ', ' ')).join(both)}"))
            if unknown:  # inside a long line
                before, after = (" ".join(draw.choice(unknown).split()[:_AROUND]) for _ in range(2))
                rows.append(([k], f"{before} {draw.choice(_OPENINGS)} {t} {after}"))
    rows += [([], text) for text in [*_OTHERWISE * 6, *unknown]]
    draw.shuffle(rows)
    made = [(ks, words) for ks, text in rows if len(words := _words(text)[:_TRAINING_WORDS])]
    target = np.zeros((len(made), len(families)), np.float32)
    for n, (ks, _) in enumerate(made):
        target[n, ks] = 1
    features = [np.concatenate(_features(words)) for _, words in made]
    size = np.array([len(f) for f in features])
    row, feature = np.repeat(np.arange(len(made)), size), np.concatenate(features)
    used, column = np.unique(feature, return_inverse=True)
    by_column = np.argsort(column, kind="stable")
    row_starts, column_starts = np.cumsum(size) - size, np.searchsorted(column[by_column], np.arange(len(used)))
    learn = (np.arange(len(made)) % 4 > 0)[:, None]
    # a family's notices weigh as much as all the rest, however few they are
    weigh = learn * np.where(target > 0, 0.5 / np.maximum(1, (target * learn).sum(axis=0)), 0.5 / np.maximum(1, ((1 - target) * learn).sum(axis=0))).astype(np.float32)
    fitted, bias = np.zeros((len(used), len(families)), np.float32), np.zeros(len(families), np.float32)

    def scores() -> np.ndarray:
        return np.add.reduceat(fitted[column], row_starts) * _SCALE + bias

    for _ in range(rounds):
        error = (_chance(scores()) - target) * weigh
        fitted -= 8.0 * (_SCALE * np.add.reduceat(error[row][by_column], column_starts) + 1e-5 * fitted)
        bias -= 8.0 * error.sum(axis=0)
    # calibration: the temperature under which the other quarter is likeliest
    unseen = ~learn[:, 0]
    held, apart = scores()[unseen], 1 - 2 * target[unseen]
    heat = min((0.25, 0.5, 1.0, 2.0, 4.0), key=lambda t: np.logaddexp(0, apart * held / t).mean())
    weights = np.zeros((_FEATURES, len(families)), np.float32)
    weights[used] = fitted * _SCALE / heat
    templates: dict[int, list[tuple[int, np.ndarray]]] = {}
    for k, family in enumerate(families):
        for words in map(_words, TEMPLATES[family]):
            templates.setdefault(int(_pairs(words[:2])[0]), []).append((k, words))
    return Model(families, weights, bias / heat, templates)


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -60, 60)))


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:])


def scan(model: Model, text: str, threshold: float) -> list[tuple[str, int, int, float]]:
    """(family, start, end, probability) of the lines, or parts of long ones, that hold a licence notice."""
    data = text.encode("utf-8", "surrogatepass")
    words, starts = placed_words(data.translate(_MARKS))
    if len(words) < 2:
        return []
    line = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), starts)
    pairs = _pairs(words)
    found: list[tuple[int, int, int, float]] = []  # in bytes
    latest: dict[int, int] = {}
    for at in np.flatnonzero(np.isin(pairs, np.array(list(model.templates), np.uint64))):
        for k, template in model.templates[int(pairs[at])]:
            end = at + len(template)
            if not np.array_equal(words[at:end], template) or (np.diff(line[at:end]) > 1).any():
                continue
            first = max(np.searchsorted(line, line[at]), at - _AROUND)
            last_of_line = np.searchsorted(line, line[end - 1], "right")
            last = min(last_of_line, end + _AROUND)
            single, double = _features(words[first:last])
            score = model.weights[single, k].sum() + model.weights[double, k].sum() + model.bias[k]
            if (chance := float(_chance(score))) < threshold:
                continue
            stop = data.find(b"\n", starts[last - 1]) if last == last_of_line else starts[last]
            span = int(starts[first]), int(stop) if stop >= 0 else len(data)
            if k in latest and found[latest[k]][2] > span[0]:  # the same notice
                _, start, stop, before = found[latest[k]]
                found[latest[k]] = k, min(start, span[0]), max(stop, span[1]), max(chance, before)
            else:
                latest[k] = len(found)
                found.append((k, *span, chance))
    found.sort(key=lambda n: n[1:3])
    return [(model.families[k], *(len(data[:x].decode("utf-8", "surrogatepass")) for x in span), chance) for k, *span, chance in found]


def _sample(documents: DataFrame, n: int) -> list[str]:
    """The beginnings of the `n` distinct texts without a licence's name whose hashes are smallest."""
    place = F.xxhash64("text").alias("place")
    plain = documents.where(~F.col("text").rlike("(?i)licen[cs]|copyright|creative commons|cc.?by|cc0|public domain|gnu|gpl"))
    chosen = [r["place"] for r in plain.select(place).distinct().orderBy("place").limit(n).collect()]
    texts = documents.where(F.xxhash64("text").isin(chosen)).select(place, F.substring("text", 1, _SAMPLE_CHARS).alias("start"))
    return [r["start"] for r in sorted(texts.groupBy("place").agg(F.min("start").alias("start")).collect())]


def find_licenses(documents: DataFrame, threshold: float = 0.5, sample_texts: int = 500, sample_lines: int = 3) -> DataFrame:
    """doc_id and notices, an array of (family, start, end, score) in the text's order; one row per row.

    Positions are code points, the end exclusive.  Null and empty texts have no notices.
    All texts are scanned.  What isn't a notice the classifier learns from the first `sample_lines` lines of `sample_texts`
    distinct texts that name no licence.  A hash of the text chooses them, so they are the same in any order of the rows.
    """
    spark = documents.sparkSession
    lines = [line for text in _sample(documents, sample_texts) for line in text.split("\n")[:sample_lines] if line.strip()]
    model = spark.sparkContext.broadcast(train(lines))
    kind = pa.list_(pa.struct([("family", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("family", "start", "end", "score"), n)) for n in scan(model.value, t.as_py() or "", threshold)] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "notices"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, notices array<struct<family: string, start: long, end: long, score: double>>")
