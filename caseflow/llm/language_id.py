"""Language identification by multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
# Trigram buckets; with MAX_LANGUAGES this bounds the broadcast matrix to 64 MB.
BUCKETS = 1 << 14
MAX_LANGUAGES = 1000
BATCH = 64  # texts scored at once
_PIECE = 1 << 18
_BLANK = np.array([not chr(c).isalpha() for c in range(128)])


class Model(NamedTuple):
    languages: list[str]
    log_share: np.ndarray  # (bucket, language)
    log_prior: np.ndarray


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket occurs in a whole text; ASCII characters other than letters count as blanks."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), _PIECE):
        codes = np.frombuffer(f" {text[at : at + _PIECE + 2].lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_BLANK[np.minimum(codes, 127)] & (codes < 128), np.uint32(32), codes)
        mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
        counts += np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(18), minlength=BUCKETS)
    return counts


def train(labelled: DataFrame) -> Model:
    """Counts the trigrams of every row with a text and a lang; only sums per language reach the driver.

    Of more than MAX_LANGUAGES values of lang, those with most rows are learned.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES)
    languages = sorted(r["lang"] for r in common.collect())
    rows = rows.where(F.col("lang").isin(languages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                sums[lang] = sums.get(lang, 0) + np.append(trigram_counts(text.as_py()), 1)
        for lang, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(counts[at])], ["lang", "bucket", "n"])

    sums = rows.mapInArrow(run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((BUCKETS + 1, len(languages)))
    place = {lang: k for k, lang in enumerate(languages)}
    counts[sums["bucket"].to_numpy(), [place[x] for x in sums["lang"].to_pylist()]] = sums["n"].to_numpy()
    documents, counts = counts[-1], counts[:-1] + 0.5
    return Model(languages, np.log(counts / counts.sum(axis=0)), np.log(documents / max(1.0, documents.sum())))


def predict(model: Model, texts: list[str | None]) -> list[tuple[str, float]]:
    """Each text's likeliest language and its posterior probability; `und` and 0 without a letter or a model."""
    found = [(UNKNOWN, 0.0)] * len(texts)
    known = [k for k, text in enumerate(texts) if text and model.languages and any(map(str.isalpha, text))]
    for at in range(0, len(known), BATCH):
        rows = known[at : at + BATCH]
        counts = np.stack([trigram_counts(texts[k]) for k in rows])
        used = np.flatnonzero(counts.any(axis=0))  # few of the buckets occur in a batch
        scores = counts[:, used].astype(float) @ model.log_share[used] + model.log_prior
        best = scores.argmax(axis=1)
        share = 1 / np.exp(scores - scores[np.arange(len(rows)), best][:, None]).sum(axis=1)
        for k, language, p in zip(rows, best, share):
            found[k] = (model.languages[language], float(p))
    return found


def predictor(spark: SparkSession, model: Model):
    """A function of a text column that gives (lang_pred, score)."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(predict(shared.value, list(texts)), columns=["lang_pred", "score"])

    # a filter on the result would otherwise run it a second time, in a worker of its own
    return predicted.asNondeterministic()


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score for every document, from its text alone."""
    found = predictor(documents.sparkSession, model)("text")
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.lang_pred", "found.score")


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
