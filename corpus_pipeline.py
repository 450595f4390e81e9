"""Prepares a document corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before kept and returns them with the same columns; the last returns
their tokens.  Stages are written to the shared folder in between, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import bpe, decontamination, language_id, near_duplicates, pii
from caseflow.llm.bit_filter import marked
from caseflow.llm.queries import read_ranks
from caseflow.llm.staging import staged
from caseflow.sources.tables import read_table


def free_name(docs: DataFrame) -> str:
    """A column name that the documents don't use."""
    return "_" * (1 + max(map(len, docs.columns)))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter, which are in no language, and fills in a missing lang."""
    model = language_id.train(docs.where(~language_id.held_out()))
    name = free_name(docs)
    found = docs.withColumn(name, language_id.predictor(spark, model)("text")["lang_pred"])
    known = found.where(F.col(name) != language_id.UNKNOWN) if model.languages else found.where(F.col("text").rlike(r"\p{L}"))
    lang = F.coalesce("lang", F.nullif(F.col(name), F.lit(language_id.UNKNOWN)))
    return known.withColumn("lang", lang).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keeps the one with the smallest doc_id, and one of rows that repeat it."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = staged(groups.where("not kept").select("doc_id", "text_hash").distinct(), "copies")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    # only documents with one of these ids are shuffled with their texts, the others are kept where they are
    name, doc_id = free_name(docs), F.col("doc_id").cast("long")
    found = marked(docs, name, doc_id, copies.select("doc_id").union(repeated.select(doc_id)))
    doubtful = found.where(name)
    # a repeated doc_id may have texts of several groups
    copied = (doubtful["doc_id"] == copies["doc_id"]) & (F.xxhash64(doubtful["text"]) == copies["text_hash"])
    kept = doubtful.join(copies, copied, "left_anti").dropDuplicates(["doc_id", "text"])
    return found.where(~F.col(name)).unionByName(kept).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(staged(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind and counts their characters anew."""
    name = free_name(docs)
    text = pii.redacted(F.col("text"), F.col(name))
    masked = pii.with_pii(docs, name).withColumn("text", text)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces each text by its byte-level BPE token ids."""
    return bpe.encode(docs, read_ranks()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
