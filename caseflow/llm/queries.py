"""The operators over whole tables, with production parameters and digests that make results comparable.

Each function takes the folder that holds the tables as `<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.config import scratch_path
from caseflow.llm import bpe, decontamination, exact_duplicates, language_id, licenses, near_duplicates, pii, secrets, top_k, url_filter, warc
from caseflow.llm.staging import staged
from caseflow.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of documents on four-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, base, "documents"), width=4, percent=80).drop("text_hash")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in documents: counts, all spans, and a digest of those with a fixed format."""
    found = secrets.find_secrets(read_table(spark, base, "documents"))
    fixed = ("assign", "access", "hex")
    return found.select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in fixed), _digest(fixed).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, units or names."""
    return decontamination.contaminated(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, base, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Each document's licence families, and where its notices stand."""
    found = licenses.find_licenses(read_table(spark, base, "documents"))
    notices = F.transform("notices", lambda n: F.concat_ws(":", n["family"], n["start"], n["end"]))
    return found.select(
        "doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), F.array_join(notices, ",").alias("spans"),
        F.array_max("notices.score").alias("score"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from the labelled documents that aren't held out."""
    documents = read_table(spark, base, "documents")
    model = language_id.train(documents.where(~language_id.held_out()))
    held_out = language_id.held_out().alias("held_out")
    return language_id.identify(documents, model).select("doc_id", held_out, "lang_pred", "score")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Writes all pages to web archives, reads them back and tells how each page is held."""
    path = scratch_path(spark, "archives")
    warc.write_captures(read_table(spark, base, "pages"), path, date="2026-01-01T00:00:00Z")
    # a metadata record's payload is short; of the others only length and digest are needed from here on
    records = warc.read_records(spark, path).withColumn("payload", F.when(F.col("type") == "metadata", F.col("payload")))
    pages = warc.assemble(records).select(
        F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1).try_cast("long").alias("page_id"),
        F.col("capture.payload_bytes").alias("payload_bytes"), F.col("capture.payload_digest").alias("payload_digest"),
        F.col("capture.type").alias("record_type"))
    pages = staged(pages, "captures")
    revisited = pages.where("record_type = 'revisit'").select("payload_digest").distinct()
    held = pages.where("record_type = 'response'").join(revisited, "payload_digest").groupBy("payload_digest").agg(F.max("page_id").alias("held"))
    refers_to = F.when(F.col("record_type") == "revisit", F.col("held")).alias("refers_to")
    return pages.join(held, "payload_digest", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", refers_to)


def document_pii(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in documents: counts, all spans, and a digest of those with a fixed format."""
    found = pii.find_pii(read_table(spark, base, "documents"))
    fixed = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in fixed), _digest(fixed).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Byte-level BPE of each document and back: the number of tokens, and digests of the ids and the decoded text."""
    documents = read_table(spark, base, "documents")
    return bpe.encode(documents.select("doc_id", "text"), read_ranks(), decoded=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", top_k.quantised(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which document stays of each group with identical texts, with each text's digest."""
    text = F.coalesce("text", F.lit(""))
    return exact_duplicates.identical_texts(read_table(spark, base, "documents"), {"text_sha256": F.sha2(text, 256)})


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of the folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _digest(kinds: tuple[str, ...]) -> Column:
    return F.sha2(_joined(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256)
