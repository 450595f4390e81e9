from pyspark.sql import functions as F

import corpus_pipeline
from caseflow.llm import near_duplicates, queries
from caseflow.llm.bpe import Vocabulary

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_acts_on_what_the_one_before_kept(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = [{r["doc_id"]: r for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd).checkpoint()
        kept.append({r["doc_id"]: r for r in docs.collect()})
        assert name == "tokens" or docs.columns == COLUMNS
    raw, known, single, clean, masked, tokens = kept
    assert {d for d in raw if d not in known} == {d for d, r in raw.items() if not any(c.isalpha() for c in r["text"] or "")}
    assert all(r["lang"] for r in known.values())
    frame = spark.createDataFrame(list(known.values()), "doc_id long, text string, lang string, source string, n_chars long")
    assert set(single) == {r["doc_id"] for r in near_duplicates.near_duplicate_groups(frame).where("kept").collect()}
    items = [r["text"] for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect() if r["text"] and len(r["text"].split()) >= 5]
    assert {d for d in single if d not in clean} == {d for d, r in single.items() if any(i in r["text"] for i in items)}
    assert set(masked) == set(clean) == set(tokens) and any("<email>" in r["text"] for r in masked.values())
    vocabulary = Vocabulary(queries.read_ranks())
    assert all(vocabulary.decode([*r["token_ids"]]).decode() == masked[d]["text"] for d, r in tokens.items())


def test_a_repeated_id_loses_only_its_copy(spark, odd):
    rows = [(5, "first text here now ok"), (5, "second text over there ok"), (3, "second text over there ok")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_hash", F.lit("x"))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, odd).collect()
    assert sorted((r["doc_id"], r["text"][:5]) for r in kept) == [(3, "secon"), (5, "first")]


def test_texts_are_looked_up_without_shuffling_them(spark, scratch, monkeypatch):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [*((n, f"{text} {n}") for n in range(10)), (None, text), *((n, f"{n} alone {n} with {n} words") for n in range(10, 40))]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    place = F.spark_partition_id()  # one for all rows of the file until they are shuffled
    looked_up, sets = [], near_duplicates._sets
    monkeypatch.setattr(near_duplicates, "_sets", lambda texts, width: looked_up.extend(texts.select("doc_id", place).collect()) or sets(texts, width))
    # as if there were too many ids to broadcast and too many texts for one task
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch).select("doc_id", place).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {doc for doc, _ in looked_up} == set(range(10)) and len({at for _, at in looked_up}) == 1
    assert {doc for doc, _ in kept} == {None, 0, *range(10, 40)} and len({at for doc, at in kept if doc != 0}) == 1


def test_odd_rows_pass_every_stage(spark, scratch):
    rows = [(1, "some words here", None, None, None), (1, "some words here", None, None, None), (None, "more words", "en", "s", 1), (2, None, None, None, None), (3, "", "en", "", 0), (4, "12", "en", "", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    assert sorted((r["doc_id"] or 0, r["lang"]) for r in corpus_pipeline.run(spark, scratch).collect()) == [(0, "en"), (1, "en")]
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
