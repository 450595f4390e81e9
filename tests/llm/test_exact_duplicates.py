import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from caseflow.llm import exact_duplicates, queries


def groups_by_brute_force(rows):
    ids = defaultdict(list)
    for doc, text in rows:
        ids[text or ""].append(doc)
    return {(doc, max(ids[text or ""]), len(ids[text or ""]), doc == max(ids[text or ""]),
             hashlib.sha256((text or "").encode()).hexdigest()) for doc, text in rows}


def test_whole_table(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert {tuple(r) for r in queries.document_copies(spark, odd).collect()} == groups_by_brute_force(rows)


def test_refines_texts_of_equal_length_and_beginning(texts, monkeypatch):
    long = "ä" * 100_000
    rows = [(1, long + "x"), (2, long + "y"), (3, long + "x"), (4, "ab"), (5, "ba"), (6, "ab "), (7, None), (8, ""), (9, "AB"), (10, "ab")]
    want = {r[:4] for r in groups_by_brute_force(rows)}
    assert {tuple(r) for r in exact_duplicates.identical_texts(texts(rows), prefix_chars=3).collect()} == want
    monkeypatch.setattr(exact_duplicates, "FILTER_BITS", 64)  # most values now fall on a bit that another one set
    assert {tuple(r) for r in exact_duplicates.identical_texts(texts(rows), prefix_chars=3).collect()} == want


def test_only_texts_that_may_have_a_copy_are_hashed_whole(spark, texts, monkeypatch):
    seen = []
    monkeypatch.setattr(exact_duplicates, "staged", lambda frame, name: seen.append(frame.checkpoint()) or seen[-1])
    exact_duplicates.identical_texts(texts([(1, "a"), (2, "bcd"), (3, "bxx"), (4, "bcd"), (5, "cde")]), prefix_chars=2).collect()
    assert {r["doc_id"] for r in seen[0].where("digest is not null").collect()} == {2, 4}


def test_repeated_and_missing_ids_and_an_empty_table(texts):
    got = exact_duplicates.identical_texts(texts([(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b"), (6, "c")])).collect()
    assert sorted(f"{r['doc_id']} {r['keep_id']} {r['group_size']}" for r in got) == [
        "5 5 3", "5 5 3", "6 6 1", "None 5 3", "None None 2", "None None 2"]
    assert sorted((r["group_size"], r["doc_id"]) for r in got if r["kept"]) == [(1, 6), (2, None), (3, 5)]
    assert exact_duplicates.identical_texts(texts([])).count() == 0


def test_carried_columns_keep_their_names(texts):
    got = exact_duplicates.identical_texts(texts([(1, "a")]), {"digest": F.col("score"), "row": F.length("text")}).first()
    assert (got["digest"], got["row"]) == ("x", 1)
