import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import near_duplicates, queries
from caseflow.llm.components import connected_components
from caseflow.llm.shingles import shingle_set, word_hashes
from caseflow.llm.superminhash import signature


def groups_by_brute_force(rows, width, percent):
    """Compares each two texts' sets of word tuples."""
    sets, parent = [], []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
        parent.append(len(parent))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
    lowest = {}
    for i, (doc, _) in enumerate(rows):
        lowest[root(i)] = min(lowest.get(root(i), doc), doc)
    return {doc: (len(s), lowest[root(i)], lowest[root(i)] == doc) for i, ((doc, _), s) in enumerate(zip(rows, sets))}


def found(frame):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in frame.collect()}


def copies(seed, count, length, changes):
    """Made-up copies of one text, each with some words replaced."""
    draw = random.Random(seed)
    text = [f"w{draw.randrange(500)}" for _ in range(length)]
    for _ in range(count):
        copy = text.copy()
        for at in draw.sample(range(length), draw.randint(0, changes)):
            copy[at] = f"x{draw.randrange(10**6)}"
        yield " ".join(copy)


def test_groups_match_brute_force_on_whole_table(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    draw = random.Random(1)
    some = draw.sample(rows, 300)
    frame = spark.createDataFrame(some, "doc_id long, text string")
    assert found(near_duplicates.near_duplicate_groups(frame, width=4)) == groups_by_brute_force(some, 4, 80)
    assert queries.document_groups(spark, odd).count() == len(rows)


def test_copies_far_from_the_hub_are_linked_through_each_other(texts, monkeypatch):
    rows = list(enumerate([*copies(1, 150, 120, 9), *copies(2, 40, 30, 2), *copies(3, 40, 300, 25)]))
    want = groups_by_brute_force(rows, 4, 80)
    assert found(near_duplicates.near_duplicate_groups(texts(rows), width=4)) == want
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 20)  # the same over many blocks
    assert found(near_duplicates.near_duplicate_groups(texts(rows), width=4)) == want


def test_odd_rows(texts):
    rows = [(5, "one two"), (3, "ONE\ttwo"), (7, None), (8, ""), (9, " \n"), (4, "one two three four five six"), (None, "one two")]
    got = near_duplicates.near_duplicate_groups(texts(rows))
    assert sorted(map(tuple, got.drop("text_hash").collect()), key=str) == sorted([
        (5, 1, 3, False), (3, 1, 3, True), (7, 0, 7, True), (8, 0, 8, True), (9, 0, 9, True), (4, 2, 4, True), (None, 1, None, True)], key=str)
    assert near_duplicates.near_duplicate_groups(texts([])).count() == 0


def test_a_repeated_id_may_have_texts_of_several_groups(texts):
    rows = [(5, "first text here now ok"), (5, "second text over there ok"), (3, "second text over there ok"), (5, "first text here now ok")]
    got = near_duplicates.near_duplicate_groups(texts(rows)).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == [(3, 3, True), (5, 3, False), (5, 5, True), (5, 5, True)]


def test_only_strays_go_to_every_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 20)
    members = spark.range(1001).selectExpr("-1L hub", "id member", "9L size", "array(id) apart", "id <> 7 linked")
    dealt = near_duplicates._dealt(members)
    assert dealt.count() == 1001 + 51 and dealt.where("not linked and asks").select("block").distinct().count() == 51
    strays = near_duplicates._dealt(members.withColumn("linked", F.lit(False)))
    assert strays.count() == 1001 * 50  # each two blocks meet
    meetings = strays.alias("a").join(strays.where("asks").alias("b"), ["block", "asking"])
    assert meetings.select("a.member", "b.member").distinct().count() == 1001 ** 2


def test_words_of_long_texts_are_hashed_alike():
    short = word_hashes("alpha beta gamma")
    long = word_hashes("alpha beta gamma " * 20000)
    assert np.array_equal(long.reshape(-1, 3)[17], short) and len(np.unique(long)) == 3
    giant = "y" * 200_000
    assert word_hashes(f"{giant} alpha {giant}")[1] == short[0]
    assert len(shingle_set(giant, 5)) == 1


@pytest.mark.parametrize("size", [3, 60, 3000])
def test_signature_estimates_similarity(size):
    draw = np.random.default_rng(5)
    near = []
    for _ in range(60):
        both, a, b = (draw.integers(0, 1 << 63, n).astype(np.uint64) for n in (size, size // 3, size // 3))
        near.append(np.mean(signature(np.append(both, a), 96) == signature(np.append(both, b), 96)))
    want = size / (size + 2 * (size // 3))
    assert abs(np.mean(near) - want) < 0.05


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("(id * 10) % 301 a", "((id + 1) * 10) % 301 b").union(spark.sql("select 1000L, 1001L"))
    got = {r["node"]: r["component"] for r in connected_components(chain.repartition(7)).collect()}
    assert got == {**{k: 0 for k in range(301)}, 1000: 1000, 1001: 1000}
