import math
import random

from pyspark.sql import functions as F

from caseflow.llm import queries, top_k


def best_by_brute_force(queries_, rows, k):
    out = set()
    for q, a in queries_:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q and len(a) == len(b))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_whole_table(spark, odd):
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    rows = [(r["vec_id"], [math.floor(1024 * x) for x in r["embedding"]]) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect() if usable(r["embedding"])]
    got = {tuple(r) for r in queries.similar_vectors(spark, odd).collect()}
    assert got == best_by_brute_force([r for r in rows if r[0] % 100 == 0], rows, 10)


def test_ties_lengths_and_large_values_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 40)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 7)
    draw = random.Random(2)
    rows = [(i, [draw.randint(-2, 2) for _ in range(draw.choice((3, 3, 3, 1)))]) for i in range(300)] + [(300, [0, 0, 0]), (301, [1 << 30, -(1 << 31), 5]), (302, [])]
    frame = spark.createDataFrame([*rows, rows[0], (None, [1, 1, 1]), (400, None), (401, [1, None, 1])], "vec_id long, vector array<long>")
    got = {tuple(r) for r in top_k.top_k(frame.where("vec_id % 10 = 0 or vec_id > 300"), frame, 5).collect()}
    assert got == best_by_brute_force([r for r in rows if r[0] % 10 == 0 or r[0] > 300], rows, 5)
    assert top_k.top_k(frame.limit(0), frame, 5).count() == top_k.top_k(frame, frame.limit(0), 5).count() == 0


def test_quantised(spark):
    frame = spark.createDataFrame([([0.5, -0.0001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)], "e array<float>")
    assert [r[0] for r in frame.select(top_k.quantised(F.col("e"))).collect()] == [[512, -1], None, None, None, None, []]
