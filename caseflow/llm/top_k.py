"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are dealt into blocks.  A block keeps one list of its rows per dimension, sorted by component.  A
query walks all lists from its better end at once (scaled by its own components), scores the rows it meets, and
stops as soon as the best score that an unseen row could still have is below its k-th score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16384
BLOCK_QUERIES = 4096
_EXACT = 1 << 53


def quantised(embedding: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component as double; null for vectors that are null or hold null, NaN or infinity."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k candidates of highest inner product: query_id, rank (from 1), vec_id, score.

    Both sides have vec_id and vector, an array of long.  Ties go to the smaller vec_id.  A query isn't matched with
    its own vec_id nor with vectors of another length; rows with a null id or vector take no part.  Rows that repeat
    an id and a vector count once.  The scores must fit a long.
    """
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    queries = queries.where(usable).select("vec_id", "vector").distinct()
    candidates = candidates.where(usable).select("vec_id", "vector")
    query_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    blocks = max(1, math.ceil(candidates.count() / BLOCK_ROWS))
    # every block of queries meets every block of candidates; rows are dealt by content, repeated ones count once
    asked = queries.select(
        "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(query_blocks)).cast("int").alias("query_block"))
    held = candidates.distinct().select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    keys = ("block", "query_block", "length")
    asked, held = (x.withColumn("length", F.size("vector")) for x in (asked, held))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [] if not len(left) or not len(right) else search(
            left["vec_id"].to_numpy(), _matrix(left), right["vec_id"].to_numpy(), _matrix(right), k)
        return pa.table({n: pa.array([x[i] for x in found], pa.int64()) for i, n in enumerate(("query_id", "vec_id", "score"))})

    best = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, id, score) of each query's k best rows of one block."""
    order = np.argsort(ids, kind="stable")  # so that ties go to the smaller id
    ids, rows = ids[order], rows[order]
    lists = np.argsort(rows, axis=0, kind="stable")  # per dimension, by rising component
    falling = lists[::-1]
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, rows.shape[1])
    exact = np.float64 if largest < _EXACT else np.int64  # floats are faster and exact up to 2**53
    rows, queries = rows.astype(exact), queries.astype(exact)
    found = []
    for query_id, query in zip(query_ids, queries):
        used = np.flatnonzero(query)
        own = ids == query_id
        seen, score = own.copy(), np.zeros(len(ids), exact)
        depth, step = 0, 4 * k
        while depth < len(ids) and not seen.all():
            end = min(len(ids), depth + step)
            met = np.where(query > 0, falling[depth:end], lists[depth:end])[:, used]
            new = np.unique(met[~seen[met]]) if len(used) else np.flatnonzero(~seen)
            score[new] = rows[new] @ query
            seen[new] = True
            depth, step = end, 2 * step
            known = score[seen & ~own]
            if len(known) >= k and len(used):
                bound = (rows[met[-1], used] * query[used]).sum()
                if np.partition(known, len(known) - k)[len(known) - k] > bound:
                    break
        hits = np.flatnonzero(seen & ~own)
        hits = hits[np.argsort(-score[hits], kind="stable")[:k]]
        found += [(int(query_id), int(ids[x]), int(score[x])) for x in hits]
    return found
