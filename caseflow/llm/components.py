"""Connected components of a graph given as links: union-find in each task, then star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.staging import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); a component is named by its smallest node.

    Each task first reduces its links to a forest by union-find.  The forests are then contracted in
    rounds that hang a node's neighbours on the smallest of them; the number of rounds grows with the
    logarithm of the graph, and no task holds a whole component.
    """
    stars = checkpointed(links.where("a <> b").select("a", "b").mapInArrow(_forest, "high long, low long").distinct())
    before, now = None, _state(stars)
    while before != now:
        stars = checkpointed(_contract(stars))
        before, now = now, _state(stars)
    leaves = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.union(leaves.select("component", "component").distinct())


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    pairs = [(x, r) for x in list(parent) if (r := root(x)) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array([x for x, _ in pairs], pa.int64()), pa.array([r for _, r in pairs], pa.int64())], ["high", "low"])


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _contract(stars: DataFrame) -> DataFrame:
    """Hangs larger neighbours, then smaller ones, on the smallest neighbour."""
    both = stars.select(F.col("high").alias("node"), F.col("low").alias("near")).union(stars.select("low", "high"))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    large = both.where("near > node").join(least, "node").select(
        F.col("near").alias("high"), F.least("least", "node").alias("low")).distinct()
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return small.union(least.select("high", F.col("least").alias("low"))).distinct()
