"""A Merkle manifest of a dataset: one digest for all rows, and per row the proof that it belongs to them.

The leaves of a group are numbered in order and cut into aligned blocks.  A block holds each of its levels as one
hex string: fixed-width substrings are hashed to the level above, and what stands beside a node's substring are its
siblings.  A block ends in one node; the blocks' nodes are the next leaves, until one node, the group's root, is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.staging import staged
from caseflow.operators.numbering import running_totals

HEX = 64  # characters of a digest
BLOCK_LEVELS = 8  # a block holds 2**8 leaves


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; `-` for a null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proofs(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """The rows with group_root, root, and siblings: what to hash with the digest to get the root.

    Within a group leaves ascend by `order`, ties by digest, nulls first.  Each two neighbours become their hash; the
    last of an odd number is hashed alone.  The groups' roots, ordered by group, give the root in the same way.
    A null group is one of its own.  An empty table has no root and gives no rows.
    """
    others = [c for c in rows.columns if c not in ("group_root", "root", "siblings")]
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("at"), F.col(digest).alias("node"), F.struct(*others).alias("row"))
    leaves = staged(_rooted(_numbered(leaves, ["tree"], ["at", "node"])), "leaves")
    trees = leaves.where("position = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.col("top").alias("node"), F.struct("tree").alias("row"))
    trees = staged(_rooted(_numbered(trees, ["tree"], ["at"])), "trees").select(
        F.col("at").alias("of"), F.col("top").alias("root"), F.col("siblings").alias("upper"))
    return leaves.join(trees, F.col("tree").eqNullSafe(F.col("of"))).select(
        *(F.col("row")[c].alias(c) for c in others), F.col("top").alias("group_root"), "root", F.concat("siblings", "upper").alias("siblings"))


def folded(digest: Column, siblings: Column) -> Column:
    """The root that a digest and its siblings give."""
    return F.aggregate(siblings, digest, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _numbered(leaves: DataFrame, tree: list[str], order: list[str]) -> DataFrame:
    """Adds each leaf's position in its tree, counted from 0, without sorting a tree in one task."""
    counted = running_totals(leaves.withColumn("one", F.lit(1)), [F.col(c).asc_nulls_first() for c in order], {"upto": "one"}, tree)
    return counted.withColumn("position", F.col("upto").cast("long") - 1).drop("one", "upto")


def _rooted(leaves: DataFrame) -> DataFrame:
    """Adds to each leaf its tree's root as `top`, and its siblings from the bottom to that root."""
    per_block = 1 << BLOCK_LEVELS
    blocks = leaves.groupBy("tree", F.shiftright("position", BLOCK_LEVELS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", *(c for c in leaves.columns if c not in ("tree", "position"))))).alias("leaves"))
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    sizes = staged(sizes.select(F.col("tree").alias("of"), "size"), "sizes")
    largest = sizes.agg(F.max("size")).first()[0] or 0
    # a tree of n leaves has ceil(log2(n)) levels above them, of which a block covers the lowest
    height = F.length(F.bin(F.col("size") - 1)) * (F.col("size") > 1).cast("int")
    levels = F.aggregate(
        F.array_repeat(F.lit(0), F.least(height, F.lit(BLOCK_LEVELS))), F.array(F.array_join("leaves.node", "")),
        lambda below, _: F.concat(below, F.array(_level_above(F.element_at(below, -1)))))
    blocks = staged(blocks.join(sizes, F.col("tree").eqNullSafe(F.col("of"))).select("tree", "block", "leaves", levels.alias("levels")), "blocks")
    tops = blocks.select("tree", F.col("block").alias("position"), F.element_at("levels", -1).alias("node"))
    if largest > per_block:
        tops = _rooted(tops)
    else:
        tops = tops.select("*", F.col("node").alias("top"), F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("siblings"))
    tops = tops.select(F.col("tree").alias("of"), F.col("position").alias("block"), "top", F.col("siblings").alias("upper"))
    joined = blocks.join(tops, blocks["tree"].eqNullSafe(tops["of"]) & (blocks["block"] == tops["block"])).select(
        "tree", "levels", "top", "upper", F.explode("leaves").alias("leaf"))
    beside = F.transform(F.slice("levels", 1, F.size("levels") - 1), lambda level, up: _beside(level, F.expr(f"leaf.position % {per_block}"), up))
    return joined.select("tree", "leaf.*", "top", F.concat(beside, "upper").alias("siblings"))


def _level_above(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (2 * HEX)).cast("int"))
    return F.array_join(F.transform(pairs, lambda at: F.sha2(F.substring(level, at * 2 * HEX + 1, F.lit(2 * HEX)), 256)), "")


def _beside(level: Column, leaf: Column, up: Column) -> Column:
    """The digests to the left and right of a leaf's ancestor in its pair; empty where there is none."""
    node = F.call_function("shiftright", leaf.cast("int"), up)
    left = F.when(node % 2 == 1, F.substring(level, (node - 1) * HEX + 1, F.lit(HEX))).otherwise("")
    right = F.when(node % 2 == 0, F.substring(level, (node + 1) * HEX + 1, F.lit(HEX))).otherwise("")
    return F.struct(left.alias("left"), right.alias("right"))
