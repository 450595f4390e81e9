"""The trie of conversation beginnings: which conversations share their first turns, and what sharing them saves.

Conversations are sorted by their turns, so those that share a beginning stand next to each other.  From the number
of turns each shares with the next (LCP) a sparse table of range minima is made, in which every beginning of every
conversation searches for the first and the last conversation that has it too.  This interval is a node of the trie.
Tasks search their own part of the order; a node that spans several parts is the sum of its parts.

A conversation is held in stretches of bounded length, so that a very long one is spread over tasks.  Stretches are
sorted within what stands before them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.staging import checkpointed, staged
from caseflow.operators.numbering import running_totals

STRETCH_TURNS = 256
SLICE_ROWS = 4096
NODE = ["depth", "x", "y"]  # its number of turns, and 128 bits that stand for them
ORDER = ["stretch", "x0", "y0", "path", "more", "conv_id"]
PARTS = ("stretch long, depth long, x long, y long, parent_x long, parent_y long, conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_bytes long")


class Trie(NamedTuple):
    nodes: DataFrame  # depth, x, y, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes
    ends: DataFrame  # depth, x, y, conv_id: the node at which each conversation ends


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of turns (conv_id, turn, role, text); `conversations` (conv_id) adds some that may have no turn.

    Turns are ordered by `turn`, null first, then by content.  A null role or text counts as empty.  Turns without a
    conv_id are left out.  A node's conv_id is the smallest of its members; its subtree includes itself.
    saved_bytes are the bytes of text that needn't be processed again if each node is processed once.
    """
    paths = checkpointed(_in_order(_stretches(turns, conversations)).withColumn("range", F.spark_partition_id()))
    following = paths.join(F.broadcast(_shared_over_ranges(paths)), "range")
    parts = following.select(*ORDER, "edge").mapInArrow(partial(_intervals, SLICE_ROWS), PARTS)
    parts = _with_whole_depth(parts.unionByName(_from_later_stretches(following)))
    nodes = parts.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), *(F.max(c).alias(c) for c in ("parent_x", "parent_y")),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")))
    nodes = staged(nodes, "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("parent_conv_id"))
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    nodes = nodes.where("depth > 0").join(parents, ["depth", "parent_x", "parent_y"]).unionByName(root).drop("parent_x", "parent_y")
    ends = paths.where("not more").select("stretch", F.size("path").alias("depth"), "x", "y", "conv_id")
    return Trie(nodes, _with_whole_depth(ends))


def ends_digests(ends: DataFrame) -> DataFrame:
    """(depth, x, y, digest): SHA-256 of the ids of the conversations that end at a node, ascending, joined by commas."""
    ranged = ends.repartitionByRange(*NODE, "conv_id").withColumn("range", F.spark_partition_id())
    # a node where very many end has one list per range
    lists = ranged.groupBy(*NODE, "range").agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            yield _batch(done)
        yield _batch([(*node, digest.hexdigest())] if node else [])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], [*NODE, "digest"])

    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids").mapInArrow(run, "depth long, x long, y long, digest string")


def _stretches(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation and stretch: its turns, what stands for those before it and up to its end, and whether more follow."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).alias("bytes"), F.lit(1).alias("one"))
    turns = running_totals(turns, [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], {"at": "one"}, ["conv_id"])
    turns = turns.withColumn("at", F.col("at").cast("long") - 1).select(
        "conv_id", F.expr(f"at div {STRETCH_TURNS}").alias("stretch"), "at", F.xxhash64("at", "a", "b").alias("x"), F.xxhash64("b", "at", "a").alias("y"), "bytes")
    found = turns.groupBy("conv_id", "stretch").agg(
        F.array_sort(F.collect_list(F.struct("at", "x", "y", "bytes"))).alias("path"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    found = checkpointed(found.withColumn("path", F.transform("path", lambda t: F.struct(t["x"], t["y"], t["bytes"]))))
    # one short row per stretch, also of a very long conversation
    before = Window.partitionBy("conv_id").orderBy("stretch")
    places = found.select("conv_id", "stretch", *(F.coalesce(F.bit_xor(c).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"{c}0") for c in "xy"),
                          F.lead("stretch").over(before).isNotNull().alias("more"))
    placed = found.join(places, ["conv_id", "stretch"]).select(*ORDER, *(F.col(c).bitwiseXOR(F.col(f"{c}0")).alias(c) for c in "xy"))
    if conversations is None:
        return placed
    others = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(found, "conv_id", "left_anti")
    return placed.unionByName(others.select(
        "conv_id", *(F.lit(0).cast("long").alias(c) for c in ("stretch", "x0", "y0", "x", "y")), F.lit(False).alias("more"),
        F.array().cast(placed.schema["path"].dataType).alias("path")))


def _with_whole_depth(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("depth", F.col("stretch") * STRETCH_TURNS + F.col("depth")).drop("stretch")


def _in_order(paths: DataFrame) -> DataFrame:
    return paths.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)


def _shared_over_ranges(paths: DataFrame) -> DataFrame:
    """(range, edge): how many turns the last row of each range shares with the next row; one short row per range."""
    row = F.struct(*ORDER)
    edges = paths.groupBy("range").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    edges = edges.select("range", "last", F.lead("first").over(Window.orderBy("range")).alias("next"))
    differs = F.array_position(F.zip_with("last.path", "next.path", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    shared = F.when(differs == 0, F.size("last.path")).otherwise(differs - 1)
    same = F.struct("last.stretch", "last.x0", "last.y0") == F.struct("next.stretch", "next.x0", "next.y0")
    return edges.select("range", F.when(same, shared).otherwise(-1).cast("long").alias("edge"))


class _Part(NamedTuple):
    """Neighbouring rows; flat arrays hold each row's values from depth 0 on."""

    conv: np.ndarray
    stretch: np.ndarray
    more: np.ndarray
    size: np.ndarray  # turns
    start: np.ndarray  # of each row in the flat arrays
    x: np.ndarray
    y: np.ndarray
    bytes: np.ndarray  # of all turns up to a depth
    shared: np.ndarray  # turns that a row shares with the next, -1 if it belongs to another beginning


def _parts(slice_rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[_Part]:
    held = None
    for batch in batches:
        for at in range(0, batch.num_rows, slice_rows):
            part = batch.slice(at, slice_rows)
            if held is not None:
                yield _part([held, part.slice(0, 1)])
            held = part
    if held is not None:
        yield _part([held])


def _part(batches: list[pa.RecordBatch]) -> _Part:
    rows = pa.Table.from_batches(batches)
    conv, stretch, x0, y0, more, edge = (rows[c].to_numpy() for c in ("conv_id", "stretch", "x0", "y0", "more", "edge"))
    paths = pa.concat_arrays(rows["path"].chunks)
    size = pc.list_value_length(paths).to_numpy().astype(np.int64)
    turns = paths.flatten()
    x, y, length = (turns.field(k).to_numpy().astype(np.int64) for k in range(3))

    # turns shared with the next row
    first = np.cumsum(size) - size
    common = np.minimum(size[:-1], size[1:])
    row = np.repeat(np.arange(len(common)), common)
    at = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
    a, b = first[row] + at, first[row + 1] + at
    differ = (x[a] != x[b]) | (y[a] != y[b])
    np.minimum.at(common, row[differ], at[differ])
    common[(stretch[:-1] != stretch[1:]) | (x0[:-1] != x0[1:]) | (y0[:-1] != y0[1:])] = -1
    n = batches[0].num_rows
    shared = common if len(batches) == 2 else np.append(common, edge[-1])

    # a value for depth 0 before each row's turns, and the totals from there on
    start = first + np.arange(len(size))
    place = np.arange(len(x)) + np.repeat(np.arange(len(size)), size) + 1
    flat = []
    for values, begin, total in ((x, x0, np.bitwise_xor), (y, y0, np.bitwise_xor), (length, 0 * x0, np.add)):
        whole = np.zeros(len(x) + len(size), np.int64)
        whole[place], whole[start] = values, begin
        whole = total.accumulate(whole)
        before = np.where(start > 0, whole[start - 1], 0)
        undo = np.repeat(before, size + 1)
        flat.append(whole ^ undo if total is np.bitwise_xor else whole - undo)
    return _Part(conv[:n], stretch[:n], more[:n], size[:n], start[:n], *(f[: int((size[:n] + 1).sum())] for f in flat), shared)


def _repeats(part: _Part) -> tuple[np.ndarray, np.ndarray]:
    """Per row: 1 if it is the last at a childless node; bytes of the turns that a later row repeats."""
    leaf = ((part.shared < part.size) & ~part.more).astype(np.int64)
    return leaf, part.bytes[part.start + np.maximum(part.shared, 0)]


def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of level k is the minimum of the 2**k values from i on."""
    levels = [values] if len(values) else []
    while levels and len(levels[-1]) > 1 << len(levels) - 1:
        width = 1 << len(levels) - 1
        levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
    return levels


def _extents(shared: np.ndarray, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that have the first `depth` turns of `row`, each found by its own binary search."""
    left, right = row.copy(), row.copy()
    for k, least in reversed(list(enumerate(_minima(shared)))):
        at = left - (1 << k)
        left = np.where((at >= 0) & (least[np.maximum(at, 0)] >= depth), at, left)
        fits = right < len(least)
        right = np.where(fits & (least[np.minimum(right, len(least) - 1)] >= depth), right + (1 << k), right)
    return left, right


def _intervals(slice_rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(slice_rows, batches):
        row = np.repeat(np.arange(len(part.size)), part.size + 1)
        depth = np.arange(len(row)) - part.start[row]
        left, right = _extents(part.shared[:-1], row, depth)
        # a turn that no later row repeats makes a new child of the node before it
        new = (depth >= part.shared[row]) & (depth < part.size[row])
        children = np.bincount((part.start[left] + depth)[new], minlength=len(row))

        node = np.flatnonzero(left == row)
        left, right, depth = left[node], right[node], depth[node]
        leaf, repeated = _repeats(part)
        leaves, repeats = (np.concatenate([[0], np.cumsum(v)]) for v in (leaf, repeated))
        above = np.where(depth > 0, part.bytes[node - (depth > 0)], 0)
        saved = repeats[right] - repeats[left] - (right - left) * above + np.maximum(repeated[right] - above, 0)
        conv = np.empty(len(node), np.int64)
        level = np.log2(right - left + 1).astype(int)
        for k, least in enumerate(_minima(part.conv)):
            of = level == k
            conv[of] = np.minimum(least[left[of]], least[right[of] - (1 << k) + 1])
        # depth 0 of a later stretch is the last node of the one before, which counts its members
        own = ((depth > 0) | (part.stretch[left] == 0)).astype(np.int64)
        top = depth == 0
        yield pa.RecordBatch.from_arrays([
            pa.array(part.stretch[left]), pa.array(depth), pa.array(part.x[node]), pa.array(part.y[node]),
            pa.array(part.x[node - ~top], mask=top), pa.array(part.y[node - ~top], mask=top), pa.array(conv),
            pa.array((right - left + 1) * own), pa.array(children[node]), pa.array((leaves[right + 1] - leaves[left]) * own), pa.array(saved * own),
        ], ["stretch", "depth", "x", "y", "parent_x", "parent_y", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"])


def _from_later_stretches(paths: DataFrame) -> DataFrame:
    """What the later stretches of long conversations add to the nodes of their earlier ones."""

    slice_rows = SLICE_ROWS

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(slice_rows, batches):
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (part.conv, part.stretch, *_repeats(part))], ["conv_id", "stretch", "leaves", "saved"])

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                rows = batch.slice(at, slice_rows)
                part = _part([rows])
                row = np.repeat(np.arange(len(part.size)), part.size + 1)
                depth = np.arange(len(row)) - part.start[row]
                keep = (depth > 0) | (part.stretch[row] == 0)  # depth 0 is in the stretch before
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v[keep]) for v in (part.stretch[row], depth, part.x, part.y, part.conv[row],
                                                 rows["leaves"].to_numpy()[row], rows["saved"].to_numpy()[row])],
                    ["stretch", "depth", "x", "y", "conv_id", "n_leaves", "saved_bytes"])

    added = paths.where("stretch > 0").select(*ORDER, "edge").mapInArrow(later, "conv_id long, stretch long, leaves long, saved long")
    after = Window.partitionBy("conv_id").orderBy(F.desc("stretch"))
    added = added.select("conv_id", (F.col("stretch") - 1).alias("stretch"), F.sum("leaves").over(after).alias("leaves"), F.sum("saved").over(after).alias("saved"))
    found = paths.where("more").join(added, ["conv_id", "stretch"]).select(*ORDER, "edge", "leaves", "saved")
    none = F.lit(None).cast("long")
    return found.mapInArrow(nodes, "stretch long, depth long, x long, y long, conv_id long, n_leaves long, saved_bytes long").select(
        "stretch", *NODE, none.alias("parent_x"), none.alias("parent_y"), "conv_id", F.lit(0).cast("long").alias("n_convs"), F.lit(0).cast("long").alias("n_children"),
        "n_leaves", "saved_bytes")
