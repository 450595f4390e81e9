"""Near-duplicate groups of documents by SuperMinHash, banding, exact verification and union-find.

1. Every text becomes its set of word shingles, a SuperMinHash signature and one key per band of it.
   Texts with equal sets are one class from here on.
2. Classes that share a band key are candidates.  The member that shares most keys is the bucket's hub
   (the original among its copies, as a rule), and every member is compared with its hubs only.
3. A member is kept as its difference from the hub.  Two members whose differences have nothing in common
   are linked only if both are linked to the hub, so only members far from the hub ("strays") are
   compared with the others, in blocks of bounded size, by what their differences share.  This finds every
   link between candidates without forming a group's pairs.
4. The links' connected components are the groups.

At the default 24 bands of 4 slots a pair at the threshold of 0.8 is missed with probability 3e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.bit_filter import marked
from caseflow.llm.components import connected_components
from caseflow.llm.shingles import mix, shingle_set
from caseflow.llm.staging import checkpointed, staged
from caseflow.llm.superminhash import band_keys, signature

# Of one block of a group: rows and elements of their differences.
BLOCK_ROWS = 2048
BLOCK_ELEMENTS = 1 << 20


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80, bands: int = 24,
                          rows: int = 4) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id reachable by links), kept, text_hash.

    Two documents are linked if `100 * |intersection| >= percent * |union|` of their sets of `width`-word
    shingles.  A null text or one without words has no shingles and no links.  Rows that repeat a doc_id
    stay rows of their own, told apart by text_hash; of these only copies of the kept text are kept.
    Without a doc_id a row takes no part in linking: component_id is null and it is kept.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    prints = checkpointed(_fingerprints(texts, width, bands, rows))
    identity = ["n_shingles", "set_a", "set_b"]
    classes = prints.where("n_shingles > 0 and doc_id is not null").groupBy(*identity).agg(
        F.min(F.struct(F.col("doc_id").cast("long").alias("doc_id"), "text_hash")).alias("first"), F.first("bands").alias("bands"))
    # numbered in the order of their first documents, so that a component's smallest class has its smallest doc_id
    order = ["first", *identity]
    classes = checkpointed(classes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("class_id", F.monotonically_increasing_id()))
    hubs = checkpointed(_hubs(classes))
    members = hubs.select(F.col("member").alias("class_id")).union(hubs.select("hub")).distinct()
    members = staged(classes.join(members, "class_id").select("class_id", F.col("first.doc_id").alias("doc_id"), "set_a", "set_b"), "members")
    # texts are looked up where they are: only the members' sets are shuffled
    found = marked(texts, "member", F.col("doc_id").cast("long"), members.select("doc_id")).where("member")
    sets = _sets(found.select("doc_id", "text"), width).dropDuplicates(["doc_id", "set_a", "set_b"])
    sets = checkpointed(sets.join(members, ["doc_id", "set_a", "set_b"]).select("class_id", "shingles"))
    differences = checkpointed(_differences(hubs, sets, percent))
    links = differences.where("linked").select(F.col("hub").alias("a"), F.col("member").alias("b"))
    # kept first, so that no task needs a Python worker for these and another for the components
    strays = checkpointed(_stray_links(differences, percent))
    grouped = checkpointed(connected_components(links.union(strays)))
    heads = classes.select(F.col("class_id").alias("component"), F.col("first").alias("head"))
    heads = staged(heads.join(grouped.select("component").distinct(), "component"), "heads")
    grouped = grouped.join(heads, "component").select(F.col("node").alias("class_id"), "head")
    named = classes.join(grouped, "class_id", "left").select(*identity, F.coalesce("head", "first").alias("head"))
    this = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "text_hash")
    return prints.drop("bands").join(named, identity, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("head.doc_id", "doc_id")).alias("component_id"),
        (F.col("doc_id").isNull() | F.coalesce(this == F.col("head"), F.lit(True))).alias("kept"), "text_hash")


def _identity(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a whole set."""
    return (int(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D))).view(np.int64)),
            int(np.add.reduce(mix(shingles + np.uint64(0x14057B7EF767814F))).view(np.int64)))


def _fingerprints(texts: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """n_shingles, the set's identity (an empty set's is the document's own) and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                shingles = shingle_set(text.as_py(), width)
                if len(shingles):
                    found.append((len(shingles), *_identity(shingles), band_keys(signature(shingles, bands * rows), bands)))
                else:
                    found.append((0, doc or 0, 0, None))
            n, a, b, keys = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["text_hash"], pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                 pa.array(b, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands"])

    return texts.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>")


def _hubs(classes: DataFrame) -> DataFrame:
    """(hub, member) for every class that shares a band key with another."""
    keyed = classes.select("class_id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    keyed = checkpointed(keyed.join(shared, "key"))
    weight = keyed.groupBy("class_id").agg(F.sum("n").alias("weight"))
    rank = F.struct("weight", (-F.col("class_id")).alias("low"))
    hub = keyed.join(weight, "class_id").groupBy("key").agg((-F.max(rank)["low"]).alias("hub"))
    return keyed.join(hub, "key").where("hub <> class_id").select("hub", F.col("class_id").alias("member")).distinct()


def _sets(texts: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingle_set(text.as_py(), width) for text in part["text"]]
                ids = [_identity(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array([a for a, _ in ids], pa.int64()),
                     pa.array([b for _, b in ids], pa.int64()), _lists([s.view(np.int64) for s in sets])],
                    ["doc_id", "set_a", "set_b", "shingles"])

    return texts.mapInArrow(run, "doc_id long, set_a long, set_b long, shingles array<long>")


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _differences(hubs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per (hub, member): sizes, the symmetric difference of the sets, and whether the two are linked."""
    pairs = hubs.join(sets.select(F.col("class_id").alias("member"), F.col("shingles").alias("own")), "member")
    pairs = pairs.join(sets.select(F.col("class_id").alias("hub"), F.col("shingles").alias("centre")), "hub")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own = [x.values.to_numpy() for x in part["own"]]
                centre = [x.values.to_numpy() for x in part["centre"]]
                apart = [np.setxor1d(x, y, assume_unique=True) for x, y in zip(own, centre)]
                n, m, d = (np.array([len(x) for x in each], np.int64) for each in (own, centre, apart))
                yield pa.RecordBatch.from_arrays(
                    [part["hub"], part["member"], pa.array(n), _lists(apart), pa.array(linked(n + m, d, percent))],
                    ["hub", "member", "size", "apart", "linked"])

    return pairs.select("hub", "member", "own", "centre").mapInArrow(
        run, "hub long, member long, size long, apart array<long>, linked boolean")


def linked(sizes: np.ndarray, apart: np.ndarray, percent: int) -> np.ndarray:
    """100 * |intersection| >= percent * |union|, from the sum of two sets' sizes and their difference."""
    return 100 * (sizes - apart) >= percent * (sizes + apart)


def _stray_links(differences: DataFrame, percent: int) -> DataFrame:
    """Links of members that aren't linked to their hub, a spanning part of them for each block."""

    def run(table: pa.Table) -> pa.Table:
        found = _links_within(
            table["member"].to_numpy(), table["size"].to_numpy(), table["linked"].to_numpy(), table["asks"].to_numpy(),
            [x.values.to_numpy() for x in table["apart"]], percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return _dealt(differences).groupBy("hub", "block", "asking").applyInArrow(run, "a long, b long")


def _dealt(differences: DataFrame) -> DataFrame:
    """Deals a group's rows to tasks in which every stray meets every member, in the way that sends fewer rows.

    Either each two blocks of the group meet, or the strays alone go to every block.
    """
    def blocks(rows: Column, elements: Column) -> Column:
        return F.ceil(F.greatest(rows / BLOCK_ROWS, elements / BLOCK_ELEMENTS, F.lit(1))).cast("int")

    stray, elements = ~F.col("linked"), F.size("apart")
    groups = differences.groupBy("hub").agg(
        F.count("*").alias("n"), blocks(F.count("*"), F.sum(elements)).alias("blocks"), F.count_if(stray).alias("strays"),
        blocks(F.count_if(stray), F.sum(F.when(stray, elements).otherwise(0))).alias("stray_blocks"))
    groups = groups.where("strays > 0 and n > 1").withColumn("paired", F.expr("n * (blocks - 1) <= n * stray_blocks + strays * blocks"))
    own = "cast(pmod(xxhash64(member), {0}) as int)"
    rows = differences.join(groups, "hub").withColumn("own", F.expr(own.format("blocks")))
    # (asks, block, asking) of each task that a row goes to
    pairs = F.expr("""transform(if(blocks = 1, array(0), array_remove(sequence(0, blocks - 1), own)),
        other -> struct(not linked as asks, least(own, other) as block, greatest(own, other) as asking))""")
    member = F.expr("transform(sequence(0, stray_blocks - 1), k -> struct(false as asks, own as block, k as asking))")
    asking = F.expr(f"transform(sequence(0, blocks - 1), k -> struct(true as asks, k as block, {own.format('stray_blocks')} as asking))")
    tasks = F.when(F.col("paired"), pairs).when(stray, F.concat(member, asking)).otherwise(member)
    return rows.select("hub", "member", "size", "apart", "linked", F.inline(tasks))


def _links_within(member: np.ndarray, size: np.ndarray, near: np.ndarray, asks: np.ndarray, apart: list[np.ndarray],
                  percent: int) -> list[tuple[int, int]]:
    """Links that join what isn't joined yet, between the strays that ask and all rows of a task."""
    lengths = np.array([len(x) for x in apart], np.int64)
    elements = np.concatenate(apart)
    owners = np.repeat(np.arange(len(apart)), lengths)
    order = np.argsort(elements, kind="stable")
    elements, owners = elements[order], owners[order]
    label = np.where(near, -1, np.arange(len(apart)))  # those near the hub are joined already
    found = []
    for x in np.flatnonzero(asks):
        low = np.searchsorted(elements, apart[x], "left")
        count = np.searchsorted(elements, apart[x], "right") - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        shared = np.bincount(owners[at], minlength=len(apart))
        hit = linked(size + size[x], lengths + lengths[x] - 2 * shared, percent)
        hit &= label != label[x]
        for group in np.unique(label[hit]):
            found.append((int(member[x]), int(member[np.flatnonzero(hit & (label == group))[0]])))
        label[np.isin(label, label[hit])] = label[x]
    return found
