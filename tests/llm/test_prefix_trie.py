import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caseflow.llm import prefix_trie

# Turns and conversations here are made up for the tests.
TURNS = "conv_id long, turn long, role string, text string, n_convs string"


def trie_by_hand(conversations):
    """Every beginning of every conversation, with its members."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        yield path
        for child in children[path]:
            yield from below(child)

    out = set()
    for path, convs in members.items():
        tree = list(below(path))
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        out.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]),
                 sum(not children[p] for p in tree), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in tree if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(trie):
    digest = F.coalesce("digest", F.sha2(F.lit(""), 256))
    nodes = trie.nodes.join(prefix_trie.ends_digests(trie.ends), prefix_trie.NODE, "left")
    rows = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", digest).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def made_up(seed, count, longest):
    draw = random.Random(seed)
    return {c * 3: [(draw.choice("ua"), draw.choice(("", "é", "abc"))) for _ in range(draw.randint(0, longest))] for c in range(count)}


@pytest.fixture()
def frames(spark):
    def make(conversations):
        rows = [(c, t, *turn, "x") for c, turns in conversations.items() for t, turn in enumerate(turns)]
        random.Random(3).shuffle(rows)
        return spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long")

    return make


@pytest.mark.parametrize("stretch, rows", [(256, 4096), (2, 7), (3, 1)])
def test_nodes_match_a_trie_made_by_hand(frames, monkeypatch, stretch, rows):
    monkeypatch.setattr(prefix_trie, "STRETCH_TURNS", stretch)
    monkeypatch.setattr(prefix_trie, "SLICE_ROWS", rows)
    conversations = made_up(1, 120, 7)
    conversations |= {1000 + c: [("u", "common"), ("a", "answer")] for c in range(80)}  # one conversation held by many
    assert found(prefix_trie.prefix_trie(*frames(conversations))) == trie_by_hand(conversations)


def test_a_conversation_longer_than_a_stretch(frames):
    long = [("u", str(t)) for t in range(700)]
    conversations = {1: long, 2: long[:512], 3: long[:513], 4: long[:256], 5: long[:600] + [("a", "other")]}
    assert found(prefix_trie.prefix_trie(*frames(conversations))) == trie_by_hand(conversations)


def test_null_values_repeated_turns_and_an_empty_table(spark):
    rows = [(1, None, "u", None, "x"), (1, 0, None, "b", "x"), (1, 0, None, "b", "x"), (2, 5, "u", "", "x"), (None, 1, "u", "c", "x")]
    want = {1: [("u", ""), ("", "b"), ("", "b")], 2: [("u", "")]}
    frame = spark.createDataFrame(rows, TURNS)
    assert found(prefix_trie.prefix_trie(frame)) == trie_by_hand(want)
    assert prefix_trie.prefix_trie(frame.limit(0)).nodes.count() == 0
    assert prefix_trie.prefix_trie(frame.limit(0), frame.select("conv_id")).nodes.first()["n_convs"] == 2
