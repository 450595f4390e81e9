"""Byte-level BPE by replaying merges over the distinct words of a share of the corpus.

Each task splits its texts into words and keeps the distinct ones it hasn't met before as one long row of
byte tokens.  An index from rank to positions says where each merge applies; merges are taken in rank
order, each at all its positions at once, and only the neighbours of a merged pair are looked up anew.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space before a character that isn't white space always begins a word, so what lies between is split once.
_CUT = re.compile(r" (?=\S)")

# Texts are taken together until they hold so many characters; a longer text is taken alone.
SHARE_CHARS = 1 << 21
# Distinct words whose tokens a worker remembers between shares.
KNOWN_WORDS = 100_000
_NONE = np.iinfo(np.int32).max


class Vocabulary:
    """Token ids, which are also merge ranks, and what each token spells."""

    def __init__(self, ranks: bytes) -> None:
        """`ranks` is the content of a rank file: a base64 token and its id on each line."""
        spelled = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes = np.array([spelled[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            (spelled[token[:k]], spelled[token[k:]]): rank
            for token, rank in spelled.items() for k in range(1, len(token))
            if token[:k] in spelled and token[k:] in spelled
        }
        keys = np.array([(a << 32) | b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pairs = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.array(list(pairs.values()), np.int32)[order], np.int32(_NONE))
        size = max(spelled.values()) + 1
        # tokens that can go on to merge at a rank below their own
        self.early = np.zeros(size, bool)
        for (a, b), rank in pairs.items():
            self.early[[x for x in (a, b) if x > rank]] = True
        spelling = [b""] * size
        for token, rank in spelled.items():
            spelling[rank] = token
        self.lengths = np.array([len(x) for x in spelling], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(spelling), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__  # a new word gets the next number
        self.word_ids, self.word_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NONE)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's token ids."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        known, first = self.known, len(self.known)
        places = []
        for text in texts:
            head, *rest = _CUT.split(text)
            # a head stands alone, the rest had a space before them
            places.append(np.fromiter(map(known.__getitem__, [(head,), *rest]), np.int64, len(rest) + 1))
        if len(known) > first:
            new = [c[0] if isinstance(c, tuple) else f" {c}" for c in islice(known, first, None)]
            split = regex.compile(PATTERN)
            words = [split.findall(chunk) for chunk in new]
            distinct: defaultdict[str, int] = defaultdict()
            distinct.default_factory = distinct.__len__
            at = np.array([distinct[w] for each in words for w in each], np.int64)
            ids, ends = replay_merges(self, [w.encode("utf-8", "replace") for w in distinct])
            size = np.diff(ends, prepend=0)
            last = np.cumsum([len(each) for each in words])
            self.word_ends = np.concatenate([self.word_ends, np.append(0, np.cumsum(size[at]))[last] + len(self.word_ids)])
            self.word_ids = np.concatenate([self.word_ids, _gather(ids, (ends - size)[at], size[at])])
        return [_gather(self.word_ids, self.word_ends[p], self.word_ends[p + 1] - self.word_ends[p]) for p in places]

    def decode(self, ids: np.ndarray) -> bytes:
        return _gather(self.spelling, self.starts[ids], self.lengths[ids]).tobytes()


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of `values` that begin at `starts`, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _distinct(positions: np.ndarray) -> np.ndarray:
    """In order, each once."""
    positions = np.sort(positions)
    return positions[_changes(positions)]


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


def replay_merges(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and where each word ends."""
    token = vocabulary.bytes[np.frombuffer(b"".join(words), np.uint8)]
    size = len(token)
    lengths = np.array([len(w) for w in words], np.int64)
    word = np.repeat(np.arange(len(words)), lengths)
    after, before = np.arange(1, size + 1), np.arange(-1, size - 1)  # neighbours; `size` and -1 are no word's
    ends = np.cumsum(lengths)
    after[ends - 1], before[ends - lengths] = size, -1
    rank = np.full(size + 1, _NONE, np.int32)  # of the pair that begins here
    alive = np.ones(size, bool)
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def look_up(at: np.ndarray) -> None:
        paired = at[after[at] < size]
        rank[at] = _NONE
        found = vocabulary.pair_ranks(token[paired], token[after[paired]])
        rank[paired] = found
        order = np.argsort(found, kind="stable")
        found, paired = found[order], paired[order]
        cuts = np.flatnonzero(_changes(found)).tolist()
        for r, start, end in zip(found[cuts].tolist(), cuts, [*cuts[1:], len(found)]):
            if r != _NONE:
                if r not in index:
                    index[r] = []
                    heapq.heappush(queue, r)
                index[r].append(paired[start:end])

    if size:
        look_up(np.arange(size))
    while queue:
        merged = heapq.heappop(queue)
        at = _distinct(np.concatenate(index.pop(merged)))
        at = at[rank[at] == merged]
        if not len(at):
            continue
        if vocabulary.early[merged]:  # what it makes may merge before its next occurrence in the word
            first = _changes(word[at])
        elif not (touching := at[1:] == after[at[:-1]]).any():
            first = np.ones(len(at), bool)
        else:  # of overlapping pairs, every other one from the left
            run = np.flatnonzero(np.append(True, ~touching))
            first = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0
        if not first.all():
            index[merged] = [at[~first]]
            heapq.heappush(queue, merged)
        at = at[first]
        gone = after[at]
        token[at], alive[gone], rank[gone] = merged, False, _NONE
        after[at] = after[gone]
        inner = after[at] < size
        before[after[at][inner]] = at[inner]
        left = before[at]
        look_up(_distinct(np.concatenate([at, left[left >= 0]])))
    return token[alive], np.cumsum(np.bincount(word[alive], minlength=len(words)))


_LOADED: dict[bytes, Vocabulary] = {}  # of this worker


def _vocabulary(ranks: bytes) -> Vocabulary:
    key = hashlib.sha256(ranks).digest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Vocabulary(ranks)
    return _LOADED[key]


def _shares(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most `limit` in total, or one row."""
    start = total = 0
    for k, size in enumerate(sizes):
        if k > start and total + size > limit:
            yield start, k
            start, total = k, 0
        total += size
    if sizes:
        yield start, len(sizes)


def encode(documents: DataFrame, ranks: bytes, column: str = "text", decoded: bool = False) -> DataFrame:
    """The documents with `token_ids` in place of their text, and of any column of that name.

    `ranks` is a rank file's content, some megabytes at most, which is broadcast.  Null and empty texts have no
    tokens.  Special tokens are ordinary text.  `decoded` adds the bytes that the ids spell, to check a round trip
    without sending the tokens to a second task.
    """

    def convert(vocabulary: Vocabulary, texts: pa.Array) -> Iterator[list[pa.Array]]:
        for start, end in _shares(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), SHARE_CHARS):
            ids = vocabulary.encode([t or "" for t in texts[start:end].to_pylist()])
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            made = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))]
            yield [*made, pa.array(map(vocabulary.decode, ids), pa.binary())] if decoded else made

    return _add(documents, ranks, column, {"token_ids": "array<int>"} | ({"decoded": "binary"} if decoded else {}), convert)


def decode(encoded: DataFrame, ranks: bytes, column: str = "token_ids") -> DataFrame:
    """The rows with `decoded` added: the bytes that the ids spell, empty for null."""

    def convert(vocabulary: Vocabulary, rows: pa.Array) -> Iterator[list[pa.Array]]:
        for start, end in _shares(pc.fill_null(pc.list_value_length(rows), 0).to_pylist(), SHARE_CHARS):
            ids = (x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32) for x in rows[start:end])
            yield [pa.array(map(vocabulary.decode, ids), pa.binary())]

    return _add(encoded, ranks, column, {"decoded": "binary"}, convert)


def _add(frame: DataFrame, ranks: bytes, column: str, added: dict[str, str], convert) -> DataFrame:
    shared = frame.sparkSession.sparkContext.broadcast(ranks)
    replaced = {*added, *([column] if "token_ids" in added else [])}
    kept = [c for c in frame.columns if c not in replaced]
    source = frame.select(*dict.fromkeys([*kept, column]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            at = 0
            for made in convert(vocabulary, batch[column]):
                part = batch.slice(at, len(made[0]))
                at += len(part)
                yield pa.RecordBatch.from_arrays([*part.select(kept).columns, *made], [*kept, *added])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in frame.select(*kept).schema]
    return source.mapInArrow(run, ", ".join([*fields, *(f"{name} {kind}" for name, kind in added.items())]))
