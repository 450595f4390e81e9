"""Hashed word shingles of a text, computed with numpy.

Words are runs of characters other than space and the ASCII controls 9-13, with A-Z lower-cased.
A text's shingles are its distinct runs of `width` consecutive words; a shorter text is one shingle
of all its words, and a text without words has none.  Each shingle is held as a 64-bit hash.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CHUNK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_POWER = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_CHUNK, _BASE)]), dtype=np.uint64)
_BACK = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_CHUNK, _INVERSE)]), dtype=np.uint64)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    return placed_words(text.encode("utf-8", "surrogatepass"))[0]


def placed_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of UTF-8 text, and the byte where it starts; work arrays hold one piece at a time."""
    data = data.lower()
    found, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + _CHUNK, len(data))
        if end < len(data):  # cut behind the last white space, so that no word is split
            cut = max(data.rfind(bytes([c]), at, end) for c in (9, 10, 11, 12, 13, 32))
            if cut < 0:
                end = _end_of_word(data, end)
            else:
                end = cut + 1
        hashes, starts = _hash_piece(np.frombuffer(data, np.uint8, end - at, at))
        found.append(hashes)
        places.append(starts + at)
        at = end
    return np.concatenate(found), np.concatenate(places)


def _end_of_word(data: bytes, at: int) -> int:
    stops = [p for c in (9, 10, 11, 12, 13, 32) if (p := data.find(bytes([c]), at)) >= 0]
    return min(stops, default=len(data))


def _hash_piece(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A word's hash is a polynomial over its bytes, taken from running sums over the whole piece."""
    space = np.concatenate([[True], _SPACE[piece], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, back = _POWER, _BACK
    if len(piece) > _CHUNK:  # a single word longer than a chunk
        power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(piece), _BASE)]), dtype=np.uint64)
        back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(piece), _INVERSE)]), dtype=np.uint64)
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(_BYTE[piece] * power[: len(piece)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts]), starts


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text (none for null)."""
    words = word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(words):
        return words
    span = min(width, len(words))
    joined = np.full(len(words) - span + 1, np.uint64(span))
    for k in range(span):
        joined = joined * _STEP + words[k : len(words) - span + 1 + k]
    return np.unique(mix(joined))
