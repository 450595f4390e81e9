"""SuperMinHash signatures.

Each element spreads one random permutation of the slots over ranks 0, 1, 2, ...: at rank j it offers
`j + u` (u uniform in [0, 1)) to the j-th slot of its permutation, and every slot keeps its smallest
offer.  Slots are thus negatively correlated, which lowers the estimate's variance against
independent hash functions.  Once every slot holds an offer from rank j or before, later ranks cannot
win and the computation stops; for a set much larger than the signature that is after the first rank.
"""

from __future__ import annotations

import numpy as np

from caseflow.llm.shingles import mix

_SEEDS = mix(np.arange(1, 1 << 17, dtype=np.uint64))
_FRACTION_BITS = 40
_BLOCK = 1 << 14


def signature(elements: np.ndarray, slots: int) -> np.ndarray:
    """The signature of a non-empty set of 64-bit hashes: rank in the high bits, fraction in the low 40."""
    best = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
    blocks = [elements[at : at + _BLOCK] for at in range(0, len(elements), _BLOCK)]
    for block in blocks:
        _offer(best, block, 0, _draw(block, 0) % np.uint64(slots))
    if int(best.max() >> np.uint64(_FRACTION_BITS)) == 0:
        return best
    for block in blocks:  # replays rank 0 to set up the permutations; its offers are already in
        order = np.tile(np.arange(slots, dtype=np.uint16), (len(block), 1))
        rows = np.arange(len(block))
        for rank in range(slots):
            if int(best.max() >> np.uint64(_FRACTION_BITS)) < rank:
                break
            pick = rank + (_draw(block, rank) % np.uint64(slots - rank)).astype(np.int64)
            slot = order[rows, pick]
            order[rows, pick] = order[:, rank]
            if rank:
                _offer(best, block, rank, slot)
    return best


def _draw(elements: np.ndarray, rank: int) -> np.ndarray:
    return mix(elements + _SEEDS[2 * rank])


def _offer(best: np.ndarray, elements: np.ndarray, rank: int, slot: np.ndarray) -> None:
    fraction = mix(elements ^ _SEEDS[2 * rank + 1]) >> np.uint64(64 - _FRACTION_BITS)
    np.minimum.at(best, slot.astype(np.intp), fraction | np.uint64(rank << _FRACTION_BITS))


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of consecutive slots, different between bands, as signed 64-bit integers."""
    keys = _SEEDS[:bands]
    for column in values.reshape(bands, -1).T:
        keys = mix(keys ^ column) + _SEEDS[0]
    return keys.view(np.int64)
