"""SuperMinHash signatures (Ertl, 2017) for many sets at once.

Every element owns one pseudo-random permutation of the signature's slots.
In round ``j`` it offers ``j`` plus a fresh fraction to the slot at place
``j`` of its permutation, so its values over the slots are correlated ranks
instead of independent draws; that lowers the variance of the estimated
similarity.  A slot keeps the least offer.  Offers only grow with the round,
so a set stops once all its slots hold less than the next round's number:
after one or two rounds for long texts.
"""

from __future__ import annotations

import numpy as np

from botwatch.llm.hashing import mix

_FRACTION_BITS = 52


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` 64-bit values per set; equal values at a slot mean a shared least element.

    The share of equal slots of two signatures estimates the Jaccard
    similarity of their sets.  An empty set keeps the greatest value everywhere.
    """
    best = np.full(len(sets) * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    sizes = np.fromiter((len(s) for s in sets), dtype=np.int64, count=len(sets))
    seeds = np.concatenate(sets) if len(sets) else np.zeros(0, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    places: np.ndarray | None = None
    for j in range(slots):
        if not len(seeds):
            break
        draw = mix(seeds + np.uint64((j + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        pick = j + ((draw & np.uint64(0xFFF)) * np.uint64(slots - j) >> np.uint64(12)).astype(np.int64)
        if places is None:
            slot = pick
        else:
            rows = np.arange(len(seeds))
            slot = places[rows, pick].astype(np.int64)
            places[rows, pick] = places[:, j]
        offer = (draw >> np.uint64(64 - _FRACTION_BITS)) | np.uint64(j << _FRACTION_BITS)
        np.minimum.at(best, owner * slots + slot, offer)
        worst = best.reshape(-1, slots).max(axis=1)
        going = (worst >= np.uint64((j + 1) << _FRACTION_BITS))[owner]
        if places is None:
            seeds, owner, pick = seeds[going], owner[going], pick[going]
            places = np.tile(np.arange(slots, dtype=np.uint16), (len(seeds), 1))
            places[np.arange(len(seeds)), pick] = 0
        elif not going.all():
            seeds, owner, places = seeds[going], owner[going], places[going]
    return best.reshape(-1, slots)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A hash of every ``rows`` neighbouring slots, different for every band."""
    bands = signature.reshape(len(signature), -1, rows)
    keys = np.zeros(bands.shape[:2], dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys ^ bands[:, :, k])
    return keys
