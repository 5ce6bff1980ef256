"""A minimal perfect hash function over 64-bit keys, using the hash-and-displace algorithm.

Keys are hashed into buckets with an average size of two. Each bucket stores one *pilot*: the index of the first hash
function that maps all its keys to free slots or, for a single key, the slot itself. The ``n`` keys map
to exactly the slots ``0..n-1`` (Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress", 2009).
"""

from __future__ import annotations

from itertools import count

import numpy as np

from courtline.llm.arrays import runs
from courtline.llm.hashing import mix

PILOT_DTYPE = np.dtype("<i4")
_KEYS_PER_BUCKET = 2
_BUCKET_SEED, _SLOT_SEED = 1, 2


def count_buckets(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket index, which selects its pilot."""
    return (mix(keys, _BUCKET_SEED) % np.uint64(count_buckets(n_keys))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Keys outside the original key set get an arbitrary slot."""
    displaced = (
        mix(mix(keys, _SLOT_SEED) + pilots.astype(np.uint64)) % np.uint64(n_keys)
    ).astype(np.int64)
    return np.where(pilots < 0, ~pilots, displaced)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct keys, largest buckets first. The search is vectorized over buckets of equal size."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("keys must be distinct")
    buckets = compute_buckets(keys, len(keys))
    order = np.argsort(buckets)
    keys, buckets = keys[order], buckets[order]
    starts, sizes = runs(buckets)
    pilots = np.zeros(count_buckets(len(keys)), PILOT_DTYPE)
    is_occupied = np.zeros(len(keys), bool)
    for size in np.unique(sizes[sizes > 1])[::-1]:
        pending_starts = starts[sizes == size]
        candidate_pilots = count()
        while len(pending_starts):
            pilot = np.array([next(candidate_pilots)])
            slots = compute_slots(
                keys[pending_starts[:, None] + np.arange(size)], pilot, len(keys)
            )
            eligible = np.flatnonzero(~is_occupied[slots].any(axis=1))
            is_first_occurrence = np.zeros((len(eligible), size), bool)
            is_first_occurrence.flat[
                np.unique(slots[eligible], return_index=True)[1]
            ] = True
            assigned = eligible[is_first_occurrence.all(axis=1)]
            pilots[buckets[pending_starts[assigned]]], is_occupied[slots[assigned]] = (
                pilot,
                True,
            )
            pending_starts = np.delete(pending_starts, assigned)
    pilots[buckets[starts[sizes == 1]]] = ~np.flatnonzero(~is_occupied)
    return pilots
