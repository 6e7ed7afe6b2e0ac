"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

The n keys are hashed into n / 2 buckets. Each bucket has a pilot: a value that maps its keys to slots without
collisions. Computing a key's slot takes one pilot lookup, and every slot from 0 to n - 1 holds exactly one key.
"""

import itertools

import numpy as np

from purchase_cadence.llm.arrays import bounds, mix64

KEYS_PER_BUCKET = 2
PILOT_TYPE = np.dtype("<i4")
BUCKET_SEED, SLOT_SEED = 1, 2


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for `n_keys` keys."""
    return n_keys // KEYS_PER_BUCKET + 1


def hash_to_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket index, which selects its pilot."""
    return (mix64(keys, BUCKET_SEED) % np.uint64(bucket_count(n_keys))).astype(np.int64)


def hash_to_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. A negative pilot directly encodes a singleton bucket's slot."""
    hashed_slots = mix64(mix64(keys, SLOT_SEED) ^ mix64(pilots)) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct 64-bit keys. Large buckets are placed first, while most slots are free."""
    n_keys = len(keys)
    if (np.diff(np.sort(keys)) == 0).any():
        raise ValueError("A perfect hash function needs distinct keys.")
    buckets = hash_to_buckets(keys, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    sorted_keys = keys[np.lexsort([keys, buckets])]
    offsets = bounds(sizes)
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    is_free = np.ones(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in itertools.count():
            if not len(pending):
                break
            slots = hash_to_slots(
                sorted_keys[offsets[pending, None] + np.arange(size)],
                np.array([pilot]),
                n_keys,
            )
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            is_placed = (is_free[slots] & is_first_occurrence.reshape(slots.shape)).all(
                axis=1
            )
            pilots[pending[is_placed]], is_free[slots[is_placed]] = pilot, False
            pending = pending[~is_placed]
    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
