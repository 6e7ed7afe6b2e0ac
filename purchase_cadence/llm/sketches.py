"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

Two sketches match in a coordinate with probability equal to the Jaccard similarity of their sets, and the number
of matches is concentrated like that of independent MinHashes. However, a sketch of width t costs n + t log t hashes
for n elements instead of n * t, and every coordinate is filled even for very small sets.
"""

import math

import numpy as np

from purchase_cadence.llm.arrays import mix64, row_indices

EMPTY_BIN = np.iinfo(np.uint64).max
HALF_WORD_BITS = np.uint64(32)


def compute_similarity_sketches(
    elements: np.ndarray, set_sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of `width` coordinates per set of 64-bit `elements`. Only empty sets get `EMPTY_BIN` values.

    Each round hashes every element to a bin, and each bin keeps the minimum from the first round that fills it. After
    `width` rounds, round `width + i` assigns all elements to bin `i`. A set is skipped once all its bins are filled.
    """
    sketches = np.full((len(set_sizes), width), EMPTY_BIN)
    active_sets = np.flatnonzero(set_sizes)
    row_offsets = row_indices(set_sizes) * width
    for round_index in range(2 * width):
        if not len(active_sets):
            break
        hashes = mix64(elements, round_index)
        bins = (
            ((hashes >> HALF_WORD_BITS) * np.uint64(width) >> HALF_WORD_BITS).astype(
                np.int64
            )
            if round_index < width
            else round_index - width
        )
        np.minimum.at(
            sketches.reshape(-1),
            row_offsets + bins,
            np.uint64(round_index) << HALF_WORD_BITS | hashes & np.uint64(2**32 - 1),
        )
        has_empty_bins = (sketches[active_sets] == EMPTY_BIN).any(axis=1)
        if not has_empty_bins.all():
            active_mask = np.repeat(has_empty_bins, set_sizes[active_sets])
            elements = elements[active_mask]
            row_offsets = row_offsets[active_mask]
            active_sets = active_sets[has_empty_bins]
    return sketches


def compute_band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of `rows_per_band` coordinates to a signed 64-bit key, using a different seed per band."""
    keys = np.arange(sketches.shape[1] // rows_per_band)
    for row in range(rows_per_band):
        keys = mix64(keys) ^ sketches[:, row::rows_per_band]
    return mix64(keys).view(np.int64)


def trials_needed(hit_probability: float, max_miss_probability: float) -> int:
    """Return the number of independent trials needed to bound the chance that all fail by `max_miss_probability`."""
    return (
        1
        if hit_probability >= 1
        else math.ceil(math.log(max_miss_probability) / math.log1p(-hit_probability))
    )
