"""NumPy and Arrow helpers for use inside tasks.

Many rows' values are held as one flat array plus the `lengths` of the rows, so that no code loops over tokens.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers. For each seed this is a bijection, so distinct values stay distinct."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * GOLDEN_GAMMA % 2**64
    )
    for shift, multiplier in ((30, FIRST_MULTIPLIER), (27, SECOND_MULTIPLIER)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """For each value, the number of its row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions `start, start + 1, ...` of every span, one span after the other."""
    ends = bounds(lengths)
    return np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each row, in 64 bits; 0 for an empty one."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, bounds(lengths)[:-1][filled], dtype=sums.dtype
    )
    return sums


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(ordered), bool)
    starts[1:] = ordered[1:] != ordered[:-1]
    return starts


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that weigh at most `limit` plus their last row."""
    cuts = np.flatnonzero(run_start_mask(bounds(weights)[:-1] // limit)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(weights)]))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The rows as an array column."""
    return pa.ListArray.from_arrays(pa.array(bounds(lengths), pa.int32()), values)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """The rows as a binary column of their values' bytes."""
    offsets = pa.array(bounds(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary_array(
    blobs: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and the lengths of a text or binary column without nulls."""
    blobs = blobs.cast(pa.large_binary())
    _, offsets, content = blobs.buffers()
    ends = np.frombuffer(offsets, np.int64, len(blobs) + 1, blobs.offset * 8)
    values = np.frombuffer(content or b"", np.uint8)[ends[0] : ends[-1]].view(dtype)
    return values, np.diff(ends) // values.itemsize


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Given the smallest node connected to each node, the same after adding the links `left`-`right`."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((jumped := roots[roots]) != roots).any():
            roots = jumped
    return roots
