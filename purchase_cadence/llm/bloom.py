"""A size-bounded Bloom filter, built with Spark from a column of hashes and probed with NumPy inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.llm.arrays import mix64
from purchase_cadence.llm.corpus import Columns, map_partitions

BITS_PER_KEY, PROBES = 32, 8
# From 256 KiB to 32 MiB. Exceeding capacity raises the false positive rate but never causes false negatives.
LEAST_BITS_LOG, MOST_BITS_LOG = 21, 28


def build_bloom_filter(keys_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter from a single-column DataFrame of 64-bit hashes and return it as a byte array."""
    n_bits = 2 ** min(
        max((keys_df.count() * BITS_PER_KEY).bit_length(), LEAST_BITS_LOG),
        MOST_BITS_LOG,
    )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            positions = np.concatenate(
                [
                    _bit_positions(batch[0].to_numpy(), probe, n_bits)
                    for probe in range(PROBES)
                ]
            )
            yield {"word": positions >> 6, "bits": 1 << (positions & 63)}

    masks = (
        map_partitions(keys_df, set_bits, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, "<i8")
    words[masks[0].to_numpy()] = masks[1].to_numpy()
    return words.view(np.uint8)


def probe_bloom_filter(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the signed 64-bit `keys` that may be in the filter."""
    candidates = np.flatnonzero(_is_bit_set(bloom, keys, 0))
    for probe in range(1, PROBES):
        candidates = candidates[_is_bit_set(bloom, keys[candidates], probe)]
    return candidates


def _is_bit_set(bloom: np.ndarray, keys: np.ndarray, probe: int) -> np.ndarray:
    positions = _bit_positions(keys, probe, 8 * len(bloom))
    return (bloom.take(positions >> 3) >> (positions.astype(np.uint8) & 7) & 1).view(
        bool
    )


def _bit_positions(keys: np.ndarray, probe: int, n_bits: int) -> np.ndarray:
    return (mix64(keys, probe).view(np.int64) if probe else keys) & (n_bits - 1)
