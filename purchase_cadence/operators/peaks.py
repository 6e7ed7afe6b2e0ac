"""Peak detection on each group's density curve, to identify typical purchase intervals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.kernels import apply_to_rows, apply_to_batches
from purchase_cadence.operators.density import (
    CURVE_INPUTS,
    REPORT_GRID_SIZE,
    choose_bandwidth,
    compute_grid_densities,
    grid_position,
    is_constant,
    merged_curves,
    with_grid,
)
from purchase_cadence.operators.distribution import Distribution

# Heights are normalised by the curve maximum and rounded, so floating-point summation order cannot break ties.
COMPARISON_DECIMALS = 12
GRID_PEAKS_SCHEMA = "array<struct<grid_idx: bigint, density: double, prominence: double, curve_top: double>>"
POINTS_PER_BATCH = 2**19

GridPeak = tuple[int, float, float, float]


def with_peaks(
    distribution: Distribution,
    *,
    grid_size: int = REPORT_GRID_SIZE,
    bandwidth: Column | float | None = None,
    min_bandwidth: float | None = None,
    min_prominence: Column | float | None = None,
) -> Distribution:
    """Find the peaks of each group's density on a grid, in ascending order of position.

    Adds `peaks`, an array of `grid_idx`, `peak_days`, `density`, `prominence` and `curve_top` (the
    curve's maximum); `kde_peaks`, their positions; and `n_kde_peaks`. Peaks less prominent than
    `min_prominence`, in density units, are dropped. A constant group always has one peak, at its value.
    For the two bandwidth options see `choose_bandwidth`.
    """

    def find_blockwise_peaks(split_distribution: Distribution) -> DataFrame:
        return merged_curves(split_distribution).select(
            *split_distribution.keys,
            apply_to_rows(curve_peaks, GRID_PEAKS_SCHEMA, "curve"),
        )

    from_histogram = apply_to_batches(
        histogram_peaks, GRID_PEAKS_SCHEMA, "values", "counts", *CURVE_INPUTS
    )
    threshold = F.lit(min_prominence).cast("double")
    prominent_peaks = F.filter(
        "peaks", lambda peak: threshold.isNull() | (peak["prominence"] >= threshold)
    )
    peaks_with_days = F.transform(
        prominent_peaks,
        lambda peak: peak.withField("peak_days", grid_position(peak["grid_idx"])),
    )
    constant_group_peaks = F.expr(
        "array(struct(0L AS grid_idx, 1D AS density, 1D AS prominence, 1D AS curve_top, shortest AS peak_days))"
    )
    return (
        with_grid(distribution, choose_bandwidth(bandwidth, min_bandwidth), grid_size)
        .derive("peaks", from_histogram, find_blockwise_peaks)
        .with_columns(
            {
                "peaks": F.when(is_constant(), constant_group_peaks).otherwise(
                    peaks_with_days
                )
            }
        )
        .with_columns(
            {
                "n_kde_peaks": F.size("peaks").cast("long"),
                "kde_peaks": F.col("peaks.peak_days"),
            }
        )
    )


def explode_peaks(distribution: Distribution) -> DataFrame:
    """Return one row per peak found by `with_peaks`, with a zero-based `peak_no`."""
    return (
        distribution.select(F.posexplode_outer("peaks").alias("peak_no", "_peak"))
        .where(F.col("peak_no").isNotNull())
        .select(*distribution.group_cols, F.col("peak_no").cast("long"), "_peak.*")
    )


def histogram_peaks(
    values: pa.Array, counts: pa.Array, *curve_inputs: pa.Array
) -> pa.Array:
    """Find density peaks for a batch of histograms in vectorised chunks. The curves stay local to the task."""
    *grid_params, grid_sizes = (column.to_numpy() for column in curve_inputs)
    lengths = values.value_lengths().fill_null(0).to_numpy()
    rows_per_chunk = POINTS_PER_BATCH // grid_sizes[0] + 1
    peak_chunks = []
    for start in range(0, len(values), rows_per_chunk):
        chunk = slice(start, start + rows_per_chunk)
        flat_histograms = (
            column[chunk].flatten().to_numpy() for column in (values, counts)
        )
        peak_chunks.append(
            find_curve_peaks(
                compute_grid_densities(
                    *flat_histograms,
                    lengths[chunk],
                    *(column[chunk] for column in grid_params),
                    grid_sizes[0],
                )
            )
        )
    return pa.concat_arrays(peak_chunks)


def curve_peaks(curve: np.ndarray) -> list[GridPeak]:
    """Apply `find_curve_peaks` to a single curve."""
    return [tuple(peak.values()) for peak in find_curve_peaks(curve[None])[0].as_py()]


def find_curve_peaks(curves: np.ndarray) -> pa.ListArray:
    """Return each row's interior local maxima as `GRID_PEAKS_SCHEMA`. A plateau counts once, at its midpoint.

    A peak's prominence is its height above the higher of its two bases. The base on each side is the
    minimum between the peak and the nearest higher point, or the end of the curve.
    """
    curve_maxima = curves.max(axis=1)
    grid_size = curves.shape[1]
    scaled_curves = (
        curves / np.where(curve_maxima > 0, curve_maxima, 1)[:, None]
    ).round(COMPARISON_DECIMALS)
    slope = np.diff(scaled_curves, axis=1)
    row_idx, change_idx = slope.nonzero()
    is_rising = slope[row_idx, change_idx] > 0
    turning_points = np.flatnonzero(
        (is_rising[:-1] > is_rising[1:]) & (row_idx[:-1] == row_idx[1:])
    )
    row_idx = row_idx[turning_points]
    grid_idx = (change_idx[turning_points] + 1 + change_idx[turning_points + 1]) // 2

    # Each row has one valley before every peak, and one after the last.
    valleys = np.minimum.reduceat(
        curves.ravel(),
        np.sort(
            np.append(
                row_idx * grid_size + grid_idx, np.arange(len(curve_maxima)) * grid_size
            )
        ),
    )
    left_valley_idx = np.arange(len(row_idx)) + row_idx
    scaled_heights = scaled_curves[row_idx, grid_idx]
    heights = curves[row_idx, grid_idx]
    left_bases = _find_prominence_bases(
        row_idx, scaled_heights, valleys[left_valley_idx]
    )
    right_bases = _find_prominence_bases(
        row_idx[::-1], scaled_heights[::-1], valleys[left_valley_idx + 1][::-1]
    )[::-1]
    fields = {
        "grid_idx": grid_idx,
        "density": heights,
        "prominence": heights - np.maximum(left_bases, right_bases),
    }
    peaks = pa.record_batch(
        {**fields, "curve_top": curve_maxima[row_idx]}
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(len(curve_maxima) + 1)).astype(np.int32),
        peaks,
    )


def _find_prominence_bases(
    row_idx: np.ndarray, heights: np.ndarray, valleys: np.ndarray
) -> np.ndarray:
    """For each peak, return the lowest valley since the previous higher peak in its row. `valleys[i]` precedes peak `i`."""
    active_idx = np.arange(len(row_idx))
    bases = valleys.copy()
    prev_idx = active_idx - 1
    while len(active_idx):
        candidate_idx = prev_idx[active_idx]
        can_extend = (
            (candidate_idx >= 0)
            & (row_idx[candidate_idx] == row_idx[active_idx])
            & (heights[candidate_idx] <= heights[active_idx])
        )
        active_idx = active_idx[can_extend]
        candidate_idx = candidate_idx[can_extend]
        bases[active_idx], prev_idx[active_idx] = (
            np.minimum(bases[active_idx], bases[candidate_idx]),
            prev_idx[candidate_idx],
        )
    return bases
