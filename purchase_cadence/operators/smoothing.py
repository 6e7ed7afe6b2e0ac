"""KDE bandwidth selection: manual overrides, parameter sweeps, cross-validation and critical bandwidths."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import is_true
from purchase_cadence.functions.kernels import apply_to_rows
from purchase_cadence.functions.numbers import is_finite_positive
from purchase_cadence.operators.density import (
    NEGLIGIBLE_DENSITY,
    choose_bandwidth,
    compute_kernel_sums,
    silverman_bandwidth,
    with_grid,
)
from purchase_cadence.operators.distribution import Distribution
from purchase_cadence.operators.peaks import with_peaks
from purchase_cadence.scaling.limits import repartition_across_cores

SCORE_TOLERANCE = 1e-9
CRITICAL_BANDWIDTH_TOLERANCE = 0.001
# Two modes within one grid step of each other merge if the bandwidth grows by another 0.05%.
PROBES_PER_BANDWIDTH = 16
# Slopes below this fraction of the density are floating-point noise in a flat region.
FLAT_SLOPE = 1e-11


def describe_grids(distribution: Distribution, settings: DataFrame) -> DataFrame:
    """Return each group's `rule_bandwidth`, whether it is `overridden` by `settings`, and the resulting grid."""
    override = F.col("kde_bandwidth")
    return with_grid(
        distribution.with_settings(settings), choose_bandwidth(override)
    ).select(
        "n",
        silverman_bandwidth().alias("rule_bandwidth"),
        is_true(is_finite_positive(override)).alias("overridden"),
        "bandwidth",
        "grid_low",
        "grid_high",
        "grid_step",
    )


def find_tuned_peaks(
    distribution: Distribution, settings: DataFrame, default_min_samples: int = 2
) -> DataFrame:
    """Find peaks using the per-group `kde_bandwidth`, `peak_prominence` and `min_samples` in `settings`."""
    has_min_samples = F.col("n") >= F.coalesce(
        "min_samples", F.lit(default_min_samples)
    )
    groups = distribution.with_settings(settings).where(has_min_samples)
    peaks = with_peaks(
        groups,
        bandwidth=F.col("kde_bandwidth"),
        min_prominence=F.col("peak_prominence"),
    )
    return peaks.select("n", "n_kde_peaks", "kde_peaks")


def sweep_bandwidths(
    distribution: Distribution, bandwidths: Sequence[float]
) -> DataFrame:
    """Find each group's peaks at every `bandwidth_days`. Real cycles persist at larger bandwidths than noise."""
    trials = distribution.for_each("bandwidth_days", bandwidths)
    return with_peaks(trials, bandwidth=F.col("bandwidth_days")).select(
        "n_kde_peaks", "kde_peaks"
    )


def cross_validate_bandwidths(
    distribution: Distribution, bandwidths: Sequence[float]
) -> DataFrame:
    """Compute the leave-one-out log-likelihood (`score`) of each `bandwidth_days` and flag the best as `chosen`.

    Ties within `SCORE_TOLERANCE` go to the smallest bandwidth. Groups with fewer than two intervals are excluded.
    """
    trials = distribution.where(F.col("n") > 1).for_each("bandwidth_days", bandwidths)
    group_window = Window.partitionBy(*distribution.keys)
    has_best_score = (
        F.col("score") >= F.max("score").over(group_window) - SCORE_TOLERANCE
    )
    return (
        trials.histograms()
        .withColumn(
            "score",
            apply_to_rows(
                leave_one_out_score, "double", "values", "counts", "bandwidth_days"
            ),
        )
        .withColumn("_contender", F.when(has_best_score, F.col("bandwidth_days")))
        .withColumn(
            "chosen", F.col("bandwidth_days") == F.min("_contender").over(group_window)
        )
        .select(*trials.group_cols, "n", "score", "chosen")
    )


def find_critical_bandwidths(
    distribution: Distribution, max_modes: Sequence[int], floor: float = 1.0
) -> DataFrame:
    """Find the smallest `bandwidth` >= `floor` that yields at most `max_modes` modes (Silverman, 1981)."""
    if min(max_modes) < 1 or floor <= 0:
        raise ValueError(
            "A density has at least one mode, and the floor must be positive."
        )
    trials = distribution.for_each("max_modes", max_modes)
    bandwidth = apply_to_rows(
        critical_bandwidth,
        "double",
        "values",
        "counts",
        "max_modes",
        F.lit(float(floor)),
    )
    return repartition_across_cores(trials.histograms(), *trials.keys).select(
        *trials.group_cols, "n", bandwidth.alias("bandwidth")
    )


def leave_one_out_score(
    values: np.ndarray, counts: np.ndarray, bandwidth: float
) -> float:
    """Return the mean leave-one-out log density of the observations."""
    n = counts.sum()
    loo_kernel_sums = compute_kernel_sums(values, values, counts, bandwidth) - 1
    density = loo_kernel_sums / ((n - 1) * bandwidth * math.sqrt(math.tau))
    return float(counts @ np.log(np.maximum(density, NEGLIGIBLE_DENSITY)) / n)


def critical_bandwidth(
    values: np.ndarray, counts: np.ndarray, max_modes: int, floor: float
) -> float:
    """Find the critical bandwidth by bisection, which is valid because a wider Gaussian kernel never adds a mode."""
    if count_modes(values, counts, floor) <= max_modes:
        return floor
    low, high = floor, float(values[-1] - values[0])
    while high > low * (1 + CRITICAL_BANDWIDTH_TOLERANCE):
        mid = math.sqrt(low * high)
        if count_modes(values, counts, mid) <= max_modes:
            high = mid
        else:
            low = mid
    return high


def count_modes(values: np.ndarray, counts: np.ndarray, bandwidth: float) -> int:
    """Count the local maxima of the density over the real line, regardless of height.

    Every maximum lies within one bandwidth of an observation, so the slope is evaluated only near observations.
    """
    scaled = (values - values[0]) / bandwidth
    cells = np.unique(np.unique(np.floor(scaled))[:, None] + np.arange(-2, 3))
    grid = (
        cells[:, None] + np.arange(PROBES_PER_BANDWIDTH) / PROBES_PER_BANDWIDTH
    ).ravel()
    mean_shift = (
        compute_kernel_sums(grid, scaled, counts * scaled, 1.0)
        / compute_kernel_sums(grid, scaled, counts, 1.0)
        - grid
    )
    is_increasing = mean_shift[np.abs(mean_shift) > FLAT_SLOPE] > 0
    return int((is_increasing[:-1] > is_increasing[1:]).sum())
