"""Gaussian kernel density estimation (KDE) for intervals: bandwidth rules, grids and curves."""

import math
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import to_column_list
from purchase_cadence.functions.kernels import apply_to_rows
from purchase_cadence.functions.numbers import is_finite_positive, zero_below
from purchase_cadence.operators.distribution import Distribution
from purchase_cadence.operators.gaps import filter_valid_intervals
from purchase_cadence.operators.moments import compute_group_statistics
from purchase_cadence.scaling.joins import SizedLookup, join_lookup
from purchase_cadence.scaling.limits import repartition_by_row_count

REPORT_GRID_SIZE = 2048
NEGLIGIBLE_DENSITY = 1e-12
# Beyond this many bandwidths, a kernel is below 1e-31 of its peak and is lost to rounding at any sample size.
KERNEL_CUTOFF = 12
# On a coarse grid, every point may be far from the data, so kernels are evaluated until they underflow.
FULL_KERNEL_CUTOFF = 39
VALUES_PER_BATCH = 64
KERNELS_PER_BATCH = 2**16
# (bins per bandwidth, kernel cutoff), chosen to keep the error below 0.3% of the maximum density. A grid whose
# step exceeds the bandwidth may sample only the kernel tails, so it needs the coarse-grid settings.
FINE_GRID_BINNING = (16, 6)
COARSE_GRID_BINNING = (256, FULL_KERNEL_CUTOFF)
# An entire fine grid has at most about 33,000 bins, but a coarse grid can have 20,000 within the cutoff of each point.
COARSE_POINTS_PER_CHUNK = 16
CURVE_INPUTS = ("n", "bandwidth", "grid_low", "grid_step", "grid_size")


def is_constant() -> Column:
    """Return whether all intervals in a group are equal."""
    return F.col("shortest") == F.col("longest")


def silverman_bandwidth() -> Column:
    """Compute the bandwidth by Silverman's robust rule of thumb. A spread of zero is replaced by one day."""
    std = F.col("std")
    iqr = F.col("iqr")
    n = F.col("n")
    spread = F.when(iqr > 0, F.least(std, iqr / 1.34)).when(std > 0, std).otherwise(1.0)
    return F.when(n > 1, 0.9 * spread * F.pow(n, -0.2)).otherwise(1.0)


def scott_bandwidth() -> Column:
    """Compute the bandwidth by Scott's rule, which smooths more and suits charts. Constant groups use one day."""
    return F.when(F.col("std") > 0, F.col("std") * F.pow("n", -0.2)).otherwise(1.0)


def choose_bandwidth(
    override: Column | float | None = None, floor: float | None = None
) -> Column:
    """Return `override` where it is finite and positive, else Silverman's bandwidth with an optional `floor`.

    Silverman's bandwidth shrinks as the sample grows. Below about half a day, every whole day becomes a separate
    peak, so a floor of 1 is recommended for large tables of whole-day intervals.
    """
    override = F.lit(override).cast("double")
    fallback = (
        silverman_bandwidth()
        if floor is None
        else F.greatest(silverman_bandwidth(), F.lit(float(floor)))
    )
    return F.when(is_finite_positive(override), override).otherwise(fallback)


def report_padding(bandwidth: Column) -> Column:
    """Return a padding of three bandwidths, with a minimum that keeps the data strictly inside the grid."""
    return F.greatest(
        3 * bandwidth,
        F.greatest(F.col("longest") - F.col("shortest"), F.lit(1.0)) / 1e6,
    )


def with_grid(
    distribution: Distribution,
    bandwidth: Column,
    size: int = REPORT_GRID_SIZE,
    padding_fn: Callable[[Column], Column] = report_padding,
) -> Distribution:
    """Add `bandwidth` and an evenly spaced grid over each group's padded range.

    The grid is described by `grid_low`, `grid_high`, `grid_step` and `grid_size`.
    """
    if size < 2:
        raise ValueError(f"A density grid needs at least 2 points, not {size}.")
    padding = padding_fn(F.col("bandwidth"))
    low = F.col("shortest") - padding
    high = F.col("longest") + padding
    return distribution.with_columns(
        {"bandwidth": bandwidth.cast("double")}
    ).with_columns(
        {
            "grid_low": low,
            "grid_high": high,
            "grid_step": (high - low) / (size - 1),
            "grid_size": F.lit(size),
        }
    )


def grid_position(index: Column) -> Column:
    """Convert an index in the group's grid to an interval in days."""
    return F.col("grid_low") + index * F.col("grid_step")


def with_curve(distribution: Distribution) -> Distribution:
    """Add `curve`, the density at every grid point."""
    return distribution.derive("curve", _build_curve_column(), merged_curves)


def compute_curve_points(distribution: Distribution) -> DataFrame:
    """Return `grid_idx`, `grid_x` and `density` for each group and grid point, excluding constant groups."""
    curves = with_curve(distribution.where(~is_constant()))
    points = curves.select(
        "grid_low",
        "grid_step",
        F.posexplode_outer("curve").alias("grid_idx", "density"),
    )
    return points.select(
        *distribution.group_cols,
        F.col("grid_idx").cast("long"),
        grid_position(F.col("grid_idx")).alias("grid_x"),
        zero_below(F.col("density"), NEGLIGIBLE_DENSITY).alias("density"),
    )


def estimate_curve_points(
    intervals: DataFrame, group_cols: str | Iterable[str], interval_col: str
) -> DataFrame:
    """Approximate `compute_curve_points` to within 1% of the peak density, on the report's exact bandwidth and grid.

    Nearby intervals are binned at their mean before the shuffle. Each grid chunk then collects the bins within the
    kernel cutoff. Grid points are generated only after the last shuffle, with the task count scaled to their number.
    """
    keys = to_column_list(group_cols)
    non_constant = Distribution(
        keys, compute_group_statistics(intervals, keys, interval_col)
    ).where(~is_constant())
    grids = SizedLookup.of(
        with_grid(non_constant, silverman_bandwidth()).select(*CURVE_INPUTS)
    )
    bandwidth = F.col("bandwidth")
    step = F.col("grid_step")
    size = F.col("grid_size")
    settings = zip(
        (*FINE_GRID_BINNING, size), (*COARSE_GRID_BINNING, COARSE_POINTS_PER_CHUNK)
    )
    bins_per_bandwidth, cutoff, width = (
        F.when(step <= bandwidth, fine).otherwise(coarse) for fine, coarse in settings
    )
    samples = join_lookup(
        filter_valid_intervals(intervals, interval_col).select(*keys, interval_col),
        grids,
        keys,
    )
    bins = (
        samples.withColumn("_offset", F.col(interval_col) - F.col("grid_low"))
        .groupBy(
            *keys,
            *CURVE_INPUTS,
            F.rint(F.col("_offset") / bandwidth * bins_per_bandwidth).alias("_bin"),
        )
        .agg(F.count("*").alias("_count"), F.avg("_offset").alias("_offset"))
    )
    first, last = (
        F.floor((F.col("_offset") + sign * cutoff * bandwidth) / step)
        for sign in (-1, 1)
    )
    first, last = (
        F.least(F.greatest(bound, F.lit(0)), size - 1) for bound in (first, last)
    )
    bin_fields = {
        "offset": F.col("_offset"),
        "count": F.col("_count"),
        "first": first,
        "last": last,
    }
    chunk_bins = bins.select(
        *keys,
        *CURVE_INPUTS,
        F.explode(
            F.sequence(
                first - first % width, F.greatest(first, last), width.cast("long")
            )
        ).alias("_start"),
        F.struct(*(field.alias(name) for name, field in bin_fields.items())).alias(
            "_bin"
        ),
    )
    all_chunks = grids.table.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), size - 1, width))
    )
    chunk_bins = chunk_bins.unionByName(all_chunks, allowMissingColumns=True)
    chunks = (
        repartition_by_row_count(
            chunk_bins, grids.n_rows * REPORT_GRID_SIZE, *keys, "_start"
        )
        .groupBy(*keys, "_start")
        .agg(
            *(F.first(name).alias(name) for name in CURVE_INPUTS),
            F.sort_array(F.collect_list("_bin")).alias("_bins"),
        )
    )
    bin_arrays = (F.col("_bins")[name] for name in bin_fields)
    densities = apply_to_rows(
        _density_on_stretch,
        "array<double>",
        *bin_arrays,
        "_start",
        width,
        *CURVE_INPUTS,
    )
    points = chunks.select(
        "*", F.posexplode_outer(densities).alias("_point", "density")
    )
    index = F.col("_start") + F.col("_point")
    return points.select(
        *keys, index.alias("grid_idx"), grid_position(index).alias("grid_x"), "density"
    )


def compute_kernel_sums(
    points: np.ndarray,
    values: np.ndarray,
    weights: np.ndarray,
    bandwidth: float,
    cutoff: float = KERNEL_CUTOFF,
) -> np.ndarray:
    """Sum `weight * exp(-z^2 / 2)` within the cutoff of each point. `points` and `values` must be sorted ascending."""
    sums = np.zeros(len(points))
    for start in range(0, len(values), VALUES_PER_BATCH):
        batch = slice(start, start + VALUES_PER_BATCH)
        centres = values[batch]
        first = points.searchsorted(centres[0] - cutoff * bandwidth)
        last = points.searchsorted(centres[-1] + cutoff * bandwidth, "right")
        exponent = -0.5 * np.square((points[first:last] - centres[:, None]) / bandwidth)
        kernels = np.exp(
            exponent, where=exponent > -0.5 * cutoff**2, out=np.zeros(exponent.shape)
        )
        sums[first:last] += weights[batch] @ kernels
    return sums


def density_on_grid(
    values: np.ndarray,
    counts: np.ndarray,
    n: int,
    bandwidth: float,
    low: float,
    step: float,
    size: int,
) -> np.ndarray:
    """Compute this histogram's contribution to the density of a group of `n` intervals at every grid point."""
    batch_args = (np.array([value]) for value in (len(values), n, bandwidth, low, step))
    return compute_grid_densities(values, counts, *batch_args, size)[0]


def compute_grid_densities(
    values: np.ndarray,
    counts: np.ndarray,
    lengths: np.ndarray,
    n: np.ndarray,
    bandwidth: np.ndarray,
    low: np.ndarray,
    step: np.ndarray,
    size: int,
) -> np.ndarray:
    """Compute `density_on_grid` for concatenated histograms of the given `lengths`, returning one row each.

    Each batch covers many small histograms, or a slice of a large one and the grid points within its kernel cutoff.
    """
    curves = np.zeros((len(lengths), size))
    points = low[:, None] + np.arange(size) * step[:, None]
    hist_idx = np.repeat(np.arange(len(lengths)), lengths)
    weights = counts / (n * bandwidth * math.sqrt(math.tau))[hist_idx]
    cutoff = np.where(step > bandwidth, FULL_KERNEL_CUTOFF, KERNEL_CUTOFF)[hist_idx]
    first, last = (
        (
            (values + sign * cutoff * bandwidth[hist_idx] - low[hist_idx])
            / step[hist_idx]
        )
        for sign in (-1, 1)
    )
    batch_size = max(VALUES_PER_BATCH, KERNELS_PER_BATCH // size)
    for start in range(0, len(values), batch_size):
        batch = slice(start, start + batch_size)
        rows = hist_idx[batch]
        support = slice(
            int(max(first[batch].min(), 0)), int(min(last[batch].max() + 2, size))
        )
        exponent = -0.5 * np.square(
            (points[rows, support] - values[batch, None]) / bandwidth[rows, None]
        )
        kernels = np.exp(
            exponent,
            where=exponent > -0.5 * cutoff[batch, None] ** 2,
            out=np.zeros(exponent.shape),
        )
        unique_rows = np.unique(rows)
        curves[unique_rows, support] += (
            np.where(rows == unique_rows[:, None], weights[batch], 0) @ kernels
        )
    return curves


def merged_curves(distribution: Distribution) -> DataFrame:
    """Compute the `curve` of each group stored in blocks by summing the per-block density contributions."""
    keys = distribution.keys
    return (
        distribution.blocks_with(*CURVE_INPUTS)
        .select(
            *keys, F.posexplode_outer(_build_curve_column()).alias("_point", "_height")
        )
        .groupBy(*keys, "_point")
        .agg(F.sum("_height").alias("_height"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("_point", "_height")))[
                "_height"
            ].alias("curve")
        )
    )


def _build_curve_column() -> Column:
    return apply_to_rows(
        density_on_grid, "array<double>", "values", "counts", *CURVE_INPUTS
    )


def _density_on_stretch(
    offsets: np.ndarray,
    counts: np.ndarray,
    firsts: np.ndarray,
    lasts: np.ndarray,
    start: int,
    width: int,
    n: int,
    bandwidth: float,
    low: float,
    step: float,
    size: int,
) -> np.ndarray:
    """Compute the density at `width` grid points from `start`. Bins are sorted; each covers indices [first, last]."""
    stop = min(start + width, size)
    densities = np.zeros(stop - start)
    for batch_start in range(0, len(offsets), VALUES_PER_BATCH):
        batch = slice(batch_start, batch_start + VALUES_PER_BATCH)
        offset, count, first, last = (
            array[batch, None] for array in (offsets, counts, firsts, lasts)
        )
        grid_idx = np.arange(max(first.min(), start), min(last.max() + 1, stop))
        z = (low + grid_idx * step - (low + offset)) / bandwidth
        kernels = np.exp(
            -0.5 * z * z,
            where=(first <= grid_idx) & (grid_idx <= last),
            out=np.zeros(z.shape),
        )
        densities[grid_idx - start] += (
            count * kernels / (n * bandwidth * math.sqrt(math.tau))
        ).sum(axis=0)
    return densities
