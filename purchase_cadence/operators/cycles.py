"""Purchase cycle analysis: peak classification, mode refinement, cycle sizes and transitions.

Intervals are whole days, so every density in this module uses a bandwidth of at least one day.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import with_column_no_pushdown
from purchase_cadence.functions.kernels import apply_to_rows
from purchase_cadence.operators.density import KERNEL_CUTOFF
from purchase_cadence.operators.distribution import Distribution, distribution_of
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS
from purchase_cadence.operators.peaks import explode_peaks, with_peaks
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.workspace import materialize

MIN_CYCLE_BANDWIDTH = 1.0
DISTANCE_TOLERANCE = 1e-9
MODE_SEARCH_POINTS = 129
MODE_SEARCH_REFINEMENTS = 6


def classify_cycles(
    distribution: Distribution, min_relative_prominence: float = 0.1
) -> DataFrame:
    """Return each group's prominent peaks as `cycles`, with a `verdict` of 'none', 'single' or 'several'.

    A peak qualifies if its prominence is at least `min_relative_prominence` times the maximum density.
    """
    prominent_peaks = F.filter(
        "peaks",
        lambda peak: peak["prominence"] >= min_relative_prominence * peak["curve_top"],
    )
    n_cycles = F.size("cycles")
    return (
        with_peaks(distribution, min_bandwidth=MIN_CYCLE_BANDWIDTH)
        .select("n", prominent_peaks["peak_days"].alias("cycles"))
        .withColumn(
            "verdict",
            F.when(n_cycles == 0, "none")
            .when(n_cycles == 1, "single")
            .otherwise("several"),
        )
    )


def refine_modes(distribution: Distribution) -> DataFrame:
    """Refine each grid peak (`peak_no`, `peak_days`) to `mode_days`, the local maximum found by hill climbing."""
    peaks = with_peaks(distribution, min_bandwidth=MIN_CYCLE_BANDWIDTH).histograms()
    return (
        peaks.select("*", F.posexplode_outer("kde_peaks").alias("peak_no", "peak_days"))
        .where(F.col("peak_no").isNotNull())
        .select(
            *distribution.group_cols,
            F.col("peak_no").cast("long"),
            "peak_days",
            apply_to_rows(
                climb, "double", "values", "counts", "bandwidth", "peak_days"
            ).alias("mode_days"),
        )
    )


def compute_cycle_sizes(intervals: DataFrame) -> DataFrame:
    """Assign intervals to their category's nearest peak and return `n_gaps`, `n_users` and `share` per peak."""
    counts = materialize(
        intervals.groupBy(*BUYER_CATEGORY_KEYS, "interval_days").count()
    )
    cycles = _find_category_cycles(counts).materialized()
    interval_counts = counts.withColumn(
        "interval_days", F.col("interval_days").cast("double")
    )
    cycle_sizes = (
        join_lookup(
            interval_counts,
            _assign_nearest_peaks(cycles),
            ["category", "interval_days"],
        )
        .groupBy("category", "peak_no")
        .agg(
            F.sum("count").alias("n_gaps"), F.count_distinct("user_id").alias("n_users")
        )
    )
    return (
        explode_peaks(cycles)
        .select("category", "peak_no", "peak_days")
        .join(cycle_sizes, ["category", "peak_no"], "left")
        .fillna(0, ["n_gaps", "n_users"])
        .withColumn(
            "share",
            F.col("n_gaps") / F.sum("n_gaps").over(Window.partitionBy("category")),
        )
    )


def count_cycle_transitions(intervals: DataFrame) -> DataFrame:
    """Count how often an interval near `from_peak` is followed by one near `to_peak` for the same buyer.

    A dominant diagonal in the transition matrix means cycles belong to different buyers; otherwise buyers alternate.
    """
    next_interval = F.lead("interval_days").over(
        Window.partitionBy(*BUYER_CATEGORY_KEYS).orderBy("order_date")
    )
    transitions = materialize(
        intervals.withColumn("next_days", next_interval)
        .groupBy("category", "interval_days", "next_days")
        .count()
    )
    nearest_peaks = materialize(
        _assign_nearest_peaks(_find_category_cycles(transitions))
    )
    for days_col, peak_col in (
        ("interval_days", "from_peak"),
        ("next_days", "to_peak"),
    ):
        transitions = transitions.join(
            nearest_peaks.toDF("category", days_col, peak_col), ["category", days_col]
        )
    from_peak_window = Window.partitionBy("category", "from_peak")
    return (
        transitions.groupBy("category", "from_peak", "to_peak")
        .agg(F.sum("count").alias("n_pairs"))
        .withColumn("share", F.col("n_pairs") / F.sum("n_pairs").over(from_peak_window))
    )


def climb(
    values: np.ndarray, counts: np.ndarray, bandwidth: float, start: float
) -> float:
    """Find a local density maximum by hill climbing from `start`, refining where the gradient changes sign."""

    def compute_gradients(points: np.ndarray) -> np.ndarray:
        within_cutoff = np.abs(values - points[0]) <= (KERNEL_CUTOFF + 1) * bandwidth
        # The density is nearly flat where two modes merge, so the gradient needs extended precision.
        z = (values[within_cutoff].astype(np.longdouble) - points[:, None]) / bandwidth
        return (z * np.exp(-0.5 * z * z)) @ counts[within_cutoff]

    step = float(np.sign(compute_gradients(np.array([start]))[0])) * bandwidth / 2
    refinements = 0
    while step and refinements < MODE_SEARCH_REFINEMENTS:
        points = np.linspace(start, start + step, MODE_SEARCH_POINTS)
        sign_changed = compute_gradients(points[1:]) * step <= 0
        if sign_changed.any():
            start = points[sign_changed.argmax()]
            step = step / (MODE_SEARCH_POINTS - 1)
            refinements = refinements + 1
        else:
            start = points[-1]
    return float(start)


def _find_category_cycles(counts: DataFrame) -> Distribution:
    distribution = distribution_of(counts, "category", count_col="count", min_samples=2)
    return with_peaks(distribution, min_bandwidth=MIN_CYCLE_BANDWIDTH)


def _assign_nearest_peaks(cycles: Distribution) -> DataFrame:
    """Map each (`category`, `interval_days`) to its nearest `peak_no`. Ties resolve to the earlier peak."""
    days = F.col("value")
    peaks_closer_than_previous = F.filter(
        "_peaks",
        lambda peak, index: (days - F.get("_peaks", index - 1)) - (peak - days)
        > DISTANCE_TOLERANCE,
    )
    return (
        replace(
            cycles,
            groups=with_column_no_pushdown(cycles.groups, "_peaks", F.col("kde_peaks")),
        )
        .where(F.size("_peaks") > 0)
        .bars_with("_peaks")
        .select(
            "category",
            days.alias("interval_days"),
            F.size(peaks_closer_than_previous).cast("long").alias("peak_no"),
        )
    )
