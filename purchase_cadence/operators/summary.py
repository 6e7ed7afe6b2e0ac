"""Summary statistics for purchase intervals."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import to_column_list
from purchase_cadence.functions.numbers import zero_below
from purchase_cadence.operators.gaps import filter_valid_intervals
from purchase_cadence.operators.moments import compute_group_statistics
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.workspace import materialize

SUMMARY_MEASURES = ("mean", "median", "std", "iqr", "cv", "skew", "kurtosis")
ZERO_TOLERANCE = 1e-9
FENCE_IQR_MULTIPLIER = 1.5
SKETCHED_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}
# A KLL sketch of this size has a rank error below 0.0003 with 99% confidence.
SKETCH_SIZE = 12_000
PARTITIONS_PER_MERGE = 512


def summary_columns() -> list[Column]:
    """Return the output columns for `n` and the summary measures, with floating-point noise set to 0."""
    return [
        F.col("n"),
        *(
            zero_below(F.col(name), ZERO_TOLERANCE).alias(name)
            for name in SUMMARY_MEASURES
        ),
    ]


def summarize_intervals(
    intervals: DataFrame,
    interval_col: str = "interval_days",
    group_cols: str | Iterable[str] | None = "category",
    min_samples: int = 2,
    *,
    count_col: str | None = None,
) -> DataFrame:
    """Return one row per group with `n`, `mean`, `median`, `std`, `iqr`, `cv`, `skew` and `kurtosis`.

    Only finite positive intervals are used, and groups with fewer than `min_samples` of them are excluded.
    Quantiles are exact and linearly interpolated. A measure that is undefined for the sample is null, never
    NaN. Without `group_cols`, the whole table is treated as one group.
    """
    group_cols = to_column_list(group_cols)
    statistics = compute_group_statistics(
        intervals,
        group_cols,
        interval_col,
        count_col=count_col,
        min_samples=min_samples,
    )
    return statistics.select(*group_cols, *summary_columns())


def compute_statistics_by_grain(
    gaps: DataFrame, grains: Mapping[str, Sequence[str]], min_samples: int = 2
) -> DataFrame:
    """Compute exact statistics for several grouping sets in one pass over the gaps.

    `grains` maps each name in the result's `grain` column to its group columns; columns that a grain
    does not use are null. Medians cannot be rolled up, so the underlying value counts are rolled up instead.
    """
    all_group_cols = list(
        dict.fromkeys(name for grain_cols in grains.values() for name in grain_cols)
    )
    grouping_sets = [
        F.struct(
            F.lit(grain).alias("grain"),
            *(
                F.when(F.lit(name in grain_cols), F.col(name)).alias(name)
                for name in all_group_cols
            ),
        )
        for grain, grain_cols in grains.items()
    ]
    counts = gaps.groupBy(*all_group_cols, "interval_days").count()
    grain_counts = counts.select(
        F.inline(F.array(*grouping_sets)), "interval_days", "count"
    )
    return compute_group_statistics(
        grain_counts,
        ["grain", *all_group_cols],
        count_col="count",
        min_samples=min_samples,
    )


def sketch_quantiles(
    intervals: DataFrame,
    interval_col: str = "interval_days",
    group_cols: str | Iterable[str] | None = "category",
    min_samples: int = 2,
) -> DataFrame:
    """Estimate `q1`, `median`, `q3` and `p95` within a rank error of 0.001, shuffling only sketches; `n` is exact.

    Each group's sketches are merged in two stages, so no task receives a sketch from every input partition.
    """
    group_cols = to_column_list(group_cols)
    sketch = F.kll_sketch_agg_double(F.col(interval_col).cast("double"), SKETCH_SIZE)
    merged_sketch = F.kll_merge_agg_double("_sketch", SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        "_sketch", F.lit(list(SKETCHED_QUANTILES.values()))
    )
    return (
        filter_valid_intervals(intervals, interval_col)
        .groupBy(*group_cols, F.floor(F.spark_partition_id() / PARTITIONS_PER_MERGE))
        .agg(F.count("*").alias("n"), sketch.alias("_sketch"))
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"), merged_sketch.alias("_sketch"))
        .where(F.col("n") >= min_samples)
        .withColumns(
            {
                name: F.get(estimates, index)
                for index, name in enumerate(SKETCHED_QUANTILES)
            }
        )
        .drop("_sketch")
    )


def count_gaps(
    gaps: DataFrame, group_cols: str | Iterable[str] = "category"
) -> DataFrame:
    """Return a frequency table of whole-day gaps per group, with `n`, `share` and `cumulative_share`."""
    group_cols = to_column_list(group_cols)
    group_window = Window.partitionBy(*group_cols)
    total = F.sum("n").over(group_window)
    running_total = F.sum("n").over(group_window.orderBy("interval_days"))
    return (
        gaps.groupBy(*group_cols, "interval_days")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {"share": F.col("n") / total, "cumulative_share": running_total / total}
        )
    )


def tukey_fences() -> tuple[Column, Column]:
    """Return the lower and upper outlier thresholds, computed from a group's `q1` and `q3`."""
    margin = FENCE_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.col("q1") - margin, F.col("q3") + margin


def find_gap_outliers(
    gaps: DataFrame, group_cols: str | Iterable[str] = "category"
) -> DataFrame:
    """Return gaps outside their group's Tukey fences, with the `side` ('short' or 'long') and the `fence` crossed."""
    group_cols = to_column_list(group_cols)
    gaps = materialize(gaps)
    low, high = tukey_fences()
    fences = compute_group_statistics(gaps, group_cols).select(
        *group_cols, low.alias("_low"), high.alias("_high")
    )
    is_short = F.col("interval_days") < F.col("_low")
    return (
        join_lookup(gaps, fences, group_cols)
        .where(is_short | (F.col("interval_days") > F.col("_high")))
        .select(
            *gaps.columns,
            F.when(is_short, "short").otherwise("long").alias("side"),
            F.when(is_short, F.col("_low")).otherwise(F.col("_high")).alias("fence"),
        )
    )
