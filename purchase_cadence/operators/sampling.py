"""Deterministic sampling and bootstrap resampling of gaps, independent of row order and partitioning."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import to_column_list
from purchase_cadence.functions.draws import DEFAULT_SEED, deterministic_uniform
from purchase_cadence.functions.kernels import apply_to_rows
from purchase_cadence.operators.distribution import Distribution
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.limits import repartition_across_cores
from purchase_cadence.scaling.workspace import materialize

RESAMPLES_PER_BATCH = 100


def sample_buyers(
    purchases: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all purchases for a random fraction of buyers. Sampling individual rows would inflate gaps.

    Selection depends only on the seed and the user id, so it is stable as new data arrives.
    """
    is_sampled = deterministic_uniform(F.col("user_id"), seed, "buyer") < fraction
    return purchases.where(F.col("user_id").isNotNull() & is_sampled)


def sample_per_group(
    df: DataFrame,
    group_cols: str | Iterable[str],
    max_n: int,
    *,
    id_col: str = "line_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly `max_n` rows per group, or all rows of a smaller group, and add the original `group_size`.

    Selects the rows with the lowest random draws. Draws are first counted in log2 buckets to find a per-group
    threshold that at least `max_n` rows meet, so only about that many rows need to be sorted.
    """
    keys = to_column_list(group_cols)
    df = materialize(df)
    draw = deterministic_uniform(F.col(id_col), seed, "sample")
    log2_bucket = F.ceil(F.log2(draw))
    has_enough_rows = (
        F.sum("count").over(Window.partitionBy(*keys).orderBy("_octave")) >= max_n
    )
    thresholds = (
        df.groupBy(*keys, log2_bucket.alias("_octave"))
        .count()
        .withColumn("_limit", F.when(has_enough_rows, F.col("_octave")).otherwise(0))
        .groupBy(*keys)
        .agg(F.sum("count").alias("group_size"), F.min("_limit").alias("_limit"))
    )
    return (
        join_lookup(df, thresholds, keys)
        .where(log2_bucket <= F.col("_limit"))
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*keys).orderBy(draw, id_col)),
        )
        .where(F.col("_place") <= max_n)
        .drop("_limit", "_place")
    )


def bootstrap_confidence_intervals(
    distribution: Distribution,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute percentile bootstrap confidence intervals for each group's `mean` and `median`.

    Sampling n values with replacement only redistributes the histogram counts, so each resample costs one
    multinomial draw regardless of n.
    """
    keys = distribution.group_cols
    tail_prob = (1 - confidence) / 2
    batch_offsets = F.explode(
        F.sequence(F.lit(0), F.lit(resamples - 1), F.lit(RESAMPLES_PER_BATCH))
    )
    size = F.least(F.lit(RESAMPLES_PER_BATCH), resamples - F.col("_start"))
    batch_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_start", *keys), 1)
    stats = apply_to_rows(
        _resample,
        "array<struct<_mean: double, _median: double>>",
        "values",
        "counts",
        size,
        batch_seed,
    )
    agg_exprs = [
        column
        for name in ("mean", "median")
        for column in (
            F.first(name).alias(name),
            F.percentile(f"_{name}", tail_prob).alias(f"{name}_low"),
            F.percentile(f"_{name}", 1 - tail_prob).alias(f"{name}_high"),
        )
    ]
    return (
        repartition_across_cores(distribution.histograms(), *distribution.keys)
        .withColumn("_start", batch_offsets)
        .select(*keys, "n", "mean", "median", F.inline_outer(stats))
        .groupBy(*keys, "n")
        .agg(*agg_exprs)
    )


def _resample(
    values: np.ndarray, counts: np.ndarray, size: int, seed: int
) -> list[tuple[float, float]]:
    """Return the mean and interpolated median of each of `size` bootstrap resamples."""
    n = int(counts.sum())
    resampled_counts = np.random.default_rng(seed).multinomial(n, counts / n, size)
    cumulative_counts = resampled_counts.cumsum(axis=1)
    lower, upper = (
        values[(cumulative_counts <= rank).sum(axis=1)]
        for rank in ((n - 1) // 2, n // 2)
    )
    return list(
        zip((resampled_counts @ values / n).tolist(), ((lower + upper) / 2).tolist())
    )
