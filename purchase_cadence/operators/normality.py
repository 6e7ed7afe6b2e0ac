"""The Shapiro-Wilk normality test, using the approximation of Royston (1992, 1995)."""

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.draws import DEFAULT_SEED
from purchase_cadence.functions.kernels import apply_to_rows
from purchase_cadence.operators.distribution import Distribution

# The approximation is only validated up to this sample size.
SHAPIRO_MAX_N = 5000
SHAPIRO_RESULT_SCHEMA = "struct<w: double, p: double>"

# Royston's polynomials, constant term first. Corrections to the two outermost weights, in n^-0.5:
OUTER_WEIGHT_CORRECTIONS = (
    (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
# Bound, mean and log standard deviation of the transformed statistic for n from 4 to 11, in n:
SMALL_SAMPLE_BOUND = (-2.273, 0.459)
SMALL_SAMPLE_MEAN = (0.544, -0.39978, 0.025054, -0.0006714)
SMALL_SAMPLE_LOG_STD = (1.3822, -0.77857, 0.062767, -0.0020322)
# Mean and log standard deviation for larger n, in ln n:
LARGE_SAMPLE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
LARGE_SAMPLE_LOG_STD = (-0.4803, -0.082676, 0.0030302)


def with_normality_test(
    distribution: Distribution, max_n: int = SHAPIRO_MAX_N, seed: int = DEFAULT_SEED
) -> Distribution:
    """Add `shapiro_w`, `shapiro_p` and `n_tested`. A small p-value indicates non-normal intervals.

    Groups with more than `max_n` intervals are uniformly downsampled to that size. Sampling is by rank, so it
    depends only on the seed and the intervals. W and p are null for fewer than 3 intervals and 1 for a constant group.
    """
    sampling_args = ("n", F.lit(max_n), F.lit(seed))

    def run_blockwise_test(split_distribution: Distribution) -> DataFrame:
        block_sample = apply_to_rows(
            sample_by_rank, "array<double>", "values", "counts", "below", *sampling_args
        )
        return (
            split_distribution.blocks_with("n")
            .select(
                *split_distribution.keys, F.explode_outer(block_sample).alias("_wait")
            )
            .groupBy(*split_distribution.keys)
            .agg(F.sort_array(F.collect_list("_wait")).alias("_sample"))
            .select(
                *split_distribution.keys,
                apply_to_rows(shapiro_wilk, SHAPIRO_RESULT_SCHEMA, "_sample")
            )
        )

    from_histogram = apply_to_rows(
        histogram_shapiro_wilk,
        SHAPIRO_RESULT_SCHEMA,
        "values",
        "counts",
        *sampling_args
    )
    result_cols: dict[str, Column] = {
        "n_tested": F.least("n", F.lit(max_n)),
        "shapiro_w": F.col("_shapiro.w"),
        "shapiro_p": F.col("_shapiro.p"),
    }
    return distribution.derive(
        "_shapiro", from_histogram, run_blockwise_test
    ).with_columns(result_cols)


def sample_by_rank(
    values: np.ndarray, counts: np.ndarray, below: int, n: int, max_n: int, seed: int
) -> np.ndarray:
    """Return this block's part of the group sample. Every block draws the same ranks and keeps those in its range."""
    if n <= max_n:
        return np.repeat(values, counts)
    # Seed with n too, or all large groups would be sampled at the same quantiles and have correlated sampling error.
    ranks = (
        np.sort(np.random.default_rng([seed, n]).choice(n, max_n, replace=False))
        - below
    )
    cumulative_counts = counts.cumsum()
    return values[
        cumulative_counts.searchsorted(
            ranks[(ranks >= 0) & (ranks < cumulative_counts[-1])], "right"
        )
    ]


def histogram_shapiro_wilk(
    values: np.ndarray, counts: np.ndarray, n: int, max_n: int, seed: int
) -> tuple[float, float] | None:
    """Run the Shapiro-Wilk test on a group whose histogram fits in one row."""
    return shapiro_wilk(sample_by_rank(values, counts, 0, n, max_n, seed))


def shapiro_wilk(sample: np.ndarray) -> tuple[float, float] | None:
    """Return the W statistic and its p-value for a sample sorted in ascending order."""
    n = len(sample)
    if n < 3:
        return None
    if sample[0] == sample[-1]:
        return 1.0, 1.0
    scaled = (sample - sample[n // 2]) / (sample[-1] - sample[0])
    pair_diffs = (scaled[::-1] - scaled)[: n // 2]
    w = min(
        1.0, float((_compute_shapiro_weights(n) @ pair_diffs) ** 2 / (n * scaled.var()))
    )
    return w, _compute_shapiro_p_value(w, n)


def _evaluate_polynomial(coefficients: tuple[float, ...], x: float) -> float:
    return sum(coefficient * x**power for power, coefficient in enumerate(coefficients))


def _compute_shapiro_weights(n: int) -> np.ndarray:
    """Return the weights for the upper half of the sample, outermost first. The lower half follows by antisymmetry."""
    if n == 3:
        return np.array([math.sqrt(0.5)])
    inv_cdf = NormalDist().inv_cdf
    scores = np.array(
        [-inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n // 2 + 1)]
    )
    corrections = [
        _evaluate_polynomial(coefficients, n**-0.5)
        for coefficients in OUTER_WEIGHT_CORRECTIONS[: 2 if n > 5 else 1]
    ]
    outer_weights = (
        scores[: len(corrections)] / math.sqrt(2 * scores @ scores) + corrections
    )
    inner_scores = scores[len(corrections) :]
    return np.concatenate(
        [
            outer_weights,
            inner_scores
            * math.sqrt(
                (0.5 - outer_weights @ outer_weights) / (inner_scores @ inner_scores)
            ),
        ]
    )


def _compute_shapiro_p_value(w: float, n: int) -> float:
    if w == 1:
        return 1.0
    if n == 3:
        return max(0.0, 6 / math.pi * math.asin(math.sqrt(w)) - 2)
    transformed_w = math.log1p(-w)
    if n <= 11:
        distance_to_bound = _evaluate_polynomial(SMALL_SAMPLE_BOUND, n) - transformed_w
        if distance_to_bound <= 0:
            return 0.0
        transformed_w = -math.log(distance_to_bound)
        mean = _evaluate_polynomial(SMALL_SAMPLE_MEAN, n)
        log_std = _evaluate_polynomial(SMALL_SAMPLE_LOG_STD, n)
    else:
        log_n = math.log(n)
        mean = _evaluate_polynomial(LARGE_SAMPLE_MEAN, log_n)
        log_std = _evaluate_polynomial(LARGE_SAMPLE_LOG_STD, log_n)
    return 0.5 * math.erfc((transformed_w - mean) / math.exp(log_std) / math.sqrt(2))
