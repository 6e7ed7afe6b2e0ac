"""Hartigan's dip test for unimodality of each group's interval distribution."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions import staircase as stairs
from purchase_cadence.functions.kernels import apply_to_rows
from purchase_cadence.functions.numbers import zero_below
from purchase_cadence.operators.distribution import Distribution
from purchase_cadence.operators.summary import ZERO_TOLERANCE
from purchase_cadence.scaling.joins import join_lookup, null_safe_join
from purchase_cadence.scaling.limits import task_rows
from purchase_cadence.scaling.workspace import materialize

DIP_RESULT_SCHEMA = "struct<stat: double, p: double>"
STEPS_SCHEMA = "array<double>"
# Conservative size estimate for one block's ECDF outline, which grows roughly as the cube root of the block size.
OUTLINE_STEPS = 2000

# Quantiles of sqrt(n) * dip under the uniform null at NULL_LEVELS, keyed by n. The tests verify them by simulation.
NULL_LEVELS = (
    0.005,
    0.045,
    0.133,
    0.23,
    0.333,
    0.45,
    0.56,
    0.667,
    0.79,
    0.9,
    0.95,
    0.99,
    0.999,
)
NULL_QUANTILES = {
    4: (
        0.250,
        0.250,
        0.250,
        0.250,
        0.250,
        0.250,
        0.250,
        0.250,
        0.310,
        0.375,
        0.415,
        0.464,
        0.489,
    ),
    5: (
        0.224,
        0.224,
        0.224,
        0.224,
        0.224,
        0.257,
        0.289,
        0.319,
        0.357,
        0.395,
        0.417,
        0.439,
        0.446,
    ),
    6: (
        0.204,
        0.204,
        0.204,
        0.235,
        0.263,
        0.290,
        0.314,
        0.337,
        0.363,
        0.390,
        0.404,
        0.469,
        0.534,
    ),
    7: (
        0.189,
        0.189,
        0.229,
        0.257,
        0.280,
        0.303,
        0.322,
        0.340,
        0.360,
        0.383,
        0.424,
        0.489,
        0.534,
    ),
    8: (
        0.177,
        0.206,
        0.243,
        0.268,
        0.288,
        0.307,
        0.322,
        0.337,
        0.353,
        0.401,
        0.435,
        0.489,
        0.547,
    ),
    9: (
        0.173,
        0.218,
        0.251,
        0.273,
        0.290,
        0.306,
        0.319,
        0.331,
        0.365,
        0.409,
        0.440,
        0.493,
        0.565,
    ),
    10: (
        0.181,
        0.224,
        0.255,
        0.275,
        0.290,
        0.304,
        0.315,
        0.339,
        0.373,
        0.412,
        0.441,
        0.505,
        0.574,
    ),
    11: (
        0.189,
        0.229,
        0.257,
        0.275,
        0.288,
        0.300,
        0.322,
        0.345,
        0.376,
        0.414,
        0.444,
        0.510,
        0.576,
    ),
    12: (
        0.193,
        0.232,
        0.258,
        0.274,
        0.285,
        0.305,
        0.327,
        0.349,
        0.379,
        0.416,
        0.450,
        0.514,
        0.584,
    ),
    14: (
        0.200,
        0.235,
        0.256,
        0.271,
        0.292,
        0.313,
        0.333,
        0.353,
        0.381,
        0.424,
        0.458,
        0.523,
        0.596,
    ),
    16: (
        0.205,
        0.234,
        0.255,
        0.278,
        0.297,
        0.316,
        0.335,
        0.354,
        0.385,
        0.428,
        0.462,
        0.530,
        0.606,
    ),
    22: (
        0.204,
        0.237,
        0.265,
        0.284,
        0.302,
        0.321,
        0.342,
        0.363,
        0.394,
        0.438,
        0.473,
        0.543,
        0.627,
    ),
    100: (
        0.219,
        0.254,
        0.283,
        0.304,
        0.324,
        0.345,
        0.367,
        0.390,
        0.424,
        0.472,
        0.511,
        0.591,
        0.684,
    ),
    20000: (
        0.234,
        0.272,
        0.302,
        0.324,
        0.345,
        0.368,
        0.390,
        0.414,
        0.450,
        0.501,
        0.543,
        0.633,
        0.739,
    ),
}


def with_dip_test(distribution: Distribution) -> Distribution:
    """Add the exact `dip_stat` and its `dip_p`. A small p-value indicates multimodality.

    Both are null for fewer than 3 intervals. Ties inflate the dip, so a very large group of whole-day intervals can
    test as multimodal from rounding alone; `compute_tie_corrected_dips` distinguishes the two cases.
    """
    from_histogram = apply_to_rows(
        histogram_dip_test, DIP_RESULT_SCHEMA, "values", "counts"
    )
    return distribution.derive(
        "_dip", from_histogram, _run_blockwise_dip_test
    ).with_columns({"dip_stat": F.col("_dip.stat"), "dip_p": F.col("_dip.p")})


def compute_tie_corrected_dips(distribution: Distribution) -> DataFrame:
    """Compute the raw `dip_stat` of whole-day intervals, and `spread_dip` with tied values spread over their day."""
    dip_fns = {"dip_stat": stairs.dip, "spread_dip": stairs.spread_dip}
    return distribution.histograms().select(
        *distribution.group_cols,
        "n",
        *(
            zero_below(
                apply_to_rows(dip_fn, "double", "values", "counts"), ZERO_TOLERANCE
            ).alias(name)
            for name, dip_fn in dip_fns.items()
        ),
    )


def histogram_dip_test(
    values: np.ndarray, counts: np.ndarray
) -> tuple[float, float] | None:
    """Run the dip test on a group whose histogram fits in one row."""
    return dip_test(stairs.staircase(values, counts))


def dip_test(steps: np.ndarray) -> tuple[float, float] | None:
    """Return the dip and its p-value from ECDF `steps`, which must be at full resolution around the mode."""
    n = stairs.total_wait_count(steps)
    if n < 3:
        return None
    dip = stairs.locate_mode(steps)[1] / (2 * n)
    return dip, compute_dip_p_value(dip, n)


def compute_dip_p_value(dip: float, n: int) -> float:
    """Return the probability that a uniform sample of size `n` has a dip at least this large, to within 0.02."""
    if n <= 3 or dip <= (1 + 1e-9) / (2 * n):
        return 1.0
    # Quantiles approach their limit almost linearly in 1 / sqrt(n).
    knots = [-(size**-0.5) for size in NULL_QUANTILES]
    quantiles = [
        np.interp(-(n**-0.5), knots, column) for column in zip(*NULL_QUANTILES.values())
    ]
    scaled_dip = math.sqrt(n) * dip
    log_tail_probs = np.log1p(np.negative(NULL_LEVELS))
    if scaled_dip <= quantiles[-1]:
        return math.exp(np.interp(scaled_dip, quantiles, log_tail_probs, left=0))
    # Extrapolate beyond the table, where the tail probability decays like exp(-c * scaled_dip^2).
    decay = (log_tail_probs[-1] - log_tail_probs[-2]) / (
        quantiles[-1] ** 2 - quantiles[-2] ** 2
    )
    return math.exp(log_tail_probs[-1] + decay * (scaled_dip**2 - quantiles[-1] ** 2))


def _run_blockwise_dip_test(distribution: Distribution) -> DataFrame:
    """Run the exact dip test on groups too large for one task.

    A tree reduction compresses blocks to ECDF outlines and merges them until one row per group remains.
    A top-down pass then restores the detail of the block that contains the mode at each level.
    """
    keys = distribution.keys
    fan_in = max(2, task_rows(distribution.groups.sparkSession) // OUTLINE_STEPS)
    last_block = distribution.blocks.agg(F.max("block")).first()[0]
    steps = apply_to_rows(stairs.staircase, STEPS_SCHEMA, "values", "counts", "below")
    levels = [
        distribution.blocks_with().select(*keys, "block", "below", steps.alias("steps"))
    ]
    while last_block > 0:
        levels.append(materialize(_merge_outlines(levels[-1], keys, fan_in)))
        last_block //= fan_in

    ecdfs = levels.pop().select(*keys, F.col("steps").alias("view"))
    for level in reversed(levels):
        mode = apply_to_rows(
            stairs.locate_mode, "struct<part: bigint, misfit: double>", "view"
        )
        ecdfs = materialize(ecdfs.withColumn("below", mode["part"]))
        modal_blocks = join_lookup(
            level, ecdfs.select(*keys, "below"), [*keys, "below"]
        ).select(*keys, "steps")
        refined_steps = F.coalesce(
            apply_to_rows(stairs.splice, STEPS_SCHEMA, "view", "steps"), "view"
        )
        ecdfs = null_safe_join(ecdfs, modal_blocks, keys, "left").select(
            *keys, refined_steps.alias("view")
        )
    return ecdfs.select(*keys, apply_to_rows(dip_test, DIP_RESULT_SCHEMA, "view"))


def _merge_outlines(blocks: DataFrame, keys: list[str], fan_in: int) -> DataFrame:
    outlines = blocks.select(
        *keys,
        F.floor(F.col("block") / fan_in).alias("block"),
        F.struct(
            "below", apply_to_rows(stairs.outline, STEPS_SCHEMA, "steps").alias("steps")
        ).alias("outline"),
    )
    sorted_outlines = F.sort_array(F.collect_list("outline"))
    return outlines.groupBy(*keys, "block").agg(
        F.min("outline.below").alias("below"),
        F.flatten(sorted_outlines["steps"]).alias("steps"),
    )
