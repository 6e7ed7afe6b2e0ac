"""A Weibull time-to-return distribution per category, fitted with right-censoring."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.kernels import apply_to_rows

SHAPE_RANGE = (1e-6, 1e18)
BISECTIONS = 64


def fit_weibull(outcomes: DataFrame, min_gaps: int = 30) -> DataFrame:
    """Estimate the maximum-likelihood `shape` and `scale_days`, and the implied `median_days`, from `count_wait_outcomes`.

    A shape above 1 means that the hazard of returning increases over time. Categories whose gaps are all
    equal have no likelihood maximum and are excluded.
    """
    histogram = F.sort_array(
        F.collect_list(F.struct("interval_days", "n_returned", "n_unfinished"))
    )
    fit = apply_to_rows(
        maximise_likelihood,
        "struct<shape: double, scale_days: double>",
        *(
            f"lengths.{name}"
            for name in ("interval_days", "n_returned", "n_unfinished")
        ),
    )
    return (
        outcomes.groupBy("category")
        .agg(
            F.sum("n_returned").alias("n_gaps"),
            F.sum("n_unfinished").alias("n_unfinished"),
            F.count_if(F.col("n_returned") > 0).alias("n_gap_lengths"),
            histogram.alias("lengths"),
        )
        .where((F.col("n_gaps") >= min_gaps) & (F.col("n_gap_lengths") > 1))
        .withColumn("fit", fit)
        .select("category", "n_gaps", "n_unfinished", "fit.*")
        .withColumn("median_days", F.expr("scale_days * pow(ln(2), 1 / shape)"))
    )


def maximise_likelihood(
    days: np.ndarray, returned: np.ndarray, unfinished: np.ndarray
) -> tuple[float, float]:
    """Return the maximum-likelihood shape and scale.

    The optimal scale has a closed form for any shape, leaving one monotonic equation that is solved by bisection.
    """
    total_counts = returned + unfinished
    n_gaps = returned.sum()
    log_scaled_days = np.log(days / days[-1])
    mean_log_gap = returned @ log_scaled_days / n_gaps
    low, high = SHAPE_RANGE
    for _ in range(BISECTIONS):
        shape = math.sqrt(low * high)
        exposure = total_counts * np.exp(shape * log_scaled_days)
        if exposure @ log_scaled_days / exposure.sum() - 1 / shape < mean_log_gap:
            low = shape
        else:
            high = shape
    return shape, float(days[-1] * (exposure.sum() / n_gaps) ** (1 / shape))
