"""Gaussian mixture models of purchase cycles, fitted to each group's histogram of gaps."""

import logging
import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.kernels import apply_to_rows
from purchase_cadence.operators.distribution import Distribution
from purchase_cadence.scaling.limits import repartition_across_cores

log = logging.getLogger(__name__)

# Gaps are whole days; a narrower component would fit the rounding, with unbounded likelihood.
MIN_STD_DAYS = 0.5
COMPONENT_SCHEMA = "struct<mean_days: double, std_days: double, weight: double>"
FITS_SCHEMA = f"array<struct<log_likelihood: double, parts: array<{COMPONENT_SCHEMA}>>>"
# Quantile ranges of the gaps used to initialize an additional component.
INIT_QUANTILE_RANGES = (
    *pairwise(np.linspace(0, 1, 9).tolist()),
    *((start, 1.0) for start in (0.25, 0.5, 0.75, 0.95, 0.99)),
    (0.25, 0.75),
)
NUM_SPIKE_INITS = 4
TRIAL_STEPS, FINALISTS, MAX_STEPS = 20, 3, 300
GAIN_PER_GAP_TOLERANCE = 1e-6

Fit = tuple[float, list[tuple[float, float, float]]]


def fit_mixtures(distribution: Distribution, max_components: int = 5) -> DataFrame:
    """Fit a mixture per group and return one row per `component` with its `weight`, `mean_days` and `std_days`.

    The number of components is selected by the lowest Bayesian information criterion, `bic`.
    """
    fits = apply_to_rows(
        grow_mixtures, FITS_SCHEMA, "values", "counts", F.lit(max_components)
    )
    scored_fits_sql = "transform(fits, f -> struct((3 * size(f.parts) - 1) * ln(n) - 2 * f.log_likelihood AS bic, f.parts))"
    return (
        repartition_across_cores(distribution.histograms(), *distribution.keys)
        .withColumn("fits", fits)
        .withColumn("best", F.array_min(F.expr(scored_fits_sql)))
        .select(
            *distribution.group_cols,
            "n",
            "best.bic",
            F.posexplode_outer("best.parts").alias("component", "part"),
        )
        .withColumn("component", F.col("component").cast("long"))
        .select(
            *distribution.group_cols,
            "component",
            "n",
            "part.weight",
            "part.mean_days",
            "part.std_days",
            "bic",
        )
    )


def grow_mixtures(
    values: np.ndarray, counts: np.ndarray, max_components: int
) -> list[Fit]:
    """Fit 1, 2, ... components, warm-starting from the previous fit with many initializations of the new component."""
    quantile_ranks = (counts.cumsum() - counts / 2) / counts.sum()
    init_masks = [
        (quantile_ranks >= start) & (quantile_ranks <= end)
        for start, end in INIT_QUANTILE_RANGES
    ]
    init_masks += [
        values == values[index]
        for index in [*np.argsort(-counts, kind="stable")[:NUM_SPIKE_INITS], -1]
    ]
    new_component_resp = np.clip(
        np.unique(init_masks, axis=0)[:, None, :], 1e-12, 1 - 1e-12
    )

    fits, resp = [], np.ones((1, 1, len(values)))
    for _ in range(min(max_components, len(values))):
        fit, best_resp = _fit_best_start(values, counts, resp)
        fits.append(fit)
        resp = np.concatenate(
            [best_resp * (1 - new_component_resp), new_component_resp], axis=1
        )
    return fits


def _fit_best_start(
    values: np.ndarray, counts: np.ndarray, resp: np.ndarray
) -> tuple[Fit, np.ndarray]:
    """Run a few expectation-maximization (EM) steps per initialization, then run the best few to convergence."""
    for _ in range(TRIAL_STEPS):
        components, log_likelihood, resp = _run_em_step(values, counts, resp)
    top_indices = np.argsort(-log_likelihood, kind="stable")[:FINALISTS]
    log_likelihood = log_likelihood[top_indices]
    resp = resp[top_indices]
    for _ in range(MAX_STEPS):
        prev_log_likelihood = log_likelihood
        components, log_likelihood, resp = _run_em_step(values, counts, resp)
        if (
            log_likelihood - prev_log_likelihood
        ).max() < GAIN_PER_GAP_TOLERANCE * counts.sum():
            break
    else:
        log.warning(
            "A mixture of %d components was still improving after %d steps.",
            resp.shape[1],
            MAX_STEPS,
        )
    best_index = log_likelihood.argmax()
    return (
        float(log_likelihood[best_index]),
        sorted(map(tuple, components[best_index].tolist())),
    ), resp[best_index]


def _run_em_step(
    values: np.ndarray, counts: np.ndarray, resp: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one EM step and return the components, their log-likelihood and the updated responsibilities.

    `resp` holds the current responsibilities, with shape (initialization, component, value).
    """
    weighted_resp = resp * counts
    component_counts = weighted_resp.sum(axis=2, keepdims=True)
    mean = (weighted_resp @ values)[..., None] / component_counts
    squared_diff = (values - mean) ** 2
    variance = np.maximum(
        (weighted_resp * squared_diff).sum(axis=2, keepdims=True) / component_counts,
        MIN_STD_DAYS**2,
    )
    weight = component_counts / counts.sum()
    log_density = np.log(weight) - 0.5 * (
        np.log(math.tau * variance) + squared_diff / variance
    )
    max_log_density = log_density.max(axis=1, keepdims=True)
    scaled_density = np.exp(np.maximum(log_density - max_log_density, -300))
    normalizer = scaled_density.sum(axis=1, keepdims=True)
    components = np.concatenate([mean, np.sqrt(variance), weight], axis=2)
    return (
        components,
        (max_log_density + np.log(normalizer))[:, 0] @ counts,
        scaled_density / normalizer,
    )
