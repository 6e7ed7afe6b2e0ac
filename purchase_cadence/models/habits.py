"""Hidden Markov model (HMM) of purchase cadence states and the change points between them.

Each category has a few states (`rhythms`), each a log-normal distribution of gaps. Between gaps, a buyer stays in
the current state with the category's probability `loyalty`, or otherwise samples a state using the state weights.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import is_true
from purchase_cadence.functions.kernels import apply_to_batches
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS, purchase_gaps
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.workspace import materialize

log = logging.getLogger(__name__)

# States are distinct only if their typical gaps differ by at least this factor, regardless of sample size.
MIN_RATIO = 1.25
# The lower bound makes states persistent: without it, one skipped purchase would count as two state changes.
MIN_LOYALTY, MAX_LOYALTY = 0.95, 0.999
# Minimum standard deviation of a state's log gaps, and the background density for outlier gaps.
MIN_SPREAD, STRAY_DENSITY = 0.1, 0.005
# Probability that a buyer skips one purchase, which doubles a gap without changing the state.
SKIP_SHARE = 0.05
# Smaller log-likelihood gains count as converged, even for categories with few gaps.
MIN_LOG_LIKELIHOOD_GAIN = 0.1
MODEL_DECIMALS = 6
STATE_SUFFICIENT_STATS = ("mass", "sum", "sum_of_squares", "draws")
MODEL_INPUTS = (
    "log_gaps",
    "rhythms.level",
    "rhythms.spread",
    "rhythms.weight",
    "loyalty",
)


def build_gap_sequences(purchases: DataFrame) -> DataFrame:
    """Return one row per buyer and category with their ordered `gaps`. There is at most one gap per calendar day."""
    gap = F.struct(
        "order_date",
        "line_id",
        "interval_days",
        F.log(F.col("interval_days") + 0.5).alias("log_gap"),
    )
    return materialize(
        purchase_gaps(purchases, carry=["line_id"])
        .groupBy(*BUYER_CATEGORY_KEYS)
        .agg(F.sort_array(F.collect_list(gap)).alias("gaps"))
    ).withColumn("log_gaps", F.col("gaps.log_gap"))


def fit_cadence_hmm(
    sequences: DataFrame, max_states: int = 4, tolerance: float = 1e-4
) -> DataFrame:
    """Fit an HMM per category, returning `loyalty`, `rhythms` (`level`, `spread`, `weight`; fastest first) and `bic`.

    Models with 1 to `max_states` states are trained together using Baum-Welch: each iteration computes state posteriors
    inside the tasks, and Spark sums the statistics by category. A model converges once an iteration gains less than
    `tolerance` in log-likelihood per gap. Among models with distinct states, the one with the lowest Bayesian
    information criterion is selected.
    """
    active_models = materialize(_initialize_models(sequences, max_states))
    finished_models = []
    while not active_models.isEmpty():
        models = materialize(
            _run_em_step(
                join_lookup(sequences.drop("gaps"), active_models, ["category"]),
                max_states,
            )
        )
        is_improving = F.col("gain").between(
            F.greatest(tolerance * F.col("n_gaps"), F.lit(MIN_LOG_LIKELIHOOD_GAIN)),
            math.inf,
        )
        active_models = models.where(is_improving)
        finished_models.append(models.where(~is_improving))
    log.info("The rhythms converged in %d passes.", len(finished_models))

    level_diffs = F.transform(
        "rhythms.level", lambda level, index: level - F.get("rhythms.level", index - 1)
    )
    n_parameters = F.when(F.size("rhythms") > 1, 3 * F.size("rhythms")).otherwise(2)
    bic = (n_parameters * F.log("n_gaps") - 2 * F.col("log_likelihood")).alias("bic")
    return (
        reduce(DataFrame.unionByName, finished_models or [active_models])
        .where(~is_true(F.array_min(level_diffs) < math.log(MIN_RATIO)))
        .groupBy("category")
        .agg(F.min(F.struct(bic, "rhythms", "loyalty")).alias("best"))
        .select("category", "best.rhythms", "best.loyalty", "best.bic")
    )


def label_cadence_states(sequences: DataFrame, model: DataFrame) -> DataFrame:
    """Label each gap with its most likely state (`rhythm`), that state's typical `rhythm_days`, and `is_change`."""
    path = apply_to_batches(likeliest_paths, "array<bigint>", *MODEL_INPUTS)
    state = F.get("path", "position")
    return (
        join_lookup(sequences, model, ["category"])
        .withColumn("path", path)
        .select(
            *BUYER_CATEGORY_KEYS,
            "path",
            "rhythms",
            F.posexplode("gaps").alias("position", "gap"),
        )
        .select(
            "gap.line_id",
            *BUYER_CATEGORY_KEYS,
            "gap.order_date",
            "gap.interval_days",
            state.alias("rhythm"),
            (F.exp(F.get("rhythms.level", state.cast("int"))) - 0.5).alias(
                "rhythm_days"
            ),
            is_true(state != F.get("path", F.col("position") - 1)).alias("is_change"),
        )
    )


class SequenceBatch:
    """An Arrow batch of sequences, flattened so that each time step is vectorized across all sequences."""

    def __init__(
        self,
        log_gaps: pa.Array,
        level: pa.Array,
        spread: pa.Array,
        weight: pa.Array,
        loyalty: pa.Array,
    ):
        self.lengths = log_gaps.value_lengths().to_numpy()
        self.starts = self.lengths.cumsum() - self.lengths
        self.x = log_gaps.flatten().to_numpy()[:, None]
        n_states = level.value_lengths().to_numpy()
        self.has_rhythm = np.arange(n_states.max()) < n_states[:, None]
        level, spread, self.weight = (
            self._per_gap(level, 0),
            self._per_gap(spread, 1),
            self._per_gap(weight, 0),
        )
        self.stay = loyalty.to_numpy().repeat(self.lengths)[:, None]
        self.stay[self.starts] = 0
        on_time_density, skipped_density = (
            prior
            * np.exp(-0.5 * ((self.x - level - log_offset) / spread) ** 2)
            / (spread * math.sqrt(math.tau))
            for prior, log_offset in ((1 - SKIP_SHARE, 0), (SKIP_SHARE, math.log(2)))
        )
        self.fit = on_time_density + skipped_density + STRAY_DENSITY
        self.on_time_share = on_time_density / self.fit
        self.fit[self.weight == 0] = 0
        self.draw = (1 - self.stay) * self.weight

    def positions(self, steps: range) -> Iterator[np.ndarray]:
        """Yield the flat gap indices for each time step, skipping sequences that are too short."""
        return (self.starts[self.lengths > step] + step for step in steps)

    def _per_gap(self, column: pa.Array, fill_value: float) -> np.ndarray:
        """Repeat a state parameter for every gap, padding smaller models with zero-probability states."""
        per_sequence = np.full(self.has_rhythm.shape, fill_value, float)
        per_sequence[self.has_rhythm] = column.flatten().to_numpy()
        return per_sequence.repeat(self.lengths, axis=0)


def expected_totals(*columns: pa.Array) -> pa.Array:
    """Run forward-backward, returning each sequence's log-likelihood, then each of `STATE_SUFFICIENT_STATS` per state."""
    batch = SequenceBatch(*columns)
    alpha = np.zeros_like(batch.fit)
    beta = np.ones_like(batch.fit)
    evidence = np.ones_like(batch.x)
    for idx in batch.positions(range(batch.lengths.max())):
        joint = batch.fit[idx] * (batch.stay[idx] * alpha[idx - 1] + batch.draw[idx])
        evidence[idx] = joint.sum(axis=1, keepdims=True)
        alpha[idx] = joint / evidence[idx]
    for idx in batch.positions(range(batch.lengths.max() - 1, 0, -1)):
        weighted_beta = batch.fit[idx] * beta[idx] / evidence[idx]
        beta[idx - 1] = batch.stay[idx] * weighted_beta + (
            batch.draw[idx] * weighted_beta
        ).sum(axis=1, keepdims=True)
    mass = alpha * beta * batch.on_time_share
    draws = batch.draw * batch.fit * beta / evidence
    gap_stats = np.hstack(
        [np.log(evidence), mass, mass * batch.x, mass * batch.x**2, draws]
    )
    totals = np.add.reduceat(gap_stats, batch.starts)
    valid_mask = np.hstack(
        [
            np.ones((len(totals), 1), bool),
            *[batch.has_rhythm] * len(STATE_SUFFICIENT_STATS),
        ]
    )
    return pa.ListArray.from_arrays(
        np.append(0, valid_mask.sum(axis=1).cumsum()), totals[valid_mask]
    )


def likeliest_paths(*columns: pa.Array) -> pa.Array:
    """Return the Viterbi state path of each sequence. The first and last gaps must share their neighbour's state."""
    batch = SequenceBatch(*columns)
    starts = batch.starts[batch.lengths > 1]
    lengths = batch.lengths[batch.lengths > 1]
    for idx in (starts + 1, starts + lengths - 1):
        batch.stay[idx], batch.draw[idx] = 1, 0
    score = np.zeros_like(batch.fit)
    is_self_transition = np.zeros(batch.fit.shape, bool)
    for idx in batch.positions(range(batch.lengths.max())):
        stay_score = score[idx - 1] * (batch.stay[idx] + batch.draw[idx])
        is_self_transition[idx] = stay_score >= batch.draw[idx]
        best_score = batch.fit[idx] * np.maximum(stay_score, batch.draw[idx])
        score[idx] = best_score / best_score.max(axis=1, keepdims=True)
    path = score.argmax(axis=1)
    for idx in batch.positions(range(batch.lengths.max() - 1, 0, -1)):
        path[idx - 1] = np.where(
            is_self_transition[idx, path[idx]], path[idx], path[idx - 1]
        )
    return pa.ListArray.from_arrays(np.append(batch.starts, len(path)), path)


def _build_state_struct(level: Column, spread: Column, weight: Column) -> Column:
    """Build a struct of state parameters, rounded so that the model does not depend on task completion order."""
    fields = {
        "level": level,
        "spread": F.greatest(spread, F.lit(MIN_SPREAD)),
        "weight": F.greatest(weight, F.lit(10**-MODEL_DECIMALS)),
    }
    return F.struct(
        *(F.round(value, MODEL_DECIMALS).alias(name) for name, value in fields.items())
    )


def _initialize_models(sequences: DataFrame, max_states: int) -> DataFrame:
    """Initialize a model per category and state count, with states at evenly spaced normal quantiles of the log gaps."""
    mean, std = F.col("mean"), F.col("std")
    initial_states = [
        F.array(
            *(
                _build_state_struct(
                    mean + NormalDist().inv_cdf((i + 0.5) / n) * std,
                    std / n,
                    F.lit(1 / n),
                )
                for i in range(n)
            )
        )
        for n in range(1, max_states + 1)
    ]
    return (
        sequences.select("category", F.explode("log_gaps").alias("x"))
        .groupBy("category")
        .agg(
            F.avg("x").alias("mean"),
            F.stddev_pop("x").alias("std"),
            F.count("*").alias("n_gaps"),
        )
        .select(
            "category", F.explode(F.array(*initial_states)).alias("rhythms"), "n_gaps"
        )
        .withColumns(
            {"loyalty": F.lit(MIN_LOYALTY), "log_likelihood": F.lit(-math.inf)}
        )
    )


def _run_em_step(sequences: DataFrame, max_states: int) -> DataFrame:
    """Run one EM iteration for every model joined to the sequences, and report the previous iteration's `gain`."""
    n_states = F.col("n_rhythms")
    state_indices = F.sequence(F.lit(0), n_states - 1)

    def get_stat(name: str, index: Column) -> Column:
        return F.get(
            "totals", 1 + STATE_SUFFICIENT_STATS.index(name) * n_states + index
        )

    def estimate_state(index: Column) -> Column:
        level, mean_square = (
            F.try_divide(get_stat(name, index), get_stat("mass", index))
            for name in ("sum", "sum_of_squares")
        )
        spread = F.sqrt(F.greatest(mean_square - level * level, F.lit(0)))
        return _build_state_struct(
            F.coalesce(level, F.lit(0)),
            spread,
            get_stat("draws", index) / F.col("draws"),
        )

    stay_probability = F.try_divide(
        F.col("n_gaps") - F.col("draws"), F.col("n_gaps") - F.col("n_sequences")
    )
    loyalty = F.least(
        F.greatest(stay_probability, F.lit(MIN_LOYALTY)), F.lit(MAX_LOYALTY)
    )
    sums_sql = ", ".join(
        f"sum(get(totals, {i}))"
        for i in range(1 + len(STATE_SUFFICIENT_STATS) * max_states)
    )
    return (
        sequences.withColumn(
            "totals", apply_to_batches(expected_totals, "array<double>", *MODEL_INPUTS)
        )
        .groupBy(
            "category", F.size("rhythms").alias("n_rhythms"), "n_gaps", "log_likelihood"
        )
        .agg(F.count("*").alias("n_sequences"), F.expr(f"array({sums_sql}) AS totals"))
        .withColumn(
            "draws",
            F.aggregate(
                state_indices,
                F.lit(0.0),
                lambda acc, index: acc + get_stat("draws", index),
            ),
        )
        .select(
            "category",
            F.sort_array(F.transform(state_indices, estimate_state)).alias("rhythms"),
            "n_gaps",
            F.round(loyalty, MODEL_DECIMALS).alias("loyalty"),
            F.get("totals", 0).alias("log_likelihood"),
            (F.get("totals", 0) - F.col("log_likelihood")).alias("gain"),
        )
    )
