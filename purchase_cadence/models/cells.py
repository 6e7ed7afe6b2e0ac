"""Generalised linear models on a few log-scaled features, fitted to the full dataset with a single aggregation.

Spark bins the features and aggregates the rows per grid cell. The grid size is bounded regardless of the row count, and
the sums are exact, so the fit is cheap and does not depend on row order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.sources.outputs import Outputs, publish

BINS_PER_LOG_UNIT = 4
SCALE_LIMIT = 10
# The intercept is the coefficient of this constant, which is large enough to leave it almost unregularised.
INTERCEPT_TERM = "10D"
SUM_DECIMAL_TYPE = "decimal(28, 6)"
MOST_STEPS, TOLERANCE = 200, 1e-9


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one coefficient per term. Each term is a SQL expression over the feature columns."""

    coefficients: dict[str, float]

    def margin(self) -> Column:
        """Return the linear predictor: the log-odds of a logistic model, or the log rate of a Poisson model."""
        return sum(
            (F.expr(term) * value for term, value in sorted(self.coefficients.items())),
            F.lit(0.0),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the `model` output, replacing any earlier one at `path`."""
        terms = pa.table(
            {
                "term": list(self.coefficients),
                "coefficient": list(self.coefficients.values()),
            }
        )
        publish(spark, path, model=spark.createDataFrame(terms).coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read the model stored at `path`."""
        return cls(dict(Outputs(spark, path).read("model").collect()))


def log_scale(value: Column) -> Column:
    """Return the natural logarithm of a positive value, clipped to [-SCALE_LIMIT, SCALE_LIMIT]."""
    return F.greatest(F.least(F.log(value), F.lit(SCALE_LIMIT)), F.lit(-SCALE_LIMIT))


def linear_spline_terms(feature_col: str, *knots: float) -> list[str]:
    """Return the SQL terms of a linear spline in `feature_col` with the given knots."""
    return [feature_col, *(f"greatest({feature_col} - ({knot}D), 0)" for knot in knots)]


def fit_logistic_regression(
    training: DataFrame,
    feature_cols: Sequence[str],
    terms: Sequence[str],
    penalty: float,
) -> LinearModel:
    """Fit a logistic regression for the boolean column `outcome`. On empty input all coefficients are 0."""
    return _fit_glm(
        training.withColumn("exposure", F.lit(1)),
        feature_cols,
        terms,
        penalty,
        is_logistic=True,
    )


def fit_poisson_regression(
    training: DataFrame,
    feature_cols: Sequence[str],
    terms: Sequence[str],
    penalty: float,
) -> LinearModel:
    """Fit a log-linear quasi-Poisson regression of `outcome` per unit of `exposure`. Both must be non-negative."""
    return _fit_glm(training, feature_cols, terms, penalty, is_logistic=False)


def _fit_glm(
    training: DataFrame,
    feature_cols: Sequence[str],
    terms: Sequence[str],
    penalty: float,
    *,
    is_logistic: bool,
) -> LinearModel:
    binned_features = [
        (F.rint(F.col(name) * BINS_PER_LOG_UNIT) / BINS_PER_LOG_UNIT).alias(name)
        for name in feature_cols
    ]
    sums = (
        F.sum(F.col(name).cast(SUM_DECIMAL_TYPE)).cast("double").alias(name)
        for name in ("outcome", "exposure")
    )
    terms = [INTERCEPT_TERM, *terms]
    cells = (
        training.groupBy(*binned_features)
        .agg(*sums)
        .withColumn("terms", F.array(*map(F.expr, terms)))
    )
    cells = cells.toArrow().sort_by([(name, "ascending") for name in feature_cols])
    design = (
        cells["terms"].combine_chunks().flatten().to_numpy().reshape(-1, len(terms))
    )
    outcomes = cells["outcome"].to_numpy()
    exposures = cells["exposure"].to_numpy()

    coefficients = np.zeros(len(terms))
    for _ in range(MOST_STEPS):
        margins = design @ coefficients
        rates = np.exp(-np.logaddexp(0, -margins) if is_logistic else margins)
        variances = exposures * rates * (1 - rates if is_logistic else 1)
        gradient = (outcomes - exposures * rates) @ design - penalty * coefficients
        step = np.linalg.solve(
            design.T * variances @ design + penalty * np.eye(len(terms)), gradient
        )
        # Damp the Newton step so that no margin changes by more than 1, which prevents overshooting.
        max_margin_change = np.abs(design @ step).max(initial=0)
        coefficients += step / max(max_margin_change, 1)
        if max_margin_change < TOLERANCE:
            break
    return LinearModel(dict(zip(terms, coefficients.tolist())))
