"""Predicts a buyer's propensity to buy from a category again soon, using logistic regression on purchase history."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import all_not_null
from purchase_cadence.functions.dates import elapsed_days, timestamp_ntz_lit
from purchase_cadence.operators.comparisons import rank_sum_test
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.slicing import aggregate_per_owner
from purchase_cadence.scaling.workspace import materialize
from purchase_cadence.sources.outputs import Outputs, publish

# The model uses three log-scaled features: `silence` (days since the last purchase), `overdue` (that recency
# relative to the buyer's smoothed gap) and `visits`. Hinge terms let the slope change as buyers become overdue.
TERMS = {
    "silence": "silence",
    "overdue": "overdue",
    **{
        f"overdue_beyond_{knot}": f"greatest(overdue - {knot}, 0)" for knot in (0, 1, 2)
    },
    "long_silence": "greatest(silence - 4, 0)",
    "slow_rhythm": "greatest(silence - overdue - 4, 0)",
    "visits": "visits",
    "single_visit": "double(visits = 0)",
    "single_visit_overdue": "IF(visits = 0, overdue, 0)",
}
BINS_PER_LOG_UNIT = 5
PRIOR_GAP_DAYS = 30
REGULARISATION = 1e-4
SCORE_LEVELS = 100_000


@dataclass(frozen=True)
class ReturnModel:
    """A fitted logistic regression with an intercept and one coefficient for each of `TERMS`."""

    intercept: float
    coefficients: dict[str, float]

    def score(self, features: DataFrame) -> DataFrame:
        """Add the `probability` that the buyer returns to the output of `build_return_features`."""
        terms = (F.expr(TERMS[name]) * self.coefficients[name] for name in TERMS)
        return features.withColumn(
            "probability", 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model, superseding any earlier one at `path`."""
        values = {"intercept": self.intercept, **self.coefficients}
        model_df = spark.range(1, numPartitions=1).select(
            *(F.lit(value).alias(name) for name, value in values.items())
        )
        publish(spark, path, return_model=model_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read the model stored at `path`."""
        values = Outputs(spark, path).read("return_model").first().asDict()
        return cls(values.pop("intercept"), values)


def build_return_features(
    purchases: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build features per buyer and category as of `cutoff`, labelled with whether they `returned` within `horizon`.

    Apart from `returned`, every column comes from purchases before the cutoff: `n_visits` (distinct
    purchase times), `days_since`, and the three log-scaled model features.
    """
    order_date = F.col("order_date")
    cutoff_ts = timestamp_ntz_lit(cutoff)
    past_order_date = F.when(order_date < cutoff_ts, order_date)

    def aggregate_history(df: DataFrame) -> DataFrame:
        return (
            df.where(
                all_not_null(*BUYER_CATEGORY_KEYS)
                & (order_date < timestamp_ntz_lit(cutoff + horizon))
            )
            .select(*BUYER_CATEGORY_KEYS, "order_date")
            .distinct()
            .groupBy(*BUYER_CATEGORY_KEYS)
            .agg(
                F.count(past_order_date).alias("n_visits"),
                elapsed_days(F.max(past_order_date), cutoff_ts).alias("days_since"),
                elapsed_days(F.min(past_order_date), F.max(past_order_date)).alias(
                    "_span"
                ),
                (F.max(order_date) >= cutoff_ts).alias("returned"),
            )
        )

    histories = materialize(
        aggregate_per_owner(purchases, "user_id", aggregate_history).where(
            "n_visits > 0"
        )
    )
    # Weight by buyer rather than by visit so that a shared account cannot dominate the category's mean gap.
    category_gap = F.expr(
        f"(sum(_span DIV (n_visits - 1)) + {PRIOR_GAP_DAYS}) / (count(*) + 1) AS _category_gap"
    )
    smoothed_gap_sql = f"(_span + coalesce(_category_gap, {PRIOR_GAP_DAYS})) / n_visits"
    return join_lookup(
        histories,
        histories.where("n_visits > 1").groupBy("category").agg(category_gap),
        ["category"],
        "left",
    ).selectExpr(
        "* EXCEPT (_span, _category_gap)",
        "log1p(days_since) AS silence",
        f"log1p(days_since) - log1p({smoothed_gap_sql}) AS overdue",
        "ln(n_visits) AS visits",
    )


def fit_return_model(
    purchases: DataFrame, cutoff: datetime, horizon: timedelta
) -> ReturnModel:
    """Train on the last full `horizon` before `cutoff`; nothing dated at or after the cutoff is used.

    Buyers are binned on the three log-scaled features, so the regression iterates over a few
    thousand weighted rows regardless of the number of buyers.
    """
    feature_names = ("silence", "overdue", "visits")
    binned_features = [
        F.expr(f"rint({name} * {BINS_PER_LOG_UNIT}) / {BINS_PER_LOG_UNIT} AS {name}")
        for name in feature_names
    ]
    bin_counts = (
        build_return_features(purchases, cutoff - horizon, horizon)
        .groupBy(*binned_features, "returned")
        .count()
    )
    # One pseudo-observation per class keeps the fit defined when the training data has only one class or is empty.
    prior = purchases.sparkSession.range(2, numPartitions=1).selectExpr(
        *["1D"] * len(feature_names), "id = 1", "1L"
    )
    training = materialize(
        bin_counts.union(prior)
        .repartition(1)
        .sortWithinPartitions(*bin_counts.columns)
        .select(
            array_to_vector(F.array(*map(F.expr, TERMS.values()))).alias("features"),
            F.col("returned").cast("double").alias("label"),
            "count",
        )
    )
    model = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, tol=1e-4
    ).fit(training)
    return ReturnModel(
        model.intercept, dict(zip(TERMS, model.coefficients.toArray().tolist()))
    )


def evaluate_propensity(predictions: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve (`auc`) and the mean `squared_error` of the 'model' and a 'baseline'.

    The baseline ranks buyers by recency, and predicts the overall return rate for everyone.
    """
    label = F.col("returned").cast("double")
    scores = predictions.selectExpr(
        "returned",
        f"stack(2, 'model', bigint(probability * {SCORE_LEVELS}), 'baseline', -days_since) AS (predictor, score)",
    )
    rank_stats = rank_sum_test(
        scores, ["predictor"], "score", F.col("returned"), ~F.col("returned")
    )
    errors = predictions.agg(
        F.avg(F.pow(F.col("probability") - label, 2)).alias("model"),
        F.var_pop(label).alias("baseline"),
    )
    return errors.unpivot([], None, "predictor", "squared_error").join(
        rank_stats.selectExpr("predictor", "a_longer AS auc"), "predictor", "left"
    )
