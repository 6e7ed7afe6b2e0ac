"""Models fitted to the purchase table."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.functions.dates import timestamp_ntz_lit
from purchase_cadence.models import (
    buy_again,
    forecast,
    habits,
    propensity,
    segments,
    spend,
)
from purchase_cadence.models.cells import LinearModel
from purchase_cadence.models.mixture import fit_mixtures
from purchase_cadence.models.weibull import fit_weibull
from purchase_cadence.operators.retention import count_wait_outcomes
from purchase_cadence.queries.common import read_category_distribution
from purchase_cadence.scaling.workspace import materialize, new_work_dir
from purchase_cadence.sources.outputs import publish
from purchase_cadence.sources.tables import read_table

log = logging.getLogger(__name__)


def weibull_return_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull time-to-return distribution per category, treating buyers yet to return as right-censored."""
    return fit_weibull(count_wait_outcomes(read_table(spark, data_dir, "purchases")))


def gap_mixture_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian mixture to each category's gaps, giving the mean, spread and weight of up to five components."""
    return fit_mixtures(read_category_distribution(spark, data_dir, min_samples=100))


def buyer_cadence_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster buyers into four segments by gap length, regularity and purchase frequency.

    The model is saved so that new buyers can be assigned to a segment.
    """
    model_dir = output_dir or new_work_dir(spark, "segments")
    features = segments.build_buyer_features(read_table(spark, data_dir, "purchases"))
    segments.fit_segments(features).save(spark, model_dir)
    return segments.SegmentModel.load(spark, model_dir).assign(features)


def next_gap_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 7, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the gaps that end on or after `cutoff`, after training and saving a model on the earlier gaps.

    The mean absolute errors of the model and the category-median baseline are logged and published as `quality`.
    """
    model_dir = output_dir or new_work_dir(spark, "gap-forecast")
    gaps = forecast.gaps_with_history(read_table(spark, data_dir, "purchases"))
    is_training = F.col("order_date") < timestamp_ntz_lit(cutoff)
    forecast.fit_forecaster(gaps.where(is_training)).save(model_dir)
    forecasts = forecast.GapForecaster.load(spark, model_dir).predict(
        gaps.where(~is_training)
    )
    _report_quality(model_dir, forecast.forecast_errors(forecasts))
    return forecasts.selectExpr(
        "line_id",
        "user_id",
        "category",
        "interval_days AS actual_days",
        "baseline_days",
        "predicted_days",
    )


def return_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 10, 1),
    horizon: timedelta = timedelta(days=60),
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each buyer's probability of returning to a category within `horizon` of `cutoff`.

    The result includes the actual outcome. The saved model is trained only on purchases before the cutoff.
    Its evaluation metrics are logged and published alongside it as `quality`.
    """
    model_dir = output_dir or new_work_dir(spark, "propensity")
    purchases = read_table(spark, data_dir, "purchases")
    propensity.fit_return_model(purchases, cutoff, horizon).save(spark, model_dir)
    scored = propensity.ReturnModel.load(spark, model_dir).score(
        propensity.build_return_features(purchases, cutoff, horizon)
    )
    _report_quality(model_dir, propensity.evaluate_propensity(scored))
    return scored.select(
        "user_id", "category", "n_visits", "days_since", "returned", "probability"
    )


def buy_again_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 10, 1),
    horizon: timedelta = timedelta(days=30),
    n_offers: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend each buyer's top `n_offers` previously purchased items as of `cutoff`.

    The result includes whether each item was bought within `horizon`. The saved model is trained only on purchases
    before the cutoff. The reciprocal rank gains of the model and a most-frequently-bought baseline are logged and
    published as `quality`.
    """
    model_dir = output_dir or new_work_dir(spark, "buy-again")
    candidates = buy_again.build_item_candidates(
        read_table(spark, data_dir, "purchases"), cutoff, horizon
    )
    buy_again.fit_buy_again(candidates).save(spark, model_dir)
    offers = materialize(
        buy_again.rank_top_items(
            candidates, LinearModel.load(spark, model_dir), n_offers
        )
    )
    _report_quality(
        model_dir,
        buy_again.reciprocal_rank_gains(
            offers, buy_again.rank_top_items(candidates, None, n_offers)
        ),
    )
    return offers


def buyer_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 10, 1),
    horizon: timedelta = timedelta(days=90),
    output_dir: str | None = None,
) -> DataFrame:
    """Return each buyer's forecast and actual spend over the `horizon` starting at `cutoff`.

    The saved model is trained only on purchases before the cutoff. The errors of the model and a naive baseline
    that repeats the previous period's spend are logged and published as `quality`.
    """
    model_dir = output_dir or new_work_dir(spark, "spend-forecast")
    features = spend.build_spend_features(
        read_table(spark, data_dir, "purchases"), cutoff, horizon
    )
    spend.fit_spend_model(features).save(spark, model_dir)
    forecasts = spend.forecast_spend(features, LinearModel.load(spark, model_dir))
    _report_quality(model_dir, spend.evaluate_spend_forecasts(forecasts))
    return forecasts


def habit_change_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each gap with the buyer's hidden cadence state. `is_change` flags state transitions."""
    return _detect_habit_changes(read_table(spark, data_dir, "purchases"), output_dir)


def club_habit_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label gaps with cadence states for refill club members, whose histories are long enough to reveal changes."""
    return _detect_habit_changes(read_table(spark, data_dir, "club_orders"), output_dir)


def _detect_habit_changes(purchases: DataFrame, output_dir: str | None) -> DataFrame:
    """Fit a hidden Markov model of cadence, publish it as `rhythms`, and label the gaps using the saved model."""
    spark = purchases.sparkSession
    sequences = habits.build_gap_sequences(purchases)
    outputs = publish(
        spark,
        output_dir or new_work_dir(spark, "habits"),
        rhythms=habits.fit_cadence_hmm(sequences),
    )
    return habits.label_cadence_states(sequences, outputs.read("rhythms"))


def _report_quality(model_dir: str, metrics: DataFrame) -> None:
    """Publish a model's evaluation metrics (one or two rows) as `quality` in `model_dir`, and log them."""
    for row in (
        publish(metrics.sparkSession, model_dir, quality=metrics)
        .read("quality")
        .collect()
    ):
        log.info("Quality of %s: %s", model_dir, row.asDict())
