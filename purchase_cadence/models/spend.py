"""Forecasts what each buyer will spend in the coming period.

The baseline assumes that buyers keep their purchase frequency and average basket value. A log-linear model trained on
earlier periods scales that baseline by how overdue a buyer is and how much history they have. Amounts are square-root
transformed so that neither a few high spenders nor the many buyers with zero spend dominate the fit.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import all_not_null
from purchase_cadence.functions.dates import timestamp_ntz_lit
from purchase_cadence.functions.numbers import is_finite_positive
from purchase_cadence.models.cells import (
    LinearModel,
    linear_spline_terms,
    fit_poisson_regression,
    log_scale,
)
from purchase_cadence.models.periods import (
    PRIOR_GAP_DAYS,
    CADENCE_FEATURES,
    expand_by_period,
    build_cadence_aggregates,
    build_cadence_features,
    compute_smoothed_gap,
)
from purchase_cadence.scaling.slicing import aggregate_per_owner
from purchase_cadence.scaling.workspace import materialize

# These terms shrink a buyer's basket value towards the typical value, more strongly with fewer purchase days.
SHRINKAGE_TERMS = ("exp(-visits / 2)", "basket * exp(-visits / 2)")
TERMS = (
    *linear_spline_terms("pace", 3, 4),
    *linear_spline_terms("overdue", 0, 1, 2),
    "visits",
    *SHRINKAGE_TERMS,
)
PENALTY = 10.0
# Cap amounts at this value so that the model's sums and forecasts stay finite.
MAX_SPEND = 1e30


def build_spend_features(
    purchases: DataFrame, cutoff: datetime, horizon: timedelta, n_prior_periods: int = 3
) -> DataFrame:
    """Compute `past_spend` and in-period `actual_spend` per existing buyer and `period` (see `expand_by_period`).

    `recent_spend` covers the `horizon` before the cutoff. The other columns use data from before the period: the
    `CADENCE_FEATURES`, log spend per purchase day (`basket`), and `steady_spend` at the buyer's usual frequency. Rows
    need a buyer, an order date, a positive quantity and a finite positive price. They are not deduplicated.
    """
    is_sale = (
        all_not_null("user_id", "order_date")
        & (F.col("quantity") > 0)
        & is_finite_positive(F.col("unit_price"))
    )
    sales = purchases.where(is_sale).selectExpr(
        "user_id", "order_date", "quantity * unit_price AS amount"
    )
    is_past = F.col("is_past")
    order_date = F.col("order_date")
    is_recent = is_past & (order_date >= timestamp_ntz_lit(cutoff - horizon))
    conditions = {
        "past_spend": is_past,
        "recent_spend": is_recent,
        "actual_spend": ~is_past,
    }
    spend_aggs = [
        F.sum(F.when(cond, F.col("amount")).otherwise(0.0)).alias(name)
        for name, cond in conditions.items()
    ]

    def aggregate_by_period(df: DataFrame) -> DataFrame:
        return (
            expand_by_period(df, cutoff, horizon, n_prior_periods)
            .groupBy("user_id", "period")
            .agg(*spend_aggs, *build_cadence_aggregates())
        )

    avg_basket = F.least("past_spend", F.lit(MAX_SPEND)) / F.col("n_days")
    prior_gap = F.lit(PRIOR_GAP_DAYS)
    steady_spend = (
        avg_basket * (horizon / timedelta(days=1)) / compute_smoothed_gap(prior_gap)
    )
    feature_cols = {
        **build_cadence_features(prior_gap),
        "basket": log_scale(avg_basket),
        "steady_spend": steady_spend,
    }
    buyers = aggregate_per_owner(
        sales, "user_id", aggregate_by_period, copies=n_prior_periods + 1
    )
    return materialize(buyers.where("n_days > 0").withColumns(feature_cols))


def fit_spend_model(buyers: DataFrame) -> LinearModel:
    """Fit a Poisson regression of sqrt(`actual_spend`) on pre-cutoff periods, with sqrt(`steady_spend`) as exposure."""
    sqrt_cols = {
        "outcome": F.sqrt(F.least("actual_spend", F.lit(MAX_SPEND))),
        "exposure": F.sqrt("steady_spend"),
    }
    return fit_poisson_regression(
        buyers.where("period > 0").withColumns(sqrt_cols),
        [*CADENCE_FEATURES, "basket"],
        TERMS,
        PENALTY,
    )


def forecast_spend(buyers: DataFrame, model: LinearModel) -> DataFrame:
    """Return the buyers as of the cutoff, with their `predicted_spend` rounded to the nearest cent."""
    predicted_spend = (
        F.rint(100 * F.col("steady_spend") * F.exp(2 * model.margin())) / 100
    )
    spend_cols = (
        "past_spend",
        "recent_spend",
        "actual_spend",
        predicted_spend.alias("predicted_spend"),
    )
    return buyers.where("period = 0").select("user_id", *spend_cols)


def evaluate_spend_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecast count `n` and the MSE of square-root spend for the model and the recent-spend baseline."""
    return forecasts.selectExpr(
        "count(*) AS n",
        "avg(pow(sqrt(predicted_spend) - sqrt(actual_spend), 2)) AS model_error",
        "avg(pow(sqrt(recent_spend) - sqrt(actual_spend), 2)) AS recent_spend_error",
    )
