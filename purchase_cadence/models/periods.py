"""Point-in-time buyer features at a cutoff, and at earlier cutoffs whose outcomes serve as training labels."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.dates import elapsed_days, timestamp_ntz_lit
from purchase_cadence.models.cells import log_scale

CADENCE_FEATURES = ("pace", "overdue", "visits")
PRIOR_GAP_DAYS = 30
# Cap the history span so that a date reset to a distant year does not distort the estimated gap.
MAX_SPAN_DAYS = 1095


def expand_by_period(
    df: DataFrame, cutoff: datetime, horizon: timedelta, n_prior_periods: int
) -> DataFrame:
    """Repeat each row for every `period` that ends after it, adding `is_past` and whole `days_ago` as of its start.

    Period 0 covers the `horizon` from `cutoff`, and is preceded by `n_prior_periods` contiguous periods. Only
    period 0 includes rows dated at or after the cutoff.
    """
    period_starts = F.array(
        *(
            timestamp_ntz_lit(cutoff - period * horizon)
            for period in range(n_prior_periods + 1)
        )
    )
    order_date = F.col("order_date")
    start = F.col("_start")
    timing_cols = {
        "is_past": order_date < start,
        "days_ago": F.when(order_date < start, elapsed_days(order_date, start)),
    }
    expanded = df.select("*", F.posexplode(period_starts).alias("period", "_start"))
    return (
        expanded.where(order_date < start + horizon)
        .withColumns(timing_cols)
        .drop("_start")
    )


def build_cadence_aggregates() -> list[Column]:
    """Build aggregates over `days_ago`: distinct purchase days (`n_days`), their `span`, and recency (`silence`)."""
    span = F.least(F.max("days_ago") - F.min("days_ago"), F.lit(MAX_SPAN_DAYS))
    return [
        F.count_distinct("days_ago").alias("n_days"),
        span.alias("span"),
        F.min("days_ago").alias("silence"),
    ]


def compute_smoothed_gap(prior_gap: Column) -> Column:
    """Return 1 plus the mean gap from `build_cadence_aggregates`, with `prior_gap` as one pseudo-observation."""
    return 1 + (F.col("span") + prior_gap) / F.col("n_days")


def build_cadence_features(prior_gap: Column) -> dict[str, Column]:
    """Build log-scaled features: the smoothed gap, recency relative to that gap, and the number of purchase days."""
    gap = compute_smoothed_gap(prior_gap)
    return dict(
        zip(
            CADENCE_FEATURES,
            map(log_scale, (gap, (1 + F.col("silence")) / gap, F.col("n_days"))),
        )
    )
