"""Retention, next-purchase prediction and churn analyses that account for right-censored intervals."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import unbounded_window
from purchase_cadence.functions.dates import (
    WHOLE_DAYS_METADATA,
    elapsed_days,
    month_label,
    month_start,
)
from purchase_cadence.functions.numbers import sorted_median
from purchase_cadence.operators.gaps import (
    BUYER_CATEGORY_KEYS,
    compact_skewed_histories,
    get_latest_order_date,
    aggregate_purchase_days,
    with_gap,
)
from purchase_cadence.operators.moments import compute_group_statistics
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.workspace import materialize

ONE_DAY = timedelta(days=1)


def predict_due_dates(purchases: DataFrame, min_buyer_gaps: int = 2) -> DataFrame:
    """Predict each buyer's next purchase date per category, with `days_overdue` as of the latest order date.

    `expected_days` is the buyer's median gap if they have at least `min_buyer_gaps` gaps, else the category median.
    """
    sorted_gaps = F.sort_array(F.collect_list(F.nullifzero("interval_days")))
    histories = materialize(
        with_gap(compact_skewed_histories(purchases))
        .groupBy(*BUYER_CATEGORY_KEYS)
        .agg(F.max("last_at").alias("last_order_date"), sorted_gaps.alias("gaps"))
    )
    all_gaps = histories.select("category", F.explode("gaps").alias("interval_days"))
    all_gaps = all_gaps.withMetadata("interval_days", WHOLE_DAYS_METADATA)
    medians = compute_group_statistics(all_gaps, "category").select(
        "category", "median"
    )
    n_gaps = F.size("gaps").cast("long")
    expected_days = F.ceil(
        F.when(n_gaps >= min_buyer_gaps, sorted_median(F.col("gaps"))).otherwise(
            F.col("median")
        )
    )
    due_date = F.date_add(
        F.col("last_order_date").cast("date"), expected_days.cast("int")
    )
    return join_lookup(histories, medians, ["category"]).select(
        *BUYER_CATEGORY_KEYS,
        "last_order_date",
        n_gaps.alias("n_gaps"),
        expected_days.alias("expected_days"),
        due_date.alias("due_date"),
        F.datediff(get_latest_order_date(purchases).cast("date"), due_date)
        .cast("long")
        .alias("days_overdue"),
    )


def compute_cohort_returns(purchases: DataFrame) -> DataFrame:
    """Compute the repeat purchase rate and median days to repurchase per category and first-purchase month.

    Only purchases at least one day after the first count as repeat purchases.
    """
    start = F.col("_first")
    # A purchase day that spans the 24-hour cutoff contains a repeat purchase, whose interval must be one day.
    gap = F.when(
        F.col("last_at") >= start + ONE_DAY,
        F.greatest(elapsed_days(start, F.col("first_at")), F.lit(1)),
    )
    return (
        compact_skewed_histories(purchases)
        .withColumn(
            "_first", F.min("first_at").over(Window.partitionBy(*BUYER_CATEGORY_KEYS))
        )
        .groupBy(*BUYER_CATEGORY_KEYS)
        .agg(month_start(F.min("_first")).alias("_month"), F.min(gap).alias("_wait"))
        .groupBy("category", "_month", "_wait")
        .count()
        .groupBy("category", month_label(F.col("_month")).alias("cohort_month"))
        .agg(
            F.sum("count").alias("n_buyers"),
            F.expr("sum(IF(_wait IS NULL, 0, count))").alias("n_returned"),
            F.percentile("_wait", 0.5, F.col("count")).alias("median_days"),
        )
        .selectExpr(
            "* EXCEPT (median_days)",
            "n_returned / n_buyers AS return_rate",
            "median_days",
        )
    )


def count_wait_outcomes(purchases: DataFrame) -> DataFrame:
    """Count completed (`n_returned`) and censored (`n_unfinished`) intervals per category and `interval_days`.

    Each buyer's last purchase in a category starts an interval that is right-censored at the latest order date.
    Counting only completed intervals would underestimate the time to repurchase.
    """
    is_last = (
        F.lead("first_at")
        .over(Window.partitionBy(*BUYER_CATEGORY_KEYS).orderBy("first_at"))
        .isNull()
    )
    censored_days = elapsed_days(F.col("last_at"), get_latest_order_date(purchases))
    unpivot_expr = F.expr(
        "stack(2, interval_days, true, _unfinished, false) AS (interval_days, returned)"
    )
    return (
        with_gap(compact_skewed_histories(purchases))
        .withColumn("_is_last", is_last)
        .withColumn("_unfinished", F.when(F.col("_is_last"), censored_days))
        .select("category", unpivot_expr)
        .where("interval_days > 0")
        .groupBy("category", "interval_days")
        .agg(
            F.count_if("returned").alias("n_returned"),
            F.count_if(~F.col("returned")).alias("n_unfinished"),
        )
    )


def compute_survival_curve(outcomes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate (`still_waiting`) from the output of `count_wait_outcomes`."""
    return _with_survival(outcomes).where("n_returned > 0").drop("n_unfinished")


def expected_returns(outcomes: DataFrame, weeks: int) -> DataFrame:
    """Forecast how many of each category's `n_waiting` buyers repurchase in each future `week`, numbered from 1.

    A buyer whose last purchase was d days ago repurchases between a and b days from now with probability
    (S(d + a) - S(d + b)) / S(d), where S is the survival curve. Only a buyer's next purchase is counted.
    """
    interval_window = Window.partitionBy("category").orderBy("interval_days")
    # The survival curve is non-increasing, so its running minimum at a duration equals its value there.
    survival_by_week = [
        F.min("still_waiting").over(
            interval_window.rangeBetween(Window.unboundedPreceding, 7 * week)
        )
        for week in range(weeks + 1)
    ]
    return (
        _with_survival(outcomes)
        .withColumn(
            "_drops",
            F.array(*(start - end for start, end in pairwise(survival_by_week))),
        )
        .where("n_unfinished > 0")
        .select("*", F.posexplode("_drops").alias("_week", "_drop"))
        .groupBy("category", (F.col("_week") + 1).cast("long").alias("week"))
        .agg(
            F.sum("n_unfinished").alias("n_waiting"),
            F.expr("sum(n_unfinished * _drop / still_waiting)").alias(
                "expected_returns"
            ),
        )
    )


def count_active_buyers(purchases: DataFrame) -> DataFrame:
    """Count new, reactivated, lapsed and active buyers per category and `change_date`.

    A buyer is active on the calendar day of a purchase and for the next `window_days` (twice the category's
    median gap), and lapses the day after. Only dates with a change are returned, up to the latest order date.
    Categories without gaps are excluded.
    """
    history_window = Window.partitionBy(*BUYER_CATEGORY_KEYS).orderBy("first_at")
    day = F.col("day")
    day_diffs = {
        "days_before": F.datediff(day, F.lag(day).over(history_window)),
        "days_after": F.datediff(F.lead(day).over(history_window), day),
    }
    purchase_days = with_gap(aggregate_purchase_days(purchases)).withColumns(day_diffs)
    counts = materialize(
        purchase_days.groupBy("category", "day", "interval_days", *day_diffs).count()
    )
    medians = compute_group_statistics(
        counts.withMetadata("interval_days", WHOLE_DAYS_METADATA),
        "category",
        count_col="count",
    )
    changes_expr = """stack(3,
        day, IF(days_before IS NULL, count, 0), 0L, 0L,
        day, 0L, IF(days_before > window_days + 1, count, 0), 0L,
        date_add(day, int(window_days + 1)), 0L, 0L, IF(days_after <= window_days + 1, 0, count)
    ) AS (change_date, n_new, n_won_back, n_lapsed)"""
    n_active = F.sum(F.expr("n_new + n_won_back - n_lapsed")).over(
        Window.partitionBy("category").orderBy("change_date")
    )
    return (
        join_lookup(
            counts,
            medians.selectExpr("category", "bigint(2 * median) AS window_days"),
            ["category"],
        )
        .selectExpr("category", "window_days", changes_expr)
        .where("n_new + n_won_back + n_lapsed > 0")
        .groupBy("category", "change_date", "window_days")
        .agg(*(F.sum(name).alias(name) for name in ("n_new", "n_won_back", "n_lapsed")))
        .withColumn("n_active", n_active)
        .where(F.col("change_date") <= get_latest_order_date(purchases).cast("date"))
    )


def _with_survival(outcomes: DataFrame) -> DataFrame:
    running_window = Window.partitionBy("category").orderBy("interval_days")
    n_total = F.col("n_returned") + F.col("n_unfinished")
    at_risk = (
        F.sum(n_total).over(unbounded_window(running_window))
        - F.sum(n_total).over(running_window)
        + n_total
    )
    survival = F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(
        running_window
    )
    return outcomes.withColumn("n_at_risk", at_risk).withColumn(
        "still_waiting", survival
    )
