"""Ranks a buyer's previously purchased items by repurchase probability.

A repurchase depends on whether the buyer is still active and due to buy in the item's category, and on their loyalty to
the item within it. A logistic regression combines both signals and is trained on repurchases after earlier cutoffs.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import all_not_null
from purchase_cadence.functions.dates import timestamp_ntz_lit
from purchase_cadence.models.cells import (
    LinearModel,
    linear_spline_terms,
    fit_logistic_regression,
    log_scale,
)
from purchase_cadence.models.periods import (
    PRIOR_GAP_DAYS,
    CADENCE_FEATURES,
    expand_by_period,
    build_cadence_aggregates,
    build_cadence_features,
)
from purchase_cadence.scaling.joins import SizedLookup, join_lookup
from purchase_cadence.scaling.workspace import materialize

TERMS = (
    *linear_spline_terms("pace", 3, 4),
    *linear_spline_terms("overdue", -1, 0, 1),
    *linear_spline_terms("visits", 1),
    *linear_spline_terms("loyalty", -1),
)
PENALTY = 1.0


def build_item_candidates(
    purchases: DataFrame,
    cutoff: datetime,
    horizon: timedelta,
    n_training_periods: int = 2,
) -> DataFrame:
    """Build one row per `period` (see `expand_by_period`), buyer and previously bought item, labelled `bought_again`.

    All other columns use only data from before the period: `n_times` (distinct purchase times), `last_at`, the buyer's
    `CADENCE_FEATURES` in the item's latest category, and their `loyalty` to the item within it. Rows with a null buyer,
    item or timestamp are ignored, and duplicate rows do not affect the result.
    """
    valid_purchases = purchases.where(
        all_not_null("user_id", "item_name")
        & (F.col("order_date") < timestamp_ntz_lit(cutoff + horizon))
    )
    deduplicated = valid_purchases.groupBy("user_id", "item_name", "order_date").agg(
        F.max("category").alias("category")
    )
    period_purchases = expand_by_period(
        materialize(deduplicated), cutoff, horizon, n_training_periods
    )
    past_order_date = F.when(F.col("is_past"), F.col("order_date"))
    items = period_purchases.groupBy("period", "user_id", "item_name").agg(
        F.count(past_order_date).alias("n_times"),
        F.max(past_order_date).alias("last_at"),
        F.max_by("category", past_order_date).alias("category"),
        F.bool_or(~F.col("is_past")).alias("bought_again"),
    )
    cadence_keys = ["period", "user_id", "category"]
    cadence_stats = SizedLookup.of(
        period_purchases.where("is_past")
        .groupBy(*cadence_keys)
        .agg(*build_cadence_aggregates())
    )
    # Weight by buyer rather than by purchase so that a shared account cannot dominate the category's mean gap.
    category_gap = F.expr(
        f"(sum(span DIV (n_days - 1)) + {PRIOR_GAP_DAYS}) / (count(*) + 1) AS category_gap"
    )
    category_gaps = (
        cadence_stats.table.where("n_days > 1")
        .groupBy("period", "category")
        .agg(category_gap)
    )

    candidates = join_lookup(
        join_lookup(items.where("n_times > 0"), cadence_stats, cadence_keys),
        category_gaps,
        ["period", "category"],
        "left",
    )
    features = build_cadence_features(F.coalesce("category_gap", F.lit(PRIOR_GAP_DAYS)))
    features["loyalty"] = log_scale(
        F.least(F.col("n_times") / F.col("n_days"), F.lit(1))
    )
    return materialize(
        candidates.withColumns(features).select(*items.columns, *features)
    )


def fit_buy_again(candidates: DataFrame) -> LinearModel:
    """Fit a logistic regression for repurchase on the periods before the cutoff."""
    training = candidates.where("period > 0").withColumn(
        "outcome", F.col("bought_again")
    )
    return fit_logistic_regression(
        training, [*CADENCE_FEATURES, "loyalty"], TERMS, PENALTY
    )


def rank_top_items(
    candidates: DataFrame, model: LinearModel | None, top_k: int
) -> DataFrame:
    """Return the `top_k` of each buyer's `n_items` candidates at the cutoff, with a 1-based `item_rank`.

    Items are ordered by model score if there is a model, then by purchase count, then by recency, then by name.
    """
    current = candidates.where("period = 0")
    baseline_order = F.desc("n_times"), F.desc("last_at"), "item_name"
    rank_window = Window.partitionBy("user_id").orderBy(
        *([model.margin().desc()] if model else []), *baseline_order
    )
    # Spark also applies this limit before the shuffle, so no single task receives all candidates of a skewed user id.
    top_items = current.withColumn("item_rank", F.row_number().over(rank_window)).where(
        F.col("item_rank") <= top_k
    )
    with_counts = top_items.join(
        current.groupBy("user_id").agg(F.count("*").alias("n_items")), "user_id"
    )
    return with_counts.select(
        "user_id",
        F.col("item_rank").cast("long"),
        "n_items",
        "item_name",
        "bought_again",
    )


def reciprocal_rank_gains(
    model_ranking: DataFrame, baseline_ranking: DataFrame
) -> DataFrame:
    """Sum 1 / rank over the repurchased items of two `rank_top_items` results, as `model_gain` and `baseline_gain`."""
    rankings = model_ranking.withColumn("is_model", F.lit(True)).unionByName(
        baseline_ranking.withColumn("is_model", F.lit(False))
    )
    return rankings.where("bought_again").selectExpr(
        "coalesce(sum(IF(is_model, 1 / item_rank, 0)), 0) AS model_gain",
        "coalesce(sum(IF(is_model, 0, 1 / item_rank)), 0) AS baseline_gain",
    )
