"""Follow-up purchase analysis: cross-category follow-ups and item switching.

A visit is a distinct (buyer, category, timestamp). Its follow-up is the buyer's earliest visit at least 24 hours later.
Neither analysis self-joins visits. Skewed buyers are processed by calendar day, so even for a shared guest id, a window
partition holds at most one row per day or the rows of a single day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import all_not_null, require_columns
from purchase_cadence.functions.dates import elapsed_days
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS, aggregate_by_day
from purchase_cadence.scaling.slicing import aggregate_per_owner

MIN_WAIT = timedelta(hours=24)
VISIT_KEYS = (*BUYER_CATEGORY_KEYS, "order_date")
CATEGORY_PAIR_KEYS = ("from_category", "to_category")
ITEM_KEYS = ("category", "item_name")


def compute_cross_category_follow_ups(purchases: DataFrame) -> DataFrame:
    """Compute how often and how soon a `from_category` visit is followed by a visit to a different `to_category`.

    `follow_rate` is `n_followed` / `n_visits`, and `n_users` counts the distinct buyers with a follow-up. `mean_days` and
    `median_days` summarise the wait, which has no upper limit. Pairs without any follow-up are excluded.
    """
    require_columns(purchases, VISIT_KEYS)
    waits = aggregate_per_owner(
        purchases.where(all_not_null(*VISIT_KEYS)).select(*VISIT_KEYS),
        "user_id",
        _compute_follow_up_waits,
        _compute_follow_up_waits_by_day,
    )
    followed_count = F.when(F.col("wait").isNotNull(), F.col("count"))
    n_visits = F.max("n_seen").over(Window.partitionBy("from_category"))
    return (
        waits.groupBy(*CATEGORY_PAIR_KEYS, "wait")
        .agg(
            F.sum("count").alias("count"),
            F.count_if("stands_for_buyer").alias("n_users"),
        )
        .groupBy(*CATEGORY_PAIR_KEYS)
        .agg(
            F.sum("count").alias("n_seen"),
            F.sum(followed_count).alias("n_followed"),
            F.sum("n_users").alias("n_users"),
            (
                F.sum(followed_count * F.col("wait").cast("double"))
                / F.sum(followed_count)
            ).alias("mean_days"),
            F.percentile("wait", 0.5, F.col("count")).alias("median_days"),
        )
        # Every visit is also paired with its own category, so that pair's n_seen is the total visit count.
        .withColumns(
            {"n_visits": n_visits, "follow_rate": F.col("n_followed") / n_visits}
        )
        .where("from_category != to_category AND n_followed > 0")
        .select(
            *CATEGORY_PAIR_KEYS,
            "n_visits",
            "n_followed",
            "n_users",
            "follow_rate",
            "mean_days",
            "median_days",
        )
    )


def compute_item_switching(purchases: DataFrame) -> DataFrame:
    """Compute, per category and item, how often buyers repurchase it or switch on their next visit to the category.

    `n_returns` counts the visits that included the item and have a return visit, `n_kept` those where it was repurchased,
    and `keep_rate` is `n_kept` / `n_returns`. `kept_days` and `switched_days` are the median waits for each outcome.
    `substitute` is the most frequent replacement, bought in `n_substitute` switches; ties go to the name that sorts first.
    """
    columns = [*VISIT_KEYS, "item_name"]
    require_columns(purchases, columns)
    line_items = purchases.where(all_not_null(*columns)).select(*columns)
    return_visits = aggregate_per_owner(
        line_items, "user_id", _find_return_visits, _find_return_visits_by_day
    )
    is_repurchased = F.col("kept")
    count = F.col("count")
    # Emit one row per visit item for its wait (null `instead`), plus one row per substitute item after a switch.
    null_item_array = F.array(F.lit(None).cast("string"))
    substitute_item = F.explode(
        F.when(is_repurchased, null_item_array).otherwise(
            F.concat(null_item_array, "next_items")
        )
    )
    outcomes = (
        return_visits.withColumn("item_name", F.explode("items"))
        .withColumn("kept", F.array_contains("next_items", F.col("item_name")))
        .withColumn("instead", substitute_item)
        .groupBy(
            *ITEM_KEYS,
            "kept",
            "instead",
            F.when(F.col("instead").isNull(), F.col("wait")).alias("wait"),
        )
        .count()
    )
    n_returns = F.sum(F.when(F.col("instead").isNull(), count))
    n_kept = F.sum(F.when(is_repurchased, count).otherwise(0))
    top_substitute = F.min(
        F.when(
            F.col("instead").isNotNull(), F.struct((-count).alias("negated"), "instead")
        )
    )
    return outcomes.groupBy(*ITEM_KEYS).agg(
        n_returns.alias("n_returns"),
        n_kept.alias("n_kept"),
        (n_kept / n_returns).alias("keep_rate"),
        F.percentile(F.when(is_repurchased, F.col("wait")), 0.5, count).alias(
            "kept_days"
        ),
        F.percentile(F.when(~is_repurchased, F.col("wait")), 0.5, count).alias(
            "switched_days"
        ),
        top_substitute["instead"].alias("substitute"),
        F.coalesce(-top_substitute["negated"], F.lit(0)).alias("n_substitute"),
    )


def _earliest_after_min_wait(value_expr: str, *keys: str) -> Column:
    """Return the minimum of the SQL `value_expr` over rows with the same keys that are at least `MIN_WAIT` later."""
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{MIN_WAIT.total_seconds()}' SECOND PRECEDING"
    return F.expr(
        f"min({value_expr}) OVER (PARTITION BY {', '.join(keys)} ORDER BY order_date DESC {frame})"
    )


def _earliest_of_later_days(value: Column) -> Column:
    day_desc_window = Window.partitionBy(*BUYER_CATEGORY_KEYS).orderBy(F.desc("day"))
    return F.min(value).over(day_desc_window.rowsBetween(Window.unboundedPreceding, -1))


def _compute_follow_up_waits(purchases: DataFrame) -> DataFrame:
    """Compute the `wait` from each visit to each of the buyer's categories (null if no follow-up), with no extra shuffle.

    `stands_for_buyer` flags exactly one follow-up per buyer and category pair, for counting distinct buyers. It is set
    on the first visit, which has a follow-up whenever a later visit does.
    """
    categories = F.collect_set("category").over(Window.partitionBy("user_id"))
    is_first = F.col("order_date") == F.min("order_date").over(
        Window.partitionBy(*BUYER_CATEGORY_KEYS)
    )
    next_visit_at = _earliest_after_min_wait(
        "IF(category = to_category, order_date, NULL)", "user_id", "to_category"
    )
    return (
        purchases.distinct()
        .withColumn("is_first", is_first)
        .withColumn("categories", categories)
        .select(
            *VISIT_KEYS, "is_first", F.explode_outer("categories").alias("to_category")
        )
        .withColumn("wait", elapsed_days(F.col("order_date"), next_visit_at))
        .select(
            F.col("category").alias("from_category"),
            "to_category",
            "wait",
            F.lit(1).alias("count"),
            (F.col("is_first") & all_not_null("wait")).alias("stands_for_buyer"),
        )
    )


def _compute_follow_up_waits_by_day(purchases: DataFrame) -> DataFrame:
    """Compute follow-up waits for skewed buyers, with a `count` per wait. `stands_for_buyer` flags the shortest.

    The follow-up is on the category's next purchase day, or the one after if that day's last purchase is too soon.
    """
    visits = purchases.distinct()
    next_first_at = (
        F.lead("first_at")
        .over(Window.partitionBy(*BUYER_CATEGORY_KEYS).orderBy("day"))
        .alias("then_at")
    )
    daily_visits = aggregate_by_day(visits, BUYER_CATEGORY_KEYS).withColumn(
        "span", F.struct("first_at", "last_at", next_first_at)
    )
    next_day_lookup = (
        daily_visits.select("user_id", "day")
        .distinct()
        .join(daily_visits.select(*BUYER_CATEGORY_KEYS).distinct(), "user_id")
        .join(daily_visits, [*BUYER_CATEGORY_KEYS, "day"], "left")
        .withColumn("next", _earliest_of_later_days(F.col("span")))
        .select("user_id", "day", F.col("category").alias("to_category"), "next")
    )
    visit_at = F.col("order_date")
    # If a day's purchases straddle the 24-hour cutoff, the follow-up is among them and the wait must be one day.
    next_day_wait = F.greatest(elapsed_days(visit_at, F.col("next.first_at")), F.lit(1))
    fallback_wait = elapsed_days(visit_at, F.col("next.then_at"))
    wait = F.when(
        F.col("next.last_at") >= visit_at + MIN_WAIT, next_day_wait
    ).otherwise(fallback_wait)
    shortest_wait = F.min("wait").over(
        Window.partitionBy("user_id", *CATEGORY_PAIR_KEYS)
    )
    return (
        visits.withColumn("day", visit_at.cast("date"))
        .join(next_day_lookup, ["user_id", "day"])
        .groupBy(
            "user_id",
            F.col("category").alias("from_category"),
            "to_category",
            wait.alias("wait"),
        )
        .count()
        .withColumn("stands_for_buyer", F.col("wait") == shortest_wait)
        .drop("user_id")
    )


def _find_return_visits(purchases: DataFrame) -> DataFrame:
    """Get `category`, `items`, `wait` and `next_items` for each visit that has a return visit, with no extra shuffle."""
    next_visit = _earliest_after_min_wait(
        "struct(order_date, items)", *BUYER_CATEGORY_KEYS
    )
    return _pair_with_next_visit(_collect_baskets(purchases), next_visit)


def _find_return_visits_by_day(purchases: DataFrame) -> DataFrame:
    """Find return visits for skewed buyers, with the same output as `_find_return_visits`.

    Each visit is exploded into two events: a candidate at its own timestamp, and a forward as-of lookup 24 hours later.
    """
    visits = _collect_baskets(purchases)
    events = (
        visits.withColumn("asks", F.explode(F.lit([False, True])))
        .withColumn(
            "at",
            F.when(F.col("asks"), F.col("order_date") + MIN_WAIT).otherwise(
                F.col("order_date")
            ),
        )
        .withColumn("day", F.col("at").cast("date"))
    )
    candidate = F.when(~F.col("asks"), F.struct("order_date", "items"))
    same_day_match = F.min(candidate).over(
        Window.partitionBy(*BUYER_CATEGORY_KEYS, "day").orderBy(F.desc("at"))
    )
    daily_first_visits = events.groupBy(*BUYER_CATEGORY_KEYS, "day").agg(
        F.min(candidate).alias("later")
    )
    lookup_events = (
        events.withColumn("same_day", same_day_match)
        .where("asks")
        .join(
            daily_first_visits.withColumn(
                "later", _earliest_of_later_days(F.col("later"))
            ),
            [*BUYER_CATEGORY_KEYS, "day"],
        )
    )
    return _pair_with_next_visit(lookup_events, F.coalesce("same_day", "later"))


def _collect_baskets(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(*VISIT_KEYS).agg(F.collect_set("item_name").alias("items"))


def _pair_with_next_visit(visits: DataFrame, next_visit: Column) -> DataFrame:
    return (
        visits.withColumn("next", next_visit)
        .where(all_not_null("next"))
        .select(
            "category",
            "items",
            elapsed_days(F.col("order_date"), F.col("next.order_date")).alias("wait"),
            F.col("next.items").alias("next_items"),
        )
    )
