"""Data profiling for a purchase table: row counts, category frequencies and buyers that skew the statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import all_not_null
from purchase_cadence.functions.dates import month_label, month_start
from purchase_cadence.operators.gaps import (
    BUYER_CATEGORY_KEYS,
    aggregate_by_day,
    with_gap,
)
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.ordering import with_row_index
from purchase_cadence.scaling.slicing import aggregate_per_owner

# Theta sketches retain 2^14 hashes: exact up to that many buyers, with a standard error of 0.8% above that.
SKETCH_BITS = 14
# A large category has one sketch per input partition, so the merge is distributed across this many tasks.
MERGE_FAN_IN = 256


def profile_purchases(purchases: DataFrame) -> DataFrame:
    """Return one row with the row, column, buyer and category counts and the first and last order date."""
    return purchases.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(purchases.columns)).cast("long").alias("n_columns"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("category").alias("n_categories"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def rank_by_frequency(df: DataFrame, column: str = "category") -> DataFrame:
    """Return the non-null values of `column` with their count (`n_rows`) and rank (`place`), most frequent first."""
    counts = (
        df.where(all_not_null(column)).groupBy(column).agg(F.count("*").alias("n_rows"))
    )
    return with_row_index(counts.orderBy(F.desc("n_rows"), column), "place")


def estimate_buyers(purchases: DataFrame) -> DataFrame:
    """Return `n_rows` and `approx_users` per category and month, plus a rollup with `purchase_month` 'all'.

    Monthly sketches are merged into the rollup, so the table is scanned once. Theta sketches retain the
    smallest hashes, which makes the estimate independent of row order and duplicate rows.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)
    return (
        purchases.where(all_not_null(*BUYER_CATEGORY_KEYS, "order_date"))
        .groupBy(
            "category",
            month_start(F.col("order_date")).alias("month"),
            F.spark_partition_id() % MERGE_FAN_IN,
        )
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        .withColumn(
            "purchase_month",
            F.explode(F.array(month_label(F.col("month")), F.lit("all"))),
        )
        .groupBy("category", "purchase_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "approx_users"
            ),
        )
    )


def shared_accounts(purchases: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return user ids with at least `min_percent` of all rows, such as a guest checkout, and their `n_rows`."""
    meets_threshold = (
        F.col("n_rows") * 100 >= min_percent * purchases.agg(F.count("*")).scalar()
    )
    counts = (
        purchases.where(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.where(meets_threshold)


def measure_shared_account_effect(
    gaps: DataFrame, shared_users: DataFrame
) -> DataFrame:
    """Return each category's gap count, mean and median with (`_all`) and without (`_personal`) shared accounts."""
    counts = (
        join_lookup(
            gaps,
            shared_users.select("user_id", F.lit(True).alias("_shared")),
            ["user_id"],
            "left",
        )
        .groupBy("category", "interval_days")
        .agg(
            F.count("*").alias("all"),
            F.count_if(F.col("_shared").isNull()).alias("personal"),
        )
    )
    measures = [
        measure
        for scope in ("all", "personal")
        for measure in (
            F.sum(scope).alias(f"n_{scope}"),
            F.try_divide(
                F.sum(F.col(scope) * F.col("interval_days")), F.sum(scope)
            ).alias(f"mean_{scope}"),
            F.percentile("interval_days", 0.5, F.col(scope)).alias(f"median_{scope}"),
        )
    ]
    return counts.groupBy("category").agg(*measures)


def sweep_min_purchase(purchases: DataFrame, max_threshold: int = 20) -> DataFrame:
    """Return the retained buyer, row and gap counts and `mean_gap` per `min_purchase` from 1 to `max_threshold`."""
    total_cols = ("n_users", "n_rows", "n_gaps", "gap_days")
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in total_cols]
    buyers = aggregate_per_owner(purchases, "user_id", _compute_buyer_totals).where(
        all_not_null("user_id", "best")
    )
    qualifying_totals = (
        buyers.groupBy(F.least("best", F.lit(max_threshold)).alias("best"))
        .agg(*sum_exprs)
        .select(
            F.explode(F.sequence(F.lit(1), "best")).alias("min_purchase"), *total_cols
        )
    )
    thresholds = purchases.sparkSession.range(
        1, max_threshold + 1, numPartitions=1
    ).toDF("min_purchase")
    return (
        qualifying_totals.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("min_purchase")
        .agg(*sum_exprs)
        .withColumn("mean_gap", F.try_divide("gap_days", "n_gaps"))
        .drop("gap_days")
    )


def _compute_buyer_totals(purchases: DataFrame) -> DataFrame:
    """Return each buyer's total rows, gaps and gap days, plus `best`, their highest row count in any category."""
    has_category = all_not_null("category")
    gap = F.when(has_category, F.nullifzero("interval_days"))
    return (
        with_gap(aggregate_by_day(purchases, BUYER_CATEGORY_KEYS))
        .groupBy(*BUYER_CATEGORY_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count(gap).alias("n_gaps"),
            F.sum(gap).alias("gap_days"),
        )
        .groupBy("user_id")
        .agg(
            F.max(F.when(has_category, F.col("n_rows"))).alias("best"),
            F.lit(1).alias("n_users"),
            *(F.sum(name).alias(name) for name in ("n_rows", "n_gaps", "gap_days")),
        )
    )
