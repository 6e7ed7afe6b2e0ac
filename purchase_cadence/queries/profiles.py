"""Data profiling queries for the purchases table."""

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.operators import profile
from purchase_cadence.operators.gaps import purchase_gaps
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.scaling.workspace import new_work_dir
from purchase_cadence.sources.outputs import publish
from purchase_cadence.sources.tables import read_table


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column, buyer and category counts and the date range of the purchases table."""
    return profile.profile_purchases(read_table(spark, data_dir, "purchases"))


DATASET_PROFILE_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE purchases)) AS n_columns,
       count(DISTINCT user_id) AS n_users, count(DISTINCT category) AS n_categories,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM purchases"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by their number of purchase lines."""
    return profile.rank_by_frequency(read_table(spark, data_dir, "purchases"))


CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, category) AS place
FROM purchases WHERE category IS NOT NULL GROUP BY category"""


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category, monthly and overall, without shuffling buyer IDs."""
    return profile.estimate_buyers(read_table(spark, data_dir, "purchases"))


def shared_account_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how shared accounts, such as a guest checkout, distort each category's purchase gaps.

    User IDs that account for at least 1% of all rows are written to `shared_accounts` with their row counts.
    """
    purchases = read_table(spark, data_dir, "purchases")
    target_dir = output_dir or new_work_dir(spark, "screen")
    outputs = publish(
        spark, target_dir, shared_accounts=profile.shared_accounts(purchases)
    )
    return profile.measure_shared_account_effect(
        purchase_gaps(purchases), outputs.read("shared_accounts")
    )


SHARED_ACCOUNT_SCREEN_SQL = f"""
WITH {sql.GAPS},
buyers AS (
    SELECT user_id, count(*) * 100 < (SELECT count(*) FROM purchases) AS personal FROM purchases GROUP BY user_id)
SELECT category, count(*) AS n_all, avg(x) AS mean_all, median(x) AS median_all,
       count(*) FILTER (personal) AS n_personal, avg(x) FILTER (personal) AS mean_personal,
       median(x) FILTER (personal) AS median_personal
FROM waits JOIN buyers USING (user_id) GROUP BY category"""


def repeat_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying buyer count and mean gap for each minimum-purchase threshold from 1 to 20."""
    return profile.sweep_min_purchase(read_table(spark, data_dir, "purchases"))


REPEAT_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.GAPS},
buyers AS (
    SELECT user_id, max(in_category) AS best, sum(n) AS n_rows
    FROM (SELECT user_id, count(category) AS in_category, count(*) AS n FROM purchases GROUP BY user_id, category)
    WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT min_purchase, count(user_id) AS n_users, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
       coalesce(sum(gaps), 0)::BIGINT AS n_gaps, sum(days) / sum(gaps) AS mean_gap
FROM range(1, 21) AS thresholds(min_purchase)
LEFT JOIN buyers ON best >= min_purchase
LEFT JOIN (SELECT user_id, count(*) AS gaps, sum(x) AS days FROM waits GROUP BY user_id) USING (user_id)
GROUP BY min_purchase"""
