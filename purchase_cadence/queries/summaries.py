"""Summary statistics of purchase gaps, at grains from the whole dataset down to individual buyers."""

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.operators import summary
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS, purchase_gaps
from purchase_cadence.operators.moments import compute_group_statistics
from purchase_cadence.operators.summary import summarize_intervals
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.queries.common import read_gaps, read_order_gaps
from purchase_cadence.sources.tables import read_table


def summary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps between purchases in each category."""
    return summarize_intervals(read_gaps(spark, data_dir))


SUMMARY_BY_CATEGORY_SQL = f"WITH {sql.GAPS}, {sql.statistics()} SELECT category, {sql.SUMMARY_COLUMNS} FROM stats"


def summary_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one overall summary of the gaps between each buyer's purchases, regardless of category."""
    gaps = purchase_gaps(read_table(spark, data_dir, "purchases"), ["user_id"])
    return summarize_intervals(gaps, group_cols=None)


SUMMARY_GLOBAL_SQL = f"WITH {sql.gaps(keys='user_id')}, {sql.statistics('')} SELECT {sql.SUMMARY_COLUMNS} FROM stats"


def user_cadence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gaps per buyer and category, reusing the partitioning from the gap computation."""
    return summarize_intervals(
        read_gaps(spark, data_dir), group_cols=BUYER_CATEGORY_KEYS
    )


USER_CADENCE_PROFILE_SQL = f"""
WITH {sql.GAPS}, {sql.statistics("user_id, category")} SELECT user_id, category, {sql.SUMMARY_COLUMNS} FROM stats"""


def summary_reported_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics of fractional wait times reported by service firms, including single-row groups."""
    waits = read_table(spark, data_dir, "reported_waits")
    return summarize_intervals(
        waits, "wait_days", ["cat", "client_type"], min_samples=1
    )


SUMMARY_REPORTED_WAITS_SQL = f"""
WITH {sql.REPORTED_WAITS}, {sql.statistics("cat, client_type", 1)}
SELECT cat, client_type, {sql.SUMMARY_COLUMNS} FROM stats"""


def approx_wait_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each service's wait time quartiles and 95th percentile, with at most 0.1% rank error."""
    return summary.sketch_quantiles(
        read_table(spark, data_dir, "reported_waits"), "wait_days", "cat"
    )


def order_history_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps between a customer's orders of the same brand, by brand and market segment."""
    gaps = read_order_gaps(spark, data_dir, "p_brand")
    segments = read_table(spark, data_dir, "customer").selectExpr(
        "c_custkey AS user_id", "c_mktsegment"
    )
    return summarize_intervals(
        gaps.join(segments, "user_id", "left"), group_cols=["p_brand", "c_mktsegment"]
    )


ORDER_HISTORY_BRAND_SUMMARY_SQL = f"""
WITH lines AS (
    SELECT o_custkey, p_brand, c_mktsegment, o_orderdate AS order_date
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    LEFT JOIN customer ON o_custkey = c_custkey),
{sql.gaps("lines", "o_custkey, p_brand", "order_date")}, {sql.statistics("p_brand, c_mktsegment")}
SELECT p_brand, c_mktsegment, {sql.SUMMARY_COLUMNS} FROM stats"""


def segment_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact gap statistics by category and country, by category, and overall."""
    grains = {"country": ["category", "country"], "category": ["category"], "all": []}
    statistics = summary.compute_statistics_by_grain(
        read_gaps(spark, data_dir, ["country"]), grains
    )
    return statistics.select(
        "grain", "category", "country", "n", "mean", "median", "std", "iqr"
    )


SEGMENT_SUMMARY_ROLLUP_SQL = f"""
WITH {sql.GAPS}
SELECT CASE grouping(category, country) WHEN 0 THEN 'country' WHEN 1 THEN 'category' ELSE 'all' END AS grain,
       category, country, count(*) AS n, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS std,
       quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
FROM waits GROUP BY ROLLUP (category, country) HAVING n >= 2"""


def gap_by_purchase_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gaps by category and purchase sequence number to show whether they shorten with repeat purchases."""
    statistics = compute_group_statistics(
        read_gaps(spark, data_dir), ["category", "purchase_seq"], min_samples=2
    )
    return statistics.select("category", "purchase_seq", "n", "mean", "median", "std")


GAP_BY_PURCHASE_NUMBER_SQL = f"""
WITH {sql.GAPS}, {sql.statistics("category, purchase_seq")}
SELECT category, purchase_seq, n, mean, median, std FROM stats"""


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of gap lengths per category, with relative and cumulative frequencies."""
    return summary.count_gaps(read_gaps(spark, data_dir))


GAP_HISTOGRAM_SQL = f"""
WITH {sql.GAPS}
SELECT DISTINCT category, x AS interval_days, count(*) OVER (PARTITION BY category, x) AS n,
       n / count(*) OVER (PARTITION BY category) AS share,
       cume_dist() OVER (PARTITION BY category ORDER BY x) AS cumulative_share
FROM waits"""


def gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose gap is an outlier for their category, using Tukey's fences."""
    gaps = read_gaps(spark, data_dir, ["line_id"]).select(
        "line_id", *BUYER_CATEGORY_KEYS, "interval_days"
    )
    return summary.find_gap_outliers(gaps)


GAP_OUTLIERS_SQL = f"""
WITH {sql.GAPS}, {sql.statistics()}
SELECT line_id, user_id, category, x AS interval_days, CASE WHEN x < q1 THEN 'short' ELSE 'long' END AS side,
       CASE WHEN x < q1 THEN q1 - 1.5 * iqr ELSE q3 + 1.5 * iqr END AS fence
FROM waits JOIN stats USING (category) WHERE x NOT BETWEEN q1 - 1.5 * iqr AND q3 + 1.5 * iqr"""
