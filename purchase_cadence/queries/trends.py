"""Purchase gap trends over time and comparisons across categories, client types and sales channels."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import with_column_no_pushdown
from purchase_cadence.functions.dates import parse_date
from purchase_cadence.operators import comparisons, trends
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS, purchase_gaps
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.queries.common import read_gaps
from purchase_cadence.sources.csv_exports import export_records
from purchase_cadence.sources.csv_lines import with_headers
from purchase_cadence.sources.tables import adapt_invoices, read_table


def monthly_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gap statistics for each category."""
    return trends.compute_monthly_trend(read_gaps(spark, data_dir))


MONTHLY_GAP_TREND_SQL = f"""
WITH dated AS (SELECT *, date_trunc('month', order_date) AS month FROM purchases),
{sql.gaps("dated")}, {sql.statistics("category, month")}
SELECT now.category, strftime(now.month, '%Y-%m') AS purchase_month, now.n, now.mean, now.median, now.iqr,
       now.median - earlier.median AS median_change
FROM stats now
LEFT JOIN stats earlier ON earlier.category = now.category AND earlier.month = now.month - INTERVAL 1 MONTH"""


def month_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat purchases by category, previous purchase month and purchase month."""
    return trends.count_month_transitions(read_gaps(spark, data_dir))


MONTH_TRANSITION_MATRIX_SQL = f"""
WITH {sql.GAPS}
SELECT *, n / sum(n) OVER (PARTITION BY category, prev_purchase_month) AS share
FROM (SELECT category, strftime(prev_order_date, '%Y-%m') AS prev_purchase_month,
             strftime(order_date, '%Y-%m') AS purchase_month, count(*) AS n, count(DISTINCT user_id) AS n_users
      FROM waits GROUP BY ALL)"""


def cycle_drift_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quarter-over-quarter drift in each category's gap distribution."""
    return comparisons.compute_quarterly_drift(read_gaps(spark, data_dir))


CYCLE_DRIFT_BY_QUARTER_SQL = f"""
WITH {sql.GAPS},
samples AS (
    SELECT category, date_trunc('quarter', order_date)::DATE AS quarter_start, list(x) AS xs, count(*) AS n
    FROM waits GROUP BY ALL HAVING n >= 2),
lengths AS (
    SELECT a.category, a.quarter_start, a.n, b.n AS n_before, a.xs AS xs_a, b.xs AS xs_b,
           unnest(list_distinct(a.xs || b.xs)) AS days
    FROM samples a JOIN samples b ON a.category = b.category AND a.quarter_start = b.quarter_start + INTERVAL 3 MONTH)
SELECT category, quarter_start, n, n_before, max(apart) / (n * n_before) AS ks_distance,
       first(days ORDER BY apart DESC, days) AS at_days
FROM (SELECT *, abs(len([x FOR x IN xs_a IF x <= days]) * n_before - len([x FOR x IN xs_b IF x <= days]) * n) AS apart
      FROM lengths)
GROUP BY category, quarter_start, n, n_before"""


def category_distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the categories' gap distributions."""
    return comparisons.compute_category_distances(read_gaps(spark, data_dir))


CATEGORY_DISTRIBUTION_DISTANCE_SQL = f"""
WITH {sql.GAPS}, {sql.statistics()},
shares AS (
    SELECT category, n, x, sum(coalesce(weight, 0)) OVER (PARTITION BY category ORDER BY x) / n AS share
    FROM (SELECT category, n, unnest(range((SELECT max(x) + 1 FROM waits))) AS x FROM stats)
    LEFT JOIN (SELECT category, x, count(*) AS weight FROM waits GROUP BY ALL) USING (category, x))
SELECT a.category AS category_a, b.category AS category_b, a.n AS n_a, b.n AS n_b,
       max(abs(a.share - b.share)) AS ks_distance, sum(abs(a.share - b.share)) AS shift_days
FROM shares a JOIN shares b ON a.x = b.x AND a.category < b.category GROUP BY ALL"""


def client_type_gap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether client type A has longer gaps than type B in each category (Mann-Whitney U test)."""
    gaps = read_gaps(spark, data_dir, ["client_type"])
    client_type = F.col("client_type")
    return comparisons.rank_sum_test(
        gaps, ["category"], "interval_days", client_type == "A", client_type == "B"
    )


CLIENT_TYPE_GAP_TEST_SQL = f"""
WITH {sql.GAPS}
SELECT category, count(*) FILTER (client_type = 'A') AS n_a, count(*) - n_a AS n_b,
       sum(place + (ties - 1) / 2) FILTER (client_type = 'A') - n_a * (n_a + 1) / 2 AS u_stat,
       u_stat / (n_a * n_b) AS a_longer,
       CASE WHEN min(x) < max(x) THEN (u_stat - n_a * n_b / 2)
           / sqrt(n_a * n_b / 12 * (count(*) + 1 - sum(ties * ties - 1) / (count(*) * (count(*) - 1)))) END AS z_score
FROM (SELECT *, rank() OVER (PARTITION BY category ORDER BY x) AS place,
             count(*) OVER (PARTITION BY category, x) AS ties
      FROM waits WHERE client_type IN ('A', 'B'))
GROUP BY category HAVING n_a > 0 AND n_b > 0"""


def compare_sales_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gaps per category across the web shop, the shops' CSV exports and the invoice system.

    Each channel has its own buyer IDs, so buyers are never matched across channels.
    """
    exports = export_records(with_headers(read_table(spark, data_dir, "csv_lines")))
    purchases_by_channel = {
        "web": read_table(spark, data_dir, "purchases"),
        "shop": with_column_no_pushdown(
            exports, "order_date", parse_date(F.col("order_date"))
        ),
        "invoice": adapt_invoices(read_table(spark, data_dir, "invoice_lines")),
    }
    channel_dfs = (
        purchases.select(
            F.lit(channel).alias("channel"), *BUYER_CATEGORY_KEYS, "order_date"
        )
        for channel, purchases in purchases_by_channel.items()
    )
    gaps = purchase_gaps(
        reduce(DataFrame.union, channel_dfs),
        [*BUYER_CATEGORY_KEYS, "channel"],
        read_once=True,
    )
    return comparisons.compare_channels(gaps)


COMPARE_SALES_CHANNELS_SQL = f"""
WITH {sql.EXPORTS},
everywhere AS (
    SELECT 'web' AS channel, user_id, category, order_date FROM purchases
    UNION ALL SELECT 'shop', user_id, category, order_date FROM records
    UNION ALL SELECT 'invoice', customer_id::VARCHAR, category, {sql.parsed_date("invoice_date")} FROM invoice_lines),
{sql.gaps("everywhere", "channel, user_id, category", "order_date")}, {sql.statistics("channel, category")}
SELECT channel, category, n, mean, median, pooled_median
FROM stats JOIN (SELECT category, median(x) AS pooled_median FROM waits GROUP BY category) USING (category)"""
