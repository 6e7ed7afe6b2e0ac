"""Buyer retention queries: return rates, time to next purchase and overdue buyers."""

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.operators import retention
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.sources.tables import read_table

_HISTORIES_CTE = """histories AS (
    SELECT user_id, category, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           (SELECT max(order_date) FROM purchases) AS clock
    FROM purchases WHERE user_id IS NOT NULL AND category IS NOT NULL AND order_date IS NOT NULL
    GROUP BY user_id, category)"""
_SURVIVAL_CTES = f"""{sql.GAPS}, {_HISTORIES_CTE},
spells AS (
    SELECT category, x, true AS returned FROM waits
    UNION ALL SELECT category, {sql.days_between("last_order_date", "clock")}, false FROM histories),
survival AS (
    SELECT *, product(1 - n_returned / n_at_risk) OVER (PARTITION BY category ORDER BY interval_days) AS still_waiting
    FROM (SELECT category, x AS interval_days, count(*) FILTER (returned) AS n_returned,
                 (sum(count(*)) OVER (PARTITION BY category ORDER BY x DESC))::BIGINT AS n_at_risk
          FROM spells GROUP BY category, x))"""


def next_purchase_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted next purchase date and days overdue for each buyer and category."""
    return retention.predict_due_dates(read_table(spark, data_dir, "purchases"))


NEXT_PURCHASE_DUE_SQL = f"""
WITH {sql.GAPS}, {sql.statistics(min_samples=1)}, {_HISTORIES_CTE}
SELECT user_id, category, last_order_date, coalesce(own_gaps, 0) AS n_gaps,
       ceil(CASE WHEN own_gaps >= 2 THEN own_median ELSE median END)::BIGINT AS expected_days,
       last_order_date::DATE + expected_days::INT AS due_date, clock::DATE - due_date AS days_overdue
FROM histories JOIN stats USING (category)
LEFT JOIN (SELECT user_id, category, count(*) AS own_gaps, median(x) AS own_median FROM waits GROUP BY ALL)
    USING (user_id, category)"""


def cohort_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat purchase rate and time to return for each category's monthly cohorts of new buyers."""
    return retention.compute_cohort_returns(read_table(spark, data_dir, "purchases"))


COHORT_RETURN_RATES_SQL = f"""
WITH {_HISTORIES_CTE},
returns AS (
    SELECT user_id, category, first_order_date,
           min(order_date) FILTER (order_date >= first_order_date + INTERVAL 24 HOUR) AS returned_at
    FROM histories JOIN purchases USING (user_id, category) GROUP BY user_id, category, first_order_date)
SELECT category, strftime(first_order_date, '%Y-%m') AS cohort_month, count(*) AS n_buyers,
       count(returned_at) AS n_returned, n_returned / n_buyers AS return_rate,
       median({sql.days_between("first_order_date", "returned_at")}) AS median_days
FROM returns GROUP BY category, cohort_month"""


def return_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to next purchase, right-censoring buyers who have not returned."""
    return retention.compute_survival_curve(
        retention.count_wait_outcomes(read_table(spark, data_dir, "purchases"))
    )


RETURN_SURVIVAL_CURVE_SQL = (
    f"WITH {_SURVIVAL_CTES} SELECT * FROM survival WHERE n_returned > 0"
)


def weekly_return_forecast(
    spark: SparkSession, data_dir: str, weeks: int = 8
) -> DataFrame:
    """Forecast how many buyers who have not yet returned will do so in each of the next `weeks` weeks."""
    return retention.expected_returns(
        retention.count_wait_outcomes(read_table(spark, data_dir, "purchases")), weeks
    )


WEEKLY_RETURN_FORECAST_SQL = f"""
WITH {_SURVIVAL_CTES},
waiting AS (SELECT category, x, unnest(range(1, 9)) AS week FROM spells WHERE NOT returned AND x > 0)
SELECT w.category, week, count(*) AS n_waiting,
       sum((sooner.still_waiting - later.still_waiting) / now.still_waiting) AS expected_returns
FROM waiting w
JOIN survival now ON now.category = w.category AND now.interval_days = x
ASOF JOIN survival sooner ON sooner.category = w.category AND sooner.interval_days <= x + 7 * (week - 1)
ASOF JOIN survival later ON later.category = w.category AND later.interval_days <= x + 7 * week
GROUP BY w.category, week"""


def active_buyer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, reactivated and lapsed buyers by day, based on each category's purchase cycle."""
    return retention.count_active_buyers(read_table(spark, data_dir, "purchases"))


ACTIVE_BUYER_BASE_SQL = f"""
WITH {sql.GAPS}, {sql.statistics(min_samples=1)},
covers AS (
    SELECT DISTINCT user_id, category, (2 * median)::BIGINT AS window_days, order_date::DATE AS first_day,
           first_day + window_days::INT AS last_day
    FROM purchases JOIN stats USING (category) WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
dates AS (SELECT DISTINCT user_id, category, unnest([first_day, last_day + 1]) AS change_date FROM covers),
states AS (
    SELECT user_id, category, change_date, window_days, change_date = min(first_day) AS is_first,
           bool_or(change_date BETWEEN first_day AND last_day) AS today,
           bool_or(change_date - 1 BETWEEN first_day AND last_day) AS yesterday
    FROM dates JOIN covers USING (user_id, category) GROUP BY user_id, category, change_date, window_days)
SELECT category, change_date, window_days, count(*) FILTER (is_first) AS n_new,
       count(*) FILTER (today AND NOT is_first) AS n_won_back, count(*) FILTER (yesterday) AS n_lapsed,
       (sum(n_new + n_won_back - n_lapsed) OVER (PARTITION BY category ORDER BY change_date))::BIGINT AS n_active
FROM states WHERE today != yesterday AND change_date <= (SELECT max(order_date) FROM purchases)
GROUP BY category, change_date, window_days"""
