"""Factors that affect or distort the measured purchase gaps."""

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.operators.gaps import purchase_gaps
from purchase_cadence.operators.influences import (
    compute_stock_up_elasticities,
    compute_weekday_return_shares,
)
from purchase_cadence.operators.spellings import normalize_spellings
from purchase_cadence.operators.summary import summarize_intervals
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.queries.common import read_gaps
from purchase_cadence.sources.tables import read_table


def stock_up_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-buyer elasticity of gap length with respect to quantity purchased, per category."""
    return compute_stock_up_elasticities(read_table(spark, data_dir, "purchases"))


STOCK_UP_EFFECT_SQL = f"""
WITH {sql.GAPS},
baskets AS (SELECT user_id, category, order_date::DATE AS day, sum(quantity) AS units FROM purchases GROUP BY ALL),
centred AS (
    SELECT user_id, category, ln(units) - avg(ln(units)) OVER own AS amount, ln(x) - avg(ln(x)) OVER own AS wait
    FROM (SELECT *, prev_order_date::DATE AS day FROM waits) JOIN baskets USING (user_id, category, day)
    WHERE units > 0 WINDOW own AS (PARTITION BY user_id, category)
    QUALIFY max(units) OVER own > min(units) OVER own)
SELECT category, count(*) AS n, count(DISTINCT user_id) AS n_users, elasticity,
       sqrt(sum(pow(wait - elasticity * amount, 2)) / (n - n_users - 1) / sum(amount * amount)) AS standard_error
FROM (SELECT *, regr_slope(wait, amount) OVER (PARTITION BY category) AS elasticity FROM centred)
GROUP BY category, elasticity HAVING n >= 30"""


def weekday_return_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of same-weekday repeat purchases, per category and weekday of the previous purchase."""
    return compute_weekday_return_shares(read_gaps(spark, data_dir))


WEEKDAY_RETURN_PATTERN_SQL = f"""
WITH {sql.GAPS}
SELECT category, isodow(prev_order_date) AS weekday, count(*) AS n, avg(x) AS mean_days,
       avg((isodow(order_date) = isodow(prev_order_date))::INT) AS same_weekday_share
FROM waits GROUP BY category, weekday"""


def merged_spelling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gaps per category after normalizing variants like 'pantry' and 'Pantry ' to the most common one."""
    purchases = read_table(spark, data_dir, "purchases")
    return summarize_intervals(
        purchase_gaps(normalize_spellings(purchases), sized_by=purchases)
    )


MERGED_SPELLING_SUMMARY_SQL = f"""
WITH spellings AS (
    SELECT category, first(category) OVER (
        PARTITION BY lower(nfc_normalize(trim(category))) ORDER BY count(*) DESC, category) AS usual
    FROM purchases GROUP BY category),
merged AS (SELECT * REPLACE (usual AS category) FROM purchases JOIN spellings USING (category)),
{sql.gaps("merged")}, {sql.statistics()}
SELECT category, {sql.SUMMARY_COLUMNS} FROM stats"""
