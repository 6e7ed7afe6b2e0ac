"""Next-purchase analysis: cross-category follow-ups and item switching within a category."""

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.operators.follow_ups import (
    compute_cross_category_follow_ups,
    compute_item_switching,
)
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.sources.tables import read_table


def cross_category_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the follow-up purchase rate and delay for each ordered pair of categories, to time cross-selling."""
    return compute_cross_category_follow_ups(read_table(spark, data_dir, "purchases"))


CROSS_CATEGORY_WAITS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT user_id, category, order_date FROM purchases
    WHERE user_id IS NOT NULL AND category IS NOT NULL AND order_date IS NOT NULL),
follow_ups AS (
    SELECT user_id, a.category AS from_category, b.category AS to_category,
           {sql.days_between("a.order_date", "min(b.order_date)")} AS x
    FROM visits a JOIN visits b USING (user_id)
    WHERE a.category != b.category AND b.order_date >= a.order_date + INTERVAL 24 HOUR
    GROUP BY user_id, a.category, a.order_date, b.category)
SELECT from_category, to_category, n_visits, count(*) AS n_followed, count(DISTINCT user_id) AS n_users,
       count(*) / n_visits AS follow_rate, avg(x) AS mean_days, median(x) AS median_days
FROM follow_ups
JOIN (SELECT category AS from_category, count(*) AS n_visits FROM visits GROUP BY category) USING (from_category)
GROUP BY from_category, to_category, n_visits"""


def item_switching_on_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's repurchase rate and most common substitute when buyers return to its category."""
    return compute_item_switching(read_table(spark, data_dir, "purchases"))


ITEM_SWITCHING_ON_RETURN_SQL = f"""
WITH visits AS (
    SELECT user_id, category, order_date, list(DISTINCT item_name) AS items FROM purchases
    WHERE user_id || category || item_name IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
returns AS (
    SELECT category, unnest(a.items) AS item_name, arg_min(b.items, b.order_date) AS next_items,
           {sql.days_between("a.order_date", "min(b.order_date)")} AS x
    FROM visits a JOIN visits b USING (user_id, category) WHERE b.order_date >= a.order_date + INTERVAL 24 HOUR
    GROUP BY user_id, category, a.order_date, a.items),
outcomes AS (SELECT *, list_contains(next_items, item_name) AS kept FROM returns),
substitutes AS (
    SELECT category, item_name, substitute, count(*) AS n
    FROM (SELECT category, item_name, unnest(next_items) AS substitute FROM outcomes WHERE NOT kept)
    GROUP BY category, item_name, substitute
    QUALIFY row_number() OVER (PARTITION BY category, item_name ORDER BY n DESC, substitute) = 1)
SELECT category, item_name, count(*) AS n_returns, count(*) FILTER (kept) AS n_kept, n_kept / n_returns AS keep_rate,
       median(x) FILTER (kept) AS kept_days, median(x) FILTER (NOT kept) AS switched_days, substitute,
       coalesce(n, 0) AS n_substitute
FROM outcomes LEFT JOIN substitutes USING (category, item_name) GROUP BY category, item_name, substitute, n"""
