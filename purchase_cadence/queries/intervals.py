"""Interval tables: one row per purchase, order or event, with the interval since the previous one."""

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.operators.intervals import (
    INTERVAL_COLUMNS,
    build_intervals,
    keep_repeat_buyers,
    order_intervals,
)
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.sources.tables import (
    FILE_POSITION_COLS,
    read_table,
    with_file_position,
)


def intervals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's purchases with the interval since their previous purchase in the same category."""
    return build_intervals(read_table(spark, data_dir, "purchases"))


INTERVALS_BY_CATEGORY_SQL = f"SELECT * FROM {sql.intervals()}"


def intervals_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's purchases with the interval since their previous purchase in any category."""
    intervals = build_intervals(
        read_table(spark, data_dir, "purchases"), category_col=None
    )
    return intervals.select(
        "line_id", "user_id", "order_date", "item_name", *INTERVAL_COLUMNS
    )


INTERVALS_BY_USER_SQL = f"""
WITH lines AS (SELECT line_id, user_id, order_date, item_name, 'any' AS category FROM purchases)
SELECT * EXCLUDE (category) FROM {sql.intervals("lines")}"""


def event_return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals between each user's consecutive events of the same type in the event log."""
    intervals = build_intervals(
        with_file_position(read_table(spark, data_dir, "events")),
        category_col="event_type",
        item_col=None,
        date_col="ts",
        tiebreak_cols=["event_id", *FILE_POSITION_COLS],
    )
    return intervals.withColumnsRenamed(
        {"prev_order_date": "prev_ts", "purchase_seq": "event_seq"}
    ).select(
        "event_id",
        "user_id",
        "event_type",
        "ts",
        "prev_ts",
        "interval_days",
        "event_seq",
    )


EVENT_RETURN_INTERVALS_SQL = f"""
WITH lines AS (SELECT *, event_type AS category, ts AS order_date FROM events)
SELECT event_id, user_id, event_type, ts, prev_order_date AS prev_ts, interval_days, purchase_seq AS event_seq
FROM {sql.intervals("lines", "event_id")}"""


def order_level_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals between each buyer's orders, counting all lines of an order as one purchase."""
    return order_intervals(read_table(spark, data_dir, "purchases"))


ORDER_LEVEL_INTERVALS_SQL = f"""
SELECT *, row_number() OVER w AS order_seq,
       {sql.days_between("lag(order_date) OVER w", "order_date")} AS interval_days
FROM (SELECT user_id, order_no, min(order_date) AS order_date, count(*) AS n_lines,
             count(DISTINCT category) AS n_categories
      FROM purchases WHERE user_id IS NOT NULL AND order_no IS NOT NULL AND order_date IS NOT NULL
      GROUP BY user_id, order_no)
WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_no)
QUALIFY count(*) OVER (PARTITION BY user_id) >= 2"""


def repeat_buyers(
    spark: SparkSession, data_dir: str, min_purchase: int = 10
) -> DataFrame:
    """Return the full purchase history of buyers with at least `min_purchase` purchases in any single category."""
    purchases = read_table(spark, data_dir, "purchases").select(
        "line_id", "user_id", "category", "order_date"
    )
    return keep_repeat_buyers(purchases, min_purchase)


REPEAT_BUYERS_SQL = """
SELECT line_id, user_id, category, order_date, max(in_category) OVER (PARTITION BY user_id) AS best_count
FROM (SELECT *, count(category) OVER (PARTITION BY user_id, category) AS in_category FROM purchases)
WHERE user_id IS NOT NULL QUALIFY best_count >= 10"""
