"""Monthly trends in purchase intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.functions.dates import month_label, month_start
from purchase_cadence.operators.moments import compute_group_statistics


def compute_monthly_trend(gaps: DataFrame, min_samples: int = 2) -> DataFrame:
    """Summarize intervals by category and end month, with the month-over-month `median_change`."""
    monthly_gaps = gaps.withColumn("_month", month_start(F.col("order_date")))
    month_window = Window.partitionBy("category").orderBy("_month")
    is_consecutive_month = F.lag("_month").over(month_window) == F.add_months(
        "_month", -1
    )
    return compute_group_statistics(
        monthly_gaps, ["category", "_month"], min_samples=min_samples
    ).select(
        "category",
        month_label(F.col("_month")).alias("purchase_month"),
        "n",
        "mean",
        "median",
        "iqr",
        F.when(
            is_consecutive_month, F.col("median") - F.lag("median").over(month_window)
        ).alias("median_change"),
    )


def count_month_transitions(gaps: DataFrame) -> DataFrame:
    """Count transitions from purchase month to repurchase month per category, with their `share` of the former."""
    month_cols = {
        "prev_purchase_month": "prev_order_date",
        "purchase_month": "order_date",
    }
    prev_month_window = Window.partitionBy("category", "prev_purchase_month")
    return (
        gaps.groupBy(
            "user_id",
            "category",
            *(month_start(F.col(src)).alias(name) for name, src in month_cols.items())
        )
        .count()
        .groupBy("category", *month_cols)
        .agg(F.sum("count").alias("n"), F.count("*").alias("n_users"))
        .withColumn("share", F.col("n") / F.sum("n").over(prev_month_window))
        .withColumns({name: month_label(F.col(name)) for name in month_cols})
    )
