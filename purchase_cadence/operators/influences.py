"""Factors that affect repurchase timing: the previous purchase quantity and the day of the week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.operators.gaps import (
    BUYER_CATEGORY_KEYS,
    aggregate_purchase_days,
    with_gap,
)
from purchase_cadence.scaling.slicing import aggregate_per_owner

CROSS_PRODUCT_COLUMNS = ("xx", "xy", "yy")


def compute_stock_up_elasticities(
    purchases: DataFrame, min_samples: int = 30
) -> DataFrame:
    """Estimate, per category, the elasticity of the purchase gap with respect to the quantity bought.

    `elasticity` is the slope of log gap on the log of net units bought on the previous purchase day: 1 if
    doubling the units doubles the gap, 0 if quantity has no effect. Buyer fixed effects keep large households
    from being mistaken for stockpiling. `n` counts the gaps of buyers whose quantities vary.
    """
    return (
        aggregate_per_owner(purchases, "user_id", _compute_centred_sums)
        .where("varies")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_users"),
            *(F.sum(name).alias(name) for name in ("n", *CROSS_PRODUCT_COLUMNS)),
        )
        .where(F.col("n") >= min_samples)
        .selectExpr(
            "category",
            "n",
            "n_users",
            "xy / xx AS elasticity",
            "sqrt(try_divide(greatest(yy - xy * xy / xx, 0), n - n_users - 1) / xx) AS standard_error",
        )
    )


def compute_weekday_return_shares(gaps: DataFrame) -> DataFrame:
    """Compute the share of return visits on the same weekday, per category and purchase `weekday` (Monday is 1).

    Without weekly seasonality, `same_weekday_share` is about 1/7.
    """
    prev_weekday, return_weekday = (
        F.weekday(F.col(name).cast("date"))
        for name in ("prev_order_date", "order_date")
    )
    return gaps.groupBy(
        "category", (prev_weekday + 1).cast("long").alias("weekday")
    ).agg(
        F.count("*").alias("n"),
        F.avg("interval_days").alias("mean_days"),
        (F.count_if(prev_weekday == return_weekday) / F.count("*")).alias(
            "same_weekday_share"
        ),
    )


def _compute_centred_sums(purchases: DataFrame) -> DataFrame:
    """Compute centred sums of squares and cross products of log units (x) and log gaps (y) per buyer and category."""
    prev_quantity = F.lag("quantity").over(
        Window.partitionBy(*BUYER_CATEGORY_KEYS).orderBy("first_at")
    )
    return (
        with_gap(aggregate_purchase_days(purchases, totals=["quantity"]))
        .withColumn("units", prev_quantity)
        .where("interval_days > 0 AND units > 0")
        .groupBy(*BUYER_CATEGORY_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.expr("max(units) > min(units) AS varies"),
            *(
                F.expr(f"regr_s{product}(ln(interval_days), ln(units)) AS {product}")
                for product in CROSS_PRODUCT_COLUMNS
            ),
        )
    )
