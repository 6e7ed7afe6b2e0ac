"""Test that partition sizes and shuffle volume stay small as tables grow."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.models.spend import build_spend_features
from purchase_cadence.operators.density import estimate_curve_points
from purchase_cadence.operators.follow_ups import (
    compute_cross_category_follow_ups,
    compute_item_switching,
)
from purchase_cadence.scaling.limits import TASK_ROWS_KEY, settings
from purchase_cadence.scaling.slicing import aggregate_per_owner
from tests.building import BURST_TIME, table
from tests.comparing import get_physical_plan


@pytest.fixture(scope="module")
def purchases(spark):
    """Return single-line orders ten minutes apart, with 10% skewed to one shared user ID."""
    return spark.range(24_000, numPartitions=4).selectExpr(
        "IF(id % 10 = 0, 'guest', string(id % 2000)) AS user_id",
        "string(id) AS order_no",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL 10 MINUTES AS order_date",
        "string(id % 7) AS category",
        "string(id % 3) AS item_name",
        "1L AS quantity",
        "2.5D AS unit_price",
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_curve_points_are_generated_in_bounded_partitions_and_not_shuffled(spark):
    waits = spark.range(1200).selectExpr("id % 400 AS service", "1 + id / 7 AS wait")
    with settings(spark, {TASK_ROWS_KEY: "40000"}):
        points = estimate_curve_points(waits, "service", "wait")
        sizes = count_rows_per_partition(points)
        plan = get_physical_plan(points)
    assert sum(sizes) == 400 * 2048
    assert max(sizes) <= 2 * 40_000
    assert "grid_idx" not in plan.partition("Exchange")[2]


def test_aggregate_per_owner_bounds_partition_size(spark, purchases):
    member_purchases = purchases.where("user_id != 'guest'")
    with settings(spark, {TASK_ROWS_KEY: "1000"}):
        sizes = count_rows_per_partition(
            aggregate_per_owner(member_purchases, "user_id", lambda df: df.distinct())
        )
    assert sum(sizes) == 21_600
    assert max(sizes) <= 2 * 1000


def test_spend_feature_partitioning_accounts_for_per_period_fan_out(spark, purchases):
    single_sales = purchases.withColumn("user_id", F.col("order_no"))
    with settings(spark, {TASK_ROWS_KEY: "3000"}):
        sizes = count_rows_per_partition(
            build_spend_features(
                single_sales, datetime(2025, 10, 1), timedelta(days=90)
            )
        )
    assert sum(sizes) == 4 * 24_000
    assert max(sizes) <= 2 * 3000


def test_cross_category_follow_ups_shuffle_non_skewed_buyers_once(purchases):
    assert (
        get_physical_plan(compute_cross_category_follow_ups(purchases)).count(
            "Exchange hashpartitioning(user_id"
        )
        == 1
    )


def test_follow_up_requires_full_day_at_microsecond_precision_across_dst(spark):
    start = BURST_TIME - timedelta(hours=12)
    cutoff = start + timedelta(days=1)
    rows = [
        *((user, "tea", start) for user in ("ann", "bo")),
        ("ann", "cups", cutoff),
        ("bo", "cups", cutoff - timedelta(microseconds=1)),
        ("bo", "cups", cutoff + timedelta(days=3)),
    ]
    purchases = table(
        spark, "user_id string, category string, order_date timestamp_ntz", rows * 2
    )
    assert compute_cross_category_follow_ups(purchases).collect() == [
        ("tea", "cups", 2, 2, 2, 1.0, 2.5, 2.5)
    ]


def test_item_switching_shuffles_non_skewed_buyers_once_without_joins(purchases):
    plan = get_physical_plan(compute_item_switching(purchases))
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert "Join" not in plan
