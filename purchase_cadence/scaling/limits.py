"""Thresholds and settings that control partitioning. They never affect query results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_KEY = "spark.purchase_cadence.taskRows"
BROADCAST_BYTES_KEY = "spark.purchase_cadence.broadcastBytes"
STORE_BUCKETS_KEY = "spark.purchase_cadence.storeBuckets"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows to sort per task; larger tables are checked for skewed groups to split."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def get_store_buckets(spark: SparkSession) -> int:
    """Return the number of hash buckets for a new store's large tables."""
    return int(spark.conf.get(STORE_BUCKETS_KEY, None) or get_shuffle_partitions(spark))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, CPU-intensive data across all cores so that AQE does not coalesce it into one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys` so that processing `n_rows` rows averages at most `task_rows` rows per task.

    AQE sizes partitions by compressed bytes instead, which can leave a task with millions of rows.
    """
    spark = df.sparkSession
    if n_rows <= task_rows(spark):
        return df.repartition(*keys)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(
        n_cores * math.ceil(n_rows / (n_cores * task_rows(spark))), *keys
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
