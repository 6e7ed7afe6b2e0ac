"""Compute the interval between each incoming purchase and the previous one, within a lateness tolerance."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.functions.columns import is_true, all_not_null
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS
from purchase_cadence.plans.interval_table import KEY, upsert_intervals
from purchase_cadence.sources.store import Batch, partition_by_hash, partition_by_week
from purchase_cadence.streaming.job import (
    DEFAULT_LATENESS_TOLERANCE,
    StreamJob,
    is_late,
)


class IntervalStream(StreamJob):
    """Maintains intervals for purchases received within `tolerance` of their event time, regardless of batch order.

    Lateness is bounded, so rows are partitioned by week and each batch reads only the most recent partitions.
    """

    layout = {
        "intervals": partition_by_week("order_date"),
        "histories": partition_by_hash(*BUYER_CATEGORY_KEYS),
        "too_late": partition_by_week("received_at"),
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance: timedelta = DEFAULT_LATENESS_TOLERANCE,
    ) -> None:
        super().__init__(spark, path)
        self.tolerance = tolerance

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        valid_df = batch_df.where(all_not_null(*BUYER_CATEGORY_KEYS, "order_date"))
        is_too_late = is_true(is_late(self.tolerance))
        batch.append("too_late", valid_df.where(is_too_late))
        upsert_intervals(batch, valid_df.where(~is_too_late))

    def read(self) -> DataFrame:
        """Return all accepted purchases. An out-of-order arrival can still update the intervals of later purchases."""
        return self.store.read("intervals", KEY)

    def too_late(self) -> DataFrame:
        """Return the rows rejected for exceeding the lateness tolerance."""
        return self.store.read("too_late")
