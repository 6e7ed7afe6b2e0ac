"""Streaming jobs that accept arbitrarily late purchases: the incremental cycle report and lapse alerts.

Both depend only on the waits between purchases. `update_waits` returns the waits that a batch closes, opens or splits,
and only those changes are stored.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import all_not_null
from purchase_cadence.functions.dates import (
    elapsed_days,
    weekly_date_sequence,
    timestamp_ntz_lit,
)
from purchase_cadence.operators.distribution import distribution_of
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS
from purchase_cadence.operators.peaks import with_peaks
from purchase_cadence.plans.summary_table import adjust_gap_counts
from purchase_cadence.sources.store import (
    SIGN_COL,
    Batch,
    partition_by_week,
    compute_net_changes,
)
from purchase_cadence.streaming.job import StreamJob
from purchase_cadence.streaming.waits import WAIT_PARTITIONING, update_waits


class CycleReportStream(StreamJob):
    """Maintains per-category wait statistics and KDE peaks in the `report` table."""

    layout = WAIT_PARTITIONING

    def __init__(
        self, spark: SparkSession, path: str, min_bandwidth: float | None = None
    ) -> None:
        super().__init__(spark, path)
        self.min_bandwidth = min_bandwidth

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        gaps_df = update_waits(batch, batch_df, min_days=1).where(all_not_null("until"))
        counts_df = adjust_gap_counts(
            batch,
            gaps_df.withColumn(
                "interval_days", elapsed_days(gaps_df["since"], gaps_df["until"])
            ),
        )
        distribution = distribution_of(
            counts_df, "category", count_col="count", min_samples=2
        )
        report = with_peaks(distribution, min_bandwidth=self.min_bandwidth)
        batch.replace(
            "report",
            report.select(
                "n", "mean", "median", "std", "iqr", "n_kde_peaks", "kde_peaks"
            ),
        )

    def read(self) -> DataFrame:
        return self.store.read("report")


class LapseAlerts(StreamJob):
    """Opens an alert when a buyer goes `lapse_days` without a purchase in a category, and closes it on the next one.

    The event-time clock is the latest purchase time seen. Late data can retract, update or add alerts. The start of
    every open wait is indexed by week in `timeline`, which identifies the buckets where a buyer may lapse as the clock
    advances.
    """

    key = (*BUYER_CATEGORY_KEYS, "last_order_date")
    layout = {
        **WAIT_PARTITIONING,
        "timeline": partition_by_week("since"),
        "alerts": partition_by_week("lapsed_at"),
    }

    def __init__(self, spark: SparkSession, path: str, lapse_days: int = 90) -> None:
        super().__init__(spark, path)
        self.lapse_days = lapse_days

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        if batch.facts.setdefault("lapse_days", str(self.lapse_days)) != str(
            self.lapse_days
        ):
            raise ValueError(
                f"The alerts in {self.store.folder.path} are for {batch.facts['lapse_days']} days."
            )
        waits_df = update_waits(batch, batch_df, self.lapse_days)
        batch.append(
            "timeline",
            waits_df.where(f"until IS NULL AND {SIGN_COL} > 0").select(
                *BUYER_CATEGORY_KEYS, "since"
            ),
        )

        # Rows with a null buyer or category also advance the clock.
        old_clock = (
            datetime.fromisoformat(batch.facts["clock"])
            if "clock" in batch.facts
            else None
        )
        new_clock = max(
            filter(None, [old_clock, batch_df.agg(F.max("order_date")).first()[0]]),
            default=None,
        )
        if new_clock:
            batch.facts["clock"] = new_clock.isoformat()
        if old_clock:
            # If this batch also closes a newly lapsed wait, its insertion and retraction cancel out.
            waits_df = waits_df.unionByName(
                self._falling_due(old_clock, new_clock), allowMissingColumns=True
            )

        lapsed_at = F.col("since") + timedelta(days=self.lapse_days)
        lapsed_df = waits_df.where(lapsed_at <= timestamp_ntz_lit(new_clock))
        alerts_df = lapsed_df.select(
            *BUYER_CATEGORY_KEYS, "since", lapsed_at, "until", SIGN_COL
        )
        batch.upsert(
            "alerts",
            compute_net_changes(
                alerts_df.toDF(*self.key, "lapsed_at", "returned_at", SIGN_COL)
            ),
            self.key,
        )

    def read(self) -> DataFrame:
        return self.store.read("alerts", self.key)

    def _falling_due(self, old_clock: datetime, new_clock: datetime) -> DataFrame:
        """Return the waits that were open before this batch and reach `lapse_days` between the two clock times."""
        lower_bound, upper_bound = (
            timestamp_ntz_lit(clock - timedelta(days=self.lapse_days))
            for clock in (old_clock, new_clock)
        )
        is_newly_lapsed = (F.col("since") > lower_bound) & (
            F.col("since") <= upper_bound
        )
        weeks_df = self.store.spark.tvf.explode(
            weekly_date_sequence(lower_bound, upper_bound)
        ).toDF("since")
        candidates_df = self.store.read(
            "timeline", parts=self.store.parts_of("timeline", weeks_df)
        ).where(is_newly_lapsed)
        histories_df = self.store.read(
            "histories",
            BUYER_CATEGORY_KEYS,
            parts=self.store.parts_of("histories", candidates_df),
        )
        return histories_df.selectExpr(
            *BUYER_CATEGORY_KEYS, "latest_at AS since", f"1 AS {SIGN_COL}"
        ).where(is_newly_lapsed)
