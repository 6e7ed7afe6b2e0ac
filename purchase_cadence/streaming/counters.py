"""Running totals maintained by streaming aggregation. State is one row per group, so it is never evicted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from purchase_cadence.functions.columns import all_not_null, with_column_no_pushdown
from purchase_cadence.functions.numbers import (
    is_finite_positive,
    parse_number,
    zero_below,
)
from purchase_cadence.operators.summary import ZERO_TOLERANCE
from purchase_cadence.scaling.limits import (
    SHUFFLE_PARTITIONS_KEY,
    settings,
    get_shuffle_partitions,
)
from purchase_cadence.sources.store import Batch
from purchase_cadence.streaming.job import StreamJob, is_late


class RunningTotals(StreamJob):
    """Upserts the groups updated by each micro-batch into the `totals` table."""

    output_mode = "update"
    key: tuple[str, ...]

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        # Every state partition writes files in every batch, so a partition count sized for raw rows is far too high.
        spark = stream_df.sparkSession
        n_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        with settings(spark, {SHUFFLE_PARTITIONS_KEY: str(n_partitions)}):
            return super().start(stream_df, **trigger)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.upsert("totals", batch_df, self.key)

    def read(self) -> DataFrame:
        return self.store.read("totals", self.key)


class WeeklyCounts(RunningTotals):
    """Counts purchase lines (`n_rows`) and late arrivals (`n_late`) per category and week, starting on Monday."""

    key = ("category", "week_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.where(all_not_null("category", "order_date"))
            .groupBy(
                "category",
                F.trunc(F.col("order_date").cast("date"), "week").alias("week_start"),
            )
            .agg(F.count("*").alias("n_rows"), F.count_if(is_late()).alias("n_late"))
        )


class ReportedWaitSummary(RunningTotals):
    """Computes summary statistics of valid `wait_days` and counts invalid reports, per service category (`cat`)."""

    key = ("cat",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_wait = F.when(is_finite_positive(F.col("_number")), F.col("_number"))
        return (
            with_column_no_pushdown(
                stream_df, "_number", parse_number(F.col("wait_days"))
            )
            .groupBy("cat")
            .agg(
                F.count(valid_wait).alias("n"),
                (F.count("*") - F.count(valid_wait)).alias("n_invalid"),
                F.avg(valid_wait).alias("mean"),
                zero_below(F.stddev(valid_wait), ZERO_TOLERANCE).alias("std"),
                zero_below(
                    F.stddev(valid_wait) / F.avg(valid_wait), ZERO_TOLERANCE
                ).alias("cv"),
                F.min(valid_wait).alias("shortest"),
                F.max(valid_wait).alias("longest"),
            )
        )
