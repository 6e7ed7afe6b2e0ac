"""Base for streaming jobs: one directory per job, one store batch per micro-batch, and idempotent replays."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from purchase_cadence.sources.store import Batch, Partitioner, Store

DEFAULT_LATENESS_TOLERANCE = timedelta(hours=168)


def is_late(tolerance: timedelta = DEFAULT_LATENESS_TOLERANCE) -> Column:
    """Check whether a row was received more than `tolerance` after its purchase time."""
    return F.col("received_at") > F.col("order_date") + tolerance


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `path`, which must be accessible to all executors.

    On restart, Spark replays the last micro-batch. If the store already committed it, the replay is skipped;
    otherwise none of its earlier writes are visible. Either way, no rows are lost or duplicated.
    """

    output_mode = "append"
    layout: Mapping[str, Partitioner] = {}

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path, self.layout)

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job. `trigger` takes the arguments of `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.folder.path}/checkpoint")
            .foreachBatch(self.commit)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, unless it has already been committed."""
        if self.store.has_batch(batch_id):
            # Spark's state store advances only if the micro-batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.batch(batch_id) as batch:
            self.process(batch_df, batch)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, with state managed by Spark."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write the changes for one micro-batch of `prepare`'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""
