"""Streaming jobs that populate a purchase table: CSV export ingestion and purchase line deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.operators.amendments import LINE_VALUES
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.sources.csv_exports import (
    LoadOptions,
    LoadedExports,
    load_exports,
)
from purchase_cadence.sources.csv_lines import read_export_lines
from purchase_cadence.sources.filesystem import scratch_folder
from purchase_cadence.sources.store import PARTITION_COL, Batch, partition_by_week
from purchase_cadence.streaming.job import StreamJob

# Schema of Spark's `binaryFile` source. Files are opened only if `content` is selected.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class ExportIngest(StreamJob):
    """Loads the CSV exports that land in `input_dir` into the `purchases` and `quarantine` tables.

    A new undeclared column in an export is added to the table schema and is null for earlier rows.
    """

    layout = {"purchases": partition_by_week("order_date")}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        input_dir: str,
        loading: LoadOptions = LoadOptions(),
    ) -> None:
        super().__init__(spark, path)
        self.input_dir = input_dir
        self.loading = loading

    def arrivals(self, files_per_batch: int = 1000) -> DataFrame:
        """Return this job's input stream of new file paths. Files must be fully written when they appear."""
        reader = self.store.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        return reader.load(self.input_dir, "binaryFile", BINARY_FILE_SCHEMA).select(
            "path"
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        with scratch_folder(batch_df.sparkSession, "ingest") as work_dir:
            exports = self._load([path for (path,) in batch_df.collect()], work_dir)
            existing_schema_df = self.store.read(
                "purchases", like=exports.purchases, parts=[]
            )
            batch.append(
                "purchases",
                existing_schema_df.unionByName(
                    exports.purchases, allowMissingColumns=True
                ),
            )
            batch.append("quarantine", exports.quarantine)

    def read(self) -> DataFrame:
        return self._loaded().purchases

    def quarantine(self) -> DataFrame:
        """Return rejected files, overlong lines and unparseable dates, each with its rejection reason."""
        return self._loaded().quarantine

    def _load(self, paths: list[str], work_dir: str | None = None) -> LoadedExports:
        lines = read_export_lines(
            self.store.spark,
            self.input_dir,
            paths=paths,
            multi_line=self.loading.multi_line,
        )
        return load_exports(lines, self.loading, work_dir, reserved=[PARTITION_COL])

    def _loaded(self) -> LoadedExports:
        snapshot = self.store.snapshot()
        if not snapshot.latest().number:
            return self._load([])
        return LoadedExports(snapshot.read("purchases"), snapshot.read("quarantine"))


class PurchaseDeduplicator(StreamJob):
    """Appends each distinct purchase line once, no matter how late a duplicate arrives.

    Deduplicates against the stored table, because `dropDuplicates` without a watermark would keep every line in
    executor state forever. A duplicate has the same date as its original, so only the batch's weekly partitions are
    read, and only rows on the batch's dates are compared.
    """

    layout = {"lines": partition_by_week("order_date")}

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        incoming_df = batch_df.select(*LINE_VALUES)
        order_day = F.col("order_date").cast("date").alias("_day")
        stored_df = self.store.read(
            "lines", like=incoming_df, parts=self.store.parts_of("lines", incoming_df)
        ).select("*", order_day)
        existing_df = join_lookup(
            stored_df, incoming_df.select(order_day).distinct(), ["_day"], "left_semi"
        ).drop("_day")
        new_lines_df = (
            incoming_df.withColumn("_known", F.lit(False))
            .unionByName(existing_df.withColumn("_known", F.lit(True)))
            .groupBy(*LINE_VALUES)
            .agg(F.max("_known").alias("_known"))
            .where("NOT _known")
        )
        batch.append("lines", new_lines_df.drop("_known"))

    def read(self) -> DataFrame:
        return self.store.read("lines")
