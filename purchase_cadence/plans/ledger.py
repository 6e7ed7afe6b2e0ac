"""A persisted purchase table that merges amendments: corrections, missing lines and cancellations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.operators.amendments import (
    LINE_VALUES,
    PRECEDENCE,
    get_latest_amendments,
)
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.workspace import materialize
from purchase_cadence.sources.store import Batch, Store, partition_by_hash

TABLE, KEY = "lines", ["line_id"]
LEDGER_LAYOUT = {TABLE: partition_by_hash(*KEY)}


class PurchaseLedger:
    """Purchase lines keyed by `line_id`, each with its latest applied amendment.

    Voided lines are kept as tombstones so that an older, late-arriving amendment cannot restore them.
    The result is therefore independent of amendment order, batching and duplicate delivery.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path, LEDGER_LAYOUT)

    def load(self, purchases: DataFrame) -> None:
        """Load the original purchases as batch 0. This is a no-op if that batch already exists."""
        if not self.store.has_batch(0):
            with self.store.batch(0) as batch:
                initialize_ledger(batch, purchases)

    def merge(self, batch_id: int, amendments: DataFrame) -> None:
        """Merge a batch of amendments, writing only the changed lines. Batch ids start at 1."""
        if not self.store.has_batch(batch_id):
            with self.store.batch(batch_id) as batch:
                apply_ledger_amendments(batch, amendments)

    def read(self) -> DataFrame:
        """Return the non-voided lines with their `origin`: 'kept', 'updated' or 'inserted'."""
        origin = (
            F.when(F.col("amendment_id").isNull(), "kept")
            .when(F.col("is_original"), "updated")
            .otherwise("inserted")
        )
        return (
            self.store.read(TABLE, KEY)
            .where("NOT is_void")
            .select("line_id", *LINE_VALUES, origin.alias("origin"))
        )


def initialize_ledger(
    batch: Batch, purchases: DataFrame, value_cols: Sequence[str] = LINE_VALUES
) -> None:
    """Initialize a ledger with the `value_cols` of `purchases`. The store must use `LEDGER_LAYOUT`."""
    lines = purchases.selectExpr(
        "line_id",
        "CAST(NULL AS timestamp_ntz) AS amended_at",
        "CAST(NULL AS bigint) AS amendment_id",
        "false AS is_void",
        *value_cols,
        "true AS is_original",
    )
    batch.upsert(TABLE, lines, KEY)


def apply_ledger_amendments(
    batch: Batch, amendments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert amendments that are new or supersede a stored line. Return the non-voided before and after images."""
    latest_amendments = materialize(get_latest_amendments(amendments))
    stored = batch.store.read(
        TABLE, KEY, parts=batch.store.parts_of(TABLE, latest_amendments)
    )
    matched = join_lookup(
        stored, latest_amendments.select(*KEY), KEY, "left_semi"
    ).select(*KEY, F.struct("*").alias("was"))
    stored_precedence = F.struct(
        *(F.col("was")[name].alias(name) for name in PRECEDENCE)
    )
    changes = materialize(
        latest_amendments.join(matched, KEY, "left")
        .where(F.col("was").isNull() | (F.struct(*PRECEDENCE) > stored_precedence))
        .withColumn("is_original", F.coalesce("was.is_original", F.lit(False)))
        .select(*stored.columns, "was")
    )
    batch.upsert(TABLE, changes.drop("was"), KEY)
    return changes.select("was.*").where("NOT is_void"), changes.drop("was").where(
        "NOT is_void"
    )
