"""A persisted per-category summary that is refreshed incrementally from amendments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import all_not_null
from purchase_cadence.functions.dates import WHOLE_DAYS_METADATA
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS, purchase_gaps
from purchase_cadence.operators.summary import summarize_intervals
from purchase_cadence.plans.ledger import (
    LEDGER_LAYOUT,
    apply_ledger_amendments,
    initialize_ledger,
)
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.workspace import materialize
from purchase_cadence.sources.store import (
    CHANGE_COL,
    SIGN_COL,
    Batch,
    Store,
    union_signed_versions,
    partition_by_hash,
    compute_net_changes,
)

TABLE, KEY = "summary", ["category"]
GAP_INPUTS = (*BUYER_CATEGORY_KEYS, "order_date")
HISTORY_KEY = ("line_id", *BUYER_CATEGORY_KEYS)


def adjust_gap_counts(batch: Batch, signed_gaps: DataFrame) -> DataFrame:
    """Apply signed gaps to the stored counts by category and gap length: a `SIGN_COL` of 1 adds, -1 subtracts.

    Medians and quartiles cannot be updated incrementally, but these counts can, and every statistic derives from them.
    The batch fails if any count becomes negative.
    """
    deltas = signed_gaps.select(
        "category", "interval_days", F.col(SIGN_COL).cast("long").alias("count")
    )
    underflow_error = F.raise_error(
        F.concat(F.lit("More gaps were taken out than were counted in "), "category")
    )
    counts = (
        batch.store.read("gap_counts", like=deltas)
        .unionByName(deltas)
        .groupBy("category", "interval_days")
        .agg(
            F.when(F.sum("count") < 0, underflow_error)
            .otherwise(F.sum("count"))
            .alias("count")
        )
        .where("count != 0")
    )
    return batch.replace("gap_counts", counts).withMetadata(
        "interval_days", WHOLE_DAYS_METADATA
    )


class SummaryTable:
    """The per-category result of `summarize_intervals`, persisted with the state needed for incremental refresh.

    The state consists of the gap counts, a ledger of the amendment applied to each line, and a copy of the lines
    partitioned by buyer and category. A refresh therefore always matches a full rebuild, regardless of how
    amendments are ordered, batched or replayed.
    """

    def __init__(self, spark: SparkSession, path: str, min_samples: int = 2) -> None:
        self.store = Store(
            spark,
            path,
            {**LEDGER_LAYOUT, "histories": partition_by_hash(*BUYER_CATEGORY_KEYS)},
        )
        self.min_samples = min_samples

    def build(self, purchases: DataFrame) -> None:
        """Write the initial summary of `purchases` as batch 0. Does nothing if that batch already exists."""
        if self.store.has_batch(0):
            return
        with self.store.batch(0) as batch:
            initialize_ledger(batch, purchases, GAP_INPUTS)
            batch.upsert("histories", _select_history_lines(purchases), HISTORY_KEY)
            self._summarise(
                batch, purchase_gaps(purchases).withColumn(SIGN_COL, F.lit(1))
            )

    def refresh(self, batch_id: int, amendments: DataFrame) -> None:
        """Apply a batch of amendments, recomputing gaps only for the affected histories. Batch IDs start at 1."""
        if self.store.has_batch(batch_id):
            return
        with self.store.batch(batch_id) as batch:
            changes = materialize(
                compute_net_changes(
                    union_signed_versions(
                        *map(
                            _select_history_lines,
                            apply_ledger_amendments(batch, amendments),
                        )
                    )
                )
            )
            batch.upsert("histories", changes, HISTORY_KEY)

            stored = self.store.read(
                "histories",
                HISTORY_KEY,
                parts=self.store.parts_of("histories", changes),
            )
            before = join_lookup(
                stored,
                changes.select(*BUYER_CATEGORY_KEYS).distinct(),
                BUYER_CATEGORY_KEYS,
                "left_semi",
            )
            unchanged = join_lookup(
                before, changes.select("line_id").distinct(), ["line_id"], "left_anti"
            )
            after = unchanged.unionByName(
                changes.where(F.col(CHANGE_COL) == "insert").drop(CHANGE_COL)
            )
            signed_versions = union_signed_versions(before, after)
            self._summarise(
                batch,
                purchase_gaps(
                    signed_versions, [*BUYER_CATEGORY_KEYS, SIGN_COL], read_once=True
                ),
            )

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self.store.read(TABLE, KEY)

    def _summarise(self, batch: Batch, signed_gaps: DataFrame) -> None:
        counts = adjust_gap_counts(batch, signed_gaps)
        summary = summarize_intervals(
            counts, min_samples=self.min_samples, count_col="count"
        )
        stored = self.store.read(TABLE, KEY, like=summary)
        batch.upsert(
            TABLE, compute_net_changes(union_signed_versions(stored, summary)), KEY
        )


def _select_history_lines(lines: DataFrame) -> DataFrame:
    return lines.where(all_not_null(*GAP_INPUTS)).select("line_id", *GAP_INPUTS)
