"""An incrementally maintained interval table that supports late-arriving purchases.

The `histories` table holds one state row per buyer and category, so appending a purchase to a sequence does not read
earlier interval rows. Only an out-of-order line requires reading and renumbering them, from its timestamp onward.
Undated rows sort last in a sequence, so they are renumbered whenever it grows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import is_true, all_not_null
from purchase_cadence.functions.dates import weekly_date_sequence
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS
from purchase_cadence.operators.intervals import continue_intervals
from purchase_cadence.scaling.concurrency import side_by_side
from purchase_cadence.scaling.joins import SizedLookup, join_lookup
from purchase_cadence.scaling.workspace import materialize
from purchase_cadence.sources.store import (
    CHANGE_COL,
    Batch,
    Store,
    partition_by_hash,
    partition_by_hash_and_quarter,
)

TABLE, KEY = "intervals", ["line_id"]
PURCHASE_COLUMNS = ("line_id", *BUYER_CATEGORY_KEYS, "order_date")
# State columns of `histories`, mapped to the aggregate function that merges each with new rows.
HISTORY_AGGREGATES = {
    "began_at": F.min,
    "latest_at": F.max,
    "n_dated": F.max,
    "n_purchases": F.max,
    "has_undated": F.max,
}


class IntervalTable:
    """Interval rows keyed by `line_id`, partitioned by buyer and quarter to limit scans for late-arriving lines."""

    layout = {
        TABLE: partition_by_hash_and_quarter("order_date", *BUYER_CATEGORY_KEYS),
        "histories": partition_by_hash(*BUYER_CATEGORY_KEYS),
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path, self.layout)

    def load(self, batch_id: int, purchases: DataFrame) -> None:
        """Upsert a batch idempotently. Reloading a batch id or a line is a no-op."""
        if not self.store.has_batch(batch_id):
            with self.store.batch(batch_id) as batch:
                upsert_intervals(batch, purchases.where(all_not_null("user_id")))

    def read(self, min_purchase: int = 2) -> DataFrame:
        """Return the rows of repeat buyers. Other buyers' rows are also stored and appear once they qualify."""
        snapshot = self.store.snapshot()
        eligible = snapshot.read("histories", BUYER_CATEGORY_KEYS).where(
            F.col("n_purchases") >= min_purchase
        )
        return join_lookup(
            snapshot.read(TABLE, KEY),
            eligible.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        )


def upsert_intervals(batch: Batch, purchases: DataFrame) -> None:
    """Upsert purchases into `intervals` and `histories`. Both tables must be partitioned in the store's layout."""
    incoming = purchases.select(*PURCHASE_COLUMNS).withColumn("n_purchases", F.lit(1))
    if batch.store.latest().number:
        min_dates = SizedLookup.of(
            incoming.groupBy(*BUYER_CATEGORY_KEYS).agg(
                F.min("order_date").alias("_since")
            )
        )
        stored = batch.store.read(
            "histories",
            BUYER_CATEGORY_KEYS,
            parts=batch.store.parts_of("histories", min_dates.table),
        )
        affected_histories = materialize(
            join_lookup(stored, min_dates, BUYER_CATEGORY_KEYS)
        )
        changes = materialize(
            _resequence_intervals(batch.store, incoming, affected_histories)
        )
        history_rows = _to_history_rows(changes).unionByName(
            affected_histories.drop("_since").withColumn(CHANGE_COL, F.lit("update"))
        )
    else:
        changes = materialize(continue_intervals(incoming))
        history_rows = _to_history_rows(changes)
    agg_exprs = (
        agg_func(name).alias(name)
        for name, agg_func in {**HISTORY_AGGREGATES, CHANGE_COL: F.max}.items()
    )
    side_by_side(
        purchases.sparkSession,
        lambda: batch.upsert(TABLE, changes, KEY),
        lambda: batch.upsert(
            "histories",
            history_rows.groupBy(*BUYER_CATEGORY_KEYS).agg(*agg_exprs),
            BUYER_CATEGORY_KEYS,
        ),
    )


def _resequence_intervals(
    store: Store, incoming: DataFrame, affected_histories: DataFrame
) -> DataFrame:
    """Return interval rows for incoming purchases and for stored rows whose sequence number or previous date changes."""
    is_out_of_order = is_true(F.col("_since") <= F.col("latest_at"))
    stored_rows = _read_rows_to_resequence(
        store, affected_histories.where(is_out_of_order | F.col("has_undated"))
    )
    # Represent each history's unchanged prefix as one summary row with its row count and latest timestamp.
    in_order_prefixes = affected_histories.where(~is_out_of_order).select(
        *BUYER_CATEGORY_KEYS, "latest_at", "n_dated"
    )
    late_groups = stored_rows.where(all_not_null("order_date")).groupBy(
        *BUYER_CATEGORY_KEYS
    )
    late_prefixes = late_groups.agg(
        F.min_by("_old_previous", "_old_seq"), F.min("_old_seq") - 1
    )
    prefixes = (
        in_order_prefixes.union(late_prefixes)
        .toDF(*BUYER_CATEGORY_KEYS, "order_date", "n_purchases")
        .where("n_purchases > 0")
    )

    old_value_cols = ("_is_stored", "_old_seq", "_old_previous")
    lines = (
        stored_rows.unionByName(incoming, allowMissingColumns=True)
        .groupBy("line_id", *BUYER_CATEGORY_KEYS)
        .agg(
            *(F.max(name).alias(name) for name in ("order_date", *old_value_cols)),
            F.lit(1).alias("n_purchases"),
        )
    )
    resequenced = continue_intervals(
        lines.unionByName(prefixes, allowMissingColumns=True)
    )
    has_changed = ~F.expr(
        "_old_seq <=> purchase_seq AND _old_previous <=> prev_order_date"
    )
    change_type = F.when(F.col("_is_stored").isNull(), "insert").when(
        has_changed, "update"
    )
    return (
        resequenced.withColumn(CHANGE_COL, change_type)
        .where(all_not_null("line_id", CHANGE_COL))
        .drop(*old_value_cols)
    )


def _read_rows_to_resequence(store: Store, histories: DataFrame) -> DataFrame:
    """Read the interval rows of `histories` whose `order_date` is null or at or after `_since`."""
    histories = SizedLookup.of(histories)
    weekly_dates = weekly_date_sequence(
        F.greatest("_since", "began_at"), F.col("latest_at")
    )
    partition_dates = F.concat(
        F.when(F.col("_since") <= F.col("latest_at"), weekly_dates).otherwise(
            F.array()
        ),
        F.when(F.col("has_undated"), F.array(F.lit(None))).otherwise(F.array()),
    )
    partitions = store.parts_of(
        TABLE, histories.table.withColumn("order_date", F.explode(partition_dates))
    )
    candidate_rows = join_lookup(
        store.read(TABLE, KEY, parts=partitions), histories, BUYER_CATEGORY_KEYS
    )
    old_value_exprs = (
        "true AS _is_stored",
        "purchase_seq AS _old_seq",
        "prev_order_date AS _old_previous",
    )
    affected_rows = candidate_rows.where("order_date IS NULL OR order_date >= _since")
    return materialize(affected_rows.selectExpr(*PURCHASE_COLUMNS, *old_value_exprs))


def _to_history_rows(intervals: DataFrame) -> DataFrame:
    """Project each interval row to the `histories` schema, marked as an insert."""
    return intervals.selectExpr(
        *BUYER_CATEGORY_KEYS,
        "order_date AS began_at",
        "order_date AS latest_at",
        "IF(order_date IS NULL, 0, purchase_seq) AS n_dated",
        "purchase_seq AS n_purchases",
        "order_date IS NULL AS has_undated",
        f"'insert' AS {CHANGE_COL}",
    )
