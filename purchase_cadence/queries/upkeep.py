"""Incremental maintenance of stored tables as purchases and amendments arrive."""

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.operators.amendments import interval_changes
from purchase_cadence.plans.backfill import split_into_time_batches
from purchase_cadence.plans.interval_table import IntervalTable
from purchase_cadence.plans.ledger import PurchaseLedger
from purchase_cadence.plans.summary_table import SummaryTable
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.scaling.workspace import new_work_dir
from purchase_cadence.sources.outputs import publish
from purchase_cadence.sources.tables import read_table


def interval_table_incremental(
    spark: SparkSession,
    data_dir: str,
    n_batches: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Load purchases in batches by arrival time and return the interval table, corrected for late-arriving rows."""
    table = IntervalTable(spark, output_dir or new_work_dir(spark, "interval-table"))
    purchases = read_table(spark, data_dir, "purchases")
    for batch_id, batch in enumerate(
        split_into_time_batches(purchases, "received_at", n_batches)
    ):
        table.load(batch_id, batch)
    return table.read()


INTERVAL_TABLE_INCREMENTAL_SQL = f"""
SELECT line_id, user_id, category, order_date, prev_order_date, interval_days, purchase_seq FROM {sql.intervals()}"""


def amendments_merge(
    spark: SparkSession,
    data_dir: str,
    n_batches: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge amendments (updates, inserts and deletes) in batches and return the stored purchases table."""
    ledger = PurchaseLedger(spark, output_dir or new_work_dir(spark, "ledger"))
    ledger.load(read_table(spark, data_dir, "purchases"))
    amendments = read_table(spark, data_dir, "purchase_amendments")
    for batch_id, batch in enumerate(
        split_into_time_batches(amendments, "amended_at", n_batches), start=1
    ):
        ledger.merge(batch_id, batch)
    return ledger.read()


AMENDMENTS_MERGE_SQL = f"WITH {sql.AMENDED_PURCHASES} SELECT * FROM amended"


def interval_changes_after_amendments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the interval rows that are inserted, updated or deleted when amendments are applied."""
    purchases, amendments = (
        read_table(spark, data_dir, name)
        for name in ("purchases", "purchase_amendments")
    )
    target_dir = output_dir or new_work_dir(spark, "interval-changes")
    return publish(
        spark, target_dir, changes=interval_changes(purchases, amendments)
    ).read("changes")


INTERVAL_CHANGES_AFTER_AMENDMENTS_SQL = f"""
WITH {sql.AMENDED_PURCHASES}
SELECT line_id,
       CASE WHEN was.user_id IS NULL THEN 'insert' WHEN now.user_id IS NULL THEN 'delete' ELSE 'update' END
           AS change_kind,
       was.purchase_seq AS old_seq, now.purchase_seq AS new_seq,
       was.interval_days AS old_days, now.interval_days AS new_days
FROM {sql.intervals()} was FULL JOIN {sql.intervals("amended")} now USING (line_id)
WHERE change_kind != 'update' OR old_seq IS DISTINCT FROM new_seq OR old_days IS DISTINCT FROM new_days"""


def refresh_summary_after_amendments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored per-category summary after refreshing it with amendments; it matches a full rebuild."""
    table = SummaryTable(spark, output_dir or new_work_dir(spark, "summary-table"))
    table.build(read_table(spark, data_dir, "purchases"))
    table.refresh(1, read_table(spark, data_dir, "purchase_amendments"))
    return table.read()


REFRESH_SUMMARY_AFTER_AMENDMENTS_SQL = f"""
WITH {sql.AMENDED_PURCHASES}, {sql.gaps("amended")}, {sql.statistics()} SELECT category, {sql.SUMMARY_COLUMNS} FROM stats"""
