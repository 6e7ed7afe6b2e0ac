"""Applies amendments to purchase lines and computes the resulting changes to the interval table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.operators.intervals import build_intervals
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.workspace import materialize

# Business columns of a purchase line, excluding ingestion metadata (load time and id).
LINE_VALUES = (
    "user_id",
    "order_no",
    "order_date",
    "item_name",
    "category",
    "quantity",
    "unit_price",
    "country",
    "client_type",
)
PRECEDENCE = ("amended_at", "amendment_id")


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest amendment per `line_id`, breaking ties by the highest `amendment_id`."""
    candidate = F.struct(*PRECEDENCE, "is_void", *LINE_VALUES)
    return (
        amendments.groupBy("line_id")
        .agg(F.max(candidate).alias("winner"))
        .select("line_id", "winner.*")
    )


def get_affected_histories(
    purchases: DataFrame, amendments: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return all lines matching the old or new `keys` of an amended line, before and after the amendments.

    A void deletes its line. Any other amendment is an upsert on `line_id`. Both DataFrames contain
    `line_id` and the `LINE_VALUES` columns.
    """
    latest_amendments = materialize(get_latest_amendments(amendments))
    amended_ids = latest_amendments.select("line_id", F.lit(True).alias("_amended"))
    lines = join_lookup(
        purchases.select("line_id", *LINE_VALUES), amended_ids, ["line_id"], "left"
    )
    upserts = (
        latest_amendments.where(~F.col("is_void"))
        .select("line_id", *LINE_VALUES)
        .dropna(subset=keys)
    )
    affected_keys = (
        lines.where("_amended")
        .select(*keys)
        .union(upserts.select(*keys))
        .dropna()
        .distinct()
    )
    before = join_lookup(lines, affected_keys, keys, "left_semi")
    after = (
        before.where(F.col("_amended").isNull()).drop("_amended").unionByName(upserts)
    )
    return before.drop("_amended"), after


def interval_changes(
    purchases: DataFrame, amendments: DataFrame, min_purchase: int = 2
) -> DataFrame:
    """Return the interval rows that amendments 'insert', 'update' or 'delete', with old and new values.

    An amended line also affects adjacent lines, and can change whether a buyer qualifies as a repeat buyer.
    Intervals are recomputed only for affected buyers.
    """
    required_cols = ["line_id", "user_id", "category", "order_date"]
    old_intervals, new_intervals = (
        build_intervals(
            materialize(lines.select(*required_cols)), min_purchase, item_col=None
        ).select(
            "line_id",
            F.lit(True).alias(f"in_{version}"),
            F.col("purchase_seq").alias(f"{version}_seq"),
            F.col("interval_days").alias(f"{version}_days"),
        )
        for version, lines in zip(
            ("old", "new"), get_affected_histories(purchases, amendments, ["user_id"])
        )
    )
    change_kind = (
        F.when(F.col("in_old").isNull(), "insert")
        .when(F.col("in_new").isNull(), "delete")
        .when(~F.expr("old_seq <=> new_seq AND old_days <=> new_days"), "update")
    )
    return (
        old_intervals.join(new_intervals, "line_id", "full")
        .select(
            "line_id",
            change_kind.alias("change_kind"),
            "old_seq",
            "new_seq",
            "old_days",
            "new_days",
        )
        .where(F.col("change_kind").isNotNull())
    )
