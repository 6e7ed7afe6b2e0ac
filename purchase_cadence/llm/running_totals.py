"""Running totals over groups of any size, or over a whole table, using only the DataFrame API."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from purchase_cadence.scaling.joins import null_safe_join
from purchase_cadence.scaling.limits import get_shuffle_partitions
from purchase_cadence.scaling.workspace import materialize


def with_exclusive_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """For each `name: column` in `totals`, add `name` as the sum of `column` over the group's preceding rows.

    Rows are range-partitioned, so a large group spans consecutive partitions. Each partition computes a local running
    sum and adds the total of the preceding partitions as an offset. `order_cols` should be unique within a group.
    The result is sorted by `group_cols` and `order_cols`.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = materialize(
        df.repartitionByRange(n_partitions, *group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    subtotals_df = partitioned_df.groupBy("_range", *group_cols).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    offset_cols = (
        _exclusive_running_sum(name, group_window).alias(f"_carried_{name}")
        for name in totals
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition remains.
    offsets_df = subtotals_df.select(
        "_range",
        *group_cols,
        *offset_cols,
        F.row_number().over(group_window).alias("_piece"),
    ).where("_piece > 1")

    local_window = Window.partitionBy("_range", *group_cols).orderBy(*order_cols)
    joined_df = null_safe_join(
        partitioned_df, F.broadcast(offsets_df), ["_range", *group_cols], "left"
    ).repartitionById(n_partitions, "_range")
    total_cols = (
        (
            _exclusive_running_sum(column, local_window)
            + F.coalesce(f"_carried_{name}", F.lit(0))
        ).alias(name)
        for name, column in totals.items()
    )
    return joined_df.select(*df.columns, *total_cols)


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
