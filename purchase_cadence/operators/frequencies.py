"""Frequency tables of intervals, ranked within each group so that exact statistics are cheap to compute.

Gaps derived by this library are whole days, so the date range bounds each group's cardinality. Other intervals,
fractional or not, may have high cardinality, so their row count is checked and skewed groups are ranked per slice.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import (
    is_true,
    require_columns,
    unbounded_window,
)
from purchase_cadence.functions.dates import WHOLE_DAYS_METADATA
from purchase_cadence.operators.gaps import filter_valid_intervals
from purchase_cadence.scaling.limits import task_rows
from purchase_cadence.scaling.slicing import (
    SLICE_COL,
    join_slice_metadata,
    slice_skewed_groups,
)
from purchase_cadence.scaling.workspace import materialize

POOLED_KEY = "_pooled"
BLOCKS_PER_TASK = 8
# Group-level aggregates attached to every row: column name -> (aggregate function, input expression).
GROUP_AGGREGATES = {
    "n": (F.sum, "_count"),
    "_sum": (F.sum, "_value * _count"),
    "shortest": (F.min, "_value"),
    "longest": (F.max, "_value"),
}


@dataclass(frozen=True)
class Frequencies:
    """Frequency table of interval values per group.

    Attributes:
        keys: the group columns, or the constant column `POOLED_KEY` if there are none.
        rows: the keys, `_value` and `_count`, plus `SLICE_COL` if there are too many rows for one task.
        is_whole_days: whether the interval column is tagged with `WHOLE_DAYS_METADATA`.
    """

    keys: list[str]
    rows: DataFrame
    is_whole_days: bool

    @property
    def is_sliced(self) -> bool:
        """Whether any group may be too large for one task."""
        return SLICE_COL in self.rows.columns

    def ranked(self) -> DataFrame:
        """Return the rows with their `GROUP_AGGREGATES` and `_below`, the number of shorter intervals in the group.

        Sliced rows also get `block`, which indexes runs of consecutive values that fit in one array. It is
        null for groups that fit in a single array.
        """
        if not self.is_sliced:
            return self.rows.withColumns(
                _build_rank_columns(Window.partitionBy(*self.keys).orderBy("_value"))
            )
        return self._ranked_by_slice(self.rows, self._slice_context())

    def ranked_around(self, levels: Iterable[float]) -> DataFrame:
        """Rank rows like `ranked`, but only as precisely as needed to select the quantiles at `levels`.

        Slices that contain none of the quantiles skip the shuffle and sort. All rows in such a slice share the
        `_below` of its first value, which keeps them on the correct side of every target rank.
        """
        if not self.is_sliced:
            return self.ranked()
        slice_metadata = self._slice_context()
        enriched_rows = join_slice_metadata(self.rows, slice_metadata, self.keys)
        rank_range = "_context._below - 1 AND _context._below + _context.size"
        has_no_quantile = F.expr(
            " AND ".join(
                f"{level}D * (_context.n - 1) NOT BETWEEN {rank_range}"
                for level in levels
            )
        )
        unsorted_rows = (
            enriched_rows.where(has_no_quantile)
            .select(*self.rows.columns, "_context.*")
            .drop("size")
        )
        rows_to_sort = enriched_rows.where(~is_true(has_no_quantile)).drop("_context")
        return self._ranked_by_slice(rows_to_sort, slice_metadata).unionByName(
            unsorted_rows
        )

    def _block_size(self) -> int:
        return max(2, task_rows(self.rows.sparkSession) // BLOCKS_PER_TASK)

    def _ranked_by_slice(self, rows: DataFrame, slice_metadata: DataFrame) -> DataFrame:
        """Rank within each slice, then apply the group aggregates and offsets from `slice_metadata`."""
        slice_window = Window.partitionBy(*self.keys, SLICE_COL).orderBy("_value")
        is_large = F.col(SLICE_COL).isNotNull() | (
            F.count("*").over(unbounded_window(slice_window)) > self._block_size()
        )
        block = F.when(
            is_large,
            F.floor((F.row_number().over(slice_window) - 1) / self._block_size()),
        )
        locally_ranked = rows.withColumns(
            {**_build_rank_columns(slice_window), "block": block}
        )

        metadata_col = F.col("_context")
        group_aggs = {
            name: F.coalesce(metadata_col[name], name) for name in GROUP_AGGREGATES
        }
        offsets = {
            name: F.col(name) + F.coalesce(metadata_col[name], F.lit(0))
            for name in ("_below", "block")
        }
        return (
            join_slice_metadata(locally_ranked, slice_metadata, self.keys)
            .withColumns(group_aggs | offsets)
            .drop("_context")
        )

    def _slice_context(self) -> DataFrame:
        """Return one row per slice: its `size`, group aggregates, and the interval and block counts of earlier slices."""
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE_COL)
        slice_aggs = [
            agg_fn(F.expr(expr)).alias(name)
            for name, (agg_fn, expr) in GROUP_AGGREGATES.items()
        ]
        metadata_col = F.struct(
            F.col("n").alias("size"),
            *(
                agg_fn(name).over(unbounded_window(group_window)).alias(name)
                for name, (agg_fn, _) in GROUP_AGGREGATES.items()
            ),
            (F.sum("n").over(group_window) - F.col("n")).alias("_below"),
            (F.sum("_blocks").over(group_window) - F.col("_blocks")).alias("block"),
        )
        return materialize(
            self.rows.where(F.col(SLICE_COL).isNotNull())
            .groupBy(*self.keys, SLICE_COL)
            .agg(
                *slice_aggs, F.ceil(F.count("*") / self._block_size()).alias("_blocks")
            )
            .select(*self.keys, SLICE_COL, metadata_col.alias("_context"))
        )


def count_by_value(
    intervals: DataFrame,
    group_cols: Sequence[str],
    interval_col: str,
    count_col: str | None = None,
) -> Frequencies:
    """Count valid intervals by group and value. `count_col`, if given, holds each row's frequency weight."""
    require_columns(intervals, group_cols)
    keys = list(group_cols) or [POOLED_KEY]
    valid_intervals = filter_valid_intervals(intervals, interval_col)
    # Always true for valid intervals. Spark would constant-fold a literal key, and the join conditions with it.
    grouping = group_cols or [(F.col(interval_col) > 0).alias(POOLED_KEY)]
    count = F.sum(count_col) if count_col else F.count("*")
    value_counts = valid_intervals.groupBy(
        *grouping, F.col(interval_col).cast("double").alias("_value")
    ).agg(count.alias("_count"))
    if valid_intervals.schema[interval_col].metadata == WHOLE_DAYS_METADATA:
        return Frequencies(keys, value_counts, is_whole_days=True)

    value_counts = materialize(value_counts)
    n_rows = value_counts.count()
    if n_rows > task_rows(value_counts.sparkSession):
        sliced = slice_skewed_groups(value_counts, keys, ["_value"], n_rows)
        value_counts = (
            value_counts.withColumn(SLICE_COL, F.lit(None).cast("long"))
            if sliced is None
            else sliced
        )
    return Frequencies(keys, value_counts, is_whole_days=False)


def _build_rank_columns(window: WindowSpec) -> dict[str, Column]:
    aggregates = {
        name: agg_fn(F.expr(expr)).over(unbounded_window(window))
        for name, (agg_fn, expr) in GROUP_AGGREGATES.items()
    }
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return aggregates | {
        "_below": F.sum("_count").over(cumulative_window) - F.col("_count")
    }
