"""Exact interval histograms per group, with row sizes that stay small at any data volume.

Most groups fit in one row, and groups of whole-day intervals always do. High-cardinality groups are
stored in blocks of consecutive values, and each analysis merges its per-block results.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import to_column_list
from purchase_cadence.operators.frequencies import POOLED_KEY, count_by_value
from purchase_cadence.operators.gaps import filter_valid_intervals
from purchase_cadence.operators.moments import (
    build_moment_aggregates,
    finalize_statistics,
)
from purchase_cadence.scaling.joins import join_lookup, null_safe_join
from purchase_cadence.scaling.limits import repartition_across_cores
from purchase_cadence.scaling.slicing import SLICE_COL
from purchase_cadence.scaling.workspace import materialize

# Maximum number of distinct intervals that `histograms` collects into one row (64 MiB at the limit).
MAX_HISTOGRAM_BARS = 2**22


@dataclass(frozen=True)
class Distribution:
    """The interval distribution of each group in a table.

    Attributes:
        group_cols: the caller's group columns; empty if all intervals are pooled.
        groups: one row per group with the columns of `compute_group_statistics`, and its histogram as the
            arrays `values` (ascending) and `counts`. Both arrays are null for a group stored in blocks.
        blocks: for those groups, rows of keys, `block` (indexed from 0 in value order), `below` (number of
            intervals in earlier blocks), `values` and `counts`. None if no group is stored in blocks.
        is_whole_days: whether the library derived the intervals as whole days, so the date range bounds histogram size.
    """

    group_cols: list[str]
    groups: DataFrame
    blocks: DataFrame | None = None
    is_whole_days: bool = False

    @property
    def keys(self) -> list[str]:
        """The columns that identify a group in `groups` and `blocks`; never empty."""
        return self.group_cols or [POOLED_KEY]

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the group columns followed by `columns`."""
        return self.groups.select(*self.group_cols, *columns)

    def where(self, condition: Column) -> Self:
        """Filter the groups by `condition`."""
        return replace(self, groups=self.groups.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add or replace columns of `groups`."""
        return replace(self, groups=self.groups.withColumns(dict(columns)))

    def with_settings(self, settings: DataFrame) -> Self:
        """Left join `settings`, which must have at most one row per group. Unmatched groups get nulls."""
        return replace(
            self, groups=null_safe_join(self.groups, settings, self.keys, "left")
        )

    def for_each(self, name: str, options: Sequence[float]) -> Self:
        """Replicate each group once per option, adding the option as the group column `name`."""
        element_type = (
            "bigint" if all(isinstance(option, int) for option in options) else "double"
        )
        option = F.explode(F.lit(list(options)).cast(f"array<{element_type}>"))
        blocks = None if self.blocks is None else self.blocks.withColumn(name, option)
        groups = self.groups.withColumn(name, option)
        return replace(
            self, group_cols=[*self.group_cols, name], groups=groups, blocks=blocks
        )

    def materialized(self) -> Self:
        """Materialize `groups` for reuse by multiple consumers."""
        return replace(self, groups=materialize(self.groups))

    def blocks_with(self, *columns: str) -> DataFrame:
        """Return the blocks joined with the given columns from `groups`."""
        split_groups = self.groups.where(F.col("values").isNull()).select(
            *self.keys, *columns
        )
        return join_lookup(self.blocks, split_groups, self.keys)

    def derive(
        self,
        name: str,
        from_histogram: Column,
        from_blocks: Callable[[Self], DataFrame],
    ) -> Self:
        """Add a column that depends on all of a group's intervals.

        `from_histogram` computes it from `values` and `counts`. For groups stored in blocks,
        `from_blocks` returns a DataFrame of the keys followed by the result column.
        """
        groups = self.groups.withColumn(name, from_histogram)
        if self.blocks is not None:
            merged = from_blocks(self).toDF(*self.keys, "_merged")
            groups = join_lookup(groups, merged, self.keys, "left")
            groups = groups.withColumn(name, F.coalesce("_merged", name)).drop(
                "_merged"
            )
        return replace(self, groups=groups)

    def bars_with(self, *columns: str) -> DataFrame:
        """Explode the histograms to one row per group and distinct interval: keys, `columns`, `value` and `count`."""
        parts = self.groups.select(*self.keys, *columns, "values", "counts")
        if self.blocks is not None:
            parts = parts.unionByName(self.blocks_with(*columns).select(*parts.columns))
        return parts.select(
            *self.keys,
            *columns,
            F.inline(F.arrays_zip("values", "counts")).alias("value", "count"),
        )

    def histograms(self) -> DataFrame:
        """Return `groups` with blocks merged, for analyses that need each histogram in one row.

        Raises:
            ValueError: if a group exceeds `MAX_HISTOGRAM_BARS` distinct intervals. Values are never rounded implicitly.
        """
        if self.blocks is None:
            return self.groups
        blocks = self.blocks_with().groupBy(*self.keys)
        if (
            oversized := blocks.agg(F.sum(F.size("values")).alias("bars"))
            .where(f"bars > {MAX_HISTOGRAM_BARS}")
            .first()
        ):
            raise ValueError(
                f"A group has {oversized.bars} distinct waits. Give `distribution_of` a `resolution`."
            )
        sorted_blocks = F.sort_array(
            F.collect_list(F.struct("block", "values", "counts"))
        )
        merged = blocks.agg(
            *(
                F.flatten(sorted_blocks[name]).alias(f"_{name}")
                for name in ("values", "counts")
            )
        )
        coalesced = {
            name: F.coalesce(name, f"_{name}") for name in ("values", "counts")
        }
        return (
            null_safe_join(self.groups, merged, self.keys, "left")
            .withColumns(coalesced)
            .drop("_values", "_counts")
        )


def distribution_of(
    intervals: DataFrame,
    group_cols: str | Iterable[str] | None,
    interval_col: str = "interval_days",
    *,
    count_col: str | None = None,
    min_samples: int = 1,
    resolution: float | None = None,
) -> Distribution:
    """Compute the statistics of `compute_group_statistics` together with the underlying histograms.

    Results are exact unless a `resolution` in days is given. Each interval is then rounded to its nearest positive
    multiple, which bounds histogram size for continuous intervals as the date range does for whole-day ones.
    """
    group_cols = to_column_list(group_cols)
    if resolution is not None:
        if not 0 < resolution < math.inf:
            raise ValueError("The resolution must be a positive number of days.")
        multiple = F.greatest(F.rint(F.col(interval_col) / resolution), F.lit(1.0))
        intervals = filter_valid_intervals(intervals, interval_col).withColumn(
            interval_col, multiple * resolution
        )
    frequencies = count_by_value(intervals, group_cols, interval_col, count_col)
    keys = frequencies.keys
    bins = F.sort_array(F.collect_list(F.struct("_value", "_count")))
    aggregates = [
        *build_moment_aggregates(),
        bins["_value"].alias("values"),
        bins["_count"].alias("counts"),
    ]
    if not frequencies.is_sliced:
        if not frequencies.is_whole_days:
            frequencies = replace(
                frequencies, rows=repartition_across_cores(frequencies.rows, *keys)
            )
        aggregated = frequencies.ranked().groupBy(*keys).agg(*aggregates)
        return Distribution(
            group_cols,
            finalize_statistics(aggregated, min_samples),
            None,
            frequencies.is_whole_days,
        )

    by_block = frequencies.ranked().groupBy(*keys, SLICE_COL, "block")
    partial_aggregates = materialize(
        by_block.agg(*aggregates, F.min("_below").alias("below"))
    )
    blocks = partial_aggregates.where(F.col("block").isNotNull())
    small_groups = partial_aggregates.where(F.col("block").isNull()).drop(
        SLICE_COL, "block", "below"
    )
    large_groups = materialize(
        blocks.groupBy(*keys).agg(*build_moment_aggregates(of_parts=True))
    )
    return Distribution(
        group_cols,
        finalize_statistics(
            small_groups.unionByName(large_groups, allowMissingColumns=True),
            min_samples,
        ),
        (
            None
            if large_groups.isEmpty()
            else blocks.select(*keys, "block", "below", "values", "counts")
        ),
    )
