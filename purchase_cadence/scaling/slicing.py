"""Detects skewed groups that are too large for one task, and isolates them or splits them into slices.

A window over a group runs in a single task. Partitioning by `(keys, slice)` instead bounds the task size, and
because slices are contiguous ranges, running counts can carry over from one to the next. Skew is detected from
a sample, which only affects partitioning: every row is still processed, and results do not depend on the sample.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from purchase_cadence.functions.columns import with_column_no_pushdown
from purchase_cadence.scaling.joins import null_safe_join
from purchase_cadence.scaling.limits import (
    repartition_by_row_count,
    get_shuffle_partitions,
    task_rows,
)
from purchase_cadence.scaling.workspace import materialize

SLICE_COL = "_slice"
# Total across all groups. This caps the sample, and therefore the range bounds table, regardless of data size.
MAX_SLICES = 100_000
SLICES_PER_PARTITION = 8
SAMPLED_ROWS_PER_SLICE = 32
GROUP = StructField("_group", LongType())


def split_skewed_groups(
    df: DataFrame,
    key: str,
    sizing_df: DataFrame | None = None,
    n_rows: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into the rows of non-skewed groups and those of skewed groups (None if there are none).

    Skew is detected in `sizing_df` if given: a cheaper DataFrame with a similar distribution of `key`.
    The DataFrame used for detection is counted unless its row count is passed as `n_rows`.
    """
    hashed_df = df.withColumn("_key_hash", F.xxhash64(key))
    sample_df = _sample(
        (df if sizing_df is None else sizing_df).select(
            F.xxhash64(key).alias("_key_hash")
        ),
        n_rows,
    )
    if sample_df is None:
        return df, None
    # Safe to broadcast: usually only a few hashes are skewed, and never more than the number of slices.
    key_counts_df = sample_df.groupBy("_key_hash").count()
    skewed_keys_df = F.broadcast(
        materialize(
            key_counts_df.where(F.col("count") >= SAMPLED_ROWS_PER_SLICE).select(
                "_key_hash"
            )
        )
    )
    if skewed_keys_df.isEmpty():
        return df, None
    return tuple(
        hashed_df.join(skewed_keys_df, "_key_hash", how).drop("_key_hash")
        for how in ("left_anti", "left_semi")
    )


def aggregate_per_owner(
    df: DataFrame,
    owner_col: str,
    aggregate: Callable[[DataFrame], DataFrame],
    aggregate_skewed: Callable[[DataFrame], DataFrame] | None = None,
    *,
    copies: int = 1,
) -> DataFrame:
    """Apply a chain of aggregations whose grouping keys all include `owner_col`.

    Non-skewed owners need one shuffle for the whole chain, with task sizes independent of the table size. Skewed
    owners are shuffled at each step instead, so that partial aggregation reduces their rows before they reach a
    single task. If the chain first expands every row into `copies` rows, each task gets proportionally fewer rows.

    A chain that sorts an owner's full history needs `aggregate_skewed`, which gives the same result without that sort.
    """
    n_rows = df.count()
    non_skewed_df, skewed_df = split_skewed_groups(df, owner_col, n_rows=n_rows)
    summary_df = aggregate(
        repartition_by_row_count(non_skewed_df, n_rows * copies, owner_col)
    )
    return (
        summary_df
        if skewed_df is None
        else summary_df.unionByName((aggregate_skewed or aggregate)(skewed_df))
    )


def slice_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame | None:
    """Add `SLICE_COL`, or return None if no group is large enough to need slicing.

    Within a skewed group the slice number is non-decreasing in `order_cols` (ascending, nulls last). Rows of
    other groups get null. `df` is sampled eagerly, and counted unless `n_rows` is given. If more
    rows tie on `order_cols` than fit in a slice, `df` is materialized with a unique id to break the tie.
    """
    sample_df = _sample(df.select(*keys, *order_cols), n_rows)
    if sample_df is None:
        return None
    sort_key = _sort_key(order_cols)
    bounds_df = _compute_range_bounds(sample_df, keys, sort_key)
    skewed_groups = bounds_df.toArrow()
    if not len(skewed_groups):
        return None
    if any(skewed_groups["_has_long_tie"].to_pylist()):
        tiebreak_df = materialize(
            df.withColumn("_tie", F.monotonically_increasing_id())
        )
        sliced_df = slice_skewed_groups(
            tiebreak_df, keys, [*order_cols, "_tie"], n_rows
        )
        return None if sliced_df is None else sliced_df.drop("_tie")

    group_ids = skewed_groups.select(keys).append_column(
        "_group", pa.array(range(len(skewed_groups)), pa.int64())
    )
    group_ids = df.sparkSession.createDataFrame(
        group_ids, StructType([*bounds_df.schema[: len(keys)], GROUP])
    )
    search_key = F.when(
        F.isnotnull("_group"), F.struct("_group", sort_key.alias("_cut"))
    )
    keyed_df = null_safe_join(df, F.broadcast(group_ids), keys, "left").withColumn(
        "_key", search_key
    )
    bounds_per_group = skewed_groups["_cuts"].combine_chunks()
    bounds = pa.StructArray.from_arrays(
        [bounds_per_group.value_parent_indices(), bounds_per_group.flatten()],
        ["_group", "_cut"],
    )
    return _assign_slices(keyed_df, bounds).drop("_group", "_key")


def join_slice_metadata(
    df: DataFrame, metadata_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join metadata with one row per slice. It is broadcast because `MAX_SLICES` bounds its size."""
    return null_safe_join(df, F.broadcast(metadata_df), [*keys, SLICE_COL], "left")


def _sample(df: DataFrame, n_rows: int | None = None) -> DataFrame | None:
    """Sample about `SAMPLED_ROWS_PER_SLICE` rows per slice, or return None if `df` fits in one task."""
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= task_rows(spark):
        return None
    n_slices = max(
        SLICES_PER_PARTITION * get_shuffle_partitions(spark),
        math.ceil(n_rows / task_rows(spark)),
    )
    return df.sample(
        min(1.0, min(n_slices, MAX_SLICES) * SAMPLED_ROWS_PER_SLICE / n_rows), seed=0
    )


def _sort_key(order_cols: Sequence[str]) -> Column:
    """Build a struct that sorts like `order_cols` with nulls last."""
    fields = [field for name in order_cols for field in (F.isnull(name), F.col(name))]
    return F.struct(
        *(field.alias(f"part_{index}") for index, field in enumerate(fields))
    )


def _compute_range_bounds(
    sample_df: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Return evenly spaced sampled sort keys (`_cuts`) per skewed group, and whether a tie exceeds the slice size."""
    group_window = Window.partitionBy(*keys).orderBy("_cut")
    row_number = F.row_number().over(group_window)
    is_long_tie = F.col("_cut") == F.lag("_cut", SAMPLED_ROWS_PER_SLICE).over(
        group_window
    )
    return (
        sample_df.select(*keys, sort_key.alias("_cut"))
        .withColumns({"_place": row_number, "_repeats": is_long_tie})
        .where(F.col("_place") % SAMPLED_ROWS_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("_cut")).alias("_cuts"),
            F.bool_or("_repeats").alias("_has_long_tie"),
        )
    )


def _assign_slices(df: DataFrame, bounds: pa.Array) -> DataFrame:
    """Set `SLICE_COL` to the number of ascending `bounds` below `_key`, using a binary search instead of a join.

    Each search step gets its own array of candidate bounds. A scalar subquery makes that array a constant in the
    generated code, so it is neither copied into rows nor printed in the query plan.
    """
    schema = StructType().add("cuts", ArrayType(df.schema["_key"].dataType))
    df = df.withColumn(SLICE_COL, F.when(F.isnotnull("_key"), 0))
    for power in reversed(range(len(bounds).bit_length())):
        candidates = bounds.take(
            list(range(2**power - 1, len(bounds), 2 ** (power + 1)))
        )
        candidates_table = pa.table(
            {"cuts": pa.ListArray.from_arrays([0, len(candidates)], candidates)}
        )
        bound = F.get(
            df.sparkSession.createDataFrame(candidates_table, schema).scalar(),
            SLICE_COL,
        )
        df = df.withColumn(
            SLICE_COL,
            2 * F.col(SLICE_COL) + F.when(bound < F.col("_key"), 1).otherwise(0),
        )
    return with_column_no_pushdown(df, SLICE_COL, F.col(SLICE_COL).cast("long"))
