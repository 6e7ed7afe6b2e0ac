"""Row numbering and lag values without shuffling a whole group or table into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import all_not_null
from purchase_cadence.scaling.limits import repartition_by_row_count
from purchase_cadence.scaling.slicing import (
    SLICE_COL,
    join_slice_metadata,
    slice_skewed_groups,
)
from purchase_cadence.scaling.workspace import materialize

SEQUENCE_NUMBER_COL = "_number"
PREVIOUS_TIME_COL = "_previous"
MAX_SERIES_LENGTH_COL = "_longest"


def sequence_rows(
    df: DataFrame,
    owner_col: str,
    series_cols: Sequence[str],
    time_col: str,
    tiebreak_cols: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Number the rows of each owner's series in time order, shuffling the rows only once.

    Rows with the same `owner_col` and `series_cols` are ordered by `time_col`, then `tiebreak_cols`, with
    nulls last. Three columns are added:

    - `SEQUENCE_NUMBER_COL`: the 1-based position. With `weight_col`, each row counts as that many rows.
    - `PREVIOUS_TIME_COL`: the time of the previous row.
    - `MAX_SERIES_LENGTH_COL`: the highest sequence number across the owner's series with non-null `series_cols`.

    Skewed owners are split into slices, which are numbered independently and then offset by the totals
    of the preceding slices. `df` is scanned up to four times, so it should be cheap to read.
    """
    n_rows = df.count()
    sliced_df = slice_skewed_groups(
        df, [owner_col], [*series_cols, time_col, *tiebreak_cols], n_rows
    )
    if sliced_df is None:
        return _apply_sequence_windows(
            df, n_rows, [owner_col], series_cols, time_col, tiebreak_cols, weight_col
        )

    numbered_df = _apply_sequence_windows(
        sliced_df,
        n_rows,
        [owner_col, SLICE_COL],
        series_cols,
        time_col,
        tiebreak_cols,
        weight_col,
    )
    boundaries_df = _summarise_slice_boundaries(
        sliced_df.where(F.col(SLICE_COL).isNotNull()),
        owner_col,
        series_cols,
        time_col,
        weight_col,
    )
    continues_series = F.col("_carried").isNotNull()
    for name in series_cols:
        continues_series &= F.col(name).eqNullSafe(F.col("_carried")[name])
    is_first_continued_row = continues_series & (
        F.col(SEQUENCE_NUMBER_COL) == _row_weight(weight_col)
    )
    adjusted_cols = {
        SEQUENCE_NUMBER_COL: F.col(SEQUENCE_NUMBER_COL)
        + F.when(continues_series, F.col("_carried._offset")).otherwise(0),
        PREVIOUS_TIME_COL: F.when(
            is_first_continued_row, F.col("_carried._time")
        ).otherwise(F.col(PREVIOUS_TIME_COL)),
        MAX_SERIES_LENGTH_COL: F.coalesce("_owner_longest", MAX_SERIES_LENGTH_COL),
    }
    return (
        join_slice_metadata(numbered_df, materialize(boundaries_df), [owner_col])
        .withColumns(adjusted_cols)
        .drop(SLICE_COL, "_carried", "_owner_longest")
    )


def with_row_index(sorted_df: DataFrame, index_col: str, start: int = 1) -> DataFrame:
    """Add a consecutive row index to a sorted DataFrame, preserving its order.

    Each partition numbers its own rows, offset by the row count of the preceding partitions.
    """
    tagged_df = materialize(
        sorted_df.withColumns(
            {
                "_partition": F.spark_partition_id(),
                index_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        tagged_df.groupBy("_partition").agg(F.count("*"), F.min(index_col)).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets[partition_id] = start - first_id
        start += row_count
    # A single JSON literal is constant-folded into an array; `lit` on a list makes one call per element.
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), "_partition")
    return tagged_df.withColumn(index_col, F.col(index_col) + offset).drop("_partition")


def with_deterministic_row_id(
    df: DataFrame, order_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Add a 0-based row id, ordered by `order_cols` and then by a hash of the row's content.

    Only exact duplicates tie, so the result depends only on the data. Sorting by source partition last
    lets Spark spread even those duplicates across tasks.
    """
    tiebreaks = {
        "_content": F.xxhash64(F.struct("*").cast("string")),
        "_source": F.spark_partition_id(),
    }
    return with_row_index(
        df.withColumns(tiebreaks).orderBy(*order_cols, *tiebreaks).drop(*tiebreaks),
        id_col,
        start=0,
    )


def _row_weight(weight_col: str | None) -> Column:
    return F.col(weight_col) if weight_col else F.lit(1)


def _apply_sequence_windows(
    df: DataFrame,
    n_rows: int,
    unit: Sequence[str],
    series_cols: Sequence[str],
    time_col: str,
    tiebreak_cols: Sequence[str],
    weight_col: str | None,
) -> DataFrame:
    """Add the sequence columns. Both windows share one shuffle on the `unit` columns and one sort."""
    series_window = Window.partitionBy(*unit, *series_cols).orderBy(
        *map(F.asc_nulls_last, [time_col, *tiebreak_cols])
    )
    if weight_col:
        sequence_number = F.sum(weight_col).over(
            series_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    else:
        sequence_number = F.row_number().over(series_window).cast("long")
    return (
        repartition_by_row_count(df, n_rows, *unit)
        .withColumns(
            {
                SEQUENCE_NUMBER_COL: sequence_number,
                PREVIOUS_TIME_COL: F.lag(time_col).over(series_window),
            }
        )
        .withColumn(
            MAX_SERIES_LENGTH_COL,
            F.max(F.when(all_not_null(*series_cols), F.col(SEQUENCE_NUMBER_COL))).over(
                Window.partitionBy(*unit)
            ),
        )
    )


def _summarise_slice_boundaries(
    df: DataFrame,
    owner_col: str,
    series_cols: Sequence[str],
    time_col: str,
    weight_col: str | None,
) -> DataFrame:
    """Return one row per slice with the series it continues, if any, and the owner's maximum series length."""
    # Null times sort last, so a series segment that contains any ends on a null time.
    last_time = F.when(F.count(time_col) == F.count("*"), F.max(time_col))
    series_window = Window.partitionBy(owner_col, *series_cols).orderBy(SLICE_COL)
    offset = F.sum("_rows").over(series_window) - F.col("_rows")
    return (
        df.groupBy(owner_col, *series_cols, SLICE_COL)
        .agg(
            F.sum(_row_weight(weight_col)).alias("_rows"), last_time.alias("_last_time")
        )
        .repartition(owner_col)
        .withColumns(
            {"_offset": offset, "_time": F.lag("_last_time").over(series_window)}
        )
        .groupBy(owner_col, SLICE_COL)
        .agg(
            F.max(
                F.when(F.col("_offset") > 0, F.struct("_offset", "_time", *series_cols))
            ).alias("_carried"),
            F.max(
                F.when(all_not_null(*series_cols), F.col("_offset") + F.col("_rows"))
            ).alias("_owner_longest"),
        )
        .withColumn(
            "_owner_longest",
            F.max("_owner_longest").over(Window.partitionBy(owner_col)),
        )
    )
