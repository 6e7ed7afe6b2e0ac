"""Purchase gaps: the positive intervals between consecutive purchases, which all statistics are built on.

Two purchases on the same calendar day are less than 24 hours apart, so a positive gap can only run from the
last purchase of one day to the first purchase of a later day. Aggregating a history to one row per day
therefore preserves every gap. It runs as a partial aggregation before the shuffle and limits even a skewed
key, such as a shared guest id, to one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from purchase_cadence.functions.columns import (
    all_not_null,
    require_columns,
    with_column_no_pushdown,
)
from purchase_cadence.functions.date_guessing import with_guessed_date
from purchase_cadence.functions.dates import elapsed_days
from purchase_cadence.functions.numbers import is_finite_positive, parse_number
from purchase_cadence.scaling.slicing import split_skewed_groups
from purchase_cadence.scaling.workspace import materialize

BUYER_CATEGORY_KEYS = ("user_id", "category")


def with_timestamp_ntz(purchases: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Convert `date_col` to `timestamp_ntz`. Strings may use any common format; unparseable ones fail the job."""
    require_columns(purchases, [date_col])
    if isinstance(
        purchases.schema[date_col].dataType, TimestampNTZType | TimestampType | DateType
    ):
        return purchases.withColumn(date_col, F.col(date_col).cast("timestamp_ntz"))
    # Skew detection scans its input several times, so materialize to parse the strings only once.
    return materialize(with_guessed_date(purchases, date_col, date_col, strict=True))


def aggregate_by_day(
    purchases: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    totals: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per `keys` and calendar `day`, with `first_at`, `last_at` and `n_rows`.

    The `carry` columns are taken from the day's first row by `order_date`, then `line_id`, and the
    `totals` columns are summed over the day.
    """
    aggregates = [
        F.min("order_date").alias("first_at"),
        F.max("order_date").alias("last_at"),
        F.count("*").alias("n_rows"),
        *(F.sum(F.col(name).cast("double")).alias(name) for name in totals),
    ]
    if carry:
        aggregates.append(
            F.min(F.struct(*dict.fromkeys(["order_date", "line_id", *carry]))).alias(
                "_first"
            )
        )
    return (
        purchases.groupBy(*keys, F.col("order_date").cast("date").alias("day"))
        .agg(*aggregates)
        .withColumns({name: F.col("_first")[name] for name in carry})
        .drop("_first")
    )


def aggregate_purchase_days(
    purchases: DataFrame,
    keys: Sequence[str] = BUYER_CATEGORY_KEYS,
    carry: Sequence[str] = (),
    totals: Sequence[str] = (),
) -> DataFrame:
    """Drop purchases with a null date or key, then apply `aggregate_by_day`."""
    require_columns(purchases, [*keys, "order_date", *carry, *totals])
    return aggregate_by_day(
        purchases.where(all_not_null(*keys, "order_date")), keys, carry, totals
    )


def compact_skewed_histories(
    purchases: DataFrame,
    keys: Sequence[str] = BUYER_CATEGORY_KEYS,
    carry: Sequence[str] = (),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply `aggregate_purchase_days` only to skewed buyers (the first key), leaving other rows unaggregated.

    This saves a shuffle for non-skewed buyers, at the cost of scanning `purchases` up to four times.
    """
    require_columns(purchases, [*keys, "order_date", *carry])
    non_skewed, skewed = split_skewed_groups(purchases, keys[0], sized_by)
    unaggregated = non_skewed.where(all_not_null(*keys, "order_date")).select(
        *keys,
        *(F.col("order_date").alias(name) for name in ("first_at", "last_at")),
        F.lit(1).alias("n_rows"),
        *carry,
    )
    return (
        unaggregated
        if skewed is None
        else unaggregated.unionByName(
            aggregate_purchase_days(skewed, keys, carry).drop("day")
        )
    )


def with_gap(
    history: DataFrame, keys: Sequence[str] = BUYER_CATEGORY_KEYS
) -> DataFrame:
    """Add `prev_order_date` and `interval_days`, which may be 0, to a daily or compacted purchase history."""
    interval_days = elapsed_days(F.col("prev_order_date"), F.col("first_at"))
    prev_order_date = F.lag("last_at").over(_build_chronological_window(history, keys))
    return history.withColumn("prev_order_date", prev_order_date).withColumn(
        "interval_days", interval_days
    )


def purchase_gaps(
    purchases: DataFrame,
    keys: Sequence[str] = BUYER_CATEGORY_KEYS,
    carry: Sequence[str] = (),
    *,
    sized_by: DataFrame | None = None,
    read_once: bool = False,
) -> DataFrame:
    """Return one row per positive gap between consecutive purchases with the same `keys`.

    Columns: the keys, `prev_order_date`, `order_date`, `interval_days`, and the `purchase_seq` and
    `carry` columns of the purchase that ends the gap. Equivalent to filtering the interval table to
    positive `interval_days`, but cheaper.

    The default of several scans and one shuffle suits a stored table. If `purchases` is expensive to compute, such as a
    join, pass a stored table (e.g. the orders) as `sized_by` to use for skew detection. If there is no such table, set
    `read_once` to scan the purchases once and shuffle them twice instead.
    """
    carry_cols = list(dict.fromkeys(["line_id", *carry])) if carry else []
    timestamped = with_timestamp_ntz(purchases)
    history = (
        aggregate_purchase_days(timestamped, keys, carry_cols)
        if read_once
        else compact_skewed_histories(timestamped, keys, carry_cols, sized_by)
    )
    cumulative_window = _build_chronological_window(history, keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_gap(history, keys)
        .withColumn(
            "purchase_seq",
            F.sum("n_rows").over(cumulative_window) - F.col("n_rows") + 1,
        )
        .where("interval_days > 0")
        .withColumnRenamed("first_at", "order_date")
        .select(
            *keys,
            "prev_order_date",
            "order_date",
            "interval_days",
            "purchase_seq",
            *carry,
        )
    )


def filter_valid_intervals(
    df: DataFrame, interval_col: str = "interval_days"
) -> DataFrame:
    """Keep the rows whose interval is a finite positive number. Strings are parsed as numbers first."""
    require_columns(df, [interval_col])
    interval = F.col(interval_col)
    data_type = df.schema[interval_col].dataType
    if isinstance(data_type, IntegralType):
        return df.where(interval > 0)
    if isinstance(data_type, NumericType):
        return df.withColumn(interval_col, interval.cast("double")).where(
            is_finite_positive(interval)
        )
    parsed_interval = parse_number(interval.cast("string"))
    return with_column_no_pushdown(df, interval_col, parsed_interval).where(
        is_finite_positive(interval)
    )


def get_latest_order_date(purchases: DataFrame) -> Column:
    """Return the latest `order_date` as a scalar subquery."""
    return purchases.agg(F.max("order_date")).scalar()


def _build_chronological_window(history: DataFrame, keys: Sequence[str]) -> WindowSpec:
    tiebreak_cols = ["line_id"] if "line_id" in history.columns else []
    return Window.partitionBy(*keys).orderBy("first_at", *tiebreak_cols)
