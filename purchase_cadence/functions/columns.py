"""Validation and helper functions for DataFrame columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `ValueError` listing any of `names` missing from `df`. Does not trigger a Spark job."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def to_column_list(names: str | Iterable[str] | None) -> list[str]:
    """Normalize a column name, an iterable of names or `None` to a list."""
    return [names] if isinstance(names, str) else list(names or ())


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def all_not_null(*names: str) -> Column:
    """Return true where all the columns are non-null. Unlike `dropna`, this is pushed down to Parquet scans."""
    return reduce(operator.and_, map(F.isnotnull, names), F.lit(True))


def is_true(condition: Column) -> Column:
    """Treat a null `condition` as false, so that the result and its negation together cover every row."""
    return condition.eqNullSafe(True)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend an ordered window's frame to the whole partition. Spark computes it in the same pass as running frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown so downstream filters reuse the result.

    Spark pushes a filter below a projection by inlining the projected expression, which repeats
    expensive text parsing. It does not push a filter below a generator whose output it references.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Move downstream operators into a separate codegen method. Rows are unchanged, but all columns are computed.

    The JVM does not JIT-compile methods over 8,000 bytes, so they run several times slower. Spark starts a new method
    at a generator that consumes every column.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
