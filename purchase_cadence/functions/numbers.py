"""Numeric parsing and helper expressions. None of them raise on invalid input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# These patterns are stricter than Spark's casts, which accept '14d' and '0x1p3' as numbers.
INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
NUMBER_PATTERN = r"^ *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_integer(text: Column) -> Column:
    """Parse `text` as a long, ignoring surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation, ignoring surrounding spaces. Return null if invalid. May overflow."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_finite_positive(value: Column) -> Column:
    """Return whether `value` is finite and positive. False for NaN, which Spark sorts above infinity."""
    return (value > 0) & (value < math.inf)


def zero_below(value: Column, threshold: float) -> Column:
    """Replace magnitudes below `threshold` with 0, so that rounding noise is not reported as a result."""
    return F.when(F.abs(value) < threshold, 0.0).otherwise(value)


def format_whole_days(days: Column) -> Column:
    """Format `days` as an integer string, rounding half to even."""
    return F.bround(days).try_cast("decimal(38, 0)").cast("string")


def sorted_median(sorted_values: Column) -> Column:
    """Return the interpolated median of a sorted array, or null if it is empty."""
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
