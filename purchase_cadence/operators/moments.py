"""Exact moments and quartiles per group, computed as plain aggregates over ranked frequencies."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import to_column_list
from purchase_cadence.operators.frequencies import (
    GROUP_AGGREGATES,
    POOLED_KEY,
    count_by_value,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Centre on the mean and scale by the range, so the power sums avoid catastrophic cancellation when
# the spread is tiny relative to the mean, and overflow when it is huge.
DEVIATION = "IF(longest > shortest, (_value - _sum / n) / (longest - shortest), 0)"
POWER_SUM_TERMS = {
    f"_power{power}": " * ".join(["_count / n", *[DEVIATION] * power])
    for power in (1, 2, 3, 4)
}
# A quantile lies at the zero-based rank level * (n - 1); these select the values on either side of it.
QUARTILE_NEIGHBOURS = {
    f"_{name}_{side}": f"IF(_below <= {side}({level}D * (n - 1)), _value, NULL)"
    for name, level in QUARTILES.items()
    for side in ("floor", "ceil")
}
# _power1 is the rounding error of the mean, and these terms correct for it.
CENTRAL_MOMENTS = {
    "_m2": "greatest(_power2 - pow(_power1, 2), 0)",
    "_m3": "_power3 - 3 * _power1 * _power2 + 2 * pow(_power1, 3)",
    "_m4": "_power4 - 4 * _power1 * _power3 + 6 * pow(_power1, 2) * _power2 - 3 * pow(_power1, 4)",
}
# Skewness and excess kurtosis use the small-sample corrections of Joanes and Gill (1998).
SKEW = "_m3 / pow(_m2, 1.5) * sqrt(n * (n - 1D)) / (n - 2)"
KURTOSIS = "((n + 1) * (_m4 / (_m2 * _m2) - 3) + 6) * (n - 1) / (n - 2) / (n - 3)"
STATISTICS = {
    "mean": "least(greatest(_sum / n, shortest), longest)",
    **{
        name: f"_{name}_floor + ({level}D * (n - 1)) % 1 * (_{name}_ceil - _{name}_floor)"
        for name, level in QUARTILES.items()
    },
    "std": "IF(n > 1, (longest - shortest) * sqrt(_m2 * n / (n - 1)), NULL)",
    "skew": f"IF(n > 2 AND _m2 > 0, {SKEW}, NULL)",
    "kurtosis": f"IF(n > 3 AND _m2 > 0, {KURTOSIS}, NULL)",
}
DERIVED_SPREADS = {"iqr": "IF(n > 1, q3 - q1, NULL)", "cv": "std / mean"}


def compute_group_statistics(
    intervals: DataFrame,
    group_cols: str | Iterable[str] | None,
    interval_col: str = "interval_days",
    *,
    count_col: str | None = None,
    min_samples: int = 1,
) -> DataFrame:
    """Compute exact moments and quartiles of each group's valid intervals. A null key forms its own group.

    Columns: the group columns, `n`, `shortest`, `longest`, `mean`, `q1`, `median`, `q3`, `std`, `iqr`,
    `cv`, `skew` and `kurtosis`. `count_col`, if given, holds each row's frequency weight.
    """
    frequencies = count_by_value(
        intervals, to_column_list(group_cols), interval_col, count_col
    )
    aggregated = (
        frequencies.ranked_around(QUARTILES.values())
        .groupBy(*frequencies.keys)
        .agg(*build_moment_aggregates())
    )
    return finalize_statistics(aggregated, min_samples).drop(POOLED_KEY)


def build_moment_aggregates(*, of_parts: bool = False) -> list[Column]:
    """Build the sum and max aggregates over ranked frequencies. Set `of_parts` to merge partial aggregates instead."""
    max_exprs = {name: name for name in GROUP_AGGREGATES} | QUARTILE_NEIGHBOURS
    return [
        F.expr(f"{agg_fn}({name if of_parts else expr}) AS {name}")
        for agg_fn, exprs in (("max", max_exprs), ("sum", POWER_SUM_TERMS))
        for name, expr in exprs.items()
    ]


def finalize_statistics(aggregated: DataFrame, min_samples: int) -> DataFrame:
    """Derive each group's statistics from its `build_moment_aggregates` columns. Other columns pass through."""
    groups = aggregated.where(F.col("n") >= min_samples)
    for formulas in (CENTRAL_MOMENTS, STATISTICS, DERIVED_SPREADS):
        groups = groups.selectExpr(
            "*", *(f"{formula} AS {name}" for name, formula in formulas.items())
        )
    return groups.drop("_sum", *POWER_SUM_TERMS, *QUARTILE_NEIGHBOURS, *CENTRAL_MOMENTS)
