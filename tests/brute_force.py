"""Brute-force reference implementations that share no code with the library."""

import math
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np


def gap_rows(
    purchases: list[dict], keys: tuple[str, ...] = ("user_id", "category")
) -> list[dict]:
    """Add `gap`, the whole days since the previous purchase, and return the purchases where it is positive."""
    histories = defaultdict(list)
    for row in purchases:
        if all(row[name] is not None for name in (*keys, "order_date")):
            histories[tuple(row[name] for name in keys)].append(row)
    rows_with_gaps = (
        current | {"gap": (current["order_date"] - previous["order_date"]).days}
        for history in histories.values()
        for previous, current in pairwise(
            sorted(history, key=lambda row: (row["order_date"], row["line_id"]))
        )
    )
    return [row for row in rows_with_gaps if row["gap"] > 0]


def samples_by(rows: list[dict], *keys: str, value: str = "gap") -> dict:
    """Group the `value` column into sorted arrays, keyed by one column or a tuple of columns."""
    samples = defaultdict(list)
    for row in rows:
        samples[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row[value])
    return {key: np.sort(np.array(sample, float)) for key, sample in samples.items()}


def silverman(sample: np.ndarray) -> float:
    std = sample.std(ddof=1)
    iqr = np.subtract(*np.percentile(sample, [75, 25]))
    return 0.9 * (min(std, iqr / 1.34) if iqr else std) * len(sample) ** -0.2


def density(sample: np.ndarray, bandwidth: float, points: np.ndarray) -> np.ndarray:
    values, counts = np.unique(sample, return_counts=True)
    kernels = np.exp(-0.5 * ((np.asarray(points)[:, None] - values) / bandwidth) ** 2)
    return kernels @ counts / (len(sample) * bandwidth * math.sqrt(2 * math.pi))


def precise_slope(sample: np.ndarray, bandwidth: float, point: float) -> float:
    """Compute the KDE derivative up to a positive factor, using 28-digit decimal precision."""
    values, counts = np.unique(sample, return_counts=True)
    offsets = [
        (Decimal(value) - Decimal(point)) / Decimal(bandwidth) for value in values
    ]
    return float(
        sum(
            count * z * (-z * z / 2).exp() for z, count in zip(offsets, counts.tolist())
        )
    )


def mode_count(sample: np.ndarray, bandwidth: float) -> int:
    """Count the local maxima of the log density on a fine grid over the full sample range."""
    values, counts = np.unique(sample, return_counts=True)
    grid = np.arange(values[0] - bandwidth, values[-1] + bandwidth, bandwidth / 24.7)
    log_density = np.logaddexp.reduce(
        np.log(counts) - 0.5 * ((grid[:, None] - values) / bandwidth) ** 2, axis=1
    )
    return int(
        (
            (log_density[1:-1] > log_density[:-2])
            & (log_density[1:-1] >= log_density[2:])
        ).sum()
    )


def dip(values: np.ndarray, counts: np.ndarray) -> float:
    """Compute the dip statistic by definition: find the narrowest band around the ECDF that contains a unimodal CDF."""
    cdf = counts.cumsum() / counts.sum()
    cdf_left = cdf - counts / counts.sum()
    low, high = 0.0, 0.5
    for _ in range(34):
        half_width = (low + high) / 2
        is_feasible = any(
            _lowest_convex_end(values[: mode + 1], cdf_left, cdf, half_width)
            + _lowest_convex_end(
                -values[mode:][::-1], 1 - cdf[::-1], 1 - cdf_left[::-1], half_width
            )
            <= 1 + 1e-12
            for mode in range(len(values))
        )
        low, high = (low, half_width) if is_feasible else (half_width, high)
    return high


def _lowest_convex_end(
    x: np.ndarray, cdf_left: np.ndarray, cdf: np.ndarray, half_width: float
) -> float:
    """Return the minimum value at `x[-1]` of any convex function within the band, or infinity if none exists."""
    last = len(x) - 1
    lower = np.append(cdf[:last], cdf_left[last]) - half_width
    upper = cdf_left[: last + 1] + half_width
    if (lower > upper + 1e-12).any():
        return math.inf
    min_value = lower[last]
    for a, b, c in combinations(range(last + 1), 3):
        implied_lower = lower[b] + (lower[b] - upper[a]) / (x[b] - x[a]) * (x[c] - x[b])
        if implied_lower > upper[c] + 1e-12:
            return math.inf
        if c == last:
            min_value = max(min_value, implied_lower)
    return min_value


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)
