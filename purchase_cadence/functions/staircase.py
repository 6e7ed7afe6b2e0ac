"""Convex hulls of a cumulative histogram, used to compute the dip statistic of Hartigan and Hartigan (1985).

A staircase is an unnormalized empirical CDF, stored as a flat array with one step per distinct wait time. Each step
has four fields: the value (`WAIT`), its exclusive and inclusive cumulative counts (`FOOT` and `TOP`), and the segment
of the group it represents (`PART`). A segment's id is the exclusive cumulative count of its first step.
"""

import numpy as np

STEP_FIELDS = WAIT, FOOT, TOP, PART = range(4)
# Below this many points a plain loop is faster than vectorized operations.
SMALL_HULL_THRESHOLD = 64


def staircase(values: np.ndarray, counts: np.ndarray, below: int = 0) -> np.ndarray:
    """Build CDF steps from a histogram, offset by `below` smaller observations. Each step is its own segment."""
    cum_counts = below + counts.cumsum()
    return np.column_stack(
        [values, cum_counts - counts, cum_counts, cum_counts - counts]
    ).ravel()


def total_wait_count(steps: np.ndarray) -> int:
    """Return the cumulative count through the last step."""
    return int(_as_rows(steps)[-1, TOP])


def lower_convex_hull(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the vertex indices of the lower convex hull (greatest convex minorant). `x` must be ascending."""
    candidates = np.arange(len(x))
    while len(candidates) > SMALL_HULL_THRESHOLD:
        slopes = np.diff(y[candidates]) / np.diff(x[candidates])
        is_convex = np.concatenate([[True], slopes[:-1] < slopes[1:], [True]])
        candidates = candidates[is_convex]
        if len(candidates) > 0.9 * len(is_convex):
            break
    hull: list[tuple[int, float, float]] = []
    for index, x2, y2 in zip(
        candidates.tolist(), x[candidates].tolist(), y[candidates].tolist()
    ):
        while len(hull) > 1:
            (_, x0, y0), (_, x1, y1) = hull[-2:]
            if (y1 - y0) * (x2 - x1) < (y2 - y1) * (x1 - x0):
                break
            hull.pop()
        hull.append((index, x2, y2))
    return np.array([index for index, _, _ in hull])


def outline(steps: np.ndarray) -> np.ndarray:
    """Compress `steps` into one segment, keeping only those needed if the mode lies in another segment.

    These are the vertices of both hulls and, along each hull edge, the vertices of the opposite hull. A hull
    spanning several segments has no other vertices, and no other step can have the maximum deviation from it.
    """
    steps = _as_rows(steps)
    x, lower_counts, upper_counts, _ = steps.T
    keep_mask = np.zeros(len(x), bool)
    for hull_y, opposite_y in (
        (lower_counts, -upper_counts),
        (-upper_counts, lower_counts),
    ):
        vertices = lower_convex_hull(x, hull_y)
        keep_mask[vertices] = True
        for start, end in zip(vertices[:-1].tolist(), vertices[1:].tolist()):
            if end > start + 1:
                keep_mask[
                    start
                    + lower_convex_hull(x[start : end + 1], opposite_y[start : end + 1])
                ] = True
    compressed = steps[keep_mask]
    compressed[:, PART] = lower_counts[0]
    return compressed.ravel()


def splice(steps: np.ndarray, detail: np.ndarray) -> np.ndarray:
    """Replace one compressed segment of `steps` with its original steps, `detail`."""
    steps, detail = _as_rows(steps), _as_rows(detail)
    before = steps[:, WAIT] < detail[0, WAIT]
    after = steps[:, WAIT] > detail[-1, WAIT]
    return np.concatenate([steps[before], detail, steps[after]]).ravel()


def locate_mode(steps: np.ndarray) -> tuple[int, float]:
    """Narrow the modal interval to one segment and return its id and the maximum deviation.

    The deviation is the vertical distance, in counts, between the CDF and its convex minorant left of the interval
    or its concave majorant right of it. If the segment is a single step, the unnormalized dip is half the maximum.
    """
    steps, max_deviation = _as_rows(steps), 0.0
    while steps[0, PART] != steps[-1, PART]:
        x, lower_counts, upper_counts, _ = steps.T
        lower_hull = lower_convex_hull(x, lower_counts)
        upper_hull = lower_convex_hull(x, -upper_counts)
        minorant = np.interp(x, x[lower_hull], lower_counts[lower_hull])
        majorant = np.interp(x, x[upper_hull], upper_counts[upper_hull])
        hull_gap = majorant - minorant
        start = lower_hull[hull_gap[lower_hull].argmax()]
        end = upper_hull[hull_gap[upper_hull].argmax()]
        if max(hull_gap[start], hull_gap[end]) <= max_deviation:
            break
        if hull_gap[start] > hull_gap[end]:
            end = upper_hull[upper_hull.searchsorted(start)]
        else:
            start = lower_hull[lower_hull.searchsorted(end, "right") - 1]
        max_deviation = (upper_counts - minorant)[:start].max(initial=max_deviation)
        max_deviation = (majorant - lower_counts)[end + 1 :].max(initial=max_deviation)
        steps = steps[start : end + 1]
    return int(steps[0, PART]), float(max_deviation)


def dip(values: np.ndarray, counts: np.ndarray) -> float:
    """Compute the dip statistic: the maximum distance between a histogram's CDF and the closest unimodal CDF."""
    return locate_mode(staircase(values, counts))[1] / (2 * counts.sum())


def spread_dip(days: np.ndarray, counts: np.ndarray) -> float:
    """Compute the dip on a piecewise linear CDF, spreading each whole-day value `d` uniformly from `d` to `d + 1`."""
    edges = np.union1d(days, days + 1)
    cum_counts = np.concatenate([[0], counts.cumsum()])[days.searchsorted(edges)]
    linear_cdf = np.column_stack([edges, cum_counts, cum_counts, np.arange(len(edges))])
    return locate_mode(linear_cdf)[1] / (2 * counts.sum())


def _as_rows(steps: np.ndarray) -> np.ndarray:
    return steps.reshape(-1, len(STEP_FIELDS))
