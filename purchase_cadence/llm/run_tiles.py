"""Find fragments of periodic runs in one tile of a text, using Z-functions anchored at the tile boundary.

For a period q, position i is a match if word i equals word i + q. A run of period q is a contiguous interval of
matches followed by q more words. Periods are grouped into octaves, P to 2P - 1 for a power of two P. Each octave's
boundaries are spaced so that every match interval long enough to be a run contains one. As in Main and Lorentz
(1984), two Z-functions give the match lengths on both sides of a boundary for all periods in the octave at once.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PROBES_PER_SIDE = 4


def find_candidate_tiles(
    words: np.ndarray, boundaries: np.ndarray, min_period: int, stride: int
) -> np.ndarray:
    """Return the indices into `boundaries` of the tiles that may contain a run fragment.

    A fragment has at least `stride` matches, so at least half of them lie on one side of the boundary. Probing a few
    of those positions gives no false negatives and filters out almost every tile of ordinary prose.
    """
    lookahead = sliding_window_view(
        np.pad(words, (0, 2 * min_period), constant_values=-1), min_period
    )[boundaries + min_period]
    tiles, period_offsets = np.nonzero(lookahead == words[boundaries, None])
    anchors = boundaries[tiles, None]
    shifted = boundaries[tiles, None] + min_period + period_offsets[:, None]
    probe_offsets = np.unique(
        np.linspace(0, stride // 2, PROBES_PER_SIDE + 1).astype(np.int64)
    )
    matches_forward, matches_backward = (
        (
            words.take(anchors + offsets, mode="clip")
            == words.take(shifted + offsets, mode="clip")
        ).all(axis=1)
        for offsets in (probe_offsets, -probe_offsets)
    )
    return np.unique(tiles[matches_forward | matches_backward])


def find_tile_periods(
    before: list[int], after: list[int], min_period: int, stride: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(period, left_matches, right_matches)` for each period with at least `stride` matches at the boundary.

    `before` and `after` are the tile's words on either side of the boundary, which itself belongs to the right side.
    Multiples of a smaller period are skipped.
    """
    max_period = min(2 * min_period, len(after)) - 1
    forward_lcp = z_function(after, max_period + 1)
    reversed_before = before[::-1]
    n_periods = max_period - min_period + 1
    backward_lcp = _common_prefix_lengths(
        reversed_before,
        after[:max_period][::-1] + reversed_before,
        n_periods,
        z_function(reversed_before, n_periods),
    )
    prefix_period = 1
    for period in range(min_period, max_period + 1):
        left_matches = backward_lcp[max_period - period]
        right_matches = forward_lcp[period]
        if right_matches and left_matches + right_matches >= stride:
            # Advance to the smallest period of the first `period` words; it never decreases as the prefix grows.
            while prefix_period + forward_lcp[prefix_period] < period:
                prefix_period += 1
            if prefix_period == period or period % prefix_period:
                yield period, left_matches, right_matches


def z_function(words: list[int], count: int) -> list[int]:
    """Return the longest common prefix (LCP) length of `words` and each of its first `count` suffixes."""
    return _common_prefix_lengths(words, words, count, None)


def _common_prefix_lengths(
    pattern: list[int], text: list[int], count: int, pattern_z: list[int] | None
) -> list[int]:
    """Return the LCP length of `pattern` and each of the first `count` suffixes of `text`.

    `pattern_z` is the pattern's Z-function, or None if `text` is the pattern itself.
    """
    lengths = [len(pattern)] if pattern_z is None else []
    pattern_z = lengths if pattern_z is None else pattern_z
    match_start = match_end = 0
    for pos in range(len(lengths), count):
        length = (
            min(pattern_z[pos - match_start], match_end - pos) if pos < match_end else 0
        )
        limit = min(len(pattern), len(text) - pos)
        while length < limit and pattern[length] == text[pos + length]:
            length += 1
        if pos + length > match_end:
            match_start, match_end = pos, pos + length
        lengths.append(length)
    return lengths
