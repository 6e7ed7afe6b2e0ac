"""Test periodic run detection against a brute-force search over every period and position."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from purchase_cadence.llm.periodic_runs import RunOptions, collapse_runs
from purchase_cadence.llm.run_tiles import z_function
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text

DISTRIBUTED_OPTIONS = RunOptions(strip_words=16, spread_bytes=200)


def find_all_runs(words, options=RunOptions()):
    """Find all runs by brute force. Periods are tried in ascending order, so each span keeps its smallest period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // options.min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        long_enough = lengths >= max(options.min_words, options.min_repeats * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def expected_collapsed_row(doc_id, text, options=RunOptions()):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = find_all_runs(words, options)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
        "n_dropped": len(dropped),
        "text": " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    }


def make_nested_repeats(rng, depth):
    """Generate randomly truncated nested repeats of three words, so runs overlap, nest or fall just short."""
    if not depth:
        return rng.choices("abA", k=rng.randint(1, 3))
    parts = [
        make_nested_repeats(rng, depth - 1) * rng.randint(1, 6)
        for _ in range(rng.randint(1, 2))
    ]
    return [
        word for part in parts for word in part[: max(1, len(part) - rng.randint(0, 2))]
    ]


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@pytest.mark.parametrize(
    "options",
    [RunOptions(), DISTRIBUTED_OPTIONS, RunOptions(2, 2, 5, 50), RunOptions(25, 3, 7)],
)
def test_runs_match_brute_force(spark, options):
    rng = random.Random(1)
    texts = [make_nested_repeats(rng, rng.randint(1, 4)) for _ in range(400)]
    texts += [rng.choices("ab", k=length) for length in range(120)] + [
        fibonacci_word(2000)
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    expected = [expected_collapsed_row(*row, options) for row in rows]
    assert len({run["period"] for row in expected for run in row["runs"]}) > 50
    assert_same_rows(collapse_runs(documents(spark, rows), options), expected)


@pytest.mark.parametrize("options", [RunOptions(), DISTRIBUTED_OPTIONS])
def test_detects_minimum_length_run_for_each_period_and_offset(spark, options):
    cases = [
        (period, start, trim)
        for period in range(1, 19)
        for start in range(3 * period + 3)
        for trim in (0, 1)
    ]
    rows, expected = [], {}
    for doc_id, (period, start, trim) in enumerate(cases):
        length = max(6, 4 * period) - trim
        words = [
            *(f"x{n}" for n in range(start)),
            *(f"w{n % period}" for n in range(length)),
            *["end"] * (start % 2),
        ]
        rows.append((doc_id, " ".join(words)))
        expected[doc_id] = [] if trim else [(start, length, period)]
    actual = collapse_runs(documents(spark, rows), options).collect()
    assert {row.doc_id: [tuple(run) for run in row.runs] for row in actual} == expected


def test_collapses_repeated_phrase_to_one_occurrence(spark):
    text = "Sure!\n" + "I am happy to help. " * 5 + "I am"
    (row,) = collapse_runs(documents(spark, [(1, text)])).collect()
    assert ([tuple(run) for run in row.runs], row.text) == (
        [(1, 27, 5)],
        "Sure! I am happy to help.",
    )


def test_long_document_is_distributed_and_reassembled(spark):
    block = f"{random_text(random.Random(2), 70_000)} stop "
    text = "start " + block * 4 + "ha " * 50_000
    (row,) = collapse_runs(
        documents(spark, [(1, text)]), RunOptions(spread_bytes=2**20)
    ).collect()
    assert [tuple(run) for run in row.runs] == [
        (1, 280_004, 70_001),
        (280_005, 50_000, 1),
    ]
    assert row.text == f"start {block}ha"


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("options", [RunOptions(), DISTRIBUTED_OPTIONS])
def test_handles_edge_case_rows_and_duplicates(spark, options):
    rows = [
        *edge_case_rows(),
        *[(7, "so it goes " * 30)] * 40,
        (8, "Ha ha HA hA Ha ha HA"),
    ]
    assert_same_rows(
        collapse_runs(documents(spark, rows), options),
        [expected_collapsed_row(*row) for row in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert collapse_runs(documents(spark, [])).collect() == []


@given(st.lists(st.integers(0, 1), min_size=1, max_size=40))
def test_z_function(words):
    def common_prefix_length(pos):
        return max(
            size
            for size in range(len(words) - pos + 1)
            if words[:size] == words[pos : pos + size]
        )

    assert z_function(words, len(words)) == [
        common_prefix_length(pos) for pos in range(len(words))
    ]
