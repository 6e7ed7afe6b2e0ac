"""Test the curriculum against a reference budget allocation and numerical integration of the schedules."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from purchase_cadence.llm.curriculum import TokenBudget, build_curriculum, schedule
from purchase_cadence.llm.running_totals import with_exclusive_running_totals
from purchase_cadence.scaling.limits import SHUFFLE_PARTITIONS_KEY, settings
from tests.building import table
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import CLASHING_NAMES

SCHEDULES = {
    "web": [(0, 6), (1, 1)],
    "code": [(0, 0), (0.5, 0), (0.5, 2), (1, 4)],
    "books": [(0, 1), (0.3, 3), (0.8, 0), (1, 0)],
    "tiny": [(0, 2), (1, 2)],
    None: [(0, 0.5), (1, 0.5)],
    "muted": [(0, 0), (1, 0)],
    "absent": [(0, 9), (1, 9)],
}


def make_synthetic_rows():
    rng = random.Random(0)
    counts = {
        "web": 600,
        "code": 150,
        "books": 300,
        "tiny": 4,
        None: 60,
        "muted": 10,
        "unscheduled": 10,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, source, rng.randint(1, 200)) for doc_id, source in enumerate(sources)
    ]


def run_mix_curriculum(
    spark,
    rows,
    schedules=SCHEDULES,
    budget=TokenBudget(1.5, 3),
    partitions=3,
    **options,
):
    docs = table(spark, "doc_id long, source string, size long", rows).repartition(
        partitions
    )
    docs = docs.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CLASHING_NAMES, "time")
            if name != "size"
        ),
    )
    schedule_rows = schedules.items() if isinstance(schedules, dict) else schedules
    schedules_df = table(
        spark,
        "source string, schedule array<struct<time: double, weight: double>>",
        schedule_rows,
    )
    return build_curriculum(docs, schedules_df, budget, **options)


def allocate_capped_budget(sizes, weights, budget):
    """Allocate the budget by weight, cap each source at its epoch limit, and redistribute the remainder."""
    targets, remaining = dict.fromkeys(sizes, 0.0), budget.share * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        targets |= {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        caps = {source: budget.max_epochs * sizes[source] for source in uncapped}
        caps = {
            source: float(limit)
            for source, limit in caps.items()
            if targets[source] > limit
        }
        if not caps:
            break
        targets, remaining, uncapped = (
            targets | caps,
            remaining - sum(caps.values()),
            uncapped - caps.keys(),
        )
    return targets


def integrate_schedule(knots, time):
    midpoints = (np.arange(20_000) + 0.5) / 20_000
    areas = np.cumsum([0, *np.interp(midpoints, *zip(*knots))]) / len(midpoints)
    return np.interp(time, np.linspace(0, 1, len(areas)), areas)


def source_sizes(rows):
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    return sizes


@pytest.mark.parametrize(
    "budget",
    [
        TokenBudget(1.5, 3),
        TokenBudget(1.9, 2),
        TokenBudget(0.2, 1),
        TokenBudget(5, 2),
        TokenBudget(0, 1),
    ],
)
def test_budget_is_redistributed_and_targets_are_met(spark, budget):
    rows = make_synthetic_rows()
    targets = allocate_capped_budget(
        source_sizes(rows),
        {name: integrate_schedule(knots, 1) for name, knots in SCHEDULES.items()},
        budget,
    )
    curriculum = run_mix_curriculum(spark, rows, budget=budget)
    assert {
        row.source: row.target for row in curriculum.sources.collect()
    } == pytest.approx(targets)
    documents = curriculum.documents.collect()
    assert sorted(row[:3] for row in documents) == rows
    assert source_sizes(
        (None, row.source, row.taken) for row in documents
    ) == pytest.approx(targets, abs=0.501)
    for row in documents:
        epochs = row.target / row.source_size
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )


@pytest.mark.usefixtures("either_plan")
def test_order_follows_each_source_schedule(spark):
    curriculum = run_mix_curriculum(spark, make_synthetic_rows())
    order = curriculum.order.collect()
    targets = {row.source: round(row.target) for row in curriculum.sources.collect()}
    assert [row.time for row in order] == sorted(row.time for row in order)
    assert [row.position for row in order] == list(
        accumulate((row.length for row in order[:-1]), initial=0)
    )
    for source in {row.source for row in order}:
        times, lengths = np.array(
            [(row.time, row.length) for row in order if row.source == source]
        ).T
        expected_tokens = (
            targets[source]
            * integrate_schedule(SCHEDULES[source], times)
            / integrate_schedule(SCHEDULES[source], 1)
        )
        assert np.cumsum(lengths) - lengths / 2 == pytest.approx(
            expected_tokens, abs=0.01
        )
    assert min(row.time for row in order if row.source == "code") > 0.5
    assert max(row.time for row in order if row.source == "books") < 0.8
    first_positions = {row.doc_id: row.position for row in reversed(order)}
    assert all(
        row.first_position == first_positions.get(row.doc_id)
        for row in curriculum.documents.collect()
    )


def test_order_depends_on_seed_and_epoch_but_not_partitioning(spark):
    rows = make_synthetic_rows()
    order = run_mix_curriculum(spark, rows).order.collect()
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "13"}):
        assert (
            run_mix_curriculum(spark, rows[::-1], partitions=7).order.collect() == order
        )
    assert run_mix_curriculum(spark, rows, seed=1).order.collect() != order
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in order if (row.source, row.epoch) == ("code", epoch)]
        for epoch in (0, 1)
    )
    assert sorted(first_epoch_ids) == sorted(second_epoch_ids)
    assert first_epoch_ids != second_epoch_ids


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "web", None),
        (2, "web", -5),
        (3, "tiny", 0),
        (None, None, 7),
        (4, "web", 10**9),
        *[(5, "web", 9)] * 50,
    ]
    curriculum = run_mix_curriculum(spark, rows, budget=TokenBudget(9, 2))
    actual = Counter(
        (row.doc_id, row.size, row.taken, row.n_copies)
        for row in curriculum.documents.collect()
    )
    unsampled = {(doc_id, 0, 0, 0): 1 for doc_id in (1, 2, 3)}
    assert actual == unsampled | {
        (None, 7, 14, 2): 1,
        (4, 10**9, 2 * 10**9, 2): 1,
        (5, 9, 18, 2): 50,
    }
    assert not any(
        node in get_physical_plan(curriculum.documents)
        for node in ("Python", "Arrow", "Pandas")
    )


def test_handles_empty_input_and_missing_schedules(spark):
    curriculum = run_mix_curriculum(spark, [])
    assert (
        curriculum.sources.collect()
        == curriculum.order.collect()
        == curriculum.documents.collect()
        == []
    )
    assert [
        (row.target, row.taken)
        for row in run_mix_curriculum(spark, [(1, "web", 5)], {}).documents.collect()
    ] == [(0.0, 0)]


@pytest.mark.parametrize(
    "knots",
    [
        None,
        [],
        [(0, 1), (0.5, 1)],
        [(1, 1), (0, 1)],
        *([(0, weight), (1, 1)] for weight in (-1, None, math.nan)),
    ],
)
def test_rejects_invalid_schedules(spark, knots):
    with pytest.raises(ValueError, match="'web' needs one schedule"):
        run_mix_curriculum(spark, [(1, "web", 5)], {"web": knots})


def test_rejects_duplicate_schedules_for_source(spark):
    with pytest.raises(ValueError, match="'web' needs one schedule"):
        run_mix_curriculum(spark, [(1, "web", 5)], [("web", SCHEDULES["web"])] * 2)


def test_schedule_accepts_column_weights(spark):
    (points,) = spark.range(3, 4).select(schedule((0, F.col("id")), (1, 0.5))).first()
    assert [tuple(point) for point in points] == [(0.0, 3.0), (1.0, 0.5)]


def test_running_totals_split_skewed_key_across_partitions(spark):
    rows = [
        ("hot" if i % 4 else [None, "a", "z"][i % 3], i, i % 7) for i in range(2000)
    ]
    totals_df = with_exclusive_running_totals(
        table(spark, "key string, at long, size long", rows),
        ["key"],
        ["at"],
        {"sum": "size"},
    )
    running_totals, expected = Counter(), []
    for key, position, size in rows:
        expected.append(
            {"key": key, "at": position, "size": size, "sum": running_totals[key]}
        )
        running_totals[key] += size
    assert_same_rows(totals_df, expected)
    assert (
        max(
            Counter(
                partition_id
                for partition_id, _ in totals_df.select(
                    F.spark_partition_id(), "sum"
                ).collect()
            ).values()
        )
        < 400
    )
