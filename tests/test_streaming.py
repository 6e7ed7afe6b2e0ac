"""Test streaming jobs with restarts between micro-batches and failures injected before and after a commit."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from purchase_cadence import analyze_distribution, purchase_gaps
from purchase_cadence.operators.amendments import LINE_VALUES
from purchase_cadence.sources.store import SIGN_COL, Store
from purchase_cadence.streaming.counters import ReportedWaitSummary, WeeklyCounts
from purchase_cadence.streaming.histories import CycleReportStream, LapseAlerts
from purchase_cadence.streaming.ingest import PurchaseDeduplicator
from purchase_cadence.streaming.waits import WAIT_KEY, WAIT_PARTITIONING, update_waits
from tests.building import (
    PURCHASE_SCHEMA,
    day,
    make_dirty_purchases,
    purchases_table,
    table,
)
from tests.comparing import assert_same_rows, rows_of

ROWS = sorted(make_dirty_purchases(), key=lambda row: row["received_at"])
MICRO_BATCHES = [ROWS[:250], ROWS[250:700], ROWS[700:]]
COMPLETE_ROWS = [
    row
    for row in ROWS
    if None not in (row["user_id"], row["category"], row["order_date"])
]


def is_late(row):
    return row["received_at"] - row["order_date"] > timedelta(days=7)


@pytest.fixture
def run_with_failures(spark, tmp_path):
    def run(job_class, micro_batches=MICRO_BATCHES, schema=PURCHASE_SCHEMA):
        class FailsBeforeCommit(job_class):
            def process(self, batch_df, batch):
                super().process(batch_df, batch)
                raise OSError("made-up outage")

        class FailsAfterCommit(job_class):
            def commit(self, batch_df, batch_id):
                super().commit(batch_df, batch_id)
                raise OSError("made-up outage")

        landing_dir = str(tmp_path / "landing")
        job_dir = str(tmp_path / "job")
        for rows, failing_job_class in zip(
            micro_batches, [FailsAfterCommit, FailsBeforeCommit, None], strict=True
        ):
            table(spark, schema, rows).write.parquet(landing_dir, mode="append")
            stream = spark.readStream.schema(schema).parquet(landing_dir)
            if failing_job_class:
                with pytest.raises(StreamingQueryException, match="made-up outage"):
                    failing_job_class(spark, job_dir).catch_up(stream)
            job_class(spark, job_dir).catch_up(stream)
        return job_class(spark, job_dir)

    return run


def test_weekly_counts(run_with_failures):
    line_counts, late_counts = Counter(), Counter()
    for row in ROWS:
        if row["category"] is not None and row["order_date"]:
            group_key = row["category"], row["order_date"].date() - timedelta(
                days=row["order_date"].weekday()
            )
            line_counts[group_key] += 1
            late_counts[group_key] += is_late(row)
    expected = [
        (*group_key, count, late_counts[group_key])
        for group_key, count in line_counts.items()
    ]
    assert sorted(run_with_failures(WeeklyCounts).read().collect()) == sorted(expected)


def test_reported_wait_summary(run_with_failures):
    micro_batches = [
        [("wash", "10"), ("wash", "14d"), (None, "0.1"), ("none", None)],
        [("wash", " 2e1 "), (None, "0.1"), ("once", "3")],
        [("wash", "+30"), (None, "0.1"), ("none", "-1")],
    ]
    summary = run_with_failures(
        ReportedWaitSummary, micro_batches, "cat string, wait_days string"
    ).read()
    assert {row.cat: row[1:] for row in summary.collect()} == {
        "wash": (3, 1, 20, 10, 0.5, 10, 30),
        None: (3, 0, pytest.approx(0.1), 0, 0, 0.1, 0.1),
        "once": (1, 0, 3, None, None, 3, 3),
        "none": (0, 2, None, None, None, None, None),
    }


def test_duplicates_are_dropped_regardless_of_lateness(run_with_failures):
    distinct = {tuple(row[name] for name in LINE_VALUES) for row in ROWS}
    assert len(distinct) < len(ROWS)
    assert_same_rows(
        run_with_failures(PurchaseDeduplicator).read(),
        [dict(zip(LINE_VALUES, line)) for line in distinct],
    )


def test_waits_are_correct_after_each_batch_with_out_of_order_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path), WAIT_PARTITIONING)
    rng = random.Random(0)
    order_dates_by_key = defaultdict(set)
    net_wait_counts = Counter()
    for _ in range(4):
        # Sample from a few timestamps around a quarter boundary so rows tie, share days and straddle stored waits.
        incoming = {
            (str(n), "A"): [86 + offset / 4 for offset in rng.sample(range(40), n % 4)]
            for n in range(300)
        }
        with store.batch() as batch:
            for change in rows_of(
                update_waits(batch, purchases_table(spark, incoming), min_days=1)
            ):
                net_wait_counts[tuple(change[name] for name in WAIT_KEY)] += change[
                    SIGN_COL
                ]
        for history_key, days in incoming.items():
            order_dates_by_key[history_key].update(map(day, days))
        assert net_wait_counts == Counter(
            (*history_key, start, end)
            for history_key, order_dates in order_dates_by_key.items()
            for start, end in pairwise([*sorted(order_dates), None])
            if end is None or (end - start).days
        )


def test_streaming_report_matches_batch_report(spark, run_with_failures):
    report = run_with_failures(CycleReportStream).read()
    expected = analyze_distribution(purchase_gaps(table(spark, PURCHASE_SCHEMA, ROWS)))
    assert_same_rows(report, expected.select(*report.columns))


def test_lapse_alerts_match_brute_force_reference(run_with_failures):
    max_event_time = max(row["order_date"] for row in ROWS if row["order_date"])
    order_dates_by_key = defaultdict(set)
    for row in COMPLETE_ROWS:
        order_dates_by_key[row["user_id"], row["category"]].add(row["order_date"])
    expected = [
        {
            "user_id": user,
            "category": category,
            "last_order_date": start,
            "lapsed_at": lapsed_at,
            "returned_at": end,
        }
        for (user, category), order_dates in order_dates_by_key.items()
        for start, end in pairwise([*sorted(order_dates), None])
        if (lapsed_at := start + timedelta(days=90)) <= (end or max_event_time)
    ]
    assert_same_rows(run_with_failures(LapseAlerts).read(), expected)


def test_alert_is_raised_by_event_time_closed_by_repurchase_and_retracted_by_late_row(
    spark, tmp_path
):
    job = LapseAlerts(spark, str(tmp_path))
    steps = [
        ({("ann", "A"): [0]}, []),
        ({(None, None): [90]}, [(day(90), None)]),
        ({("ann", "A"): [100]}, [(day(90), day(100))]),
        ({("ann", "A"): [50]}, []),
    ]
    for batch_id, (incoming, expected_alerts) in enumerate(steps):
        job.commit(purchases_table(spark, incoming), batch_id)
        assert [
            (row["lapsed_at"], row["returned_at"]) for row in rows_of(job.read())
        ] == expected_alerts
    with pytest.raises(ValueError, match="are for 90 days"):
        LapseAlerts(spark, str(tmp_path), lapse_days=30).commit(
            purchases_table(spark, {}), len(steps)
        )
