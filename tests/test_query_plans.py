"""Check the physical plan properties that the library's performance at scale depends on."""

import re

import pytest

from purchase_cadence.queries import (
    charts,
    cycles,
    densities,
    intervals,
    models,
    reports,
    samples,
    summaries,
)
from purchase_cadence.scaling.limits import TASK_ROWS_KEY, settings
from tests.comparing import get_physical_plan


def test_gap_scan_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(summaries.summary_by_category(spark, sample_dir))
    assert (
        "ReadSchema: struct<user_id:string,order_date:timestamp_ntz,category:string>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(category), IsNotNull(order_date)]"
        in plan
    )
    assert "Python" not in plan


def test_skewed_buyer_is_preaggregated_by_day_before_shuffle(spark, sample_dir):
    with settings(spark, {TASK_ROWS_KEY: "1000"}):
        plan = get_physical_plan(summaries.summary_by_category(spark, sample_dir))
    assert "partial_min" in plan.rpartition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize(
    "query",
    [
        intervals.intervals_by_category,
        summaries.user_cadence_profile,
        densities.user_cycle_peaks,
    ],
)
def test_per_buyer_queries_use_single_shuffle(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("Exchange") == 1


def test_skewed_buyer_is_partitioned_by_slice(spark, sample_dir):
    with settings(spark, {TASK_ROWS_KEY: "1000"}):
        plan = get_physical_plan(intervals.intervals_by_category(spark, sample_dir))
    assert re.match(
        r" hashpartitioning\(user_id#\d+, _slice", plan.split("Exchange")[1]
    )


@pytest.mark.parametrize(
    "query",
    [
        charts.peak_markers,
        cycles.cycle_shape_verdict,
        densities.cross_validated_bandwidth,
        densities.density_curves,
        densities.peak_prominences,
        densities.tuned_cycle_peaks,
        models.gap_mixture_model,
        reports.report_global,
        samples.bootstrap_gap_confidence,
    ],
)
def test_histogram_udfs_run_once_in_single_arrow_eval_node(spark, sample_dir, query):
    (eval_node,) = [
        line
        for line in get_physical_plan(query(spark, sample_dir)).splitlines()
        if "EvalPython" in line
    ]
    udf_names = re.findall(r"(\w+)\(values#", eval_node)
    assert "ArrowEvalPython" in eval_node
    assert len(udf_names) == len(set(udf_names)) > 0
