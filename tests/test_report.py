import math
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from purchase_cadence import analyze_distribution, purchase_gaps, summarize_intervals
from purchase_cadence.functions.staircase import dip
from purchase_cadence.models.mixture import fit_mixtures
from purchase_cadence.operators import distribution as distribution_module
from purchase_cadence.operators.cycles import compute_cycle_sizes, refine_modes
from purchase_cadence.operators.density import (
    compute_curve_points,
    estimate_curve_points,
    silverman_bandwidth,
    with_grid,
)
from purchase_cadence.operators.distribution import distribution_of
from purchase_cadence.operators.modality import (
    NULL_LEVELS,
    NULL_QUANTILES,
    compute_tie_corrected_dips,
)
from purchase_cadence.operators.sampling import bootstrap_confidence_intervals
from purchase_cadence.operators.smoothing import (
    find_critical_bandwidths,
    cross_validate_bandwidths,
)
from purchase_cadence.scaling.limits import TASK_ROWS_KEY, settings
from tests import brute_force
from tests.building import purchases_table, waits_table
from tests.comparing import assert_same_rows, index_by_key, rows_of

SUMMARY_COLS = ["n", "mean", "median", "std", "iqr", "cv", "skew", "kurtosis"]
REPORT_COLS = [
    *SUMMARY_COLS,
    "shapiro_p",
    "dip_stat",
    "dip_p",
    "n_kde_peaks",
    "kde_peaks",
]


@pytest.fixture(scope="module")
def waits(spark):
    return waits_table(
        spark, {"A": [10, 20, 30, 0, -1, math.inf], "B": [5, 5, 5, 5, math.nan, None]}
    )


def make_synthetic_gaps(cycle_weights, std, size=3000):
    """Generate whole-day gaps at evenly spaced quantiles of a normal distribution around each cycle length."""
    return [
        max(
            1,
            int(NormalDist(length, std).inv_cdf((index + 0.5) / round(size * weight))),
        )
        for length, weight in cycle_weights.items()
        for index in range(round(size * weight))
    ]


def test_summary_ignores_invalid_waits(waits):
    summary = index_by_key(summarize_intervals(waits), "category")
    assert [summary["A"][name] for name in SUMMARY_COLS] == pytest.approx(
        [3, 20, 20, 10, 10, 0.5, 0, None]
    )
    assert [summary["B"][name] for name in SUMMARY_COLS] == [
        4,
        5,
        5,
        0,
        0,
        0,
        None,
        None,
    ]


def test_global_summary(waits):
    (row,) = summarize_intervals(waits, group_cols=None).collect()
    assert list(row) == pytest.approx(
        [7, 11.428571, 5, 9.880235, 10, 0.864521, 1.444125, 1.024390], abs=1e-6
    )


def test_summary_handles_single_wait_and_null_group_key(spark):
    (row,) = summarize_intervals(
        waits_table(spark, {None: [4]}), min_samples=1
    ).collect()
    assert list(row) == [None, 1, 4, 4, None, None, None, None, None]


@pytest.mark.parametrize(
    "sample",
    [[1e9 + step * 2.0**-20 for step in (1, 2, 2, 3, 11)], [1.0, 2.0, 3e150, 9e150]],
)
def test_moments_are_numerically_stable_for_extreme_variances(spark, sample):
    n = len(sample)
    exact_values = [Fraction(value) for value in sample]
    m2, m3 = (
        sum((value - sum(exact_values) / n) ** power for value in exact_values) / n
        for power in (2, 3)
    )
    (row,) = summarize_intervals(waits_table(spark, {"A": sample})).collect()
    assert row.std == pytest.approx(math.sqrt(m2 * n / (n - 1)), rel=1e-10)
    assert row.skew == pytest.approx(
        math.sqrt(m3**2 / m2**3 * n * (n - 1)) / (n - 2), rel=1e-10
    )


@pytest.mark.parametrize("group_cols", ["category", None])
def test_too_few_samples_return_empty_result_with_expected_columns(waits, group_cols):
    for analysis, columns in (
        (summarize_intervals, SUMMARY_COLS),
        (analyze_distribution, REPORT_COLS),
    ):
        result_df = analysis(waits, group_cols=group_cols, min_samples=10)
        assert result_df.collect() == []
        assert result_df.columns == ([group_cols] if group_cols else []) + columns


def test_report_handles_plateau_peak_and_constant_group(waits):
    constant_row, plateau_row = analyze_distribution(waits, kde_grid_size=512).collect()
    assert (constant_row.category, *constant_row[-5:]) == ("B", 1, 0, 1, 1, [5])
    assert plateau_row[-5:-1] == pytest.approx((1, 1 / 6, 1, 1))
    assert plateau_row.kde_peaks == pytest.approx([19.948778])


def test_global_report_filters_peaks_by_prominence(waits):
    (row,) = analyze_distribution(waits, group_cols=None, kde_grid_size=512).collect()
    assert row.shapiro_p == pytest.approx(0.010131, abs=1e-6)
    assert row.kde_peaks == pytest.approx([5.677251, 28.299135])
    for threshold, n_peaks in ((0.001, 1), (1, 0)):
        (pruned,) = analyze_distribution(
            waits, group_cols=None, kde_grid_size=512, peak_prominence=threshold
        ).collect()
        assert (pruned.n_kde_peaks, pruned.kde_peaks) == (
            n_peaks,
            row.kde_peaks[:n_peaks],
        )


def test_report_sorts_descending_and_skips_statistical_tests_below_three_waits(spark):
    report = analyze_distribution(
        waits_table(spark, {"a": [1, 2], None: [3, 4], "b": [5, 6]})
    ).collect()
    assert [row.category for row in report] == ["b", "a", None]
    assert {(row.shapiro_p, row.dip_stat, row.dip_p) for row in report} == {
        (None, None, None)
    }


@pytest.mark.parametrize("bandwidth", [0, -2, math.nan, math.inf])
def test_invalid_bandwidth_falls_back_to_default(waits, bandwidth):
    assert_same_rows(
        analyze_distribution(waits, kde_bandwidth=bandwidth),
        analyze_distribution(waits),
    )


def test_detects_synthetic_cycles(spark):
    samples = {
        "one": make_synthetic_gaps({180: 1}, 5),
        "two": make_synthetic_gaps({7: 0.5, 14: 0.5}, 2),
        "three": make_synthetic_gaps({30: 0.5, 60: 0.3, 90: 0.2}, 5),
    }
    gaps_df = waits_table(spark, samples, "bigint")
    report = index_by_key(analyze_distribution(gaps_df), "category")
    assert report["one"]["kde_peaks"] == pytest.approx([179.490], abs=0.03)
    assert report["two"]["kde_peaks"] == pytest.approx([6.539, 13.455], abs=0.001)
    assert report["three"]["kde_peaks"] == pytest.approx(
        [29.498, 59.518, 89.480], abs=0.001
    )
    dips = index_by_key(
        compute_tie_corrected_dips(distribution_of(gaps_df, "category")), "category"
    )
    assert dips["one"]["spread_dip"] < 0.001 < 0.03 < dips["one"]["dip_stat"]
    assert dips["three"]["spread_dip"] > 0.03


def test_normality_uses_independent_samples_for_large_groups(spark):
    sizes = range(3000, 3020)
    normal = {
        str(n): [NormalDist(100, 5).inv_cdf((rank + 0.5) / n) for rank in range(n)]
        for n in sizes
    }
    skewed = {"skewed": np.random.default_rng(0).exponential(9, 3000)}
    report = index_by_key(
        analyze_distribution(waits_table(spark, normal | skewed), shapiro_max_n=200),
        "category",
    )
    p_values = [report[name]["shapiro_p"] for name in normal]
    assert report["skewed"]["shapiro_p"] < 1e-6
    assert np.median(p_values) > 0.25
    assert np.ptp(p_values) > 0.5


def test_min_bandwidth_prevents_spurious_peaks_at_whole_days(spark):
    gaps_df = waits_table(
        spark, {"A": make_synthetic_gaps({7: 0.5, 14: 0.5}, 2, size=200_000)}, "bigint"
    )
    assert analyze_distribution(gaps_df).first().n_kde_peaks > 10
    assert analyze_distribution(gaps_df, min_bandwidth=1).first().n_kde_peaks == 2


@pytest.mark.parametrize("task_rows", ["400", "16000"])
def test_splitting_groups_into_blocks_preserves_results(spark, task_rows):
    rng = np.random.default_rng(3)
    samples = {
        "two modes": np.append(rng.normal(30, 4, 7000), rng.normal(45, 3, 4000)),
        None: rng.lognormal(2, 1, 9000).round(3),
        "small": [1.5, 2.5, 9.0, 9.0],
        "constant": [2.25] * 600,
    }
    waits_df = waits_table(spark, samples)

    def run_analyses():
        distribution = distribution_of(waits_df, "category")
        curves_df = compute_curve_points(
            with_grid(distribution, silverman_bandwidth(), 64)
        )
        return distribution, map(
            rows_of,
            (summarize_intervals(waits_df), analyze_distribution(waits_df), curves_df),
        )

    unsplit, expected = run_analyses()
    with settings(spark, {TASK_ROWS_KEY: task_rows}):
        split, actual = run_analyses()
    assert unsplit.blocks is None
    assert (
        max(len(row["values"]) for row in rows_of(split.blocks)) <= int(task_rows) // 8
    )
    for actual_rows, expected_rows in zip(actual, expected):
        assert_same_rows(actual_rows, expected_rows)


def test_splitting_groups_into_blocks_preserves_full_histogram_results(spark):
    rng = np.random.default_rng(5)
    waits_df = waits_table(
        spark, {"A": rng.normal([30, 60], 4, (1500, 2)).ravel(), "B": [1.5, 2.5, 9.0]}
    )

    def run_analyses():
        distribution = distribution_of(waits_df, "category")
        analyses = [
            bootstrap_confidence_intervals(distribution, resamples=200),
            cross_validate_bandwidths(distribution, [1.0, 5.0]),
            find_critical_bandwidths(distribution, [1]),
            refine_modes(distribution),
            fit_mixtures(distribution, 2),
            compute_cycle_sizes(waits_df.withColumn("user_id", F.lit("ann"))),
        ]
        return distribution, [*map(rows_of, analyses)]

    unsplit, expected = run_analyses()
    with settings(spark, {TASK_ROWS_KEY: "1000"}):
        split, actual = run_analyses()
    assert (unsplit.blocks, split.blocks.isEmpty()) == (None, False)
    assert sorted(
        row["n_gaps"] for row in expected[-1] if row["category"] == "A"
    ) == pytest.approx([1500] * 2, abs=2)
    for actual_rows, expected_rows in zip(actual, expected):
        assert_same_rows(actual_rows, expected_rows, tolerance=1e-7)


def test_histograms_are_exact_unless_resolution_is_set(spark, monkeypatch):
    values = [0.5, *range(1_000_000, 1_000_200)]
    seconds_df = waits_table(spark, {"A": values})
    with settings(spark, {TASK_ROWS_KEY: "50"}):
        exact, rounded = (
            distribution_of(seconds_df, "category", resolution=step)
            for step in (None, 100)
        )
    assert exact.histograms().first()["values"] == values

    monkeypatch.setattr(distribution_module, "MAX_HISTOGRAM_BARS", 100)
    with pytest.raises(ValueError, match="201 distinct waits"):
        exact.histograms()
    histogram = rounded.histograms().select("values", "counts").first()
    assert dict(zip(*histogram)) == {
        100: 1,
        1_000_000: 51,
        1_000_100: 99,
        1_000_200: 50,
    }


def test_integer_waits_are_split_unless_known_to_be_whole_days(spark):
    seconds_df = spark.range(1, 5001).selectExpr(
        "'A' AS category", "id AS interval_days"
    )
    with settings(spark, {TASK_ROWS_KEY: "400"}):
        assert (
            max(
                len(row["values"])
                for row in rows_of(distribution_of(seconds_df, "category").blocks)
            )
            <= 50
        )
        assert summarize_intervals(seconds_df).first().median == 2500.5
    gaps_df = purchase_gaps(purchases_table(spark, {("ann", "A"): [0, 4, 9]}))
    assert distribution_of(gaps_df, "category").is_whole_days
    assert not distribution_of(
        gaps_df.withColumn("interval_days", gaps_df.interval_days * 86400), "category"
    ).is_whole_days


def test_waits_closer_than_min_grid_padding_have_one_peak(spark):
    """The grid is padded by at least 1e-6 days, so the grid step is ten times the distance between the waits."""
    (row,) = analyze_distribution(
        waits_table(spark, {"A": [7.0, 7.0000000001] * 50})
    ).collect()
    assert row.kde_peaks == pytest.approx([7.0], abs=1e-9)


def test_approx_density_meets_error_bound_for_heavy_tails_and_low_variance(spark):
    rng = np.random.default_rng(6)
    samples = {
        "smooth": rng.normal([10, 20], 2, (2000, 2)).ravel(),
        "heavy": rng.pareto(0.6, 3000) + 1,
        "outlier": np.append(rng.normal(10, 1, 500), 9000),
        "tight": 7 + rng.normal(0, 1e-9, 300),
    }
    estimated_df = estimate_curve_points(
        waits_table(spark, samples), "category", "interval_days"
    )
    curves = index_by_key(estimated_df, "category", "grid_idx")
    for name, sample in samples.items():
        points, heights = (
            np.array([curves[name, i][key] for i in range(2048)])
            for key in ("grid_x", "density")
        )
        expected = brute_force.density(sample, brute_force.silverman(sample), points)
        assert np.abs(heights - expected).max() <= 0.003 * expected.max()


@pytest.mark.parametrize("n", [5, 22])
def test_dip_null_quantiles_match_simulation(n):
    samples = (
        np.random.default_rng([7, n, replicate]).random(n) for replicate in range(8000)
    )
    scaled_dips = [
        math.sqrt(n) * dip(*np.unique(sample, return_counts=True)) for sample in samples
    ]
    assert np.quantile(scaled_dips, NULL_LEVELS[:-1]) == pytest.approx(
        NULL_QUANTILES[n][:-1], abs=0.015
    )
