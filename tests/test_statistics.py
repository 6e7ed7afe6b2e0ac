"""Check the NumPy statistics routines against known values and mathematical definitions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from purchase_cadence.functions import staircase as stairs
from purchase_cadence.operators.density import density_on_grid
from purchase_cadence.operators.modality import compute_dip_p_value
from purchase_cadence.operators.normality import sample_by_rank, shapiro_wilk
from purchase_cadence.operators.peaks import curve_peaks
from purchase_cadence.operators.smoothing import count_modes, critical_bandwidth
from tests import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def histograms(max_size, max_value=40):
    bin_counts = st.dictionaries(
        st.integers(1, max_value), st.integers(1, 30), min_size=1, max_size=max_size
    )
    return bin_counts.map(
        lambda bins: (
            np.array(sorted(bins), float),
            np.array([bins[key] for key in sorted(bins)]),
        )
    )


@pytest.mark.parametrize(
    ("sample", "w", "p"),
    [
        ([1, 2, 3, 4, 5], 0.986762, 0.967174),
        # Worked example from Shapiro and Wilk (1965): the weights of eleven men.
        ([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], 0.788815, 0.006704),
        ([10, 20, 30], 1, 1),
        ([1, 1, 2], 0.75, 0),
        ([5, 5, 5, 5], 1, 1),
    ],
)
def test_shapiro_wilk_known_values(sample, w, p):
    assert shapiro_wilk(np.array(sample, float)) == pytest.approx((w, p), abs=1e-6)


@pytest.mark.parametrize("n", [4, 8, 12, 300])
def test_shapiro_wilk_false_positive_rate_matches_significance_level(n):
    samples = np.sort(np.random.default_rng(n).normal(size=(3000, n)))
    assert np.mean(
        [shapiro_wilk(sample)[1] < 0.05 for sample in samples]
    ) == pytest.approx(0.05, abs=0.015)


def test_blockwise_sampling_matches_full_histogram_sampling():
    values = np.arange(100.0)
    counts = np.arange(1, 101)
    expected = sample_by_rank(values, counts, 0, 5050, 500, seed=1)
    block_samples = [
        sample_by_rank(
            values[start : start + 10],
            counts[start : start + 10],
            counts[:start].sum(),
            5050,
            500,
            seed=1,
        )
        for start in range(0, 100, 10)
    ]
    assert len(expected) == 500
    assert np.array_equal(np.concatenate(block_samples), expected)


def test_dip_known_values():
    two_day_histogram = np.array([1.0, 2.0]), np.array([50, 50])
    assert stairs.dip(*two_day_histogram) == 0.25
    assert stairs.spread_dip(*two_day_histogram) == 0
    assert stairs.dip(np.array([7.0]), np.array([9])) == 0
    assert stairs.dip(np.arange(10.0), np.ones(10, int)) == pytest.approx(1 / 20)


@deterministic_settings
@given(histograms(max_size=8))
def test_dip_matches_definition(histogram):
    values, counts = histogram
    assert stairs.dip(values, counts) == pytest.approx(
        brute_force.dip(values, counts), abs=1e-8
    )
    assert stairs.dip(365 + values / 1024, counts) == pytest.approx(
        stairs.dip(values, counts)
    )


@deterministic_settings
@given(histograms(max_size=8, max_value=12))
def test_spread_dip_matches_dip_of_uniformly_spread_ties(histogram):
    days, counts = histogram
    spread_values = (days[:, None] + np.arange(500) / 500).ravel()
    assert stairs.spread_dip(days, counts) == pytest.approx(
        stairs.dip(spread_values, counts.repeat(500)), abs=0.0011
    )


@pytest.mark.parametrize("seed", range(3))
def test_block_outlines_and_modal_block_give_exact_dip(seed):
    rng = np.random.default_rng(seed)
    for _ in range(150):
        sample = np.append(
            rng.normal(0, 1, 300), rng.normal(rng.uniform(0, 5), 1, rng.integers(300))
        )
        values, counts = np.unique(sample.round(rng.integers(1, 4)), return_counts=True)
        blocks = np.array_split(
            stairs.staircase(values, counts).reshape(len(values), -1),
            rng.integers(2, 20),
        )
        outlines = np.concatenate([stairs.outline(block) for block in blocks])
        (modal_block,) = [
            block
            for block in blocks
            if block[0, stairs.FOOT] == stairs.locate_mode(outlines)[0]
        ]
        deviation = stairs.locate_mode(stairs.splice(outlines, modal_block))[1]
        assert deviation / (2 * len(sample)) == pytest.approx(
            stairs.dip(values, counts), abs=1e-12
        )


@pytest.mark.parametrize("n", [4, 5, 9, 15, 40, 700])
def test_dip_p_values_match_simulated_uniform_samples(n):
    samples = np.sort(np.random.default_rng(n).random((6000, n)))
    dips = np.array([stairs.dip(sample, np.ones(n, int)) for sample in samples])
    for dip in np.quantile(dips, np.linspace(0, 1, 41), method="lower"):
        assert compute_dip_p_value(dip, n) == pytest.approx(
            (dips >= dip - 1e-12).mean(), abs=0.03
        )


def test_curve_peaks_counts_plateaus_once_and_excludes_endpoints():
    peaks = curve_peaks(np.array([0, 2, 1, 3, 3, 3, 3, 1, 5, 2, 4, 4], float))
    assert [(peak_idx, prominence) for peak_idx, _, prominence, _ in peaks] == [
        (1, 1),
        (4, 2),
        (8, 3),
    ]
    assert curve_peaks(np.zeros(5)) == curve_peaks(np.arange(5.0)) == []


@deterministic_settings
@given(st.lists(st.integers(1, 6), min_size=3, max_size=30))
def test_prominence_matches_definition(heights):
    def find_base_height(segment):
        first_higher_idx = next(
            (index for index, height in enumerate(segment) if height > segment[0]),
            len(segment),
        )
        return min(segment[:first_higher_idx])

    for peak_idx, height, prominence, _ in curve_peaks(np.array(heights, float)):
        assert prominence == height - max(
            map(find_base_height, (heights[peak_idx:], heights[peak_idx::-1]))
        )


@pytest.mark.parametrize("tail", [0.3, 1, 5])
def test_density_matches_brute_force_for_heavy_tails(tail):
    sample = np.sort(np.random.default_rng(0).pareto(tail, 3000) + 1)
    bandwidth = brute_force.silverman(sample)
    points, step = np.linspace(
        sample[0] - 3 * bandwidth, sample[-1] + 3 * bandwidth, 512, retstep=True
    )
    inputs = (
        *np.unique(sample, return_counts=True),
        len(sample),
        bandwidth,
        points[0],
        step,
        512,
    )
    expected = brute_force.density(sample, bandwidth, points[0] + np.arange(512) * step)
    assert density_on_grid(*inputs) == pytest.approx(expected, rel=1e-9, abs=1e-20)


def test_critical_bandwidth_of_two_equal_point_masses_is_half_their_distance():
    assert critical_bandwidth(
        np.array([10.0, 50.0]), np.array([20, 20]), 1, 1.0
    ) == pytest.approx(20, rel=0.003)


def test_isolated_outlier_and_plateau_each_count_as_one_mode():
    assert count_modes(np.array([5.0, 9000.0]), np.array([10**9, 1]), 1.0) == 2
    assert count_modes(np.arange(1.0, 300), np.full(299, 7), 3.0) == 1


def test_no_peaks_when_grid_points_are_far_from_all_waits():
    values = np.array([1.0, 1.5, 2.0, 1e12])
    assert (
        curve_peaks(
            density_on_grid(values, np.ones(4), 4, 0.5, -1e6, (1e12 + 2e6) / 99, 100)
        )
        == []
    )
