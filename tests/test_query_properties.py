"""Check queries with no SQL equivalent against reference calculations and their documented error bounds."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from dateutil import parser

from purchase_cadence.functions.staircase import dip, spread_dip
from purchase_cadence.operators import summary
from purchase_cadence.operators.modality import compute_dip_p_value
from purchase_cadence.operators.normality import shapiro_wilk
from purchase_cadence.operators.profile import estimate_buyers
from purchase_cadence.operators.sampling import sample_per_group, sample_buyers
from purchase_cadence.operators.summary import SKETCHED_QUANTILES, sketch_quantiles
from purchase_cadence.queries import (
    charts,
    cycles,
    densities,
    loading,
    profiles,
    reports,
    samples,
    summaries,
)
from purchase_cadence.queries import sql_parts as sql
from tests import brute_force
from tests.building import PURCHASE_SCHEMA, arrow_table, history_rows
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    connect_duckdb,
    rows_of,
    sql_rows,
)

GAPS_BY_PRODUCT_TYPE = f"""lines AS (
    SELECT o_custkey, p_type, o_orderdate AS order_date
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey),
{sql.gaps("lines", "o_custkey, p_type", "order_date")}"""


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def wait_samples_by(data_dir, waits_cte, *keys):
    return brute_force.samples_by(
        sql_rows(connect_duckdb(data_dir), f"WITH {waits_cte} FROM waits"),
        *keys,
        value="x",
    )


@pytest.mark.parametrize(
    ("query", "waits", "keys"),
    [
        (reports.report_by_category, sql.GAPS, ["category"]),
        (
            reports.report_global,
            sql.gaps("(SELECT *, 1 AS everything FROM purchases)"),
            ["everything"],
        ),
        (reports.report_reported_waits, sql.REPORTED_WAITS, ["cat", "client_type"]),
        (reports.order_history_report, GAPS_BY_PRODUCT_TYPE, ["p_type"]),
    ],
    ids=["category", "global", "reported", "orders"],
)
def test_reports_match_reference(spark, data_dir, query, waits, keys):
    report_df = query(spark, data_dir).selectExpr("1 AS everything", "*")
    keys_sql = ", ".join(keys)
    expected = sql_rows(
        connect_duckdb(data_dir),
        f"""WITH {waits}, {sql.statistics(keys_sql)}, {sql.curves(keys_sql)}, {sql.PEAKS}
            SELECT {keys_sql}, {sql.SUMMARY_COLUMNS}, n_kde_peaks, kde_peaks FROM peak_lists""",
    )
    assert_same_rows(report_df.select(*expected[0]), expected)
    groups = wait_samples_by(data_dir, waits, *keys)
    for key, row in index_by_key(report_df.where("n >= 3"), *keys).items():
        assert row["dip_stat"] == pytest.approx(
            dip(*np.unique(groups[key], return_counts=True))
        )
        assert row["dip_p"] == pytest.approx(
            compute_dip_p_value(row["dip_stat"], len(groups[key]))
        )
        assert row["n"] > 5000 or row["shapiro_p"] == pytest.approx(
            shapiro_wilk(groups[key])[1]
        )


def test_normality_by_country(spark, data_dir):
    groups = wait_samples_by(data_dir, sql.GAPS, "category", "country")
    result = index_by_key(
        reports.normality_test(spark, data_dir), "category", "country"
    )
    assert set(result) == {key for key, sample in groups.items() if len(sample) >= 3}
    for key, row in result.items():
        assert (row["shapiro_w"], row["shapiro_p"]) == pytest.approx(
            shapiro_wilk(groups[key]), abs=1e-9
        )
        assert (row["n_tested"], row["sample_w"], row["sample_p"]) == (
            len(groups[key]),
            None,
            None,
        )


def test_normality_reports_sample_statistics_separately_for_oversized_group(
    spark, tmp_path
):
    gaps = np.random.default_rng(0).normal(300, 40, 6000).round()
    rows = history_rows(
        {(str(user_id), "A"): [0, gap] for user_id, gap in enumerate(gaps)}
    )
    pq.write_table(arrow_table(PURCHASE_SCHEMA, rows), tmp_path / "purchases.parquet")
    (row,) = reports.normality_test(spark, str(tmp_path)).collect()
    assert (row.n, row.n_tested, row.shapiro_w, row.shapiro_p) == (
        6000,
        5000,
        None,
        None,
    )
    assert row.sample_w == pytest.approx(
        shapiro_wilk(np.sort(gaps[:5000]))[0], abs=5e-4
    )
    assert 0.001 < row.sample_p < 1


@pytest.mark.parametrize(
    ("query", "waits", "key"),
    [
        (reports.multimodality_test, sql.REPORTED_WAITS, "cat"),
        (reports.tie_corrected_dip, sql.GAPS, "category"),
    ],
    ids=["reported", "gaps"],
)
def test_dip_statistics_match_reference(spark, data_dir, query, waits, key):
    groups = wait_samples_by(data_dir, waits, key)
    expected = {}
    for group, sample in groups.items():
        values, counts = np.unique(sample, return_counts=True)
        if len(sample) >= 3:
            expected[group] = (brute_force.dip if len(values) < 12 else dip)(
                values, counts
            )
    result = index_by_key(query(spark, data_dir), key)
    assert {group: row["dip_stat"] for group, row in result.items()} == pytest.approx(
        expected, abs=1e-8
    )
    for group, row in result.items():
        assert row["n"] == len(groups[group])
        if "dip_p" in row:
            assert row["dip_p"] == pytest.approx(
                compute_dip_p_value(row["dip_stat"], row["n"])
            )
        else:
            histogram = np.unique(groups[group], return_counts=True)
            assert row["spread_dip"] == pytest.approx(spread_dip(*histogram), abs=1e-9)


def test_refined_modes_converge_to_first_uphill_local_maximum(spark, data_dir):
    groups = wait_samples_by(data_dir, sql.GAPS, "category")
    modes = cycles.refined_cycle_modes(spark, data_dir).collect()
    assert (
        {row.category for row in modes}
        >= {name for name, gaps in groups.items() if len(gaps) >= 30}
        != set()
    )
    for row in modes:
        gaps = groups[row.category]
        bandwidth = max(1, brute_force.silverman(gaps))
        path_densities = brute_force.density(
            gaps, bandwidth, np.linspace(row.peak_days, row.mode_days, 200)
        )
        assert np.diff(path_densities).min() >= -1e-14 * path_densities.max()
        assert brute_force.precise_slope(gaps, bandwidth, row.mode_days - 1e-7) > -1e-18
        assert brute_force.precise_slope(gaps, bandwidth, row.mode_days + 1e-7) < 1e-18


def test_critical_bandwidth_is_smallest_satisfying_max_modes(spark, data_dir):
    groups = wait_samples_by(data_dir, sql.GAPS, "category")
    result = densities.critical_bandwidth(spark, data_dir).collect()
    assert len(result) == 3 * sum(len(sample) >= 30 for sample in groups.values())
    for row in result:
        assert (
            brute_force.mode_count(groups[row.category], row.bandwidth * 1.005)
            <= row.max_modes
        )
        assert (
            row.bandwidth == 1
            or brute_force.mode_count(groups[row.category], row.bandwidth * 0.995)
            > row.max_modes
        )


def test_approx_density_error_is_within_one_percent_of_peak(spark, data_dir):
    groups = {
        cat: sample
        for cat, sample in wait_samples_by(data_dir, sql.REPORTED_WAITS, "cat").items()
        if np.ptp(sample)
    }
    result = index_by_key(
        densities.approx_wait_density(spark, data_dir), "cat", "grid_idx"
    )
    assert len(result) == 2048 * len(groups)
    for cat, sample in groups.items():
        bandwidth = brute_force.silverman(sample)
        points = np.linspace(
            sample[0] - 3 * bandwidth, sample[-1] + 3 * bandwidth, 2048
        )
        expected = brute_force.density(sample, bandwidth, points)
        assert np.allclose(
            [result[cat, index]["grid_x"] for index in range(2048)], points, rtol=1e-9
        )
        assert np.allclose(
            [result[cat, index]["density"] for index in range(2048)],
            expected,
            atol=0.01 * expected.max(),
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = wait_samples_by(data_dir, sql.REPORTED_WAITS, "cat")
    result = index_by_key(summaries.approx_wait_quartiles(spark, data_dir), "cat")
    assert {cat: row["n"] for cat, row in result.items()} == {
        cat: len(x) for cat, x in groups.items() if len(x) > 1
    }
    for cat, row in result.items():
        for name, level in {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}.items():
            assert (groups[cat] < row[name]).sum() <= (level + 0.001) * row["n"] + 1
            assert (groups[cat] <= row[name]).sum() >= (level - 0.001) * row["n"] - 1


def test_approx_quantiles_stay_accurate_after_two_level_merge(spark, monkeypatch):
    monkeypatch.setattr(summary, "PARTITIONS_PER_MERGE", 4)
    waits_df = spark.range(1_000_003, numPartitions=24).selectExpr(
        "id * 7919 % 1000003 + 1 AS interval_days"
    )
    (row,) = sketch_quantiles(waits_df, group_cols=None).collect()
    assert {name: row[name] / row.n for name in SKETCHED_QUANTILES} == pytest.approx(
        SKETCHED_QUANTILES, abs=0.001
    )
    assert sketch_quantiles(waits_df.limit(0), group_cols=None).collect() == []


def test_approx_buyer_counts_are_exact_at_low_cardinality(spark, data_dir):
    expected_sql = """SELECT category, coalesce(month, 'all') AS purchase_month, count(*) AS n_rows,
                      count(DISTINCT user_id) AS approx_users
               FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM purchases)
               WHERE user_id || category || month IS NOT NULL GROUP BY category, ROLLUP (month)"""
    assert_same_rows(
        profiles.approx_distinct_buyers(spark, data_dir),
        sql_rows(connect_duckdb(data_dir), expected_sql),
    )


def test_approx_buyer_counts_are_accurate_and_stable_at_high_cardinality(spark):
    buyers_df = spark.range(200_000).selectExpr(
        "string(id) AS user_id",
        "'A' AS category",
        "make_timestamp_ntz(2024, id % 2 + 1, 1, 0, 0, 0) AS order_date",
    )
    counts, counts_with_duplicates = (
        {
            row.purchase_month: row.approx_users
            for row in estimate_buyers(purchases_df).collect()
        }
        for purchases_df in (buyers_df, buyers_df.union(buyers_df).repartition(3))
    )
    assert counts == pytest.approx(
        {"2024-01": 100_000, "2024-02": 100_000, "all": 200_000}, rel=0.03
    )
    assert counts == counts_with_duplicates


def test_inferred_dates_match_known_format_parsing(spark, data_dir):
    expected_sql = (
        f"SELECT *, {sql.parsed_date('invoice_date')} AS order_date FROM invoice_lines"
    )
    assert_same_rows(
        loading.guess_free_form_dates(spark, data_dir),
        sql_rows(connect_duckdb(data_dir), expected_sql),
    )


def test_partner_dates_match_dateutil(spark, sample_dir):
    def parse_complete_date(text):
        """Parse a date or return None. dateutil fills in missing fields, so two different defaults must agree."""
        try:
            candidates = {
                parser.parse(text, default=datetime(2000 + n, n, n), ignoretz=True)
                for n in (1, 3)
            }
        except (TypeError, ValueError):
            return None
        return candidates.pop() if len(candidates) == 1 else None

    invoice_lines = rows_of(loading.partner_invoice_dates(spark, sample_dir))
    inferred_dates = {row["invoice_date"]: row["order_date"] for row in invoice_lines}
    assert inferred_dates == {
        text: parse_complete_date(text) for text in inferred_dates
    }


def test_side_outputs_are_written_to_output_dir(spark, messy_dir, tmp_path):
    reports.invoice_cycle_overview(spark, messy_dir, str(tmp_path))
    profiles.shared_account_screen(spark, messy_dir, str(tmp_path))
    intervals, report, curves, markers, shared_accounts = (
        pq.read_table(tmp_path / name).to_pylist()
        for name in ("intervals", "report", "curves", "markers", "shared_accounts")
    )
    peaks = sorted(
        (row["category"], peak) for row in report for peak in row["kde_peaks"]
    )
    assert sorted((row["category"], row["peak_days"]) for row in markers) == peaks != []
    gaps = np.array(
        [
            row["interval_days"]
            for row in intervals
            if row["category"] == "Pantry" and row["interval_days"]
        ]
    )
    points, heights = zip(
        *sorted(
            (row["grid_x"], row["density"])
            for row in curves
            if row["category"] == "Pantry"
        )
    )
    expected = brute_force.density(
        gaps, gaps.std(ddof=1) * len(gaps) ** -0.2, np.array(points)
    )
    assert (len(points), heights) == (200, pytest.approx(expected, abs=1e-12))
    frequent_users_sql = """SELECT user_id, count(*) AS n_rows FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id
                  HAVING 100 * n_rows >= (SELECT count(*) FROM purchases)"""
    assert_same_rows(
        shared_accounts, sql_rows(connect_duckdb(messy_dir), frequent_users_sql)
    )


def test_chart_data_includes_each_gap_once(spark, sample_dir, sample_gaps):
    expected = sorted((row["line_id"], row["gap"]) for row in sample_gaps)
    expected_pantry = sorted(
        (row["line_id"], row["gap"])
        for row in sample_gaps
        if row["category"] == "Pantry"
    )
    pantry_df = charts.raincloud_chart_data(spark, sample_dir)
    grouped_df = charts.grouped_raincloud_data(spark, sample_dir)
    assert (
        sorted(
            charts.strip_points(spark, sample_dir)
            .select("line_id", "interval_days")
            .collect()
        )
        == expected
    )
    assert (
        sorted(grouped_df.where("layer = 'strip'").select("idx", "x").collect())
        == expected
    )
    assert (
        sorted(pantry_df.where("layer = 'strip'").select("idx", "x").collect())
        == expected_pantry
    )
    markers_df = (
        charts.peak_markers(spark, sample_dir)
        .where("category = 'Pantry'")
        .drop("category")
    )
    assert_same_rows(
        pantry_df.where("layer = 'peak'")
        .select("idx", "x", "label")
        .toDF(*markers_df.columns),
        markers_df,
    )


def test_capped_samples_have_exact_size_and_preserve_distribution(
    spark, sample_dir, sample_gaps
):
    sampled_rows = index_by_key(samples.capped_gap_sample(spark, sample_dir), "line_id")
    expected_gaps = {row["line_id"]: row["gap"] for row in sample_gaps}
    assert all(
        row["interval_days"] == expected_gaps[line_id]
        for line_id, row in sampled_rows.items()
    )
    groups = brute_force.samples_by(sample_gaps, "category")
    sampled_groups = brute_force.samples_by(
        list(sampled_rows.values()), "category", "n_gaps", value="interval_days"
    )
    for category, gaps in groups.items():
        sample = sampled_groups[category, len(gaps)]
        assert len(sample) == min(len(gaps), 5000)
        assert (
            np.abs(
                sample.searchsorted(gaps) / len(sample)
                - gaps.searchsorted(gaps) / len(gaps)
            ).max()
            < 0.04
        )


def test_capped_samples_are_uniform_and_independent_of_partitioning(spark, either_plan):
    df = spark.range(20_000).selectExpr(
        "id AS line_id", "nullif(id DIV 10, 0) AS batch", "id % 10 AS place"
    )
    sampled_rows = rows_of(sample_per_group(df, "batch", 3))
    assert set(Counter(row["batch"] for row in sampled_rows).values()) == {3}
    assert list(
        Counter(row["place"] for row in sampled_rows).values()
    ) == pytest.approx([600] * 10, abs=80)
    assert_same_rows(sample_per_group(df.repartition(3), "batch", 3), sampled_rows)


def test_sampled_buyers_keep_all_their_gaps(spark, sample_dir, sample_gaps):
    sampled_rows = samples.buyer_sample_intervals(spark, sample_dir).collect()
    sampled_users = {row.user_id for row in sampled_rows}
    all_users = {row["user_id"] for row in sample_gaps}
    assert (
        abs(len(sampled_users) - len(all_users) / 10)
        <= 1.5 * math.sqrt(len(all_users)) + 1
    )
    expected = [
        (row["line_id"], row["gap"])
        for row in sample_gaps
        if row["user_id"] in sampled_users
    ]
    assert sorted((row.line_id, row.interval_days) for row in sampled_rows) == sorted(
        expected
    )
    user_ids_df = spark.createDataFrame(
        [(user,) for user in all_users], "user_id string"
    )
    assert {
        row.user_id for row in sample_buyers(user_ids_df, 0.1).collect()
    } == sampled_users


def test_bootstrap_confidence_intervals_match_direct_resampling(spark, data_dir):
    groups = {
        category: gaps
        for category, gaps in wait_samples_by(data_dir, sql.GAPS, "category").items()
        if len(gaps) >= 30
    }
    result = index_by_key(samples.bootstrap_gap_confidence(spark, data_dir), "category")
    assert result == index_by_key(
        samples.bootstrap_gap_confidence(spark, data_dir), "category"
    )
    assert set(result) == set(groups)
    for category, gaps in groups.items():
        resamples = np.random.default_rng(0).choice(gaps, (3000, len(gaps)))
        for name, statistic in (("mean", np.mean), ("median", np.median)):
            low_min, low_max, high_min, high_max = np.quantile(
                statistic(resamples, axis=1), [0.005, 0.06, 0.94, 0.995]
            )
            assert result[category][name] == pytest.approx(statistic(gaps))
            assert low_min <= result[category][f"{name}_low"] <= low_max
            assert high_min <= result[category][f"{name}_high"] <= high_max
