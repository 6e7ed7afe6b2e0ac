import csv
import json
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from purchase_cadence import (
    density_comparison,
    grouped_raincloud,
    raincloud,
    summary_bars,
)
from purchase_cadence.operators.charts import (
    compute_box_summary,
    build_peak_markers,
    build_strip_points,
)
from purchase_cadence.plans.wait_charts import publish_charts
from tests import brute_force
from tests.building import table, waits_table
from tests.comparing import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def intervals(spark):
    rows = [
        *(
            ("A", days, client_type)
            for days, client_type in ((10, "A"), (20, "B"), (15, "b"), (math.nan, "B"))
        ),
        *(
            ("B", days, client_type)
            for days, client_type in ((5, "A"), (7, "B"), (9, None))
        ),
        *[("flat", 4, "C")] * 2,
    ]
    schema = "line_id bigint, category string, interval_days double, client_type string"
    return table(spark, schema, [(line_id, *row) for line_id, row in enumerate(rows)])


@pytest.fixture(scope="module")
def report(spark):
    rows = [
        ("A", 15, 15, 5, [2.5, 3.5, 20.2, 31.0]),
        ("B", 7, 17, 1.5, [5.0, 8.0]),
        ("C", 7, 7, 0, []),
        ("no metric", None, math.nan, 1, None),
    ]
    return table(
        spark,
        "category string, mean double, median double, std double, kde_peaks array<double>",
        rows,
    )


def layer(rows, name, column):
    return [
        row[column]
        for row in sorted(rows, key=lambda row: row["idx"])
        if row["layer"] == name
    ]


def test_raincloud_layers(intervals):
    rows = rows_of(
        raincloud(intervals, "A", client_col="client_type", kde_peaks=[10, 20.5])
    )
    densities = brute_force.density(
        np.array([10, 15, 20]), 5 * 3**-0.2, np.linspace(10, 20, 100)
    )
    assert layer(rows, "density", "x") == pytest.approx(np.linspace(10, 20, 100))
    assert layer(rows, "density", "y") == pytest.approx(
        2 + 0.8 * densities / densities.max()
    )
    assert layer(rows, "box", "x") == [10, 12.5, 15, 17.5, 20]
    assert layer(rows, "strip", "x") == [10, 20, 15]
    assert layer(rows, "strip", "colour") == ["orange", "green", "orange"]
    assert layer(rows, "peak", "label") == ["10", "20"]
    layer_positions = {
        (row["layer"], row["y"], row["jitter"] is None)
        for row in rows
        if row["layer"] != "density"
    }
    assert layer_positions == {
        ("box", 0, True),
        ("strip", -2, False),
        ("peak", 3, True),
    }


def test_raincloud_of_constant_intervals_without_ids_has_no_density_layer(intervals):
    rows = rows_of(raincloud(intervals.drop("line_id"), "flat"))
    assert [layer(rows, name, "x") for name in ("density", "box", "strip", "peak")] == [
        [],
        [4] * 5,
        [4] * 2,
        [4],
    ]


def test_single_interval_has_no_peak_marker(intervals):
    assert {
        row.layer for row in raincloud(intervals.where("line_id = 0"), "A").collect()
    } == {"box", "strip"}


def test_charts_reject_empty_input_unless_allowed(intervals):
    with pytest.raises(ValueError, match="'Kites'"):
        raincloud(intervals, "Kites")
    with pytest.raises(ValueError, match="no positive wait"):
        density_comparison(intervals.limit(0))
    assert raincloud(intervals, "Kites", kde_peaks=[], allow_empty=True).collect() == []


def test_grouped_raincloud_layers(intervals):
    rows = rows_of(grouped_raincloud(intervals))
    category_rows = [row for row in rows if row["category"] == "B"]
    grid = np.linspace(3, 11, 200)
    assert layer(category_rows, "density", "x") == pytest.approx(grid)
    assert layer(category_rows, "density", "y") == pytest.approx(
        brute_force.density(np.array([5, 7, 9]), 2 * 3**-0.2, grid)
    )
    assert layer(category_rows, "box", "x") == [5, 6, 7, 8, 9]
    assert (
        len(
            {
                abs(jitter)
                for jitter in layer(rows, "strip", "jitter")
                if abs(jitter) <= 0.25
            }
        )
        == 8
    )
    assert {row["layer"] for row in rows if row["category"] == "flat"} == {
        "box",
        "strip",
    }


def test_whiskers_are_clipped_to_iqr_fence(spark):
    (row,) = compute_box_summary(
        waits_table(spark, {"A": [1, 2, 3, 4, 100]}), None
    ).collect()
    assert tuple(row) == (5, 2, 3, 4, 2, 1, 7)


def test_each_comparison_curve_integrates_to_one(intervals, report):
    chart = density_comparison(intervals, client_col="client_type", report=report)
    assert {row.client_type for row in chart.legend.collect()} == {"A", "B", "b", "C"}
    mean_densities = (
        chart.curves.groupBy("client_type").agg({"density": "avg"}).collect()
    )
    widths = {
        "A": 5 + 6 * np.std([5, 10], ddof=1) * 2**-0.2,
        "B": 13 + 6 * np.std([7, 20], ddof=1) * 2**-0.2,
    }
    assert {
        client_type: mean * widths[client_type] for client_type, mean in mean_densities
    } == pytest.approx({"A": 1, "B": 1}, abs=0.01)
    assert {row.category for row in chart.markers.collect()} == {"A", "B"}


def test_marker_labels_round_half_to_even(report):
    markers = build_peak_markers(report).where("category = 'A'").collect()
    assert [(row.peak_no, row.label) for row in markers] == [
        (0, "2"),
        (1, "4"),
        (2, "20"),
        (3, "31"),
    ]


def test_bars_sort_ascending_and_keep_three_shortest_peaks(report):
    assert [tuple(row) for row in summary_bars(report).collect()] == [
        ("B", 0, 7, 5.5, 8.5, [5, 8]),
        ("C", 1, 7, None, None, []),
        ("A", 2, 15, 10, 20, [2.5, 3.5, 20.2]),
    ]


def test_bars_without_errors_or_peaks(report):
    bars = summary_bars(
        report, value_col="median", error_col=None, peaks_col=None
    ).collect()
    assert [(row.category, *row[-3:]) for row in bars] == [
        (name, None, None, None) for name in "CAB"
    ]


def test_jitter_is_normal_and_independent_of_partitioning(spark):
    gaps = spark.range(20_000).selectExpr(
        "id AS line_id", "id % 50 + 1 AS interval_days"
    )
    points = build_strip_points(gaps).toArrow()
    jitter = points["jitter"].to_numpy()
    assert np.quantile(jitter, [0.025, 0.5, 0.975]) == pytest.approx(
        [-0.294, 0, 0.294], abs=0.01
    )
    assert abs(np.corrcoef(jitter, points["interval_days"])[0, 1]) < 0.03
    assert_same_rows(
        build_strip_points(gaps.repartition(5)), rows_of(points), tolerance=0
    )


def test_duplicate_rows_without_ids_get_distinct_jitter(spark):
    gaps = spark.range(1000).selectExpr(
        "'A' AS category", "id % 3 + 1 AS interval_days"
    )
    points = rows_of(build_strip_points(gaps))
    assert len({row["jitter"] for row in points}) == 1000
    assert_same_rows(build_strip_points(gaps.repartition(5)), points, tolerance=0)
    for chart in (raincloud(gaps, "A"), grouped_raincloud(gaps)):
        assert layer(rows_of(chart), "strip", "idx") == list(range(1000))


@pytest.mark.parametrize("client_col", [None, "client_type"])
def test_only_charted_categories_get_markers(intervals, report, client_col):
    chart = density_comparison(
        intervals.where("category = 'A'"), client_col=client_col, report=report
    )
    assert {row.category for row in chart.markers.collect()} == {"A"}


def test_publish_charts_overwrites_previous_output(spark, tmp_path, either_plan):
    waits = {
        "wash": ["9", " 5 ", "7", "7.0", "soon"],
        "flat": ["2.5"] * 60,
        "rare": ["1", "2"],
        None: ["3", "4", "5"],
    }
    waits_df = table(
        spark,
        "cat string, wait_days string",
        [(cat, wait) for cat in waits for wait in waits[cat]],
    )
    publish_charts(waits_df.where("cat = 'rare'"), str(tmp_path), min_charted=2)
    rows = rows_of(publish_charts(waits_df, str(tmp_path), min_charted=3))
    with pytest.raises(ValueError, match="no positive wait"):
        publish_charts(waits_df.where("wait_days = 'soon'"), str(tmp_path))

    assert_same_rows(pq.read_table(tmp_path / "charts").to_pylist(), rows)
    report_rows = [
        row
        for file in tmp_path.glob("report/*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    peaks = {row["cat"]: json.loads(row["kde_peaks"]) for row in report_rows}
    assert set(peaks) == {"wash", "flat", "rare", ""}
    wash_rows, flat_rows = (
        [row for row in rows if row["cat"] == cat] for cat in ("wash", "flat")
    )
    assert len(wash_rows) + len(flat_rows) == len(rows)
    bandwidth = np.std([5, 7, 7, 9], ddof=1) * 4**-0.2
    grid = np.linspace(5 - 3 * bandwidth, 9 + 3 * bandwidth, 200)
    assert layer(wash_rows, "density", "y") == pytest.approx(
        brute_force.density(np.array([5, 7, 7, 9]), bandwidth, grid)
    )
    assert (layer(wash_rows, "strip", "x"), layer(wash_rows, "peak", "x")) == (
        [5, 7, 7, 9],
        peaks["wash"],
    )
    assert (layer(flat_rows, "density", "x"), layer(flat_rows, "peak", "label")) == (
        [],
        ["2"],
    )
    assert layer(flat_rows, "strip", "idx") == list(range(60))
    assert len(set(layer(rows, "strip", "jitter"))) == 64
