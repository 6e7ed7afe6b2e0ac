"""Publishes the report and chart data for externally reported wait times, which have no row ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.draws import DEFAULT_SEED
from purchase_cadence.operators.charts import density_chart, build_strip_points
from purchase_cadence.operators.distribution import distribution_of
from purchase_cadence.operators.gaps import filter_valid_intervals
from purchase_cadence.operators.report import ReportOptions, build_distribution_report
from purchase_cadence.scaling.joins import join_lookup
from purchase_cadence.scaling.ordering import with_deterministic_row_id
from purchase_cadence.sources.csv_output import write_csv
from purchase_cadence.sources.outputs import Outputs


def publish_charts(
    reported_waits: DataFrame,
    output_dir: str,
    group_col: str = "cat",
    interval_col: str = "wait_days",
    *,
    min_charted: int = 30,
    options: ReportOptions = ReportOptions(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish `report` as CSV and `charts` as Parquet in `output_dir`, and return the written chart rows.

    The report covers every group. The charts cover groups with a non-null key and at least `min_charted` valid wait
    times. Chart rows have the columns `group_col`, `layer`, `idx`, `x`, `y`, `jitter` and `label`. The layers are:

    - 'density': the density curve, omitted if all wait times are equal.
    - 'strip': one point per wait time, indexed in ascending order and jittered independently, even for duplicates.
    - 'peak': the report's density peaks, labelled in whole days.

    Raises:
        ValueError: if there are no valid wait times. Raised before anything is written.
    """
    waits = filter_valid_intervals(reported_waits, interval_col).select(
        group_col, F.col(interval_col).cast("double").alias("x")
    )
    distribution = distribution_of(waits, group_col, "x").materialized()
    if distribution.groups.isEmpty():
        raise ValueError("There is no positive wait to chart.")
    report = build_distribution_report(distribution, options)
    chart = density_chart(
        distribution.where(F.col("n") >= min_charted), report, group_col
    )

    density = chart.curves.withColumnsRenamed(
        {"grid_idx": "idx", "grid_x": "x", "density": "y"}
    )
    strip = _build_strip_layer(
        join_lookup(waits, chart.legend.select(group_col), [group_col], "left_semi"),
        group_col,
        seed,
    )
    peaks = chart.markers.withColumnsRenamed({"peak_no": "idx", "peak_days": "x"})
    chart_rows = density.withColumn("layer", F.lit("density"))
    for name, layer in (("strip", strip), ("peak", peaks)):
        chart_rows = chart_rows.unionByName(
            layer.withColumn("layer", F.lit(name)), allowMissingColumns=True
        )

    outputs = Outputs(reported_waits.sparkSession, output_dir)
    with outputs.replace() as staging:
        write_csv(report, staging.path("report"))
        chart_rows.select(
            group_col, "layer", "idx", "x", "y", "jitter", "label"
        ).write.parquet(staging.path("charts"))
    return outputs.read("charts")


def _build_strip_layer(waits: DataFrame, group_col: str, seed: int) -> DataFrame:
    """Build the strip plot points, indexed with one global sort so that no task has to hold an entire group."""
    indexed = with_deterministic_row_id(waits, [group_col, "x"], "_position")
    group_offsets = indexed.groupBy(group_col).agg(F.min("_position").alias("_start"))
    points = join_lookup(indexed, group_offsets, [group_col]).withColumn(
        "idx", F.col("_position") - F.col("_start")
    )
    points_with_id = points.withColumn("_point", F.xxhash64(group_col, "idx"))
    return build_strip_points(points_with_id, "x", id_col="_point", seed=seed).select(
        group_col, "idx", "x", "jitter"
    )
