"""Chart data for purchase gaps and reported wait times."""

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.operators import charts
from purchase_cadence.operators.peaks import with_peaks
from purchase_cadence.plans.wait_charts import publish_charts
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.queries.common import read_category_distribution, read_gaps
from purchase_cadence.scaling.workspace import new_work_dir
from purchase_cadence.sources.outputs import publish
from purchase_cadence.sources.tables import read_table


def raincloud_chart_data(
    spark: SparkSession, data_dir: str, category: str = "Pantry"
) -> DataFrame:
    """Return the four raincloud plot layers for one category: density, box, observations and peak markers."""
    return charts.raincloud(read_gaps(spark, data_dir, ["line_id"]), category).drop(
        "colour"
    )


def grouped_raincloud_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raincloud plot layers for all categories, with full-range boxes and clipped densities."""
    return charts.grouped_raincloud(read_gaps(spark, data_dir, ["line_id"]))


def publish_wait_charts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_charted: int = 30,
) -> DataFrame:
    """Publish `report` and `charts` for the wait times reported by services, and return the chart rows."""
    target_dir = output_dir or new_work_dir(spark, "wait-charts")
    return publish_charts(
        read_table(spark, data_dir, "reported_waits"),
        target_dir,
        min_charted=min_charted,
    )


def strip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one jittered strip plot point per gap, coloured by client type."""
    points = charts.build_strip_points(
        read_gaps(spark, data_dir, ["line_id", "client_type"]), client_col="client_type"
    )
    return points.select("line_id", "category", "interval_days", "colour", "jitter")


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the gaps per category and client type."""
    return charts.compute_box_summary(
        read_gaps(spark, data_dir, ["client_type"]), ["category", "client_type"]
    )


BOX_SUMMARY_SQL = f"""
WITH {sql.GAPS}, {sql.statistics("category, client_type", 1)}
SELECT category, client_type, n, q1, median, q3, q3 - q1 AS iqr,
       greatest(shortest, q1 - 1.5 * (q3 - q1)) AS whisker_low, least(longest, q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM stats"""


def density_comparison_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one density curve per category for the comparison chart, and publish its `legend`."""
    chart = charts.density_comparison(read_gaps(spark, data_dir))
    publish(
        spark, output_dir or new_work_dir(spark, "density-chart"), legend=chart.legend
    )
    return chart.curves


DENSITY_COMPARISON_BY_CATEGORY_SQL = f"""
WITH {sql.GAPS}, {sql.statistics()}, {sql.curves("category", 200, sql.SCOTT_BANDWIDTH, "3 * h")}
SELECT category, grid_idx, grid_x, density FROM curves JOIN grids USING (id)"""


def density_comparison_by_client_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one density curve per client type across all categories, and publish the `legend`."""
    chart = charts.density_comparison(
        read_gaps(spark, data_dir, ["client_type"]), client_col="client_type"
    )
    publish(
        spark, output_dir or new_work_dir(spark, "density-chart"), legend=chart.legend
    )
    return chart.curves


DENSITY_COMPARISON_BY_CLIENT_TYPE_SQL = f"""
WITH {sql.GAPS}, {sql.statistics("client_type")}, {sql.curves("client_type", 200, sql.SCOTT_BANDWIDTH, "3 * h")}
SELECT client_type, grid_idx, grid_x, density FROM curves JOIN grids USING (id) WHERE client_type IS NOT NULL"""


def summary_comparison_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by median gap for a bar chart, with IQR error bars and each category's shortest cycles."""
    report = with_peaks(read_category_distribution(spark, data_dir)).select(
        "median", "iqr", "kde_peaks"
    )
    return charts.summary_bars(report, value_col="median", error_col="iqr")


SUMMARY_COMPARISON_BARS_SQL = f"""
WITH {sql.CATEGORY_PEAKS}
SELECT category, row_number() OVER (ORDER BY median, category) - 1 AS bar_position, median AS bar_value,
       median - nullif(iqr, 0) AS err_low, median + nullif(iqr, 0) AS err_high, kde_peaks[:3] AS first_peaks
FROM peak_lists"""


def peak_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled chart marker per density peak in each category."""
    return charts.build_peak_markers(
        with_peaks(read_category_distribution(spark, data_dir)).select("kde_peaks")
    )


PEAK_MARKERS_SQL = f"""
WITH {sql.CATEGORY_PEAKS}
SELECT category, peak_no, peak_days, round_even(peak_days, 0)::BIGINT::VARCHAR AS label
FROM peaks JOIN grids USING (id)"""
