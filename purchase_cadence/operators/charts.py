"""Chart data as DataFrames that any plotting library can render."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import to_column_list, require_columns
from purchase_cadence.functions.draws import (
    DEFAULT_SEED,
    deterministic_normal,
    deterministic_uniform,
)
from purchase_cadence.functions.numbers import (
    is_finite_positive,
    format_whole_days,
    zero_below,
)
from purchase_cadence.operators.density import (
    NEGLIGIBLE_DENSITY,
    compute_curve_points,
    grid_position,
    is_constant,
    scott_bandwidth,
    with_curve,
    with_grid,
)
from purchase_cadence.operators.distribution import Distribution, distribution_of
from purchase_cadence.operators.gaps import filter_valid_intervals
from purchase_cadence.operators.moments import compute_group_statistics
from purchase_cadence.operators.peaks import with_peaks
from purchase_cadence.operators.report import ReportOptions
from purchase_cadence.operators.summary import tukey_fences
from purchase_cadence.scaling.joins import null_safe_join
from purchase_cadence.scaling.ordering import with_deterministic_row_id, with_row_index
from purchase_cadence.scaling.workspace import materialize

# Y positions of the layers in a single raincloud plot, and the height of its density curve.
PEAK_LEVEL = 3.0
CLOUD_LEVEL = 2.0
BOX_LEVEL = 0.0
STRIP_LEVEL = -2.0
CLOUD_HEIGHT = 0.8
CLOUD_POINTS = 100
CURVE_POINTS = 200
STRIP_JITTER_STD = 0.15
GROUPED_MAX_JITTER = 0.25
GROUPED_CLOUD_PADDING_DAYS = 2.0
# Strip plots highlight this buyer class; all other classes use the default colour.
HIGHLIGHTED_CLASS = "B"
HIGHLIGHT_COLOUR = "green"
DEFAULT_COLOUR = "orange"
PEAKS_PER_BAR = 3


@dataclass(frozen=True)
class DensityChart:
    """Data for a density comparison chart: `curves`, `legend`, and peak `markers` if a report was given."""

    curves: DataFrame
    legend: DataFrame
    markers: DataFrame | None


def compute_box_summary(
    intervals: DataFrame,
    group_cols: str | Iterable[str] | None,
    interval_col: str = "interval_days",
) -> DataFrame:
    """Compute quartiles and whiskers per group. Whiskers are the Tukey fences clipped to the data range."""
    whisker_low, whisker_high = _compute_whiskers()
    return compute_group_statistics(intervals, group_cols, interval_col).select(
        *to_column_list(group_cols),
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        whisker_low.alias("whisker_low"),
        whisker_high.alias("whisker_high"),
    )


def build_strip_points(
    intervals: DataFrame,
    interval_col: str = "interval_days",
    client_col: str | None = None,
    *,
    id_col: str = "line_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the valid intervals with a `colour` by buyer class and deterministic Gaussian `jitter`.

    If `id_col` is missing, IDs are generated in ascending interval order so that duplicate rows are distinguishable.
    """
    colour = F.lit(DEFAULT_COLOUR)
    if client_col in intervals.columns:
        colour = F.when(
            F.col(client_col) == HIGHLIGHTED_CLASS, HIGHLIGHT_COLOUR
        ).otherwise(colour)
    jitter = STRIP_JITTER_STD * deterministic_normal(_point_id(id_col), seed)
    return _get_valid_waits_with_ids(intervals, interval_col, id_col).withColumns(
        {"colour": colour, "jitter": jitter}
    )


def build_peak_markers(
    report: DataFrame,
    group_cols: str | Iterable[str] | None = "category",
    peaks_col: str = "kde_peaks",
) -> DataFrame:
    """Return one marker per peak in a report, with `peak_no`, `peak_days` and a whole-day `label`."""
    group_cols = to_column_list(group_cols)
    return (
        report.select(
            *group_cols, F.posexplode_outer(peaks_col).alias("peak_no", "peak_days")
        )
        .where(F.col("peak_no").isNotNull())
        .withColumns(
            {
                "peak_no": F.col("peak_no").cast("long"),
                "label": format_whole_days(F.col("peak_days")),
            }
        )
    )


def raincloud(
    intervals: DataFrame,
    category: object,
    interval_col: str = "interval_days",
    client_col: str | None = None,
    kde_peaks: Sequence[float] | None = None,
    *,
    category_col: str = "category",
    id_col: str = "line_id",
    allow_empty: bool = False,
) -> DataFrame:
    """Build one category's raincloud plot as rows of `layer`, `idx`, `x`, `y`, `jitter`, `label` and `colour`.

    The layers are 'density' (omitted if all intervals are equal), 'box', 'strip' and 'peak'. Peaks are marked
    at `kde_peaks` if given, and otherwise detected as in the distribution report.

    Raises:
        ValueError: if the category has no valid intervals, unless `allow_empty` is set.
    """
    require_columns(intervals, [category_col])
    category_intervals = intervals.where(F.col(category_col) == category)
    points = materialize(
        build_strip_points(
            category_intervals, interval_col, client_col, id_col=id_col
        ).select(
            _point_id(id_col).alias("idx"),
            F.col(interval_col).alias("x"),
            "jitter",
            "colour",
        )
    )
    if not allow_empty and points.isEmpty():
        raise ValueError(f"Category {category!r} has no positive wait to chart.")

    distribution = distribution_of(points, None, "x")
    if kde_peaks is None:
        distribution = with_peaks(distribution)
        peaks = F.when(
            F.col("n") >= ReportOptions.min_samples, F.col("kde_peaks")
        ).otherwise(F.array())
    else:
        peaks = F.lit([float(peak) for peak in kde_peaks]).cast("array<double>")
    kde = with_curve(
        with_grid(distribution, scott_bandwidth(), CLOUD_POINTS, lambda _: F.lit(0.0))
    )
    whisker_low, whisker_high = _compute_whiskers()
    layers = F.concat(
        _build_density_layer(
            F.transform(
                "curve", lambda y: CLOUD_LEVEL + CLOUD_HEIGHT * y / F.array_max("curve")
            )
        ),
        _build_horizontal_layer(
            "box", F.array(whisker_low, "q1", "median", "q3", whisker_high), BOX_LEVEL
        ),
        _build_horizontal_layer("peak", peaks, PEAK_LEVEL),
    )
    strip = points.withColumns({"layer": F.lit("strip"), "y": F.lit(STRIP_LEVEL)})
    label = F.when(F.col("layer") == "peak", format_whole_days(F.col("x"))).alias(
        "label"
    )
    return (
        kde.select(F.inline_outer(layers))
        .unionByName(strip, allowMissingColumns=True)
        .select("layer", "idx", "x", "y", "jitter", label, "colour")
    )


def grouped_raincloud(
    intervals: DataFrame,
    group_col: str = "category",
    interval_col: str = "interval_days",
    *,
    id_col: str = "line_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a raincloud plot for each group, as rows of `layer`, `idx`, `x`, `y` and `jitter`.

    Densities are not rescaled and extend at most two days beyond the data, whiskers span the full range,
    and the strip jitter is uniform.
    """
    point_id = _point_id(id_col).alias("idx")
    valid_intervals = _get_valid_waits_with_ids(intervals, interval_col, id_col)
    points = materialize(
        valid_intervals.select(group_col, point_id, F.col(interval_col).alias("x"))
    )

    def compute_padding(bandwidth: Column) -> Column:
        return F.least(3 * bandwidth, F.lit(GROUPED_CLOUD_PADDING_DAYS))

    distribution = distribution_of(points, group_col, "x")
    kde = with_curve(
        with_grid(distribution, scott_bandwidth(), CURVE_POINTS, compute_padding)
    )
    layers = F.concat(
        _build_density_layer(
            F.transform("curve", lambda y: zero_below(y, NEGLIGIBLE_DENSITY))
        ),
        _build_horizontal_layer(
            "box", F.array("shortest", "q1", "median", "q3", "longest"), None
        ),
    )
    jitter = GROUPED_MAX_JITTER * (
        2 * deterministic_uniform(F.col("idx"), seed, "jitter") - 1
    )
    strip = points.withColumns({"layer": F.lit("strip"), "jitter": jitter})
    return kde.select(F.inline_outer(layers)).unionByName(
        strip, allowMissingColumns=True
    )


def density_comparison(
    intervals: DataFrame,
    interval_col: str = "interval_days",
    category_col: str = "category",
    client_col: str | None = None,
    report: DataFrame | None = None,
) -> DensityChart:
    """Build one density curve per category, or per buyer class if `client_col` is given.

    Each curve is normalized independently to integrate to one. Constant groups appear in the legend but have no
    curve. If `report` is given, the peaks of the charted categories are returned as markers.

    Raises:
        ValueError: if there are no valid intervals.
    """
    distribution = distribution_of(
        intervals, client_col or category_col, interval_col
    ).materialized()
    if distribution.groups.isEmpty():
        raise ValueError("There is no positive wait to chart.")
    if report is not None and client_col and category_col in intervals.columns:
        charted_categories = (
            filter_valid_intervals(intervals, interval_col)
            .select(category_col)
            .distinct()
        )
        report = report.join(charted_categories, category_col, "left_semi")
    return density_chart(distribution, report, category_col)


def density_chart(
    distribution: Distribution,
    report: DataFrame | None = None,
    category_col: str = "category",
) -> DensityChart:
    """Build a `density_comparison` chart from an existing, possibly empty, distribution grouped by one column."""
    (hue_col,) = distribution.group_cols
    non_null_groups = distribution.where(F.col(hue_col).isNotNull())
    if report is not None and hue_col == category_col:
        report = null_safe_join(
            report, non_null_groups.select(), [hue_col], "left_semi"
        )
    return DensityChart(
        curves=compute_curve_points(
            with_grid(
                non_null_groups, scott_bandwidth(), CURVE_POINTS, lambda bw: 3 * bw
            )
        ),
        legend=non_null_groups.select("n"),
        markers=None if report is None else build_peak_markers(report, category_col),
    )


def summary_bars(
    report: DataFrame,
    category_col: str = "category",
    value_col: str = "mean",
    error_col: str | None = "std",
    peaks_col: str | None = "kde_peaks",
) -> DataFrame:
    """Build one bar per report row with a non-missing metric, indexed from 0 in ascending metric order.

    Columns: the category, `bar_position`, `bar_value`, `err_low` and `err_high` (null without a positive
    error), and `first_peaks`, the three shortest cycles (null without `peaks_col`).
    """
    require_columns(
        report, filter(None, [category_col, value_col, error_col, peaks_col])
    )
    value = F.col(value_col).cast("double")
    error = (F.col(error_col) if error_col else F.lit(None)).cast("double")
    peaks = (F.col(peaks_col) if peaks_col else F.lit(None)).cast("array<double>")
    bars = report.dropna(subset=[value_col]).select(
        category_col,
        value.alias("bar_value"),
        F.when(is_finite_positive(error), value - error).alias("err_low"),
        F.when(is_finite_positive(error), value + error).alias("err_high"),
        F.slice(peaks, 1, PEAKS_PER_BAR).alias("first_peaks"),
    )
    sorted_bars = materialize(bars).orderBy("bar_value", F.asc_nulls_last(category_col))
    return with_row_index(sorted_bars, "bar_position", start=0).select(
        category_col, "bar_position", *bars.columns[1:]
    )


def _compute_whiskers() -> tuple[Column, Column]:
    lower_fence, upper_fence = tukey_fences()
    return F.greatest("shortest", lower_fence), F.least("longest", upper_fence)


def _get_valid_waits_with_ids(
    intervals: DataFrame, interval_col: str, id_col: str
) -> DataFrame:
    valid_df = filter_valid_intervals(intervals, interval_col)
    return (
        valid_df
        if id_col in valid_df.columns
        else with_deterministic_row_id(valid_df, [interval_col], id_col)
    )


def _point_id(id_col: str) -> Column:
    return F.col(id_col).cast("long")


def _build_chart_point(layer: str, index: Column, x: Column, y: Column) -> Column:
    return F.struct(
        F.lit(layer).alias("layer"),
        index.cast("long").alias("idx"),
        x.alias("x"),
        y.alias("y"),
    )


def _build_density_layer(y_values: Column) -> Column:
    points = F.transform(
        y_values,
        lambda y, index: _build_chart_point("density", index, grid_position(index), y),
    )
    return F.when(is_constant(), F.array()).otherwise(points)


def _build_horizontal_layer(layer: str, x_values: Column, y: float | None) -> Column:
    return F.transform(
        x_values,
        lambda x, index: _build_chart_point(layer, index, x, F.lit(y).cast("double")),
    )
