"""Interval distribution report: moments, a normality test, a multimodality test and KDE peaks."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.operators.density import REPORT_GRID_SIZE
from purchase_cadence.operators.distribution import Distribution, distribution_of
from purchase_cadence.operators.modality import with_dip_test
from purchase_cadence.operators.normality import SHAPIRO_MAX_N, with_normality_test
from purchase_cadence.operators.peaks import with_peaks
from purchase_cadence.operators.summary import summary_columns
from purchase_cadence.scaling.workspace import materialize

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class ReportOptions:
    """Parameters of the distribution report.

    Attributes:
        min_samples: groups with fewer valid intervals are excluded.
        shapiro_max_n: larger groups are tested for normality on a sample of this size.
        kde_grid_size: number of points at which the density is evaluated.
        kde_bandwidth: kernel standard deviation in days; falls back to Silverman's rule if unset or invalid.
        min_bandwidth: lower bound for Silverman's rule; 1 is recommended for large tables of whole-day gaps.
        peak_prominence: minimum peak prominence, in density units.
    """

    min_samples: int = 2
    shapiro_max_n: int = SHAPIRO_MAX_N
    kde_grid_size: int = REPORT_GRID_SIZE
    kde_bandwidth: float | None = None
    min_bandwidth: float | None = None
    peak_prominence: float | None = None


def analyze_distribution(
    intervals: DataFrame,
    interval_col: str = "interval_days",
    group_cols: str | Iterable[str] | None = "category",
    **options: float | None,
) -> DataFrame:
    """Return one report row per group, sorted by the group columns in descending order.

    The columns of `summarize_intervals` are followed by `shapiro_p`, `dip_stat`, `dip_p`, `n_kde_peaks`
    and `kde_peaks`. The keyword options are the fields of `ReportOptions`.
    """
    return build_distribution_report(
        distribution_of(intervals, group_cols, interval_col), ReportOptions(**options)
    )


def build_distribution_report(
    distribution: Distribution, options: ReportOptions
) -> DataFrame:
    """Build the `analyze_distribution` report from an existing `Distribution`."""
    groups = distribution.where(F.col("n") >= options.min_samples)
    analyzed = with_peaks(
        with_dip_test(with_normality_test(groups, options.shapiro_max_n)),
        grid_size=options.kde_grid_size,
        bandwidth=options.kde_bandwidth,
        min_bandwidth=options.min_bandwidth,
        min_prominence=options.peak_prominence,
    )
    report = analyzed.select(
        *summary_columns(), "shapiro_p", "dip_stat", "dip_p", "n_kde_peaks", "kde_peaks"
    )
    if not distribution.group_cols:
        return report
    # A sort reads its input twice, first to sample range partition bounds. Materialize so the tests run only once.
    return materialize(report).orderBy(*map(F.desc_nulls_last, distribution.group_cols))
