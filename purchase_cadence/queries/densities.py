"""Kernel density estimation (KDE), peak detection and bandwidth selection."""

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.operators import smoothing
from purchase_cadence.operators.density import (
    compute_curve_points,
    estimate_curve_points,
    silverman_bandwidth,
    with_grid,
)
from purchase_cadence.operators.distribution import distribution_of
from purchase_cadence.operators.gaps import BUYER_CATEGORY_KEYS, purchase_gaps
from purchase_cadence.operators.peaks import explode_peaks, with_peaks
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.queries.common import read_category_distribution, read_gaps
from purchase_cadence.sources.tables import read_table

_HAS_BANDWIDTH_OVERRIDE = (
    "coalesce(isfinite(kde_bandwidth) AND kde_bandwidth > 0, false)"
)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KDE curve of each category's gaps, which the report uses for peak detection."""
    return compute_curve_points(
        with_grid(read_category_distribution(spark, data_dir), silverman_bandwidth())
    )


DENSITY_CURVES_SQL = f"""
WITH {sql.GAPS}, {sql.statistics()}, {sql.curves()}
SELECT category, grid_idx, grid_x, density FROM curves JOIN grids USING (id)"""


def approx_wait_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximate KDE of each service's fractional wait times, accurate to 1% of the curve's height."""
    return estimate_curve_points(
        read_table(spark, data_dir, "reported_waits"), "cat", "wait_days"
    )


def peak_prominences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's density peaks with their height and prominence, to separate real cycles from noise."""
    peaks = explode_peaks(with_peaks(read_category_distribution(spark, data_dir)))
    return peaks.select("category", "grid_idx", "peak_days", "density", "prominence")


PEAK_PROMINENCES_SQL = f"""
WITH {sql.CATEGORY_PEAKS}, {sql.PROMINENCES}
SELECT category, grid_idx, peak_days, y AS density, prominence FROM prominences JOIN grids USING (id)"""


def item_cycle_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the density peaks of each item's repurchase gaps."""
    gaps = purchase_gaps(
        read_table(spark, data_dir, "purchases"), ["user_id", "item_name"]
    )
    item_peaks = with_peaks(
        distribution_of(gaps, "item_name", min_samples=2), grid_size=512
    )
    return item_peaks.select("n", "mean", "median", "n_kde_peaks", "kde_peaks")


ITEM_CYCLE_PEAKS_SQL = f"""
WITH {sql.gaps(keys="user_id, item_name")}, {sql.statistics("item_name")}, {sql.curves("item_name", 512)}, {sql.PEAKS}
SELECT item_name, n, mean, median, n_kde_peaks, kde_peaks FROM peak_lists"""


def user_cycle_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the density peaks for each buyer and category with at least ten gaps."""
    distribution = distribution_of(
        read_gaps(spark, data_dir), BUYER_CATEGORY_KEYS, min_samples=10
    )
    return with_peaks(distribution, grid_size=256).select(
        "n", "n_kde_peaks", "kde_peaks"
    )


USER_CYCLE_PEAKS_SQL = f"""
WITH {sql.GAPS}, {sql.statistics("user_id, category", 10)}, {sql.curves("user_id, category", 256)}, {sql.PEAKS}
SELECT user_id, category, n, n_kde_peaks, kde_peaks FROM peak_lists"""


def bandwidth_and_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's bandwidth and KDE grid, applying valid bandwidth overrides from `category_settings`."""
    settings = read_table(spark, data_dir, "category_settings")
    return smoothing.describe_grids(
        read_category_distribution(spark, data_dir, min_samples=1), settings
    )


BANDWIDTH_AND_GRID_SQL = f"""
WITH {sql.GAPS}, {sql.statistics(min_samples=1)}
SELECT category, n, rule_bandwidth, overridden, h AS bandwidth, shortest - {sql.REPORT_PADDING} AS grid_low,
       longest + {sql.REPORT_PADDING} AS grid_high, (grid_high - grid_low) / 2047 AS grid_step
FROM (SELECT *, CASE WHEN n = 1 THEN 1 ELSE {sql.SILVERMAN_BANDWIDTH} END AS rule_bandwidth, {_HAS_BANDWIDTH_OVERRIDE} AS overridden,
             CASE WHEN overridden THEN kde_bandwidth ELSE rule_bandwidth END AS h
      FROM stats LEFT JOIN category_settings USING (category))"""


def tuned_cycle_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density peaks using each category's configured bandwidth, prominence threshold and minimum sample size."""
    settings = read_table(spark, data_dir, "category_settings")
    return smoothing.find_tuned_peaks(
        read_category_distribution(spark, data_dir, min_samples=1), settings
    )


TUNED_CYCLE_PEAKS_SQL = f"""
WITH {sql.GAPS}, {sql.statistics(min_samples=1)},
tuned AS (FROM stats LEFT JOIN category_settings USING (category) WHERE n >= coalesce(min_samples, 2)),
{sql.curves(bandwidth=f"CASE WHEN {_HAS_BANDWIDTH_OVERRIDE} THEN kde_bandwidth ELSE {sql.SILVERMAN_BANDWIDTH} END", groups="tuned")},
{sql.PEAKS}, {sql.PROMINENCES}
SELECT category, n, count(peak_days) AS n_kde_peaks,
       coalesce(list(peak_days ORDER BY peak_days) FILTER (peak_days IS NOT NULL), []) AS kde_peaks
FROM grids LEFT JOIN prominences p
    ON p.id = grids.id AND (longest = shortest OR peak_prominence IS NULL OR prominence >= peak_prominence)
GROUP BY category, n"""


def bandwidth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density peaks at bandwidths from 1 to 16 days, to show which persist as smoothing increases."""
    return smoothing.sweep_bandwidths(
        read_category_distribution(spark, data_dir), (1, 2, 4, 8, 16)
    )


BANDWIDTH_SWEEP_SQL = f"""
WITH {sql.GAPS}, {sql.statistics()},
trials AS (SELECT *, unnest([1, 2, 4, 8, 16])::BIGINT AS bandwidth_days FROM stats),
{sql.curves(bandwidth="bandwidth_days", groups="trials")}, {sql.PEAKS}
SELECT category, bandwidth_days, n_kde_peaks, kde_peaks FROM peak_lists"""


def cross_validated_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bandwidths from 1 to 32 days by leave-one-out log-likelihood, and flag the best for each category."""
    distribution = read_category_distribution(spark, data_dir, min_samples=30)
    return smoothing.cross_validate_bandwidths(distribution, (1, 2, 4, 8, 16, 32))


CROSS_VALIDATED_BANDWIDTH_SQL = f"""
WITH {sql.GAPS}, {sql.statistics(min_samples=30)},
bars AS (SELECT category, x, count(*) AS weight FROM waits GROUP BY ALL),
left_out AS (
    SELECT category, h, n, own.x, own.weight,
           sum((other.weight - (other.x = own.x)::INT) * exp(-0.5 * pow((other.x - own.x) / h, 2)))
               / ((n - 1) * h * sqrt(2 * pi())) AS density
    FROM (SELECT category, n, unnest([1, 2, 4, 8, 16, 32])::BIGINT AS h FROM stats)
    JOIN bars own USING (category) JOIN bars other USING (category) GROUP BY category, h, n, own.x, own.weight),
scores AS (
    SELECT category, h, n, sum(weight * ln(greatest(density, 1e-12))) / n AS score,
           max(score) OVER (PARTITION BY category) AS best
    FROM left_out GROUP BY category, h, n)
SELECT category, h AS bandwidth_days, n, score,
       h = min(h) FILTER (score >= best - 1e-9) OVER (PARTITION BY category) AS chosen
FROM scores"""


def critical_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest bandwidths at which each category's gap density has at most one, two or three modes."""
    return smoothing.find_critical_bandwidths(
        read_category_distribution(spark, data_dir, min_samples=30), (1, 2, 3)
    )
