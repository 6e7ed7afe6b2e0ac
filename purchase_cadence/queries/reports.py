"""Full distribution reports and standalone statistical tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.functions.numbers import zero_below
from purchase_cadence.operators.distribution import distribution_of
from purchase_cadence.operators.modality import (
    compute_tie_corrected_dips,
    with_dip_test,
)
from purchase_cadence.operators.normality import with_normality_test
from purchase_cadence.operators.report import analyze_distribution
from purchase_cadence.operators.summary import ZERO_TOLERANCE
from purchase_cadence.plans.invoice_overview import publish_invoice_overview
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.queries.common import (
    read_category_distribution,
    read_gaps,
    read_order_gaps,
)
from purchase_cadence.scaling.workspace import new_work_dir
from purchase_cadence.sources.tables import read_table, with_file_position


def report_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics, normality and modality of purchase gaps per category."""
    return analyze_distribution(read_gaps(spark, data_dir))


def report_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distribution report with the gaps of all categories pooled into one group."""
    return analyze_distribution(read_gaps(spark, data_dir), group_cols=None)


def report_reported_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distribution report for fractional wait times supplied as strings, by service and client type."""
    return analyze_distribution(
        read_table(spark, data_dir, "reported_waits"),
        "wait_days",
        ["cat", "client_type"],
    )


def order_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distribution report per product type from a normalised order schema."""
    return analyze_distribution(
        read_order_gaps(spark, data_dir, "p_type"), group_cols="p_type"
    )


def invoice_cycle_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish intervals, a report and charts from external invoice lines, and return the bar chart data."""
    invoice_lines = with_file_position(read_table(spark, data_dir, "invoice_lines"))
    return publish_invoice_overview(
        invoice_lines, output_dir or new_work_dir(spark, "invoice-overview")
    )


INVOICE_CYCLE_OVERVIEW_SQL = f"""
WITH lines AS (
    SELECT customer_id AS user_id, category, {sql.parsed_date("invoice_date")} AS order_date, 0 AS line_id
    FROM invoice_lines),
{sql.gaps("lines")}, {sql.statistics()}, {sql.curves()}, {sql.PEAKS}
SELECT category, n_rows, n, mean, mean - nullif(std, 0) AS err_low, mean + nullif(std, 0) AS err_high,
       row_number() OVER (ORDER BY mean, category) - 1 AS bar_position, kde_peaks[:3] AS first_peaks
FROM peak_lists
JOIN (SELECT category, count(*) AS n_rows FROM {sql.intervals("lines")} GROUP BY category) USING (category)"""


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on purchase gaps per category and country.

    Results for groups tested in full are in `shapiro_w` and `shapiro_p`. Groups with more than 5,000 gaps
    are sampled, and their results are reported separately in `sample_w` and `sample_p`.
    """
    distribution = distribution_of(
        read_gaps(spark, data_dir, ["country"]), ["category", "country"], min_samples=3
    )
    is_sampled = F.col("n") > F.col("n_tested")
    results = {
        "w": F.col("shapiro_w"),
        "p": zero_below(F.col("shapiro_p"), ZERO_TOLERANCE),
    }
    return with_normality_test(distribution).select(
        "n",
        "n_tested",
        *(
            F.when(~is_sampled, result).alias(f"shapiro_{name}")
            for name, result in results.items()
        ),
        *(
            F.when(is_sampled, result).alias(f"sample_{name}")
            for name, result in results.items()
        ),
    )


def multimodality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each service's reported wait times for multimodality using the exact dip test."""
    distribution = distribution_of(
        read_table(spark, data_dir, "reported_waits"), "cat", "wait_days", min_samples=3
    )
    return with_dip_test(distribution).select("n", "dip_stat", "dip_p")


def tie_corrected_dip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dip test per category, with and without correcting for ties caused by whole-day rounding."""
    return compute_tie_corrected_dips(
        read_category_distribution(spark, data_dir, min_samples=3)
    )
