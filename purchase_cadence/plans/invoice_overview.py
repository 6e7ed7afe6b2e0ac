"""Exploratory job that builds a distribution report, a density chart and a bar chart from external invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.operators.charts import density_chart, summary_bars
from purchase_cadence.operators.distribution import distribution_of
from purchase_cadence.operators.intervals import build_intervals
from purchase_cadence.operators.report import (
    PREVIEW_ROWS,
    ReportOptions,
    build_distribution_report,
)
from purchase_cadence.scaling.workspace import materialize, materialize_as_parquet
from purchase_cadence.sources.outputs import Outputs
from purchase_cadence.sources.tables import FILE_POSITION_COLS, adapt_invoices


def publish_invoice_overview(
    invoice_lines: DataFrame,
    output_dir: str,
    *,
    min_purchase: int = 2,
    options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Publish `intervals`, `report`, `curves`, `markers` and `overview` as Parquet, and return the overview.

    The overview has one bar per category, with its interval row count, gap count, mean gap plus or minus one
    standard deviation, and shortest cycles. Also prints a preview of the intervals and the report.
    Invoice lines have no id, so ties are broken by the `with_file_position` columns if present.
    """
    tiebreak_cols = [
        name for name in FILE_POSITION_COLS if name in invoice_lines.columns
    ]
    purchases = materialize(adapt_invoices(invoice_lines))
    outputs = Outputs(invoice_lines.sparkSession, output_dir)
    with outputs.replace() as staging:
        raw_intervals = build_intervals(
            purchases, min_purchase, tiebreak_cols=tiebreak_cols
        )
        intervals = materialize_as_parquet(
            raw_intervals.drop(*tiebreak_cols), staging.path("intervals")
        )
        counts = materialize(intervals.groupBy("category", "interval_days").count())
        distribution = distribution_of(
            counts, "category", count_col="count"
        ).materialized()
        report = build_distribution_report(distribution, options)
        chart = density_chart(distribution, report)
        bars = (
            summary_bars(report)
            .join(report.select("category", "n", "mean"), "category")
            .join(
                counts.groupBy("category").agg(F.sum("count").alias("n_rows")),
                "category",
            )
            .select(
                "category",
                "n_rows",
                "n",
                "mean",
                "err_low",
                "err_high",
                "bar_position",
                "first_peaks",
            )
        )
        tables = {
            "report": report,
            "curves": chart.curves,
            "markers": chart.markers,
            "overview": bars,
        }
        for name, df in tables.items():
            df.write.parquet(staging.path(name))
    sort_cols = map(F.asc_nulls_last, ["user_id", "category", "purchase_seq"])
    outputs.read("intervals").orderBy(*sort_cols).show(PREVIEW_ROWS)
    report.show(PREVIEW_ROWS)
    return outputs.read("overview")
