"""Queries that validate and normalize raw inputs, and export purchases."""

from pyspark.sql import DataFrame, SparkSession

from purchase_cadence.functions.date_guessing import with_guessed_date
from purchase_cadence.operators.gaps import filter_valid_intervals
from purchase_cadence.plans.sorted_export import export_sorted
from purchase_cadence.queries import sql_parts as sql
from purchase_cadence.scaling.workspace import new_work_dir
from purchase_cadence.sources.csv_exports import (
    audit_lines,
    skipped_lines,
    validate_files,
)
from purchase_cadence.sources.csv_lines import with_headers
from purchase_cadence.sources.outputs import publish
from purchase_cadence.sources.tables import adapt_invoices, read_table


def csv_load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each CSV export's lines by parse outcome, and publish those skipped on load as `skipped_lines`."""
    lines = with_headers(read_table(spark, data_dir, "csv_lines"))
    publish(
        spark,
        output_dir or new_work_dir(spark, "load-audit"),
        skipped_lines=skipped_lines(lines),
    )
    return audit_lines(lines)


CSV_LOAD_AUDIT_SQL = f"""
WITH {sql.EXPORTS}
SELECT file_name, max(len(header)) AS n_header_fields, count(width) AS n_lines,
       count(*) FILTER (width = 0) AS n_blank, count(*) FILTER (width > len(header)) AS n_skipped,
       count(*) FILTER (width > 0 AND width < len(header)) AS n_padded,
       count(*) FILTER (width > 0 AND width = len(header)) AS n_complete,
       count(width) FILTER (encode(decoded) != line_bytes) AS n_bad_bytes
FROM (SELECT *, CASE WHEN line_no != 1 THEN len(fields) END AS width FROM lines) GROUP BY file_name"""


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which CSV exports pass strict validation: all required columns present and no unparseable dates."""
    return validate_files(with_headers(read_table(spark, data_dir, "csv_lines")))


CSV_FILE_VALIDATION_SQL = f"""
WITH {sql.EXPORTS},
files AS (SELECT DISTINCT file_name, missing_columns FROM lines),
findings AS (
    SELECT file_name, count(line_no) AS n_records, n_records - count(date_text) AS n_missing_dates,
           count(*) FILTER (bad) AS n_unreadable_dates, min(line_no) FILTER (bad) AS first_bad_line,
           arg_min(date_text, line_no) FILTER (bad) AS first_bad_text
    FROM files LEFT JOIN (SELECT *, date_text IS NOT NULL AND order_date IS NULL AS bad FROM records) USING (file_name)
    WHERE missing_columns = [] GROUP BY file_name)
SELECT *, coalesce(n_unreadable_dates = 0, false) AS accepted FROM files LEFT JOIN findings USING (file_name)"""


def adapt_invoice_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map an external system's invoice lines to the purchase schema. Unparseable dates become null."""
    adapted = adapt_invoices(read_table(spark, data_dir, "invoice_lines"))
    passthrough_cols = ("category", "quantity", "unit_price", "country", "invoice_date")
    return adapted.select(
        "user_id", "order_no", "order_date", "item_name", *passthrough_cols
    )


ADAPT_INVOICE_LAYOUT_SQL = f"""
SELECT customer_id::VARCHAR AS user_id, invoice_no AS order_no, {sql.parsed_date("invoice_date")} AS order_date,
       description AS item_name, category, quantity, unit_price, country, invoice_date
FROM invoice_lines"""


def guess_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines with `order_date` parsed from any common date format, month first when ambiguous."""
    return with_guessed_date(
        read_table(spark, data_dir, "invoice_lines"), "invoice_date", "order_date"
    )


def partner_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reseller invoice lines with `order_date` parsed from free-form text, or null if it has no full date."""
    return with_guessed_date(
        read_table(spark, data_dir, "partner_invoice_lines"),
        "invoice_date",
        "order_date",
    )


def valid_reported_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported wait times that are finite and positive, as numeric values."""
    valid_waits = filter_valid_intervals(
        read_table(spark, data_dir, "reported_waits"), "wait_days"
    )
    return valid_waits.selectExpr(
        "uid", "cat", "client_type", "wait_days AS interval_days"
    )


VALID_REPORTED_WAITS_SQL = f"WITH {sql.REPORTED_WAITS} SELECT uid, cat, client_type, x AS interval_days FROM waits"


def sorted_purchase_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all purchases as CSV sorted by buyer, category and time, and return each line's position."""
    target_dir = output_dir or new_work_dir(spark, "sorted-export")
    exported = export_sorted(read_table(spark, data_dir, "purchases"), target_dir)
    return exported.select(
        "line_id", "row_position", "user_id", "category", "order_date"
    )


SORTED_PURCHASE_EXPORT_SQL = """
SELECT line_id,
       row_number() OVER (ORDER BY user_id NULLS LAST, category NULLS LAST, order_date NULLS LAST, line_id)
           AS row_position,
       user_id, category, order_date
FROM purchases"""
