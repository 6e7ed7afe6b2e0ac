from datetime import date

import pytest

from purchase_cadence import purchase_gaps
from purchase_cadence.operators.gaps import filter_valid_intervals
from tests.building import table
from tests.comparing import rows_of

CUSTOM_SCHEMA = "buyer string, aisle string, product string, bought string"
CUSTOM_COLUMN_NAMES = {
    "user_col": "buyer",
    "category_col": "aisle",
    "item_col": "product",
    "date_col": "bought",
}


def collect_interval_sequence(intervals):
    return [
        (row["purchase_seq"], row["interval_days"])
        for row in rows_of(intervals.orderBy("line_id"))
    ]


def test_purchase_gaps_accepts_string_dates(spark):
    rows = [("ann", "A", "9 March 2024"), ("ann", "A", "3/11/24")]
    gaps = purchase_gaps(
        table(spark, "user_id string, category string, order_date string", rows)
    )
    assert gaps.first().interval_days == 2


def test_only_finite_positive_numbers_are_valid_intervals(spark):
    valid_values = {"+7.5": 7.5, ".5": 0.5, " 12 ": 12.0, "1.2e+01": 12.0, "3.": 3.0}
    invalid_values = [
        None,
        "",
        " ",
        "0",
        "-0.0",
        "-1",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1e-999",
        "7,5",
        "14d",
        "0x1p3",
        "5\n",
    ]
    intervals = table(
        spark,
        "text string, interval_days string",
        [(text, text) for text in [*valid_values, *invalid_values]],
    )
    assert {
        row.text: row.interval_days
        for row in filter_valid_intervals(intervals).collect()
    } == valid_values
