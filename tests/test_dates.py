from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from purchase_cadence.functions.date_guessing import with_guessed_date
from purchase_cadence.functions.dates import parse_date
from tests.building import table
from tests.comparing import rows_of

STANDARD_FORMAT_DATES = {
    "2024-03-04": datetime(2024, 3, 4),
    " 2024-03-04 9:05 ": datetime(2024, 3, 4, 9, 5),
    "2024-03-10T02:30:07": datetime(2024, 3, 10, 2, 30, 7),
    "2024/3/4 23:59:59": datetime(2024, 3, 4, 23, 59, 59),
    "3/4/2024": datetime(2024, 3, 4),
    "02/29/2024 0:00": datetime(2024, 2, 29),
    "Dec 1, 2024 08:15": datetime(2024, 12, 1, 8, 15),
    "20240304 7:00": datetime(2024, 3, 4, 7),
}
INVALID_DATES = [
    "2/30/2024",
    "2023-02-29",
    "00/00/0000",
    "0000-01-01",
    "2024-01-01 24:00",
    "2024-01-01 10:00:60",
]
UNPARSEABLE_TEXTS = [
    None,
    "",
    "  ",
    "see slip",
    "##########",
    "12",
    "2024",
    "10:30",
    "1/2/3/4",
    "May June 2024",
    "3/4/202",
]
UNPARSEABLE_TEXTS += [
    "August 2024",
    "2024-08",
    "8/2024",
    "Feb 23rd",
    "Thursday 12:13 PM",
]
FREE_FORM_DATES = {
    "Monday, 4th of March 2024 at 2 pm": datetime(2024, 3, 4, 14),
    "march 4 '24, 12:05 A.M.": datetime(2024, 3, 4, 0, 5),
    "Mon Mar  4 14:00:09 UTC 2024": datetime(2024, 3, 4, 14, 0, 9),
    "2024-03-04T14:00:00.25+01:00": datetime(2024, 3, 4, 14, 0, 0, 250000),
    "Mon, 04 Mar 2024 14:00:00 -0500": datetime(2024, 3, 4, 14),
    "20240304T1400": datetime(2024, 3, 4, 14),
    "04MAR2024": datetime(2024, 3, 4),
    "Sept. 21st, 99": datetime(1999, 9, 21),
    "25.12.2024": datetime(2024, 12, 25),
    "3-4-24": datetime(2024, 3, 4),
    "2024-3-4": datetime(2024, 3, 4),
    "Mon Mar 04 14:00:00 +0000 2024": datetime(2024, 3, 4, 14),
    "Mon Mar 04 14:00:00 -0500 2024": datetime(2024, 3, 4, 14),
    "Mon, 04 Mar 2024 14:00:00 +0100 (CET)": datetime(2024, 3, 4, 14),
    "Mon Mar 04 2024 14:00:00 GMT+0100 (Central European Standard Time)": datetime(
        2024, 3, 4, 14
    ),
    "2024-03-04 14:00 MSK": datetime(2024, 3, 4, 14),
    "March 4, 2024 2:00 PM NZDT": datetime(2024, 3, 4, 14),
    "2024-03-04T14": datetime(2024, 3, 4, 14),
    "4 March 2024 14h30": datetime(2024, 3, 4, 14, 30),
    "14:00 Oct 4 2024": datetime(2024, 10, 4, 14),
    "2024年3月4日": datetime(2024, 3, 4),
    "12:30pm 3/4/2024": datetime(2024, 3, 4, 12, 30),
}


def texts_table(spark, texts):
    return table(spark, "text string", [(text,) for text in texts])


def parsed_times_by_text(parsed_df):
    return {row["text"]: row["time"] for row in rows_of(parsed_df)}


def test_parse_date_accepts_only_standard_formats(spark):
    expected = STANDARD_FORMAT_DATES | dict.fromkeys(
        [
            *INVALID_DATES,
            *UNPARSEABLE_TEXTS,
            *FREE_FORM_DATES,
            "3/4/2024T10:00",
            "DEC 1, 2024",
        ]
    )
    assert (
        parsed_times_by_text(
            texts_table(spark, expected).withColumn("time", parse_date(F.col("text")))
        )
        == expected
    )


def test_date_inference_parses_standard_and_free_form_dates(spark):
    expected = (
        STANDARD_FORMAT_DATES
        | FREE_FORM_DATES
        | dict.fromkeys([*INVALID_DATES, *UNPARSEABLE_TEXTS, "3/4/2024 13 pm"])
    )
    assert (
        parsed_times_by_text(
            with_guessed_date(texts_table(spark, expected), "text", "time")
        )
        == expected
    )


@pytest.mark.parametrize(
    "form",
    [
        "%A %d %B %Y, %I:%M:%S %p",
        "%m/%d/%y %H:%M:%S",
        "%Y%m%d%H%M%S",
        "%d-%b-%Y %X",
        "%c",
    ],
)
def test_date_inference_round_trips_formatted_timestamps(spark, form):
    timestamps = [
        datetime(1970, 1, 1) + step * timedelta(days=97, seconds=7919)
        for step in range(300)
    ]
    expected = {timestamp.strftime(form): timestamp for timestamp in timestamps}
    assert (
        parsed_times_by_text(
            with_guessed_date(texts_table(spark, expected), "text", "time")
        )
        == expected
    )


def test_strict_date_inference_allows_null_and_blank_text(spark):
    parsed_df = with_guessed_date(
        texts_table(spark, [None, " "]), "text", "time", strict=True
    )
    assert parsed_times_by_text(parsed_df) == {None: None, " ": None}
