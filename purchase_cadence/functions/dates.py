"""Timestamp arithmetic and parsing of the supported export date formats.

Timestamps are `timestamp_ntz`. Nothing here depends on the session time zone, which rules out
`timestamp_diff`, `date_format` and `to_timestamp`: they shift times that fall in a daylight saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_ABBREVIATIONS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
# Column metadata marking whole-day intervals, whose cardinality is bounded by the calendar range.
WHOLE_DAYS_METADATA = {"unit": "whole days"}

_CLOCK = r"\d{1,2}:\d\d(?::\d\d)?"
_TIME = rf"((?: {_CLOCK})?)\z"
ISO_FORM = rf"^\d{{4}}-\d\d-\d\d(?:[ T]{_CLOCK})?\z"
MONTH_FIRST_FORM = rf"^(\d\d?)/(\d\d?)/(\d{{4}}){_TIME}"
YEAR_FIRST_FORM = rf"^(\d{{4}})/(\d\d?)/(\d\d?){_TIME}"
COMPACT_FORM = rf"^(\d{{4}})(\d\d)(\d\d){_TIME}"
NAMED_MONTH_FORM = rf"^(?:{'|'.join(MONTH_ABBREVIATIONS)}) (\d\d?), (\d{{4}}){_TIME}"


def timestamp_ntz_lit(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal. Plain `lit` would interpret the value in the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps: 23:00 to 01:00 is 0, whereas `datediff` returns 1."""
    return (
        F.extract(F.lit("DAY"), end - start)
        .cast("long")
        .alias("days", metadata=WHOLE_DAYS_METADATA)
    )


def weekly_date_sequence(start: Column, end: Column) -> Column:
    """Return dates at 7-day steps from `start`, plus the `end` date, so that every week in the range is covered."""
    start_date = start.cast("date")
    end_date = end.cast("date")
    day_offsets = F.sequence(F.lit(0), F.datediff(end_date, start_date), F.lit(7))
    return F.array_append(
        F.transform(day_offsets, lambda days: F.date_add(start_date, days)), end_date
    )


def month_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format `timestamp` as `yyyy-MM`."""
    return F.substring_index(timestamp.cast("date").cast("string"), "-", 2)


def parse_date(text: Column) -> Column:
    """Parse the supported date formats, returning null for other text and for invalid dates or times.

    The formats are `yyyy-MM-dd`, `M/d/yyyy`, `yyyy/M/d`, `yyyyMMdd` and `MMM d, yyyy`, each with an
    optional `H:mm` or `H:mm:ss`. Leading and trailing spaces are ignored.
    """
    text = F.trim(text)
    month = F.array_position(
        F.lit(list(MONTH_ABBREVIATIONS)), F.substring(text, 1, 3)
    ).cast("string")
    named_month_as_iso = F.concat(F.lit("$2-"), month, F.lit("-$1$3"))
    iso = (
        F.when(text.rlike(ISO_FORM), text)
        .when(
            text.rlike(MONTH_FIRST_FORM),
            F.regexp_replace(text, MONTH_FIRST_FORM, "$3-$1-$2$4"),
        )
        .when(
            text.rlike(YEAR_FIRST_FORM),
            F.regexp_replace(text, YEAR_FIRST_FORM, "$1-$2-$3$4"),
        )
        .when(
            text.rlike(COMPACT_FORM), F.regexp_replace(text, COMPACT_FORM, "$1-$2-$3$4")
        )
        .when(
            text.rlike(NAMED_MONTH_FORM),
            F.regexp_replace(text, NAMED_MONTH_FORM, named_month_as_iso),
        )
    )
    # Reject year 0, which Spark accepts but the civil calendar does not have.
    return F.regexp_replace(iso, "^0000.*", "").try_cast("timestamp_ntz")
