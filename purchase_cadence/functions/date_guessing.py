"""Parse free-form dates with column expressions, without a predefined list of formats.

The text is parsed component by component: the time of day and month name are extracted, weekdays and
filler words are removed, and the remaining numbers are assigned to year, month and day by magnitude.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_cadence.functions.columns import with_column_no_pushdown
from purchase_cadence.functions.dates import MONTH_ABBREVIATIONS

MONTH_NAME = (
    r"(?<![a-z])(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)(?![a-z])"
)
IGNORED_WORD = (
    r"(?<![a-z])(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
    r"|st|nd|rd|th|of|the|on|at|t)(?![a-z])"
)
# A time zone abbreviation such as UTC or NZDT, an offset and a parenthesized comment, each optional.
ZONE = (
    r"(?:\s*(?!sept|oct|sat)(?:z|utc|msk|[a-z]{2,4}t)(?![a-z]))?"
    r"(?:\s*[+-]\d\d?(?::?\d\d)?(?=\s+\d{4}\z|\s*\(|\z))?(?:\s*\([a-z ]+\))?"
)
# Capture groups: hour, minute, second, fractional second, AM/PM. A time zone may follow.
TIME_OF_DAY = (
    r"(?<![\d:])(\d\d?)(?=[:h]\d\d|h(?![a-z])|\s*[ap]\.?m)(?:[:h](\d\d)(?:[:m](\d\d)(?:[.,](\d+))?s?|m)?|h)?"
    rf"(?:\s*([ap])\.?m\.?)?{ZONE}"
)
HOUR_ONLY = r"(\dt\d\d)(?![\d:h])"
DIGIT_RUN_WITH_TIME = r"^(\d{4})(\d\d)(\d\d)[t ]?(\d\d)(\d\d)(\d\d)?"
DIGIT_RUN = r"^(\d{4}|\d\d)(\d\d)(\d\d)(?!\d)"
SEPARATORS = r"[\s,./'年月日-]+"
# Two-digit years at or above this value map to the 1900s, as in POSIX.
CENTURY_PIVOT = 69


def with_guessed_date(
    df: DataFrame, text_col: str, date_col: str, *, strict: bool = False
) -> DataFrame:
    """Parse `text_col` into the `timestamp_ntz` column `date_col`, inferring the format of each value.

    `3/4/24`, `Monday, 4th of March 2024 at 2 pm` and `2024-03-04T14:00:00+01:00` all parse as 4 March.
    Ambiguous dates are read month-first, and time zones are ignored. Text without a complete date,
    such as `March 2024`, yields null, or fails the job if `strict` is set.
    Null and blank values count as missing rather than malformed, and always yield null.
    """
    raw_text = F.col(text_col).cast("string")
    text, date_text = F.col("_text"), F.col("_rest")
    numeric_text = F.regexp_replace(
        _remove_first_match(date_text, MONTH_NAME), IGNORED_WORD, " "
    )
    time_of_day = F.regexp_extract(text, TIME_OF_DAY, 0)
    temp_cols = {
        "_text": _insert_separators(F.lower(F.trim(raw_text))),
        "_clock": F.split(
            F.regexp_replace(time_of_day, TIME_OF_DAY, "$1;$2;$3;$4;$5"), ";"
        ),
        "_rest": _remove_first_match(text, TIME_OF_DAY),
        "_month": _month_number(F.regexp_extract(date_text, MONTH_NAME, 0)),
        "_numbers": F.split(
            F.trim(F.regexp_replace(numeric_text, SEPARATORS, " ")), " "
        ),
        "_day": _order_date_parts(F.col("_numbers"), F.col("_month")),
    }
    for name, expr in temp_cols.items():
        df = with_column_no_pushdown(df, name, expr)

    timestamp = _build_timestamp(F.col("_day"), F.col("_clock"))
    if strict:
        parse_error = F.raise_error(
            F.concat(F.lit(f"Unreadable date in {text_col}: "), raw_text)
        )
        timestamp = F.coalesce(timestamp, F.when(text != "", parse_error))
    return with_column_no_pushdown(df, date_col, timestamp).drop(*temp_cols)


def _insert_separators(text: Column) -> Column:
    """Add separators to compact dates such as `20240304` and `20240304t1400`, and `:00` to hour-only times."""
    text = F.regexp_replace(text, HOUR_ONLY, "$1:00")
    datetime_text = F.regexp_replace(text, DIGIT_RUN_WITH_TIME, "$1-$2-$3 $4:$5:$6")
    return F.when(
        text.rlike(DIGIT_RUN_WITH_TIME), F.regexp_replace(datetime_text, r":(?!\d)", "")
    ).otherwise(F.regexp_replace(text, DIGIT_RUN, "$1-$2-$3"))


def _remove_first_match(text: Column, pattern: str) -> Column:
    """Remove only the first match, so that text with a second time or month fails to parse."""
    return F.regexp_replace(text, pattern + "(?<after>.*)", " ${after}")


def _month_number(name: Column) -> Column:
    """Return the month number as a string, or '0' if the name is empty."""
    abbreviations = F.lit([month.lower() for month in MONTH_ABBREVIATIONS])
    return F.array_position(abbreviations, F.substring(name, 1, 3)).cast("string")


def _order_date_parts(numbers: Column, named_month: Column) -> Column:
    """Return the date components as a string array in year, month, day order."""
    first, second, third = (F.get(numbers, index) for index in range(3))
    count = F.size(numbers)
    is_year_first = (F.length(first) == 4) | (first.try_cast("int") > 31)
    year_first = F.array(first, named_month, second)
    day_first = F.array(second, named_month, first)
    named_month_parts = F.when(
        count == 2, F.when(is_year_first, year_first).otherwise(day_first)
    )
    numeric_parts = (
        F.when(is_year_first, F.array(first, second, third))
        .when(first.try_cast("int") > 12, F.array(third, second, first))
        .otherwise(F.array(third, first, second))
    )
    is_numeric = F.array_join(numbers, " ").rlike(
        r"^(?:(?:\d{4}|\d\d?)(?: |\z)){1,3}\z"
    )
    return F.when(
        is_numeric,
        F.when(named_month != "0", named_month_parts).when(count == 3, numeric_parts),
    )


def _build_timestamp(date_parts: Column, time_parts: Column) -> Column:
    year, month, day_of_month = (
        F.get(date_parts, index).try_cast("int") for index in range(3)
    )
    full_year = (
        F.when(F.length(F.get(date_parts, 0)) == 4, F.nullif(year, F.lit(0)))
        .when(year >= CENTURY_PIVOT, year + 1900)
        .otherwise(year + 2000)
    )
    hour, minute, second, fraction, am_pm = (
        F.coalesce(F.get(time_parts, index), F.lit("")) for index in range(5)
    )
    hour, minute = (F.lpad(part, 2, "0").cast("int") for part in (hour, minute))
    hour_24 = F.when(am_pm == "", hour).when(
        hour <= 12, hour % 12 + F.when(am_pm == "p", 12).otherwise(0)
    )
    seconds = F.concat(
        F.lpad(second, 2, "0"), F.lit("."), F.rpad(fraction, 6, "0")
    ).cast("decimal(8, 6)")
    return F.try_make_timestamp_ntz(
        full_year, month, day_of_month, hour_24, minute, F.when(seconds < 60, seconds)
    )
