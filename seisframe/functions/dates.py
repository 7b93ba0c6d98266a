"""Parse event times from catalog date and time strings.

Each format is validated with a regex before conversion, so malformed input returns null without the
cost of an exception. Parsed times are Unix epoch seconds in UTC.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    replace,
    rpad,
    substring_index,
    trim,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

# Full years representable as 64-bit nanosecond timestamps, the range supported by common DataFrame libraries.
FIRST_YEAR, LAST_YEAR = 1678, 2261
SECONDS_PER_DAY = 86_400

_SLASH_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:(?:[0-5]?[0-9]|60)\z"
_ISO_INSTANT_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))?\z"
)
_ISO_ZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}(?:-[0-9]{2}-[0-9]{2}|[0-9]{4})?\z"


@cache
def date_and_time_seconds(date_column: str, time_column: str) -> Column:
    """Parse month/day/year and hour:minute:second without trimming; second 60 rolls over to the next minute."""
    date = col(date_column)
    time = col(time_column)
    month, day, year = _split_three_fields(date, "/")
    hour, minute, second = (
        field.cast("int") for field in _split_three_fields(time, ":")
    )
    seconds = date_to_epoch_seconds(year, month, day) + (
        hour * 3600 + minute * 60 + second
    )
    return when(date.rlike(_SLASH_DATE_PATTERN) & time.rlike(_TIME_PATTERN), seconds)


@cache
def date_alone_seconds(date_column: str) -> Column:
    """Parse a date without its time column, ignoring leading and trailing spaces.

    Formats are tried in order: an ISO instant with optional fractional seconds and offset, yyyy-MM-dd,
    yyyyMMdd, yyyy, month/day/year, day/month/year. Dates without a time default to midnight.
    """
    text = trim(date_column)
    zoned_text = when(text.rlike(_ISO_ZONE_PATTERN), text).otherwise(
        concat(text, lit("Z"))
    )
    instant = unix_micros(zoned_text.try_cast("timestamp")) / 1e6
    digits = rpad(replace(text, lit("-")), 8, "01")
    first, second, year = _split_three_fields(text, "/")
    return (
        when(
            text.rlike(_ISO_INSTANT_PATTERN) & _is_year_in_range(text.substr(1, 4)),
            instant,
        )
        .when(
            text.rlike(_ISO_DATE_PATTERN),
            date_to_epoch_seconds(
                text.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
            ),
        )
        .when(
            text.rlike(_SLASH_DATE_PATTERN),
            coalesce(
                date_to_epoch_seconds(year, first, second),
                date_to_epoch_seconds(year, second, first),
            ),
        )
    )


def date_to_epoch_seconds(year: Column, month: Column, day: Column) -> Column:
    """Convert year (four digits), month and day strings to epoch seconds at midnight, or null if invalid."""
    date = concat_ws("-", year, month, day).try_cast("date")
    return when(_is_year_in_range(year), unix_date(date) * float(SECONDS_PER_DAY))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def _is_year_in_range(year: Column) -> Column:
    return year.between(str(FIRST_YEAR), str(LAST_YEAR))


def _split_three_fields(text: Column, separator: str) -> tuple[Column, Column, Column]:
    return (
        substring_index(text, separator, 1),
        substring_index(substring_index(text, separator, 2), separator, -1),
        substring_index(text, separator, -1),
    )
