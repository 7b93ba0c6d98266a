"""Parse free-form dates with month names, two-digit years or nonstandard separators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    str_to_map,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from seisframe.functions.dates import date_to_epoch_seconds

# English month and weekday names; any prefix of at least three letters is accepted.
_MONTHS = "january february march april may june july august september october november december".split()
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

_TRAILING_TIME_PATTERN = (
    r"(?:t|[ ,]+(?:at )?)([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9](?:\.[0-9]+)?))?"
    r" *([ap]m)? *(?:z|utc|gmt)?(?:([+-])(0[0-9]|1[0-7]):?([0-5][0-9]))?\z"
)
_ORDINAL_SUFFIX_PATTERN = r"(?<=[0-9])(?:st|nd|rd|th)\b"


def tokenize_date(text: Column) -> Column:
    """Split a date into lowercase word and number tokens, dropping the weekday, time of day and filler words."""
    date_text = regexp_replace(
        lower(trim(text)), f"{_TRAILING_TIME_PATTERN}|{_ORDINAL_SUFFIX_PATTERN}", ""
    )
    tokens = regexp_extract_all(date_text, lit(r"([0-9]+|[^0-9 ,./'-]+)"))
    return F.filter(
        tokens, lambda token: ~token.isin(["of", *_name_prefixes(_WEEKDAYS)])
    )


def parse_time_of_day_seconds(text: Column) -> Column:
    """Parse a trailing time of day as seconds from UTC midnight, or return 0 if there is none."""
    normalized = lower(trim(text))
    hour, minute, second, am_pm, sign, tz_hour, tz_minute = (
        regexp_extract(normalized, _TRAILING_TIME_PATTERN, group)
        for group in range(1, 8)
    )

    def to_double(digits: Column) -> Column:
        return concat(lit("0"), digits).cast("double")

    hour_24 = when(am_pm == "", to_double(hour)).otherwise(
        to_double(hour) % 12 + (am_pm == "pm").cast("int") * 12
    )
    utc_offset = (to_double(tz_hour) * 3600 + to_double(tz_minute) * 60) * when(
        sign == "-", -1
    ).otherwise(1)
    return hour_24 * 3600 + to_double(minute) * 60 + to_double(second) - utc_offset


def parse_date_tokens(tokens: Column, latest_year: Column) -> Column:
    """Parse ``tokenize_date`` output into a struct of ``date_form`` and ``midnight``, or null if invalid.

    Uses the first valid field order: month first, day first, then year first. Two tokens are parsed as a month
    and a four-digit year. A two-digit year resolves to the most recent matching year no later than ``latest_year``.
    """
    first, second, third = (get(tokens, i) for i in range(3))
    default_day = lit("1")

    def parse_ymd(year: Column, month: Column, day: Column) -> Column:
        is_short_year = year.rlike(r"\A[0-9]{2}\z")
        full_year = (
            latest_year - pmod(latest_year - year.try_cast("int"), lit(100))
        ).cast("string")
        month_num = try_element_at(month_lookup, month)
        midnight = date_to_epoch_seconds(
            when(is_short_year, full_year).otherwise(year),
            coalesce(month_num, month),
            day,
        )
        date_text = concat_ws("-", year, coalesce(month_num, month), day)
        form = (
            when(month_num.isNotNull(), "month_name")
            .when(is_short_year, "two_digit_year")
            .otherwise("numeric")
        )
        parsed = struct(form.alias("date_form"), midnight.alias("midnight"))
        return when(
            date_text.rlike(r"\A(?:[0-9]{2}){1,2}(?:-[0-9]{1,2}){2}\z")
            & midnight.isNotNull(),
            parsed,
        )

    def to_array(*orders: tuple[Column, Column, Column]) -> Column:
        return array(*[array(*order) for order in orders])

    month_pairs = ",".join(
        f"{prefix}:{i}"
        for i, name in enumerate(_MONTHS, 1)
        for prefix in _name_prefixes([name])
    )
    month_lookup = str_to_map(lit(month_pairs))
    candidates = (
        when(
            size(tokens) == 3,
            to_array(
                (third, first, second), (third, second, first), (first, second, third)
            ),
        )
        .when(
            (size(tokens) == 2) & (F.length(second) == 4),
            to_array((second, first, default_day)),
        )
        .when(
            (size(tokens) == 2) & (F.length(first) == 4),
            to_array((first, second, default_day)),
        )
    )
    return get(
        array_compact(
            transform(candidates, lambda ymd: parse_ymd(ymd[0], ymd[1], ymd[2]))
        ),
        0,
    )


def _name_prefixes(names: list[str]) -> list[str]:
    return [name[:length] for name in names for length in range(3, len(name) + 1)]
