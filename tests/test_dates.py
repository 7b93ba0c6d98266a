"""Tests for parsing event timestamps from date and time strings."""

from datetime import datetime, timezone

import pytest

from seisframe.operators.cleaning import recover_free_form_events, with_event_time
from seisframe.plans import catalog
from seisframe.session import create_local_df
from seisframe.sources.tables import SCHEMAS
from tests.awkward_tables import DATE_CASES

REPORTED_AT = datetime(2017, 3, 1, tzinfo=timezone.utc)

FREE_FORM_DATES = {
    "Jan 2 1965": ("month_name", "1965-01-02"),
    " JANUARY 2nd, 1965 ": ("month_name", "1965-01-02"),
    "Sat, 2 Jan 1965": ("month_name", "1965-01-02"),
    "21st of Sept. 1999": ("month_name", "1999-09-21"),
    "1 August 2001": ("month_name", "2001-08-01"),
    "02-Jan-65": ("month_name", "1965-01-02"),
    "02jan1965": ("month_name", "1965-01-02"),
    "1965 May 2": ("month_name", "1965-05-02"),
    "March 1965": ("month_name", "1965-03-01"),
    "Jan 2 1965 1:05 pm": ("month_name", "1965-01-02 13:05"),
    "Jan 2 1965 at 12:05:07.5 AM UTC": ("month_name", "1965-01-02 00:05:07.500"),
    "01/02/65": ("two_digit_year", "1965-01-02"),
    "01/02/17": ("two_digit_year", "2017-01-02"),
    "01/02/18": ("two_digit_year", "1918-01-02"),
    "25/12/99": ("two_digit_year", "1999-12-25"),
    "1965/01/02": ("numeric", "1965-01-02"),
    "25.12.1999": ("numeric", "1999-12-25"),
    "1975-02": ("numeric", "1975-02-01"),
    "1975-02-23 02:58:41-09:30": ("numeric", "1975-02-23 12:28:41"),
    "1975-02-23T02:58+0200": ("numeric", "1975-02-23 00:58"),
}
INVALID_FREE_FORM_DATES = [
    *(
        None,
        "",
        "unknown",
        "10:00:00",
        "Feb 30 1965",
        "Jan 2",
        "Foo 2 1965",
        "Jan 2 1600",
        "Jan Feb 1965",
    ),
    *(
        "02/30/1965",
        "13/13/13",
        "1/2/3",
        "1 2 3 1965",
        "19651302",
        "Jan 2 196",
        "Jan 2 1965 25:00",
    ),
]


def epoch(iso_timestamp: str | None) -> float | None:
    return (
        iso_timestamp
        and datetime.fromisoformat(iso_timestamp)
        .replace(tzinfo=timezone.utc)
        .timestamp()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_formats_yield_expected_parse_rule_and_timestamp(spark, conf, ansi):
    conf("spark.sql.ansi.enabled", ansi)
    reports = create_local_df(
        spark, [case[:2] for case in DATE_CASES], "date_text string, time_text string"
    )
    parsed = {
        row[:2]: (row.parse_rule, row.epoch_seconds)
        for row in with_event_time(reports).collect()
    }
    assert parsed == {
        (date, time): (rule, epoch(timestamp))
        for date, time, rule, timestamp in DATE_CASES
    }


def test_recovers_only_valid_free_form_dates(spark):
    date_strings = [
        *FREE_FORM_DATES,
        *INVALID_FREE_FORM_DATES,
        "01/02/1965",
        "1965-01-02",
    ]
    rows = [
        (i, date_text, "10:00:00", 1.0, 2.0, 6.0, 10.0, None, REPORTED_AT)
        for i, date_text in enumerate(date_strings)
    ]
    rows.append((-1, "Jul 4 1976", None, 1.0, 2.0, None, 10.0, None, REPORTED_AT))
    recovered = recover_free_form_events(
        create_local_df(spark, rows, SCHEMAS["quake_catalog"])
    ).collect()
    assert {row.date_text: (row.date_form, row.epoch_seconds) for row in recovered} == {
        date_text: (date_form, epoch(timestamp))
        for date_text, (date_form, timestamp) in FREE_FORM_DATES.items()
    }


def test_recovered_events_match_rows_rejected_for_free_form_dates(spark, small_tables):
    recovered = catalog.catalog_free_form_dates(spark, small_tables).collect()
    free_form_filter = r"bad_fields = 'date' AND date_text RLIKE '^([A-Z][a-z]{2} [0-9]+ [0-9]{4}|../../..)$'"
    rejected = (
        catalog.catalog_rejected_rows(spark, small_tables)
        .filter(free_form_filter)
        .collect()
    )
    assert recovered and {row.row_id for row in recovered} == {
        row.row_id for row in rejected
    }
    assert all(
        epoch("1965-01-01") <= row.epoch_seconds < epoch("2017-01-01")
        for row in recovered
    )
