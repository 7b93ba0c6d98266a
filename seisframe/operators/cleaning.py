"""Clean raw catalog reports into events and summarize the dropped rows.

A report has ``date_text``, ``time_text`` and four numeric columns. It becomes an event if its date can be
parsed and all numeric values are finite. Each row is validated independently, so everything here
except the revision functions also works on streaming DataFrames.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    when,
    year,
)

from seisframe.columns import (
    EVENT_COLUMNS,
    EVENT_NUMERIC_COLUMNS,
    EVENT_TARGETS,
    REPORT_KEY,
)
from seisframe.functions.dates import (
    date_alone_seconds,
    date_and_time_seconds,
    utc_date,
)
from seisframe.functions.evaluation import evaluate_once
from seisframe.functions.free_form_dates import (
    parse_time_of_day_seconds,
    tokenize_date,
    parse_date_tokens,
)
from seisframe.functions.numbers import is_finite, is_missing, percentage


def with_event_time(reports: DataFrame) -> DataFrame:
    """Add ``epoch_seconds`` and the ``parse_rule`` that produced it.

    The rule is 'primary' for a well-formed date and time, 'fallback' if only the date can be parsed,
    and otherwise 'none', with a null ``epoch_seconds``.
    """
    primary = col("_primary")
    rule = expr(
        "CASE WHEN _primary IS NOT NULL THEN 'primary'"
        " WHEN epoch_seconds IS NOT NULL THEN 'fallback' ELSE 'none' END"
    )
    return (
        reports.withColumn("_primary", date_and_time_seconds("date_text", "time_text"))
        .select(
            "*",
            evaluate_once(coalesce(primary, date_alone_seconds("date_text"))).alias(
                "epoch_seconds"
            ),
        )
        .withColumn("parse_rule", rule)
        .drop("_primary")
    )


def clean_events(
    reports: DataFrame, keep: Sequence[str] = REPORT_KEY, loose_until: int | None = None
) -> DataFrame:
    """Drop invalid reports and select the ``keep`` columns and the five modelling columns.

    If ``loose_until`` is set, free-form dates are also parsed, and a two-digit year resolves to the
    latest matching year up to ``loose_until``.
    """
    parsed = with_event_time(reports.filter(_all_finite()))
    if loose_until is not None:
        parsed = _with_free_form_time(parsed, lit(loose_until))
    return parsed.filter("epoch_seconds IS NOT NULL").select(*keep, *EVENT_COLUMNS)


def rejected_reports(reports: DataFrame, keep: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Return the rows that ``clean_events`` drops, with their invalid fields comma-separated in ``bad_fields``."""
    bad_fields = [when(isnull("epoch_seconds"), "date")]
    bad_fields += [when(is_missing(name), name) for name in EVENT_NUMERIC_COLUMNS]
    return (
        with_event_time(reports)
        .filter(_is_dropped())
        .select(
            *keep,
            "date_text",
            "time_text",
            concat_ws(",", *bad_fields).alias("bad_fields"),
        )
    )


def drop_report(reports: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count kept rows, dropped rows and rejection reasons, overall or per group. A row can have several reasons."""
    n_before = count("*")
    n_dropped = count_if(_is_dropped())
    return (
        with_event_time(reports)
        .groupBy(*by)
        .agg(
            n_before.alias("n_before"),
            (n_before - n_dropped).alias("n_kept"),
            n_dropped.alias("n_dropped"),
            percentage(n_dropped, n_before).alias("pct_dropped"),
            expr("count_if(parse_rule = 'none')").alias("n_bad_date"),
            count_if(_any_missing(["latitude", "longitude"])).alias("n_bad_coordinate"),
            count_if(_any_missing(EVENT_TARGETS)).alias("n_bad_target"),
            expr("count_if(parse_rule = 'fallback')").alias("n_fallback"),
        )
    )


def recover_free_form_events(
    reports: DataFrame, keep: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Recover the events that are dropped only because they have a free-form date.

    As in the fallback rule, the time column is ignored. An event cannot occur after its report, which
    determines the century of a two-digit year. ``date_form`` holds the detected date format.
    """
    unparsed = with_event_time(reports.filter(_all_finite())).filter(
        "epoch_seconds IS NULL AND date_text RLIKE '[0-9]'"
    )
    recovered = _with_free_form_time(unparsed, year(utc_date("reported_at"))).filter(
        "day IS NOT NULL"
    )
    return recovered.select(*keep, "date_text", "day.date_form", *EVENT_COLUMNS)


def latest_revisions(reports: DataFrame) -> DataFrame:
    """Return the latest clean report per event code by ``reported_at``, breaking ties by the highest ``row_id``.

    Spark applies the rank limit before the shuffle, so a code with many revisions does not become a hot key.
    """
    revisions = clean_events(
        reports.filter("event_code IS NOT NULL"),
        keep=["event_code", "row_id", "reported_at"],
    )
    window = Window.partitionBy("event_code").orderBy(
        desc("reported_at"), desc("row_id")
    )
    return (
        revisions.withColumn("_age", row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def filter_newer_revisions(revisions: DataFrame, current: DataFrame) -> DataFrame:
    """Keep the revisions that are newer than their event's current one, or whose event is new."""
    is_stale = expr(
        "offered.event_code = held.event_code"
        " AND (offered.reported_at, offered.row_id) <= (held.reported_at, held.row_id)"
    )
    return revisions.alias("offered").join(current.alias("held"), is_stale, "left_anti")


def _with_free_form_time(reports: DataFrame, max_year: Column) -> DataFrame:
    """Fill a null ``epoch_seconds`` by parsing a free-form date, keeping the parse result in ``day``."""
    text = col("date_text")
    seconds = col("epoch_seconds")
    return (
        reports.select(
            "*",
            evaluate_once(when(seconds.isNull(), tokenize_date(text))).alias("words"),
        )
        .select(
            "*", evaluate_once(parse_date_tokens(col("words"), max_year)).alias("day")
        )
        .withColumn(
            "epoch_seconds",
            coalesce(seconds, col("day.midnight") + parse_time_of_day_seconds(text)),
        )
    )


def _all_finite() -> Column:
    return reduce(operator.and_, map(is_finite, EVENT_NUMERIC_COLUMNS))


def _any_missing(columns: Sequence[str]) -> Column:
    return reduce(operator.or_, map(is_missing, columns))


def _is_dropped() -> Column:
    return isnull("epoch_seconds") | _any_missing(EVENT_NUMERIC_COLUMNS)
