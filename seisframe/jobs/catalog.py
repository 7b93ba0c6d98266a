"""Load, upsert and explore an event catalog."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from seisframe.columns import EVENT_COLUMNS, EVENT_TARGETS, RECORD_KEY
from seisframe.config import Settings
from seisframe.functions.numbers import percentage
from seisframe.operators import cleaning, distributions
from seisframe.operators.maps import magnitude_grid
from seisframe.sources.catalog_csv import (
    parse_catalog_records,
    check_headers,
    read_catalog_blocks,
)
from seisframe.storage import files
from seisframe.storage.batches import KeyedTable
from seisframe.storage.tables import write_table, write_tables

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5

_CURRENT_EVENTS_SCHEMA = (
    "event_code string, row_id long, reported_at timestamp, "
    + ", ".join(f"{name} double" for name in EVENT_COLUMNS)
)


def load_catalog(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Validate and clean catalog CSV files and return the events, keyed by ``file_id`` and ``record_no``.

    Writes ``clean_events``, ``input_files`` (file names and header validation results), ``rejected_files``
    and ``drop_report``, overwriting any previous output.
    """
    blocks = read_catalog_blocks(spark, input_path)
    tables = write_tables(
        spark,
        output_dir,
        input_files=check_headers(blocks, strict=settings.strict),
        clean_events=cleaning.clean_events(
            parse_catalog_records(blocks), RECORD_KEY, settings.loose_until
        ),
    )
    input_files = tables["input_files"]
    events = tables["clean_events"]
    drop_summary = (
        input_files.agg(
            expr("count_if(NOT is_valid) AS n_rejected_files"),
            expr("coalesce(sum(n_records) FILTER (WHERE is_valid), 0) AS n_before"),
            lit(events.count()).cast("long").alias("n_kept"),
        )
        .withColumn("n_dropped", expr("n_before - n_kept"))
        .withColumn("pct_dropped", percentage(col("n_dropped"), col("n_before")))
    )
    rejected = (
        input_files.filter("NOT is_valid")
        .select("file_id", "file_name", "missing_columns")
        .orderBy("file_name")
    )
    report = write_tables(
        spark, output_dir, rejected_files=rejected, drop_report=drop_summary
    )["drop_report"].first()
    if report.n_rejected_files:
        logger.warning(
            "Rejected %d files that lack required columns", report.n_rejected_files
        )
    if report.n_dropped:
        logger.warning(
            "Dropped %d of %d records (%.2f%%)",
            report.n_dropped,
            report.n_before,
            report.pct_dropped,
        )
    return events


def write_clean_events(reports: DataFrame, output_dir: str) -> DataFrame:
    """Clean the reports and write them to ``clean_events``, overwriting any previous output."""
    return write_table(cleaning.clean_events(reports), output_dir, "clean_events")


def explore_catalog(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run ``load_catalog``, then run ``explore_events`` on the cleaned events."""
    return explore_events(
        load_catalog(spark, input_path, output_dir, settings), RECORD_KEY, output_dir
    )


def explore_events(
    events: DataFrame, key_columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Return summary statistics for a materialized table of cleaned events.

    Writes them to ``summary``, along with ``preview``, ``histograms``, ``densities`` and ``map_grid``.
    """
    return write_tables(
        events.sparkSession,
        output_dir,
        summary=lambda: distributions.describe(events, EVENT_COLUMNS),
        preview=events.orderBy(*key_columns).limit(PREVIEW_ROWS),
        histograms=lambda: distributions.histogram(events, EVENT_TARGETS),
        densities=lambda: distributions.kernel_density(events, EVENT_TARGETS),
        map_grid=magnitude_grid(events),
    )["summary"]


def current_events(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table holding the latest cleaned report per event code, maintained by ``upsert_revisions``."""
    return KeyedTable(
        spark,
        files.join(output_dir, "current_events"),
        _CURRENT_EVENTS_SCHEMA,
        ["event_code"],
    )


def upsert_revisions(reports: DataFrame, output_dir: str) -> DataFrame:
    """Upsert a batch of reports into ``current_events`` and return the updated table.

    Only reports newer than the stored ones are written, so loads are idempotent and can arrive out of order.
    """
    table = current_events(reports.sparkSession, output_dir)
    table.upsert(
        cleaning.filter_newer_revisions(
            cleaning.latest_revisions(reports), table.read()
        )
    )
    return table.read()
