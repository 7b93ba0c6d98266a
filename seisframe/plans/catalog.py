"""Queries for loading, cleaning, exploring and splitting the event catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seisframe.columns import EVENT_COLUMNS, EVENT_TARGETS, REPORT_KEY
from seisframe.config import Settings
from seisframe.jobs import catalog as jobs
from seisframe.jobs.detection import decluster_catalog
from seisframe.jobs.exports import LOOSE_DATE_SETTINGS, export_catalog
from seisframe.operators import cleaning, distributions, maps, splits
from seisframe.operators.ordering import with_period
from seisframe.plans.defaults import TABLE_SETTINGS, resolve_output_dir, load_events
from seisframe.sources.catalog_csv import check_headers, read_catalog_blocks
from seisframe.sources.tables import read_table, table_path
from seisframe.storage.scratch import stage
from seisframe.storage.tables import write_table


def catalog_header_check(
    spark: SparkSession, tables_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the missing required columns and record count for each catalog file."""
    blocks = read_catalog_blocks(spark, table_path(tables_dir, "catalog_files"))
    return check_headers(blocks, strict=strict).drop("file_name")


def catalog_load_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Load clean events from all valid catalog files and write them with reports on rejected and dropped data."""
    return jobs.load_catalog(
        spark,
        table_path(tables_dir, "catalog_files"),
        resolve_output_dir(spark, output_dir),
        settings,
    )


def catalog_export_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = LOOSE_DATE_SETTINGS,
) -> DataFrame:
    """Export all usable catalog events to CSV, including those with free-form dates, and return the CSV lines."""
    return export_catalog(
        spark,
        table_path(tables_dir, "catalog_files"),
        resolve_output_dir(spark, output_dir),
        settings,
    )


def catalog_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each report's event time in epoch seconds and the rule used to parse it."""
    return cleaning.with_event_time(_read_reports(spark, tables_dir)).select(
        "row_id", "parse_rule", "epoch_seconds"
    )


def catalog_free_form_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the events that cleaning drops only because of a free-form date, with that date parsed."""
    return cleaning.recover_free_form_events(_read_reports(spark, tables_dir))


def catalog_clean(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the five modelling columns of every report with a parseable date and finite numeric values."""
    return jobs.write_clean_events(
        _read_reports(spark, tables_dir), resolve_output_dir(spark, output_dir)
    )


def catalog_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the reports dropped during cleaning, in total and by reason."""
    return cleaning.drop_report(_read_reports(spark, tables_dir))


def catalog_rejected_rows(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write rejected reports and their invalid field names to the quarantine table, and return them."""
    rejected = cleaning.rejected_reports(_read_reports(spark, tables_dir))
    return write_table(
        rejected, resolve_output_dir(spark, output_dir), "quarantined_reports"
    )


def catalog_revision_upsert(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Upsert the catalog in ``loads`` consecutive batches and return the latest clean report per event code."""
    target_dir = resolve_output_dir(spark, output_dir)
    reports = with_period(
        _read_reports(spark, tables_dir), "load", col("row_id"), loads
    )
    for load_id in range(loads):
        jobs.upsert_revisions(reports.filter(col("load") == load_id), target_dir)
    return jobs.current_events(spark, target_dir).read()


def catalog_exploration_job(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return summary statistics of the clean catalog, writing them along with the tables used for plotting."""
    target_dir = resolve_output_dir(spark, output_dir)
    return jobs.explore_events(
        jobs.write_clean_events(_read_reports(spark, tables_dir), target_dir),
        REPORT_KEY,
        target_dir,
    )


def catalog_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute magnitude and depth histograms with 40 equal-width bins each."""
    return distributions.histogram(load_events(spark, tables_dir), EVENT_TARGETS)


def catalog_densities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact Gaussian kernel density estimates of magnitude and depth."""
    return distributions.kernel_density(load_events(spark, tables_dir), EVENT_TARGETS)


def catalog_densities_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate the magnitude and depth densities from binned values, to within 1% of the peak density."""
    events = load_events(spark, tables_dir)
    return distributions.kernel_density(events, EVENT_TARGETS, exact=False).drop(
        "scaled_count"
    )


def catalog_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the quartiles of the clean catalog's columns in a single pass."""
    return distributions.approximate_percentiles(
        load_events(spark, tables_dir), EVENT_COLUMNS, (25, 50, 75)
    )


def epicentre_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the event count and magnitude statistics for each one-degree grid cell."""
    return maps.magnitude_grid(load_events(spark, tables_dir))


def epicentre_sample(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Randomly sample up to 20 events from each ten-degree grid cell."""
    return maps.sample_by_cell(
        stage(load_events(spark, tables_dir)), seed=settings.seed
    )


def aftershock_sequence_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Find each clean event's parent and mainshock, and write them with the sequences and a declustered catalog."""
    return decluster_catalog(
        spark,
        table_path(tables_dir, "quake_catalog"),
        resolve_output_dir(spark, output_dir),
        settings,
    )


def catalog_split(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Assign each event to the training or test set using the configured seed and test fraction."""
    keys = stage(load_events(spark, tables_dir).select(*REPORT_KEY))
    return splits.random_split(keys, REPORT_KEY, settings.test_share, settings.seed)


def catalog_folds(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Assign each training event to a cross-validation fold."""
    keys = stage(load_events(spark, tables_dir).select(*REPORT_KEY))
    split_keys = splits.split_with_folds(
        keys, REPORT_KEY, settings.forest.folds, settings.test_share, settings.seed
    )
    return splits.training(split_keys).drop("split")


def catalog_split_summary(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Return the event count and each target's minimum, maximum and mean for the training and test sets."""
    events = stage(load_events(spark, tables_dir).select(*REPORT_KEY, *EVENT_TARGETS))
    split_events = splits.random_split(
        events, REPORT_KEY, settings.test_share, settings.seed
    )
    return splits.split_summary(split_events, EVENT_TARGETS, "n_events")


def _read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quake_catalog")
