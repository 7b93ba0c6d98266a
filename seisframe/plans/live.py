"""Streaming jobs backfilled from the stored tables in arrival order. Each query returns its job's final table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from seisframe.config import Settings
from seisframe.plans.defaults import (
    EXTENDED_SETTINGS,
    TABLE_SETTINGS,
    resolve_output_dir,
    load_stored_boosting,
    load_stored_forest,
    load_stored_network,
)
from seisframe.session import create_local_df
from seisframe.sources.tables import read_table
from seisframe.storage import files
from seisframe.streaming import bounded_wait, catalog, extended, signal, windows
from seisframe.streaming.feeds import replay_as_stream
from seisframe.streaming.live_job import LiveJob
from seisframe.streaming.segmenter import saved_open_segments

_ARRIVAL_ORDER = {
    "signal_chunks": "unix_micros(received_at)",
    "quake_catalog": "row_id",
    "catalog_files": "file_id",
    "acoustic_samples": "sample_idx",
}
_OPEN_SEGMENTS_SCHEMA = "run_id long, segment_id long, n_received long, first_missing_idx long, last_received_at timestamp"
# The monitor table is small and read often, so compact it eagerly.
_MONITOR_SETTINGS = replace(TABLE_SETTINGS, max_pieces=4)


def stream_segment_features(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Compute features for every complete segment in the chunk stream."""
    return _run_backfill(
        spark, tables_dir, output_dir, "signal_chunks", signal.live_features, settings
    )


def stream_extended_features(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = EXTENDED_SETTINGS,
) -> DataFrame:
    """Compute base features and user-defined SQL aggregates for every complete segment in the chunk stream.

    The default aggregates are mean absolute amplitude, kurtosis, interquartile range and net change.
    """
    return _run_backfill(
        spark,
        tables_dir,
        output_dir,
        "signal_chunks",
        extended.live_extended_features,
        settings,
    )


def stream_open_segments(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Return the incomplete segments in the chunk stream, each with its first missing sample index."""
    return _run_backfill(
        spark,
        tables_dir,
        output_dir,
        "signal_chunks",
        signal.live_open_segments,
        settings,
    )


def checkpoint_open_segments(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Run the feature job, then read incomplete segments from its checkpoint without a separate streaming query."""
    job_dir = resolve_output_dir(spark, output_dir)
    if read_table(spark, tables_dir, "signal_chunks").isEmpty():
        return create_local_df(spark, [], _OPEN_SEGMENTS_SCHEMA)
    stream_segment_features(spark, tables_dir, output_dir=job_dir, settings=settings)
    return saved_open_segments(spark, job_dir)


def stream_window_features(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Compute features for every complete segment, streaming all runs interleaved in sample index order."""
    return _run_backfill(
        spark,
        tables_dir,
        output_dir,
        "acoustic_samples",
        windows.live_window_features,
        settings,
    )


def live_monitor_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = _MONITOR_SETTINGS,
) -> DataFrame:
    """Compute each run's data rate and volatility over sliding windows of chunk arrival time."""
    return _run_backfill(
        spark, tables_dir, output_dir, "signal_chunks", windows.live_monitor, settings
    )


def stream_late_chunks(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Count, per run, chunks dropped for exceeding ``settings.max_lag`` and segments completed by on-time chunks."""
    return _run_backfill(
        spark,
        tables_dir,
        output_dir,
        "signal_chunks",
        bounded_wait.live_lateness,
        settings,
    )


def stream_sample_archive(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Archive the deduplicated samples from the chunk stream with their sample indices."""
    return _run_backfill(
        spark, tables_dir, output_dir, "signal_chunks", signal.live_archive, settings
    )


def stream_boosting_scores(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Score every complete segment in the chunk stream with the stored boosting model."""
    model = load_stored_boosting(spark, tables_dir)
    return _run_backfill(
        spark,
        tables_dir,
        output_dir,
        "signal_chunks",
        signal.live_boosting_scores,
        settings,
        model,
    )


def stream_network_scores(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Score every complete segment in the chunk stream with the stored network."""
    model = load_stored_network(spark, tables_dir)
    return _run_backfill(
        spark,
        tables_dir,
        output_dir,
        "signal_chunks",
        signal.live_network_scores,
        settings,
        model,
    )


def stream_error_monitor(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Compute the stored boosting model's MAE, RMSE and R2 for each run in the chunk stream."""
    model = load_stored_boosting(spark, tables_dir)
    return _run_backfill(
        spark,
        tables_dir,
        output_dir,
        "signal_chunks",
        signal.live_error_monitor,
        settings,
        model,
    )


def stream_catalog_clean(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean the catalog files as they arrive and append the valid events."""
    return _run_backfill(
        spark, tables_dir, output_dir, "catalog_files", catalog.live_clean_events
    )


def stream_drop_report(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count received and dropped reports per reporting month."""
    return _run_backfill(
        spark, tables_dir, output_dir, "quake_catalog", catalog.live_drop_report
    )


def stream_forest_scores(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score every valid report in the catalog stream with the stored forest."""
    model = load_stored_forest(spark, tables_dir)
    return _run_backfill(
        spark,
        tables_dir,
        output_dir,
        "quake_catalog",
        catalog.live_forest_scores,
        model,
    )


def _run_backfill(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None,
    table: str,
    job: Callable[..., LiveJob],
    *options,
) -> DataFrame:
    source_df = read_table(spark, tables_dir, table)
    job_dir = resolve_output_dir(spark, output_dir)
    # The checkpoint references the replay files, so they must be retained as long as the job's output tables.
    replay_dir = files.join(job_dir, "replay", job.__name__)
    return replay_as_stream(
        source_df,
        table,
        expr(_ARRIVAL_ORDER[table]),
        replay_dir,
        lambda stream: job(stream, job_dir, *options),
    )
