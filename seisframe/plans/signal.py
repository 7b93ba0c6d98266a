"""Query plans for validating, segmenting, exploring and splitting the acoustic signal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from seisframe.columns import LABEL, SEGMENT_FEATURES, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.jobs import signal as jobs
from seisframe.jobs.daily_features import DailyFeatureCache
from seisframe.jobs.detection import catalog_bursts
from seisframe.jobs.detrended import detrended_features, sketch_signal
from seisframe.jobs.exports import export_features
from seisframe.jobs.failure_time import split_segments
from seisframe.jobs.ingest import ingest_new_files, ingest_signal, repack_store
from seisframe.operators import (
    cycles,
    distributions,
    highlights,
    precursors,
    runs,
    segments,
    splits,
)
from seisframe.operators.statistics import (
    SPIKE_STATISTICS,
    Statistic,
    custom_statistics,
    shape_aggregates,
)
from seisframe.plans.defaults import (
    SAMPLE_RATE,
    TABLE_SETTINGS,
    load_labelled_totals,
    resolve_output_dir,
    load_features,
    load_samples,
    table_waveforms,
)
from seisframe.sources.signal_csv import check_signal_files, read_signal_blocks
from seisframe.sources.tables import read_with_small_splits, read_table, table_path
from seisframe.storage import files
from seisframe.storage.scratch import materialize
from seisframe.storage.tables import write_table


def signal_file_index(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Index each raw signal sample by its position within its run and return the written table."""
    return jobs.index_signal(
        spark,
        table_path(tables_dir, "signal_files"),
        resolve_output_dir(spark, output_dir),
        settings,
    )


def signal_file_check(
    spark: SparkSession, tables_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate each raw signal file's header and amplitudes, and report the position of its first invalid sample."""
    blocks = read_signal_blocks(spark, table_path(tables_dir, "signal_files"))
    return check_signal_files(blocks, strict=strict).drop("file_name")


def signal_run_check(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Report gaps, missing values, full segments and unused samples for each run."""
    return runs.check_runs(load_samples(spark, tables_dir), settings.segment_size)


def chunk_length_check(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count the copies of each distinct chunk, validate its array lengths and quarantine mismatches."""
    return jobs.quarantine_chunks(
        read_table(spark, tables_dir, "signal_chunks"),
        resolve_output_dir(spark, output_dir),
    )


def run_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the approximate 1st, 50th and 99th amplitude percentiles for each run."""
    return runs.run_percentiles(load_samples(spark, tables_dir), (1, 50, 99))


def segment_features(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Return the seven base features and the label for each full segment."""
    return load_features(spark, tables_dir, settings)


def segment_features_full_size(
    spark: SparkSession, tables_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Compute features at the production segment size, with all runs concatenated into one contiguous signal."""
    signal = runs.concat_runs(load_samples(spark, tables_dir))
    return segments.segment_features(signal, settings.segment_size).drop("run_id")


def segment_features_by_size(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    sizes: Sequence[int] = (1_500, 15_000, 150_000),
) -> DataFrame:
    """Compute features for several segment sizes and write them partitioned by size."""
    features = segments.segment_features_by_size(load_samples(spark, tables_dir), sizes)
    return write_table(
        features,
        resolve_output_dir(spark, output_dir),
        "features",
        partition_by=["segment_size"],
    )


def segment_extra_features(
    spark: SparkSession,
    tables_dir: str,
    *,
    statistics: Mapping[str, Statistic] = SPIKE_STATISTICS,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Compute custom statistics for each full segment, defaulting to four spike and roughness metrics."""
    return custom_statistics(table_waveforms(spark, tables_dir, settings), statistics)


def segment_shape_features(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Compute the seven base features plus amplitude, spikiness, drift and clipping aggregates per full segment."""
    samples = read_with_small_splits(
        spark, lambda session: load_samples(session, tables_dir)
    )
    return segments.segment_features(
        samples, settings.segment_size, extra=shape_aggregates()
    )


def detrended_segment_features(
    spark: SparkSession,
    tables_dir: str,
    *,
    extra: Mapping[str, Column] | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Compute exact statistics per full segment after removing sensor drift; ``extra`` defaults to ``mean_abs``."""
    samples = read_with_small_splits(
        spark, lambda session: load_samples(session, tables_dir)
    )
    return detrended_features(samples, settings, extra)


def failure_quantiles_approx(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Estimate the detrended signal's median and tail quantiles per second to failure from stored segment sketches."""
    return sketch_signal(
        spark,
        table_path(tables_dir, "acoustic_samples"),
        resolve_output_dir(spark, output_dir),
        settings,
    )


def fracture_catalog_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Detect bursts above the signal baseline and write them with their size and time to failure."""
    return catalog_bursts(
        spark,
        table_path(tables_dir, "acoustic_samples"),
        resolve_output_dir(spark, output_dir),
        settings,
    )


def sample_store_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Ingest the raw signal files into a sample store in two loads and return its inventory."""
    source_path = table_path(tables_dir, "signal_files")
    return ingest_signal(
        spark, source_path, resolve_output_dir(spark, output_dir), settings, n_loads=2
    )


def store_repack_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Build a sample store in two loads, compact them into one bucketed for its size, and return the inventory."""
    source_path = table_path(tables_dir, "signal_files")
    base_dir = resolve_output_dir(spark, output_dir)
    store = ingest_new_files(
        spark, source_path, files.join(base_dir, "grown"), settings, n_loads=2
    )
    return repack_store(spark, store.path, files.join(base_dir, "repacked"), settings)


def feature_cache_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Compute features from the raw signal files; later calls with the same ``output_dir`` read the cache."""
    source_path = table_path(tables_dir, "signal_files")
    return jobs.cached_features(
        spark, source_path, resolve_output_dir(spark, output_dir), settings
    )


def feature_export_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Export the raw signal files' features to CSV and return its rows; later calls read only that CSV."""
    return export_features(
        spark,
        table_path(tables_dir, "signal_files"),
        resolve_output_dir(spark, output_dir),
        settings,
    )


def feature_cache_refresh(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Merge the signal chunks into the feature cache in daily increments and return the feature table."""
    cache = DailyFeatureCache(
        spark, resolve_output_dir(spark, output_dir), settings.segment_size
    )
    return cache.refresh(read_table(spark, tables_dir, "signal_chunks"))


def signal_exploration_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Compute summary statistics for the feature table and write them along with the plot data."""
    source_path = table_path(tables_dir, "acoustic_samples")
    return jobs.explore_signal(
        spark, source_path, resolve_output_dir(spark, output_dir), settings
    )


def top_spike_segments(
    spark: SparkSession,
    tables_dir: str,
    *,
    count: int = 100,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Return the top ``count`` segments by peak amplitude, with their time to failure."""
    return highlights.strongest_spikes(
        load_samples(spark, tables_dir), settings.segment_size, count
    )


def label_histogram(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Count segments in 40 equal-width bins of time to failure."""
    return distributions.histogram(
        _get_segment_labels(spark, tables_dir, settings), [LABEL]
    ).drop("column_name")


def label_density(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of the segments' time to failure."""
    return distributions.kernel_density(
        _get_segment_labels(spark, tables_dir, settings), [LABEL]
    ).drop("column_name")


def volatility_label_grid(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Count segments by standard deviation and seconds to failure, both floored to integers."""
    return precursors.volatility_grid(
        segments.with_std(load_labelled_totals(spark, tables_dir, settings))
    )


def feature_label_correlation(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Compute the Pearson correlation of each segment feature with time to failure."""
    features = segments.filter_labelled(load_features(spark, tables_dir, settings))
    return distributions.correlations(features, SEGMENT_FEATURES, LABEL, "n_segments")


def precursor_profile(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Compute mean volatility and tail amplitudes for each one-second bin of time to failure."""
    return precursors.profile_by_second(load_features(spark, tables_dir, settings))


def failure_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's failure-to-failure cycles with their sample range, label range and peak amplitude."""
    return cycles.failure_cycles(load_samples(spark, tables_dir))


def failure_spectrogram(
    spark: SparkSession,
    tables_dir: str,
    *,
    sample_rate: float = SAMPLE_RATE,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Compute the mean power spectrum for each one-second bin of time to failure."""
    waveforms = table_waveforms(spark, tables_dir, settings)
    return precursors.spectrum_by_second(waveforms, settings.segment_size, sample_rate)


def segment_split(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Assign each labelled segment to the train or test split using the configured seed and test fraction."""
    return split_segments(
        _get_segment_labels(spark, tables_dir, settings), settings
    ).drop(LABEL)


def segment_split_summary(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Return the segment count and the label's range and mean for each split."""
    return splits.split_summary(
        split_segments(_get_segment_labels(spark, tables_dir, settings), settings),
        [LABEL],
        "n_segments",
    )


def segment_time_split(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Split chronologically, holding out each run's last labelled segments as the test set."""
    keys = load_labelled_totals(spark, tables_dir, settings).select(*SEGMENT_KEY)
    return splits.time_ordered_split(keys, settings.test_share)


def _get_segment_labels(
    spark: SparkSession, tables_dir: str, settings: Settings
) -> DataFrame:
    return materialize(
        load_labelled_totals(spark, tables_dir, settings).select(*SEGMENT_KEY, LABEL)
    )
