"""Query plans for segmenting, scaling, pooling and convolving waveforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seisframe.columns import LABEL, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.functions.waves import max_pool, standardize
from seisframe.jobs.failure_time import split_segments
from seisframe.jobs.signal import load_waveforms
from seisframe.models.network import first_layer_responses
from seisframe.operators import highlights, runs, segments
from seisframe.operators.scaling import fit_scaler
from seisframe.operators.splits import training
from seisframe.plans.defaults import (
    TABLE_SETTINGS,
    load_labelled_totals,
    resolve_output_dir,
    load_stored_network,
    load_samples,
    table_waveforms,
)
from seisframe.sources.tables import table_path
from seisframe.storage.scratch import materialize
from seisframe.storage.tables import write_table


def waveform_load_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Write and return one ordered waveform and label per full segment of the raw signal files."""
    return load_waveforms(
        spark,
        table_path(tables_dir, "signal_files"),
        resolve_output_dir(spark, output_dir),
        settings,
    )


def segment_waveforms_full_size(
    spark: SparkSession, tables_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Build waveforms at the production segment size, with all runs concatenated into one contiguous signal."""
    signal = runs.concat_runs(load_samples(spark, tables_dir))
    return segments.as_float32(
        segments.segment_waveforms(signal, settings.segment_size)
    ).drop("run_id")


def example_waveforms(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Return the first and sixth full segments, exploded to one row per sample."""
    samples = load_samples(spark, tables_dir)
    size = settings.segment_size
    keys = highlights.example_keys(segments.segment_totals(samples, size))
    return highlights.explode_selected_waveforms(
        segments.segment_waveforms(
            highlights.filter_samples_by_segment(samples, size, keys), size
        ),
        keys,
    )


def waveform_scaler(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Compute the amplitude mean and standard deviation on the training split and save them for inference."""
    split_df = split_segments(
        materialize(load_labelled_totals(spark, tables_dir, settings)), settings
    )
    return write_table(
        fit_scaler(training(split_df)), resolve_output_dir(spark, output_dir), "scaler"
    )


def waveforms_normalized(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Standardise all labelled waveforms using training statistics and write them alongside the scaler."""
    base_dir = resolve_output_dir(spark, output_dir)
    split_df = split_segments(
        materialize(
            segments.filter_labelled(table_waveforms(spark, tables_dir, settings))
        ),
        settings,
    )
    scaler = write_table(fit_scaler(training(split_df)), base_dir, "scaler").first()
    scaled_wave = standardize(col("wave"), scaler.mean, scaler.std).alias("wave")
    scaled_df = split_df.select(
        *SEGMENT_KEY, "split", scaled_wave, col(LABEL).cast("float")
    )
    return write_table(scaled_df, base_dir, "scaled_waveforms")


def waveform_max_pool(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Downsample each full segment by max pooling with the network's first pool size (10 by default)."""
    pooled = max_pool(col("wave"), settings.network.pools[0]).cast("array<float>")
    return table_waveforms(spark, tables_dir, settings).select(
        *SEGMENT_KEY, pooled.alias("pooled")
    )


def waveform_convolution(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Compute the saved network's first-layer activations for each filter and full segment."""
    return first_layer_responses(
        table_waveforms(spark, tables_dir, settings),
        load_stored_network(spark, tables_dir),
    )
