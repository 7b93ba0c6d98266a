"""Index, segment and explore an acoustic signal."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from seisframe.columns import CHUNK_KEY, LABEL, SEGMENT_FEATURES, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.errors import MissingInputError, NotEnoughDataError
from seisframe.jobs.catalog import PREVIEW_ROWS
from seisframe.operators import distributions, segments
from seisframe.operators.chunks import check_chunks, misaligned_chunks
from seisframe.operators.precursors import volatility_grid
from seisframe.session import create_local_df
from seisframe.sources.samples import read_features, read_samples, read_waveforms
from seisframe.storage import files
from seisframe.storage.tables import write_table, write_tables

logger = logging.getLogger(__name__)


def index_signal(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Number the samples of signal CSV files and write them as ``acoustic_samples.parquet``.

    The other signal jobs accept that table as their input and then skip the parsing.
    """
    samples = read_samples(spark, input_path, strict=settings.strict)
    return write_table(samples, output_dir, "acoustic_samples.parquet")


def cached_features(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
    *,
    allow_empty: bool = False,
) -> DataFrame:
    """Return the segment feature table from ``feature_cache``, building it from the input on a cache miss.

    The cache is keyed by segment size. A partially written or empty cache is treated as a miss.
    A signal without a full segment raises an error unless ``allow_empty`` is set.
    """
    cache_dir = files.join(output_dir, "feature_cache")
    table_name = f"segment_size={settings.segment_size}"
    cache_path = files.join(cache_dir, table_name)
    if (
        files.is_write_complete(spark, cache_path)
        and not (cached_df := spark.read.parquet(cache_path)).isEmpty()
    ):
        logger.info("Using the feature cache at %s", cache_path)
        return cached_df
    if not files.exists(spark, input_path):
        raise MissingInputError(
            f"No feature cache at '{cache_path}' and no signal input at '{input_path}'"
        )

    computed_features = read_features(
        spark, input_path, settings.segment_size, strict=settings.strict
    )
    features = write_table(computed_features, cache_dir, table_name)
    if not allow_empty:
        require_segments(features, input_path, settings)
    return features


def load_waveforms(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write and return ``waveforms``, one float32 array and label per segment; ``waveform_summary`` has their shape."""
    segment_size = settings.segment_size
    raw_waveforms = read_waveforms(
        spark, input_path, segment_size, strict=settings.strict
    )
    waveforms = write_table(segments.as_float32(raw_waveforms), output_dir, "waveforms")
    n_waveforms = require_segments(waveforms, input_path, settings)
    write_table(
        create_local_df(
            spark, [(n_waveforms, segment_size)], "n_waveforms long, length int"
        ),
        output_dir,
        "waveform_summary",
    )
    return waveforms


def explore_signal(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return summary statistics of the cached segment feature table.

    Writes them as ``summary``, with ``preview``, ``label_histogram``, ``label_density`` and ``volatility_grid``.
    """
    features = cached_features(
        spark, input_path, output_dir, settings, allow_empty=True
    )
    return write_tables(
        spark,
        output_dir,
        summary=lambda: distributions.describe(features, [*SEGMENT_FEATURES, LABEL]),
        preview=features.orderBy(*SEGMENT_KEY).limit(PREVIEW_ROWS),
        label_histogram=lambda: distributions.histogram(features, [LABEL]),
        label_density=lambda: distributions.kernel_density(features, [LABEL]),
        volatility_grid=volatility_grid(features),
    )["summary"]


def quarantine_chunks(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated misaligned chunks to ``quarantined_chunks`` and return validation results for all chunks."""
    write_table(
        misaligned_chunks(chunks).dropDuplicates(list(CHUNK_KEY)),
        output_dir,
        "quarantined_chunks",
    )
    return check_chunks(chunks)


def require_segments(
    segments_df: DataFrame, input_path: str, settings: Settings
) -> int:
    """Log and return the segment count, raising ``NotEnoughDataError`` if it is zero."""
    n_segments = segments_df.count()
    if not n_segments:
        raise NotEnoughDataError(
            f"The signal at '{input_path}' has no full segment of {settings.segment_size} samples"
        )
    logger.info(
        "Cut %d segments of %d samples from %s",
        n_segments,
        settings.segment_size,
        input_path,
    )
    return n_segments
