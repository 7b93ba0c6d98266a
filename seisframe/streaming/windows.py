"""Streaming jobs using Spark's built-in event-time windows, whose state is evicted as the watermark advances.

Both run in update mode, so a window's result is written in the micro-batch that delivers its rows, and the final
windows are not delayed when the stream goes idle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    lit,
    timestamp_micros,
    try_divide,
    window,
)

from seisframe.columns import AMPLITUDE, CHUNK_KEY
from seisframe.config import Settings
from seisframe.functions.numbers import population_std, snap_to_zero
from seisframe.operators.chunks import is_aligned
from seisframe.operators.segments import segment_features, with_wave_totals
from seisframe.streaming.feeds import get_chunk_arrivals, deduplicate_chunks
from seisframe.streaming.live_job import (
    LiveJob,
    pin_segment_size,
    pin_setting,
    write_micro_batches,
    create_compacted_table,
)
from seisframe.streaming.losses import track_arrivals, sample_range
from seisframe.streaming.state import AGGREGATION, read_state

# Columns the monitor sums per window. The aggregation state stores them in this order, followed by the peak.
_SUM_COLUMNS = ("n_chunks", "n_samples", "n_amplitudes", "total", "squares")


def live_window_features(
    samples: DataFrame, output_dir: str, settings: Settings
) -> LiveJob:
    """Append each full segment's statistics to ``window_features`` from a stream of indexed samples, without Python UDFs.

    Intended for a single recording or for synchronized sensors, where the sample index is an event time
    shared by all runs. Segments are tumbling windows over that time. A window that ends more than ``max_lag``
    samples behind the leading run is evicted, and its late samples are recorded in ``dropped``.
    The input must not contain duplicate samples.
    """
    spark = samples.sparkSession
    size = settings.segment_size
    pin_segment_size(spark, output_dir, size)
    # Treat the sample index as microseconds. Watermarks have millisecond precision, which can only delay eviction.
    watermark_delay = f"{math.ceil(settings.max_lag / 1_000)} milliseconds"
    watermarked = samples.withColumn(
        "clock", timestamp_micros("sample_idx")
    ).withWatermark("clock", watermark_delay)
    features = segment_features(
        watermarked, size, within=[window("clock", f"{size} microseconds")]
    )

    segment_start = expr(f"sample_idx - sample_idx % {size}")
    arrivals = track_arrivals(
        samples,
        sample_range(segment_start, lit(1)),
        timestamp_micros(segment_start + size),
    )
    table = create_compacted_table(features, output_dir, "window_features", settings)
    return write_micro_batches(
        features,
        output_dir,
        "window_features",
        table.write,
        table.read,
        settings,
        arrivals,
        "update",
    )


def live_monitor(chunks: DataFrame, output_dir: str, settings: Settings) -> LiveJob:
    """Upsert each run's data rate and volatility into ``windows``, using sliding windows over ``received_at``.

    Chunks are deduplicated and assigned whole to windows by arrival time. Chunks that are empty or have mismatched
    array lengths are ignored. Each chunk is pre-aggregated before the shuffle. Windows and chunks are evicted from
    state after the watermark delay (the monitor's ``patience``), and late chunks are recorded in ``dropped``.
    """
    spark = chunks.sparkSession
    options = settings.monitor
    window_micros, slide_micros = (
        round(1e6 * seconds)
        for seconds in (options.window_seconds, options.step_seconds)
    )
    pin_setting(
        spark, output_dir, "window_micros", f"{window_micros}-every-{slide_micros}"
    )
    valid_chunks = chunks.filter(is_aligned() & (F.size(AMPLITUDE) > 0))
    window_sums = (
        deduplicate_chunks(_compute_chunk_sums(valid_chunks), options.patience)
        .groupBy(
            "run_id",
            window(
                "received_at",
                f"{window_micros} microseconds",
                f"{slide_micros} microseconds",
            ),
        )
        .agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            F.max("peak").alias("peak"),
        )
    )
    windows = window_sums.select(_window_report_columns())
    arrivals = get_chunk_arrivals(valid_chunks)
    table = create_compacted_table(
        windows, output_dir, "windows", settings, "run_id", "window_start"
    )
    return write_micro_batches(
        windows,
        output_dir,
        "windows",
        table.write,
        table.read,
        settings,
        arrivals,
        "update",
    )


def saved_open_windows(
    spark: SparkSession, output_dir: str, batch: int | None = None
) -> DataFrame:
    """Read the monitor's open windows from its checkpoint alone, as of ``batch`` (default: the last committed batch)."""
    state = read_state(spark, output_dir, "windows", AGGREGATION, batch)
    value_struct = col("value").cast(
        f"struct<{', '.join(f'{name}: long' for name in _SUM_COLUMNS)}, peak: int>"
    )
    return (
        state.withColumn("value", value_struct)
        .select("key.*", "value.*")
        .select(_window_report_columns())
    )


def _compute_chunk_sums(chunks: DataFrame) -> DataFrame:
    return with_wave_totals(
        chunks.withColumn("wave", array_compact(AMPLITUDE))
    ).selectExpr(
        *CHUNK_KEY,
        "received_at",
        "1 AS n_chunks",
        f"size({AMPLITUDE}) AS n_samples",
        "size(wave) AS n_amplitudes",
        "total",
        "squares",
        "greatest(int(array_max(wave)), -int(array_min(wave))) AS peak",
    )


def _window_report_columns() -> list[Column]:
    n_amplitudes = col("n_amplitudes")
    total = col("total")
    return [
        col("run_id"),
        col("window.start").alias("window_start"),
        col("n_chunks"),
        col("n_samples"),
        n_amplitudes,
        snap_to_zero(try_divide(total, n_amplitudes)).alias("mean"),
        population_std(n_amplitudes, total, col("squares")).alias("std"),
        col("peak"),
    ]
