"""User-defined aggregates over a stream of chunks.

The streaming query only assembles segments. Each micro-batch of complete segments is then processed as a static table
of samples, so any aggregate behaves as it does in batch mode and no aggregation buffer is kept in streaming state.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from seisframe.config import Settings
from seisframe.operators.feature_definitions import parse_aggregates, parse_formulas
from seisframe.operators.segments import segment_features, explode_waveforms
from seisframe.session import create_local_df
from seisframe.streaming.live_job import (
    LiveJob,
    pin_segment_size,
    pin_setting,
    write_micro_batches,
    create_compacted_table,
)
from seisframe.streaming.segmenter import (
    assemble_segments,
    filter_full_segments,
    get_piece_arrivals,
)


def live_extended_features(
    chunks: DataFrame, output_dir: str, settings: Settings
) -> LiveJob:
    """Append each completed segment's seven statistics, ``extra_features`` and label to ``extended_features``."""
    extra_aggregates = parse_aggregates(chunks.sparkSession, settings.extra_features)
    transform_fn = partial(
        segment_features, size=settings.segment_size, extra=extra_aggregates
    )
    return append_segment_features(
        chunks, output_dir, "extended_features", settings, transform_fn
    )


def append_segment_features(
    chunks: DataFrame,
    output_dir: str,
    table_name: str,
    settings: Settings,
    transform_fn: Callable[[DataFrame], DataFrame],
) -> LiveJob:
    """Apply ``transform_fn`` to the samples of each batch's newly completed segments and append to ``table_name``."""

    def compute_features(segments: DataFrame) -> DataFrame:
        return transform_fn(
            explode_waveforms(filter_full_segments(segments), settings.segment_size)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(compute_features(batch_df), batch_id)

    pin_feature_settings(chunks, output_dir, table_name, settings)
    segment_stream = assemble_segments(chunks, settings)
    table = create_compacted_table(
        compute_features(
            create_local_df(chunks.sparkSession, [], segment_stream.schema)
        ),
        output_dir,
        table_name,
        settings,
    )
    return write_micro_batches(
        segment_stream,
        output_dir,
        table_name,
        write_batch,
        table.read,
        settings,
        get_piece_arrivals(chunks, settings),
    )


def pin_feature_settings(
    chunks: DataFrame, output_dir: str, table_name: str, settings: Settings
) -> None:
    """Record the segment size and feature definitions that determine a table's columns, and raise if they changed."""
    checksum = zlib.crc32(repr(parse_formulas(settings.extra_features)).encode())
    pin_segment_size(chunks.sparkSession, output_dir, settings.segment_size)
    pin_setting(
        chunks.sparkSession,
        output_dir,
        f"extra_features_of_{table_name}",
        f"{checksum:08x}",
    )
