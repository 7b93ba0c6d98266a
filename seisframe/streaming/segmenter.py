"""Assemble segments from a stream of chunks, handling late and duplicate arrivals.

State is keyed by span rather than by run. A span holds one production-size segment or a few dozen
short ones, because each key costs Spark milliseconds of overhead. This distributes a high-volume run
across all tasks and bounds the state per key. Once a segment is complete, its samples are dropped
from state and only a marker remains, which prevents later duplicates from emitting it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from seisframe.columns import LABEL, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.operators.chunks import is_aligned, split_at_segment_boundaries
from seisframe.streaming.feeds import pre_deduplicate_chunks
from seisframe.streaming.live_job import get_pinned_setting
from seisframe.streaming.losses import REASON_TIMED_OUT, track_arrivals, sample_range
from seisframe.streaming.state import CUSTOM_STATE, read_state

_SAMPLES_PER_SPAN = 1 << 16
_STATE_SCHEMA = (
    "completed array<long>,"
    " open array<struct<segment_id: long, received: binary, amplitudes: binary, label: double, latest: long>>,"
    " latest long"
)


class _SegmentBuffer:
    """Buffer for a segment's received-position mask, amplitudes, label (NaN for null) and latest arrival time."""

    def __init__(self, size: int, serialized: Sequence | None = None) -> None:
        self.received = np.zeros(size, bool)
        self.amplitudes = np.zeros(size, np.float32)
        self.label = np.nan
        self.latest = np.iinfo(np.int64).min
        if serialized:
            mask, values, self.label, self.latest = serialized
            self.received = np.unpackbits(
                np.frombuffer(mask, np.uint8), count=size
            ).astype(bool)
            self.amplitudes[self.received] = np.frombuffer(values, np.float32)

    def add(
        self, start: int, values: np.ndarray, label: float, arrival_micros: int
    ) -> None:
        self.received[start : start + len(values)] = True
        self.amplitudes[start : start + len(values)] = values
        self.label, self.latest = np.fmax(self.label, label), max(
            self.latest, arrival_micros
        )

    def stored(self) -> tuple:
        values = self.amplitudes[self.received]
        return (
            np.packbits(self.received).tobytes(),
            values.tobytes(),
            float(self.label),
            int(self.latest),
        )


def compute_segment_features(
    chunks: DataFrame,
    settings: Settings,
    feature_fn: Callable[[np.ndarray], Sequence[float]],
    feature_names: Sequence[str],
) -> DataFrame:
    """Emit each segment once, as soon as it is full, with the features ``feature_fn`` computes from its waveform.

    The output has the ``feature_names`` columns plus the key, the label and ``last_received_at``. Features
    are computed inside the stateful operator, so waveforms never leave their task. Timed-out segments
    also produce a row, which ``filter_full_segments`` removes.
    """

    def build_output(segment: _SegmentBuffer, is_open: bool) -> tuple | None:
        if not segment.received.all():
            return None if is_open else (None,) * (len(feature_names) + 1)
        if np.isnan(segment.amplitudes).any():
            return None
        return *feature_fn(segment.amplitudes.astype(np.int16)), segment.label

    schema = ", ".join(f"{name} double" for name in (*feature_names, LABEL))
    return _emit_updated_segments(chunks, settings, build_output, schema)


def assemble_segments(chunks: DataFrame, settings: Settings) -> DataFrame:
    """Like ``compute_segment_features``, but emit the raw ``wave`` for use with built-in Spark functions."""

    def build_output(segment: _SegmentBuffer, is_open: bool) -> tuple | None:
        if not segment.received.all():
            return None if is_open else (None, None)
        return (
            None
            if np.isnan(segment.amplitudes).any()
            else (segment.amplitudes.astype(np.int16), segment.label)
        )

    return _emit_updated_segments(
        chunks, settings, build_output, f"wave array<smallint>, {LABEL} double"
    )


def filter_full_segments(segments: DataFrame) -> DataFrame:
    """Filter the output of ``compute_segment_features`` or ``assemble_segments`` to full segments."""
    return segments.where(isnull(REASON_TIMED_OUT)).drop(REASON_TIMED_OUT)


def track_segment_progress(chunks: DataFrame, settings: Settings) -> DataFrame:
    """Emit a row for each segment updated in a micro-batch; ``first_missing_idx`` is null once it is no longer open.

    A position counts as received even if its amplitude is null.
    """

    def build_output(segment: _SegmentBuffer, is_open: bool) -> tuple:
        return segment.received.sum(), segment.received.argmin() if is_open else None

    return _emit_updated_segments(
        chunks, settings, build_output, "n_received long, first_gap long"
    ).selectExpr(
        *SEGMENT_KEY,
        "n_received",
        f"segment_id * {settings.segment_size} + first_gap AS first_missing_idx",
        "last_received_at",
        REASON_TIMED_OUT,
    )


def get_piece_arrivals(chunks: DataFrame, settings: Settings) -> DataFrame | None:
    """The arrivals that a segmenter may drop, for a job's account of losses; None without a horizon."""
    if not settings.horizon:
        return None
    size = settings.segment_size
    piece_range = sample_range(
        expr(f"segment_id * {size} + start"), F.size("amplitudes")
    )
    return track_arrivals(
        split_at_segment_boundaries(chunks.where(is_aligned()), size),
        piece_range,
        col("received_at"),
    )


def saved_open_segments(
    spark: SparkSession,
    output_dir: str,
    job: str = "features",
    batch: int | None = None,
) -> DataFrame:
    """Read a job's open segments from its checkpoint alone, as ``track_segment_progress`` reports them.

    ``job`` is the name of the job's output table. ``batch`` defaults to the last committed batch.
    """
    spans = read_state(spark, output_dir, job, CUSTOM_STATE, batch)
    size = get_pinned_setting(spark, output_dir, "segment_size")
    # In the hex-encoded bitmap, the first missing position follows the leading F digits and the next digit's leading ones.
    n_leading_ones = (
        "instr(lpad(conv(substr(digits, n_full + 1, 1), 16, 2), 4, '0'), '0') - 1"
    )
    return (
        spans.select("key.run_id", inline("value.groupState.open"))
        .withColumn("digits", F.hex("received"))
        .withColumn("n_full", expr("regexp_instr(digits, '[^F]') - 1"))
        .selectExpr(
            *SEGMENT_KEY,
            f"length(amplitudes) div {np.float32().itemsize} AS n_received",
            f"segment_id * {size} + 4 * n_full + {n_leading_ones} AS first_missing_idx",
            "timestamp_micros(latest) AS last_received_at",
        )
    )


def _emit_updated_segments(
    chunks: DataFrame,
    settings: Settings,
    output_fn: Callable[[_SegmentBuffer, bool], tuple | None],
    output_schema: str,
) -> DataFrame:
    """Emit the result of ``output_fn(segment, is_open)`` for each updated segment, skipping None results.

    Segments that time out from inactivity have their samples described in the ``REASON_TIMED_OUT`` column.
    """
    size = settings.segment_size
    horizon = settings.horizon
    schema_ddl = f"run_id long, segment_id long, {output_schema}, last_received_at long, n_given_up long"
    schema = StructType.fromDDL(schema_ddl)

    def update_span_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        completed_ids, open_rows, latest_micros = state.getOption or ([], [], 0)
        open_segments = {row[0]: row[1:] for row in open_rows}
        if state.hasTimedOut:
            updated, open_segments = {
                segment_id: _SegmentBuffer(size, data)
                for segment_id, data in open_segments.items()
            }, {}
            state.remove()
        else:
            updated = _buffer_pieces(pdfs, size, open_segments, set(completed_ids))
            for segment_id, segment in updated.items():
                latest_micros = max(latest_micros, int(segment.latest))
                if segment.received.all():
                    completed_ids = [*completed_ids, segment_id]
                    open_segments.pop(segment_id, None)
                else:
                    open_segments[segment_id] = segment.stored()
            state.update(
                (
                    completed_ids,
                    [(segment_id, *data) for segment_id, data in open_segments.items()],
                    latest_micros,
                )
            )
            if horizon:
                state.setTimeoutTimestamp(
                    max(latest_micros // 1_000, state.getCurrentWatermarkMs()) + 1
                )

        rows = [
            (
                key[0],
                segment_id,
                *output,
                segment.latest,
                segment.received.sum() if state.hasTimedOut else None,
            )
            for segment_id, segment in updated.items()
            if (output := output_fn(segment, segment_id in open_segments))
        ]
        if rows:
            yield pd.DataFrame(np.array(rows, dtype=object), columns=schema.names)

    pieces = split_at_segment_boundaries(
        pre_deduplicate_chunks(chunks.where(is_aligned())), size
    ).selectExpr(
        "run_id",
        f"segment_id div {max(1, _SAMPLES_PER_SPAN // size)} AS span",
        "received_at",
        "segment_id",
        "start",
        "amplitudes",
        LABEL,
        "unix_micros(received_at) AS arrival",
    )
    timeout = (
        GroupStateTimeout.EventTimeTimeout if horizon else GroupStateTimeout.NoTimeout
    )
    timed_out_range = sample_range(col("segment_id") * size, col("n_given_up"))
    return (
        (
            pieces.withWatermark("received_at", horizon)
            if horizon
            else pieces.drop("received_at")
        )
        .groupBy("run_id", "span")
        .applyInPandasWithState(
            update_span_state, schema, _STATE_SCHEMA, "append", timeout
        )
        .withColumn("last_received_at", timestamp_micros("last_received_at"))
        .withColumn(REASON_TIMED_OUT, when(isnotnull("n_given_up"), timed_out_range))
        .drop("n_given_up")
    )


def _buffer_pieces(
    pdfs: Iterable[pd.DataFrame],
    size: int,
    open_segments: dict,
    completed_ids: set[int],
) -> dict[int, _SegmentBuffer]:
    """Add new pieces to incomplete segments, restoring or creating buffers as needed, and return the updated buffers."""
    updated = {}
    for pieces in pdfs:
        for *_, segment_id, start, values, label, arrival_micros in pieces.to_numpy():
            if segment_id not in completed_ids:
                if segment_id not in updated:
                    updated[segment_id] = _SegmentBuffer(
                        size, open_segments.get(segment_id)
                    )
                updated[segment_id].add(start, values, label, arrival_micros)
    return updated
