"""Segment a stream that arrives in ``received_at`` order, with a bounded wait for missing chunks.

A run's high-water mark (the ``front`` column) is the maximum ``first_idx`` seen so far. A chunk is dropped
as late if it starts more than ``max_lag`` samples behind the high-water mark of strictly earlier arrivals.

Spark's watermark is global rather than per run, and keying state by run would send a high-volume run to a
single task. Each batch therefore computes high-water marks from chunk headers with a distributed running
maximum, groups samples by segment only, and rewrites only the open segments of the runs in that batch.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from seisframe.columns import LABEL, SEGMENT_FEATURES, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.operators.chunks import (
    SEGMENT_STATE_SCHEMA,
    first_missing_idx,
    is_aligned,
    merge_pieces,
    split_at_segment_boundaries,
)
from seisframe.operators.ordering import with_running_max
from seisframe.operators.partitioning import broadcast_if_small
from seisframe.storage import files
from seisframe.storage.batches import KeyedTable
from seisframe.storage.compaction import CompactedTable
from seisframe.storage.scratch import briefly_staged, materialize
from seisframe.storage.segments import SegmentStore
from seisframe.streaming.feeds import get_chunk_arrivals, deduplicate_chunks
from seisframe.streaming.live_job import LiveJob, pin_segment_size, write_micro_batches

_COUNT_COLUMNS = ("n_chunks", "n_late_chunks", "n_late_samples", "n_segments")
# Chunks with the same arrival time can span batches, so also store the high-water mark before the last arrival.
_HIGH_WATER_MARK_COLUMNS = ("last_arrival", "front", "earlier_front")
_MIN_ARRIVAL_TIME = -(1 << 62)


def live_lateness(chunks: DataFrame, output_dir: str, settings: Settings) -> LiveJob:
    """Run a ``BoundedWaitSegmenter`` on a stream of chunks. The job's result is the per-run ``lateness`` metrics."""
    pin_segment_size(chunks.sparkSession, output_dir, settings.segment_size)
    segmenter = BoundedWaitSegmenter(chunks.sparkSession, output_dir, settings)
    chunks = chunks.filter(is_aligned())
    deduplicated_chunks = deduplicate_chunks(chunks, settings.horizon)
    arrivals = get_chunk_arrivals(chunks) if settings.horizon else None
    return write_micro_batches(
        deduplicated_chunks,
        output_dir,
        "segments",
        segmenter.apply,
        segmenter.lateness,
        settings,
        arrivals,
    )


class BoundedWaitSegmenter:
    """Writes each complete segment's statistics once and tracks late data per run."""

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: Settings
    ) -> None:
        self.spark = spark
        self.segment_size = settings.segment_size
        self.max_lag = settings.max_lag
        segments_table = CompactedTable(
            spark,
            files.join(output_dir, "segments"),
            SEGMENT_STATE_SCHEMA,
            (),
            settings.max_pieces,
        )
        self._segments = SegmentStore(segments_table, files.join(output_dir, "waiting"))
        run_schema = ", ".join(
            f"{name} long"
            for name in ("run_id", *_COUNT_COLUMNS, *_HIGH_WATER_MARK_COLUMNS)
        )
        self._runs = KeyedTable(
            spark, files.join(output_dir, "runs"), run_schema, ["run_id"]
        )

    def lateness(self) -> DataFrame:
        """Return per-run counts of chunks, late chunks, late samples and complete segments."""
        return self._runs.read().select("run_id", *_COUNT_COLUMNS)

    def features(self) -> DataFrame:
        """Return the statistics and label of every segment completed so far."""
        return self._segments.full.read().select(*SEGMENT_KEY, *SEGMENT_FEATURES, LABEL)

    def open_segments(self) -> DataFrame:
        """Return the incomplete segments that still have buffered samples."""
        return self._segments.unfinished.read().filter("size(pieces) > 0")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of deduplicated, aligned chunks. Reprocessing a batch is idempotent."""
        chunks = batch_df.selectExpr(
            "*", "first_idx AS chunk_idx", "unix_micros(received_at) AS arrival"
        )
        is_first_piece = (
            f"segment_id * {self.segment_size} + start = chunk_idx AS opens_chunk"
        )
        pieces = split_at_segment_boundaries(chunks, self.segment_size).selectExpr(
            "*", "size(amplitudes) AS length", is_first_piece
        )
        # Read back in the main session: AQE is disabled in the streaming session, so it cannot split a skewed join.
        with briefly_staged(pieces, self.spark) as staged_pieces:
            self._apply_pieces(staged_pieces, batch_id)

    def _apply_pieces(self, pieces: DataFrame, batch_id: int) -> None:
        high_water_marks = materialize(
            _compute_high_water_marks(pieces, self._runs.read(before=batch_id))
        )
        n_marks = high_water_marks.count()
        marks_by_arrival = broadcast_if_small(
            high_water_marks.select("run_id", "arrival", "earlier_front"), n_marks
        )
        is_late = expr(
            f"coalesce(chunk_idx < earlier_front - {self.max_lag}, false) AS late"
        )
        flagged_pieces = pieces.join(marks_by_arrival, ["run_id", "arrival"]).select(
            "*", is_late
        )

        pending_segments = self._segments.carried_into(
            batch_id, high_water_marks.select("run_id")
        )
        merged_df = merge_pieces(
            flagged_pieces.filter("NOT late"), pending_segments, self.segment_size
        )
        run_cutoffs = high_water_marks.groupBy("run_id").agg(
            (F.max("earlier_front") - self.max_lag).alias("earliest_start")
        )
        # Only a chunk starting at or before a gap can fill it. If the gap is before the cutoff, that chunk would be late.
        is_expired = (
            first_missing_idx(self.segment_size) < col("earliest_start")
        ).eqNullSafe(True)
        merged_df = merged_df.join(
            broadcast_if_small(run_cutoffs, n_marks), "run_id", "left"
        )
        completed_segments = self._segments.write(
            merged_df, batch_id, give_up=is_expired
        )
        self._runs.upsert(
            _update_run_totals(high_water_marks, flagged_pieces, completed_segments),
            batch_id,
        )


def _compute_high_water_marks(pieces: DataFrame, run_state: DataFrame) -> DataFrame:
    """Compute ``lead`` (the maximum ``first_idx``) and ``earlier_front`` for each run and arrival time in the batch.

    A run's previous state is added as two synthetic arrivals, the second of which holds its cumulative counts.
    """
    arrivals = pieces.selectExpr(
        "run_id", "arrival", "chunk_idx AS lead", "NULL AS counts"
    )
    previous_arrivals = run_state.join(
        pieces.select("run_id").distinct(), "run_id", "left_semi"
    ).selectExpr(
        "run_id",
        f"stack(2, {_MIN_ARRIVAL_TIME}L, earlier_front, NULL, last_arrival, front, ({', '.join(_COUNT_COLUMNS)}))"
        " AS (arrival, lead, counts)",
    )
    merged_arrivals = (
        arrivals.unionByName(previous_arrivals)
        .groupBy("run_id", "arrival")
        .agg(
            F.max("lead").alias("lead"),
            *[F.max(f"counts.{name}").alias(name) for name in _COUNT_COLUMNS],
        )
    )
    return with_running_max(
        merged_arrivals,
        "earlier_front",
        col("lead"),
        order=["arrival"],
        keys=["run_id"],
    )


def _update_run_totals(
    high_water_marks: DataFrame,
    flagged_pieces: DataFrame,
    completed_segments: DataFrame,
) -> DataFrame:
    """Return the updated cumulative counts and high-water marks for each run in the batch."""
    metric_dfs = [
        high_water_marks.withColumnsRenamed(
            {"arrival": "last_arrival", "lead": "front"}
        ),
        flagged_pieces.selectExpr(
            "run_id",
            "int(opens_chunk) AS n_chunks",
            "int(late AND opens_chunk) AS n_late_chunks",
            "if(late, length, 0) AS n_late_samples",
        ),
        completed_segments.selectExpr("run_id", "1 AS n_segments"),
    ]
    count_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return union_df.groupBy("run_id").agg(
        *count_exprs, *[F.max(name).alias(name) for name in _HIGH_WATER_MARK_COLUMNS]
    )
