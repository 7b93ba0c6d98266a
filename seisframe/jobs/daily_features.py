"""Incrementally update a segment feature table from daily loads of signal chunks."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from seisframe.columns import CHUNK_KEY, LABEL, SEGMENT_FEATURES, SEGMENT_KEY
from seisframe.functions.dates import utc_date
from seisframe.operators.chunks import (
    SEGMENT_STATE_SCHEMA,
    is_aligned,
    merge_pieces,
    split_at_segment_boundaries,
)
from seisframe.operators.partitioning import broadcast_if_small
from seisframe.storage import files
from seisframe.storage.batches import Batch, BatchTable
from seisframe.storage.scratch import briefly_staged
from seisframe.storage.segments import SegmentStore


class DailyFeatureCache:
    """Incremental segment feature cache that loads new chunks in batches by UTC date of ``received_at``.

    Loaded chunk keys are tracked, so each chunk is processed exactly once, even if it arrives late for
    a day that is already loaded. Each load is atomic and reads only its own chunks and the incomplete
    segments they overlap.
    """

    def __init__(self, spark: SparkSession, output_dir: str, segment_size: int) -> None:
        self.spark = spark
        self.segment_size = segment_size
        features_path, unfinished_path, loaded_chunks_path = (
            files.join(output_dir, table, f"segments_of_{segment_size}")
            for table in ("daily_features", "unfinished_segments", "loaded_chunks")
        )
        self._segments = SegmentStore(
            BatchTable(spark, features_path, SEGMENT_STATE_SCHEMA), unfinished_path
        )
        self._loaded = BatchTable(
            spark, loaded_chunks_path, "run_id long, first_idx long"
        )

    def features(self) -> DataFrame:
        """Return features for all complete segments; ``completed_on`` is the date their last chunk arrived."""
        completed_on = utc_date("received_at").alias("completed_on")
        return self._segments.full.read().select(
            *SEGMENT_KEY, *SEGMENT_FEATURES, LABEL, completed_on
        )

    def loaded_days(self) -> set[date]:
        """Return the dates that have a committed batch."""
        return {
            date.fromisoformat(batch.tag) for batch in self._segments.full.batches()
        }

    def refresh(self, chunks: DataFrame, before: date | None = None) -> DataFrame:
        """Load new chunks in date order, up to but excluding ``before``, and return the features.

        ``chunks`` is scanned twice regardless of the number of days: once for keys and once for new samples.
        """
        if before is not None:
            chunks = chunks.filter(col("received_at") < _utc_midnight(before))
        with briefly_staged(
            self._new_keys(chunks), self.spark, partition_by=["day"]
        ) as keys:
            counts_by_day = dict(keys.groupBy("day").count().collect())
            if counts_by_day:
                recent_chunks = chunks.filter(
                    is_aligned()
                    & (col("received_at") >= _utc_midnight(min(counts_by_day)))
                )
                new_chunks = recent_chunks.join(
                    broadcast_if_small(keys, sum(counts_by_day.values())),
                    [*CHUNK_KEY, "received_at"],
                )
                with briefly_staged(
                    split_at_segment_boundaries(new_chunks, self.segment_size),
                    self.spark,
                    partition_by=["day"],
                ) as pieces:
                    for day in sorted(counts_by_day):
                        self._load(
                            keys.filter(col("day") == day),
                            pieces.filter(col("day") == day),
                            day,
                        )
        return self.features()

    def _new_keys(self, chunks: DataFrame) -> DataFrame:
        loaded_keys = self._loaded.read(
            [Batch(batch.number) for batch in self._segments.full.batches()]
        )
        incoming_keys = chunks.groupBy(*CHUNK_KEY).agg(
            F.min("received_at").alias("received_at")
        )
        return incoming_keys.join(loaded_keys, list(CHUNK_KEY), "left_anti").withColumn(
            "day", utc_date("received_at")
        )

    def _load(self, keys: DataFrame, pieces: DataFrame, day: date) -> None:
        batch_id = self._segments.full.next_number()
        self._loaded.write(keys.select(*CHUNK_KEY), batch_id)
        previous_state = self._segments.carried_into(
            batch_id, pieces.select(*SEGMENT_KEY)
        )
        self._segments.write(
            merge_pieces(pieces, previous_state, self.segment_size),
            batch_id,
            tag=day.isoformat(),
        )


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)
