"""Storage for segments assembled across multiple batches of chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from seisframe.columns import SEGMENT_KEY
from seisframe.operators.chunks import SEGMENT_STATE_SCHEMA
from seisframe.storage.batches import BatchTable, KeyedTable
from seisframe.storage.compaction import CompactedTable
from seisframe.storage.scratch import briefly_staged


class SegmentStore:
    """Appends complete segments and upserts incomplete ones. Each batch writes only the segments it affects."""

    def __init__(
        self, full_table: BatchTable | CompactedTable, unfinished_path: str
    ) -> None:
        self.spark = full_table.spark
        self.full = full_table
        self.unfinished = KeyedTable(
            self.spark, unfinished_path, SEGMENT_STATE_SCHEMA, SEGMENT_KEY
        )

    def carried_into(self, batch_id: int, affected_keys: DataFrame) -> DataFrame:
        """Return the segments that were incomplete before batch ``batch_id`` and match a row of ``affected_keys``."""
        return self.unfinished.read(before=batch_id).join(
            affected_keys.distinct(), affected_keys.columns, "left_semi"
        )

    def write(
        self,
        merged_df: DataFrame,
        batch_id: int,
        give_up: Column | None = None,
        **options: str,
    ) -> DataFrame:
        """Write the output of ``merge_pieces`` and return its complete segments.

        Complete segments are written last, which commits the batch. ``options`` are forwarded to that write.
        """
        is_complete = isnotnull("mean")
        with briefly_staged(merged_df, self.spark) as merged_df:
            self.unfinished.upsert(
                merged_df,
                batch_id,
                delete_if=is_complete if give_up is None else is_complete | give_up,
            )
            return self.full.write(
                merged_df.filter(is_complete).select(*self.unfinished.columns),
                batch_id,
                **options,
            )
