"""Incremental tables that use compaction to keep the number of folders bounded.

Each folder holds the rows of a range of batches and is named after that range. Compaction writes a new
folder, and readers skip any range covered by a wider committed one. The table contents are therefore the same
before, during and after compaction, even if it is interrupted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from seisframe.session import create_local_df
from seisframe.storage import files
from seisframe.storage.tables import TableFolder

_TARGET_FILE_BYTES = 128 << 20


class BatchRange(NamedTuple):
    """An inclusive range of batch numbers, from ``first`` to ``last``."""

    first: int
    last: int

    @classmethod
    def at(cls, path: str) -> BatchRange:
        """Parse the batch range from a folder path."""
        last, *_, tag = path.rsplit("/", 1)[1].split("-")
        return cls(int(last if tag == "rows" else tag), int(last))

    @property
    def folder(self) -> str:
        """The folder name for this range."""
        return f"{self.last:012d}-" + (
            "rows" if self.first == self.last else f"since-{self.first}"
        )


class CompactedTable:
    """A table of all batch rows or, with a ``key``, the latest row per key, in at most ``max_pieces`` folders.

    Compaction merges the newest ranges plus each preceding one no larger than their total, so a row is rewritten
    about once each time the table doubles. Superseded folders written by this instance are deleted. Those from
    earlier runs stay under ``_replaced`` until their owner cleans them up. In either case, consume a DataFrame
    from ``read`` before the next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        max_pieces: int = 16,
    ) -> None:
        if max_pieces < 2:
            raise ValueError(f"max_pieces must be at least 2, not {max_pieces}")
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.max_pieces = max_pieces
        data_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._schema = data_schema.add("_batch", "long") if key else data_schema
        self._folder = TableFolder(spark, path)

    def pieces(self) -> list[BatchRange]:
        """List the active batch ranges, oldest first."""
        markers = files.glob_paths(
            self.spark, self.path, f"[0-9]*-*/{files.SUCCESS_MARKER}"
        )
        committed = (BatchRange.at(marker.rsplit("/", 1)[0]) for marker in markers)
        active = []
        for batch_range in sorted(committed, key=lambda r: (r.first, -r.last)):
            if not active or batch_range.first > active[-1].last:
                active.append(batch_range)
        return active

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._rows_of(self.pieces()).drop("_batch")

    def write(self, df: DataFrame, batch_number: int) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, compact if needed, and return the stored batch.

        Only the latest batch may be retried. With a ``key``, a batch must have at most one row per key.
        """
        df = df.withColumn("_batch", lit(batch_number).cast("long")) if self.key else df
        stored = self._folder.write(df, BatchRange(batch_number, batch_number).folder)
        self.compact()
        return stored.drop("_batch")

    def compact(self) -> None:
        """Compact the table to at most ``max_pieces`` folders, and clean up after interrupted compactions."""
        ranges = self.pieces()
        if len(ranges) > self.max_pieces:
            # Exclude the latest batch, since it may still be retried.
            self._merge(_select_ranges_to_compact(ranges[:-1], self.max_pieces - 1))
            ranges = self.pieces()
        for batch_range in map(
            BatchRange.at, files.glob_paths(self.spark, self.path, "[0-9]*-*")
        ):
            if (
                ranges
                and batch_range not in ranges
                and batch_range.last < ranges[-1].last
            ):
                self._folder.retire(batch_range.folder)

    def _merge(self, ranges: list[BatchRange]) -> None:
        n_bytes = sum(
            files.size_in_bytes(self.spark, self._path_of(batch_range))
            for batch_range in ranges
        )
        merged = self._rows_of(ranges).coalesce(
            max(1, math.ceil(n_bytes / _TARGET_FILE_BYTES))
        )
        self._folder.write(merged, BatchRange(ranges[0].first, ranges[-1].last).folder)

    def _rows_of(self, ranges: list[BatchRange]) -> DataFrame:
        if not ranges:
            return create_local_df(self.spark, [], self._schema)
        df = self.spark.read.schema(self._schema).parquet(*map(self._path_of, ranges))
        if not self.key or len(ranges) == 1:
            return df
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_batch"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")

    def _path_of(self, batch_range: BatchRange) -> str:
        return files.join(self.path, batch_range.folder)


def _select_ranges_to_compact(
    ranges: list[BatchRange], max_ranges: int
) -> list[BatchRange]:
    """Select the newest ranges needed to meet ``max_ranges``, then older ones no larger than the selection so far."""
    start = max_ranges - 1
    while (
        start
        and ranges[start - 1].last - ranges[start - 1].first
        <= ranges[-1].last - ranges[start].first
    ):
        start -= 1
    return ranges[start:]
