"""Incremental tables with idempotent batch writes that tolerate interruptions and retries.

Each batch writes one Parquet folder named after its batch number. Readers only see committed folders,
and a retried batch reads the same preceding batches and overwrites its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, when
from pyspark.sql.types import StructType

from seisframe.session import create_local_df
from seisframe.storage import files
from seisframe.storage.tables import TableFolder


class Batch(NamedTuple):
    """A single write, identified by a contiguous zero-based sequence number and a free-form tag."""

    number: int
    tag: str = "rows"

    @property
    def folder(self) -> str:
        """The folder name, zero-padded to sort by batch number."""
        return f"{self.number:012d}-{self.tag}"


class BatchTable:
    """A table that is the union of its batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._folder = TableFolder(spark, path)

    def batches(self) -> list[Batch]:
        """List the committed batches in order."""
        committed = []
        for marker in files.glob_paths(
            self.spark, self.path, f"[0-9]*-*/{files.SUCCESS_MARKER}"
        ):
            batch_number, tag = marker.split("/")[-2].split("-", 1)
            committed.append(Batch(int(batch_number), tag))
        return committed

    def has(self, batch: Batch) -> bool:
        """Return whether a batch is committed, without listing the others."""
        return files.is_write_complete(self.spark, files.join(self.path, batch.folder))

    def next_number(self) -> int:
        """Return the batch number that follows the last committed batch."""
        return max((batch.number + 1 for batch in self.batches()), default=0)

    def write(self, df: DataFrame, batch_number: int, tag: str = "rows") -> DataFrame:
        """Write one batch and return the stored rows."""
        return self._folder.write(df, Batch(batch_number, tag).folder)

    def retire_before(self, batch_number: int) -> None:
        """Remove the batches before ``batch_number`` from the table."""
        for batch in self.batches():
            if batch.number < batch_number:
                self._folder.retire(batch.folder)

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batches = self.batches() if batches is None else batches
        if not batches:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[files.join(self.path, b.folder) for b in batches]
        )


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A batch stores only the changed rows, so its cost is independent of the table size.
    After ``max_batches`` batches, the next one writes a full snapshot. The following batch confirms that
    the snapshot will not be retried, and retires all folders older than the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        max_batches: int = 16,
    ) -> None:
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = data_schema.fieldNames()
        self.key = list(key)
        self.max_batches = max_batches
        changelog_schema = (
            data_schema.toNullable().add("_batch", "long").add("_deleted", "boolean")
        )
        self._changes = BatchTable(spark, path, changelog_schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table state just before batch ``before``."""
        batches = self._since_snapshot(
            self._changes.next_number() if before is None else before
        )
        changes = self._changes.read(batches)
        latest = self._latest(changes) if len(batches) > 1 else changes
        return latest.filter("NOT _deleted").select(*self.columns)

    def upsert(
        self,
        df: DataFrame,
        batch_number: int | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows matching ``delete_if`` delete their key."""
        batch_number = (
            self._changes.next_number() if batch_number is None else batch_number
        )
        is_deleted = lit(False) if delete_if is None else delete_if
        data_cols = [
            name if name in self.key else when(~is_deleted, col(name)).alias(name)
            for name in self.columns
        ]
        changes = df.select(
            *data_cols,
            lit(batch_number).cast("long").alias("_batch"),
            is_deleted.alias("_deleted"),
        )
        prior_batches = self._since_snapshot(batch_number)
        if prior_batches == [Batch(batch_number - 1, "snapshot")]:
            self._changes.retire_before(batch_number - 1)
        if len(prior_batches) < self.max_batches:
            self._changes.write(changes, batch_number, "changes")
        else:
            merged = self._latest(
                changes.unionByName(self._changes.read(prior_batches))
            )
            self._changes.write(merged.filter("NOT _deleted"), batch_number, "snapshot")

    def _since_snapshot(self, before: int) -> list[Batch]:
        batches = []
        for batch_number in reversed(range(before)):
            if self._changes.has(snapshot := Batch(batch_number, "snapshot")):
                return [*batches, snapshot]
            batches.append(Batch(batch_number, "changes"))
        return batches

    def _latest(self, changes: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.key).orderBy(desc("_batch"))
        return (
            changes.withColumn("_age", row_number().over(key_window))
            .filter("_age = 1")
            .drop("_age")
        )
