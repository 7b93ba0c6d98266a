"""A runnable streaming job and helpers for common sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seisframe.config import Settings
from seisframe.errors import StorageError
from seisframe.storage import files
from seisframe.storage.batches import KeyedTable
from seisframe.storage.compaction import CompactedTable
from seisframe.storage.scratch import scratch_scope
from seisframe.streaming.losses import DroppedRowsLog, BatchWriter


@dataclass(frozen=True)
class LiveJob:
    """A configured stream writer, a function that reads its current output, and an optional log of dropped rows."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    losses: DroppedRowsLog | None = None

    def catch_up(self) -> None:
        """Process all input available since the last checkpoint, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()

    def follow(self, interval: str = "10 seconds") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger of ``interval``."""
        return self.writer.trigger(processingTime=interval).start()


def checkpoint_path(output_dir: str, table_name: str) -> str:
    """Return the checkpoint location of the job that writes ``table_name``."""
    return files.join(output_dir, "checkpoints", table_name)


def create_checkpointed_writer(
    df: DataFrame, output_dir: str, table_name: str
) -> DataStreamWriter:
    """Create a stream writer with its checkpoint location under ``output_dir``."""
    return df.writeStream.option(
        "checkpointLocation", checkpoint_path(output_dir, table_name)
    )


def pin_segment_size(spark: SparkSession, output_dir: str, size: int) -> None:
    """Record the segment size used by the state in ``output_dir``, and raise if it has changed."""
    pin_setting(spark, output_dir, "segment_size", str(size))


def pin_setting(spark: SparkSession, output_dir: str, name: str, value: str) -> None:
    """Record a setting that the state in ``output_dir`` depends on, and raise ``StorageError`` if it has changed."""
    if (pinned_value := get_pinned_setting(spark, output_dir, name)) not in (
        None,
        value,
    ):
        raise StorageError(
            f"The jobs in '{output_dir}' were started with {name}={pinned_value}, not {value}"
        )
    files.make_folder(spark, files.join(output_dir, "checkpoints", f"{name}={value}"))


def get_pinned_setting(spark: SparkSession, output_dir: str, name: str) -> str | None:
    """Return the value recorded by ``pin_setting``, if any."""
    markers = files.glob_paths(spark, output_dir, f"checkpoints/{name}=*")
    return markers[0].rsplit("=", 1)[1] if markers else None


def create_compacted_table(
    df: DataFrame,
    output_dir: str,
    table_name: str,
    settings: Settings,
    *key_columns: str,
) -> CompactedTable:
    """Create an auto-compacting table for micro-batches with the schema of ``df``."""
    return CompactedTable(
        df.sparkSession,
        files.join(output_dir, table_name),
        df.schema,
        key_columns,
        settings.max_pieces,
    )


def write_micro_batches(
    df: DataFrame,
    output_dir: str,
    table_name: str,
    write_batch: BatchWriter,
    read_result: Callable[[], DataFrame],
    settings: Settings,
    arrivals: DataFrame | None = None,
    output_mode: str = "append",
) -> LiveJob:
    """Create a job that calls ``write_batch`` on each micro-batch and then cleans up its scratch data.

    Jobs that can drop late rows pass ``arrivals`` from ``track_arrivals`` to log them in ``dropped/<table_name>``.
    """
    dropped_rows_log = None
    if arrivals is not None:
        dropped_rows_log = DroppedRowsLog(
            df.sparkSession,
            output_dir,
            table_name,
            checkpoint_path(output_dir, table_name),
            settings.max_pieces,
        )
        df, write_batch = df.unionByName(
            arrivals, allowMissingColumns=True
        ), dropped_rows_log.around(write_batch)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    return LiveJob(
        create_checkpointed_writer(df, output_dir, table_name)
        .outputMode(output_mode)
        .foreachBatch(process_batch),
        read_result,
        dropped_rows_log,
    )


def append_to_table(df: DataFrame, output_dir: str, table_name: str) -> LiveJob:
    """Append each row exactly once to the Parquet table ``table_name``."""
    path = files.join(output_dir, table_name)
    writer = (
        create_checkpointed_writer(df, output_dir, table_name)
        .format("parquet")
        .option("path", path)
    )
    return LiveJob(writer, lambda: df.sparkSession.read.schema(df.schema).parquet(path))


def upsert_into_table(
    df: DataFrame, output_dir: str, table_name: str, key_columns: Sequence[str]
) -> LiveJob:
    """Upsert a streaming aggregation into ``table_name``, keeping the latest row per key."""
    table = KeyedTable(
        df.sparkSession, files.join(output_dir, table_name), df.schema, key_columns
    )
    return LiveJob(
        create_checkpointed_writer(df, output_dir, table_name)
        .outputMode("update")
        .foreachBatch(table.upsert),
        table.read,
    )
