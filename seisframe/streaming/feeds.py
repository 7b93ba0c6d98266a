"""Streaming file sources that monitor folders for new files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf, coalesce, col, lit
from pyspark.sql.streaming import DataStreamReader

from seisframe.columns import AMPLITUDE, CHUNK_KEY
from seisframe.operators.ordering import with_period
from seisframe.sources.tables import SCHEMAS
from seisframe.sources.text_blocks import CSV_GLOB, with_file_identity
from seisframe.storage import files
from seisframe.storage.tables import write_table
from seisframe.streaming.live_job import LiveJob
from seisframe.streaming.losses import track_arrivals, sample_range

logger = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_CSV_FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files using the declared schema of ``table_name``."""
    files.require_exists(spark, input_dir, f"{table_name} feed")
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(str(input_dir))
    )


def read_csv_file_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``file_id`` and ``file_name`` of incoming CSV files without reading their contents.

    Each batch's file names are collected to the driver to plan its scan, so the batch size is always capped.
    """
    files.require_exists(spark, input_dir, "CSV feed")
    reader = (
        _create_stream_reader(spark, files_per_batch or _CSV_FILES_PER_BATCH)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    file_stream = reader.load(str(input_dir), pathGlobFilter=CSV_GLOB)
    return with_file_identity(
        file_stream.selectExpr("_metadata.file_path AS path"), input_dir
    )


def replay_as_stream(
    df: DataFrame,
    table_name: str,
    arrival_order: Column,
    replay_dir: str,
    create_job: Callable[[DataFrame], LiveJob],
    n_deliveries: int = 3,
) -> DataFrame:
    """Backfill a streaming job from a stored table and return its result.

    Rows are copied to ``replay_dir`` and fed to the job unchanged, in ``n_deliveries`` increments ordered by the
    integer ``arrival_order``. The job stops after each one and resumes from its checkpoint, like a scheduled
    job. Calling this again with the same ``replay_dir`` resumes the existing replay without rereading ``df``.
    """
    spark = df.sparkSession
    feed_dir = files.join(replay_dir, "feed")
    files.make_folder(spark, feed_dir)
    if files.is_write_complete(spark, files.join(replay_dir, "pending")):
        logger.warning(
            "Resuming the replay in %s; use a new output folder to replay changed tables",
            replay_dir,
        )
    else:
        write_table(
            with_period(df, "delivery", arrival_order, n_deliveries),
            replay_dir,
            "pending",
            partition_by=["delivery"],
        )
    job = create_job(read_parquet_stream(spark, feed_dir, table_name))
    for delivery_id in range(n_deliveries):
        partition_dir = files.join(replay_dir, "pending", f"delivery={delivery_id}")
        if files.exists(spark, partition_dir):
            files.move(
                spark, partition_dir, files.join(feed_dir, f"delivery-{delivery_id}")
            )
        job.catch_up()
    return job.result()


def pre_deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Drop duplicate chunks already seen in the current or previous Arrow batch of the same partition.

    Stateful operators do no map-side combine before their shuffle. Without this step, a producer that
    keeps resending one chunk would send every duplicate to a single task. Duplicates that are further
    apart are too few to cause skew and are left to stateful deduplication.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(
        key_batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        previous_keys = np.empty((2, 0), np.int64)
        for run_ids, start_indices in key_batches:
            keys = np.hstack(
                [previous_keys, [run_ids.to_numpy(), start_indices.to_numpy()]]
            )
            sort_order = np.lexsort(keys)
            is_first = np.ones(keys.shape[1], bool)
            is_first[sort_order[1:]] = np.diff(keys[:, sort_order]).any(axis=0)
            yield pa.array(is_first[previous_keys.shape[1] :])
            previous_keys = keys[:, previous_keys.shape[1] :]

    return chunks.filter(is_first_occurrence.asNondeterministic()(*CHUNK_KEY))


def deduplicate_chunks(
    chunks: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Deduplicate a stream of chunks.

    By default, every chunk key stays in state indefinitely. A ``watermark_delay`` such as '30 days'
    bounds the state for feeds that never deliver a chunk that long after its ``received_at``.
    """
    prefiltered_chunks = pre_deduplicate_chunks(chunks)
    if watermark_delay is None:
        return prefiltered_chunks.dropDuplicates(list(CHUNK_KEY))
    return prefiltered_chunks.withWatermark(
        "received_at", watermark_delay
    ).dropDuplicates([*CHUNK_KEY, "received_at"])


def get_chunk_arrivals(chunks: DataFrame) -> DataFrame:
    """Return the arrival records used to log chunks that ``deduplicate_chunks`` drops as late under a watermark."""
    samples = sample_range(col("first_idx"), coalesce(array_size(AMPLITUDE), lit(0)))
    return track_arrivals(chunks, samples, col("received_at"))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
