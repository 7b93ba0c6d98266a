"""Incrementally ingest raw signal files into a sample store."""

from __future__ import annotations

import logging
import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lpad, regexp_replace, struct

from seisframe.config import Settings
from seisframe.errors import InvalidFileError, MissingInputError
from seisframe.operators.chunks import explode_chunks
from seisframe.operators.ordering import with_period, with_running_total
from seisframe.operators.partitioning import broadcast_if_small
from seisframe.operators.segments import as_float32
from seisframe.sources.signal_csv import (
    check_signal_files,
    read_file_table,
    read_signal_blocks,
    signal_chunks,
)
from seisframe.sources.signal_scan import list_signal_folder, scan_listed_files
from seisframe.sources.text_blocks import (
    split_into_blocks,
    is_parquet_table,
    natural_sort_key,
)
from seisframe.storage import files
from seisframe.storage.sample_store import SampleStore
from seisframe.storage.scratch import scratch_scope, stage, stage_and_count
from seisframe.storage.tables import write_tables

logger = logging.getLogger(__name__)

# Each bucket is sorted by one task, using about 70 bytes per sample; a compressed sample can be as small as 2 bytes.
_SAMPLES_PER_BUCKET = 4_000_000
_INPUT_BYTES_PER_BUCKET = 2 * _SAMPLES_PER_BUCKET
_STORED_BYTES_PER_BUCKET = 512 << 20
_LEAST_BUCKETS, _MOST_BUCKETS = 16, 100_000


def ingest_signal(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
    *,
    n_loads: int = 1,
) -> DataFrame:
    """Ingest new signal CSV files into the sample store at ``output_dir`` and return its inventory.

    Also writes ``features`` and ``waveforms`` from the store. The other signal jobs accept the store as their input.
    """
    store = ingest_new_files(spark, input_path, output_dir, settings, n_loads=n_loads)
    write_tables(
        spark,
        output_dir,
        features=store.features(),
        waveforms=as_float32(store.waveforms()),
    )
    return store.inventory()


def ingest_new_files(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    settings: Settings = Settings(),
    *,
    n_loads: int = 1,
) -> SampleStore:
    """Ingest files not yet in the store in up to ``n_loads`` loads; an interruption loses at most one load.

    New files continue their run's sample index, and so extend its last partial segment. Previously loaded files
    are skipped, even if they have since been compressed, and may be removed from the input. A new file that
    sorts before a loaded file of the same run raises an error, as it would shift the stored indices. For
    directory input, each run's files are numbered from 0 in load order.
    """
    files.require_exists(spark, input_path, "signal input")
    n_buckets = settings.store_buckets or _clamp_bucket_count(
        files.size_in_bytes(spark, input_path) / _INPUT_BYTES_PER_BUCKET
    )
    store = SampleStore.find_or_create(
        spark, store_path, settings.segment_size, n_buckets
    )
    with scratch_scope():
        if settings.strict:
            check_signal_files(read_signal_blocks(spark, input_path), strict=True)
        new_files = with_period(
            _stage_new_files(store, input_path), "load", col("file_no"), n_loads
        )
        for load_idx in range(n_loads):
            with scratch_scope():
                _load(store, input_path, new_files.filter(col("load") == load_idx))
    if _estimate_bucket_count(store) > 4 * store.n_buckets:
        logger.warning(
            "The store at %s has outgrown its %d buckets; run repack-store",
            store.path,
            store.n_buckets,
        )
    return store


def repack_store(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compact and rebucket a sample store into a single-load copy, and return the copy's inventory.

    The bucket count determines parallelism, and every load adds a file to each bucket. Repack a store that has grown
    severalfold or has many loads, then point the other jobs at the copy. ``store_buckets`` overrides the bucket count.
    """
    if not (store := SampleStore.find(spark, input_path)):
        raise MissingInputError(f"No sample store at '{input_path}'")
    n_buckets = settings.store_buckets or _clamp_bucket_count(
        _estimate_bucket_count(store)
    )
    return store.repacked(output_dir, n_buckets).inventory()


def _clamp_bucket_count(estimated_buckets: float) -> int:
    return min(max(_LEAST_BUCKETS, math.ceil(estimated_buckets)), _MOST_BUCKETS)


def _estimate_bucket_count(store: SampleStore) -> float:
    """Estimate the buckets a store needs from its sample count or size on disk, whichever requires more."""
    n_samples = store.loaded_files().agg(F.sum("n_samples")).first()[0] or 0
    return max(
        n_samples / _SAMPLES_PER_BUCKET,
        store.size_in_bytes() / _STORED_BYTES_PER_BUCKET,
    )


def _stage_new_files(store: SampleStore, input_path: str) -> DataFrame:
    """Stage the list of input files not yet in the store, each with the ``file_no`` it will be stored under."""
    loaded_files = store.loaded_files()
    key_cols = ["run_id", "sort_key"]
    last_loaded = loaded_files.groupBy("run_id").agg(
        F.max(struct("sort_key", "file_no", "file_name")).alias("last")
    )
    input_files = _list_input_files(store.spark, input_path).dropDuplicates(key_cols)
    new_files = stage(
        input_files.join(loaded_files, key_cols, "anti").join(
            last_loaded, "run_id", "left"
        )
    )
    if (
        out_of_order := new_files.filter("sort_key < last.sort_key")
        .orderBy("file_name")
        .first()
    ):
        raise InvalidFileError(
            f"Signal file '{out_of_order.file_name}' belongs before the loaded '{out_of_order.last.file_name}'"
        )
    if is_parquet_table(input_path):
        return new_files.drop("last")
    ranked_files = with_running_total(
        new_files, "n_before", lit(1), order=["sort_key"], keys=["run_id"]
    )
    numbered_files = ranked_files.withColumn(
        "file_no", expr("coalesce(last.file_no + 1, 0) + n_before")
    )
    return stage(numbered_files.drop("last", "n_before"))


def _list_input_files(spark: SparkSession, input_path: str) -> DataFrame:
    if is_parquet_table(input_path):
        # Flip the sign bit so that the hex strings sort in numeric order.
        sort_key = lpad(F.hex(col("file_no").bitwiseXOR(-(2**63))), 16, "0")
        return (
            read_file_table(spark, input_path)
            .drop("content")
            .withColumn("sort_key", sort_key)
        )
    uncompressed_name = regexp_replace("file_name", r"\.(gz|bz2)\z", "")
    input_files = list_signal_folder(spark, input_path).withColumn(
        "sort_key", uncompressed_name
    )
    return input_files.withColumn("sort_key", natural_sort_key("sort_key"))


def _load(store: SampleStore, input_path: str, files_to_load: DataFrame) -> None:
    run_offsets = (
        store.loaded_files()
        .groupBy("run_id")
        .agg(F.sum("n_samples").alias("run_start"))
    )
    files_to_load, n_files = stage_and_count(
        files_to_load.join(run_offsets, "run_id", "left").fillna(0, "run_start")
    )
    if n_files:
        samples, sample_counts = _read_samples(input_path, files_to_load, n_files)
        store.add(files_to_load, samples, sample_counts)
        logger.info("Added %d files to the sample store at %s", n_files, store.path)


def _read_samples(
    input_path: str, files_to_load: DataFrame, n_files: int
) -> tuple[DataFrame, DataFrame]:
    """Return the samples in the given files and the sample count per file."""
    if not is_parquet_table(input_path):
        # Spark needs a list of paths to plan the scan, so collect only this load's file URIs to the driver.
        paths = [
            files.escape_glob(unquote(row.uri))
            for row in files_to_load.select("uri").collect()
        ]
        return scan_listed_files(
            input_path, paths, files_to_load, keep=["file_no"], return_counts=True
        )
    run_offsets = broadcast_if_small(
        files_to_load.select("file_id", "run_start"), n_files
    )
    blocks = split_into_blocks(
        read_file_table(files_to_load.sparkSession, input_path).join(
            run_offsets, "file_id"
        )
    )
    chunks, sample_counts = signal_chunks(
        blocks, keep=["file_no", "run_start"], return_counts=True
    )
    return (
        explode_chunks(
            chunks.withColumn("first_idx", expr("run_start + first_idx")),
            keep=["file_no"],
        ),
        sample_counts,
    )
