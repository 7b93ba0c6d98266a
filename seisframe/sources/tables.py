"""Table schemas and readers. Table ``name`` is stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seisframe.session import bind_to_session, clone_session
from seisframe.storage import files

SCHEMAS = {
    "acoustic_samples": "run_id long, sample_idx long, acoustic_data smallint, time_to_failure double",
    "signal_files": "file_id long, run_id long, file_no long, content string",
    "signal_chunks": (
        "run_id long, first_idx long, received_at timestamp,"
        " acoustic_data array<smallint>, time_to_failure array<double>"
    ),
    "quake_catalog": (
        "row_id long, date_text string, time_text string, latitude double, longitude double,"
        " magnitude double, depth double, event_code string, reported_at timestamp"
    ),
    "catalog_files": "file_id long, file_name string, content string",
}

# A sample takes 2-4 bytes in Parquet but about 50 during a sort, so default-sized splits would spill.
_SAMPLE_SPLIT_BYTES = 8 << 20


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a data or model table under ``tables_dir``."""
    return files.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``tables_dir``."""
    return read_with_schema(spark, table_path(tables_dir, name), name)


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data from any path using the schema of table ``name``."""
    files.require_exists(spark, path, f"{name} table")
    return spark.read.schema(SCHEMAS[name]).parquet(str(path))


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read samples with ``read_fn``, using splits small enough for a task to sort in memory."""
    return bind_to_session(
        read_fn(
            clone_session(
                spark, {"spark.sql.files.maxPartitionBytes": str(_SAMPLE_SPLIT_BYTES)}
            )
        ),
        spark,
    )
