"""Write results as named tables inside an output folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from seisframe.errors import StorageError
from seisframe.session import run_in_parallel
from seisframe.storage import files

# A waveform row holds 150,000 values. Small row groups keep a reader's batch within task memory.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches the files that Spark leaves in a table folder after a completed or interrupted write.
_TABLE_MARKER_GLOB = "{_SUCCESS,_temporary,part-0000*}"


def write_table(
    df: DataFrame,
    output_dir: str,
    name: str,
    *,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Create or overwrite the table ``name`` in ``output_dir`` and read it back.

    The existing table stays in place until the new one is complete, so a failed write loses no data. It
    is then archived under ``_replaced`` until the user deletes it. Raises ``StorageError`` if the target
    folder contains something other than a table.
    """
    spark = df.sparkSession
    path = files.join(output_dir, name)
    options = {}
    if file_format == "csv":
        options = _CSV_OPTIONS
    elif any(isinstance(field.dataType, ArrayType) for field in df.schema):
        options = WIDE_ROW_OPTIONS
    write_fn = partial(
        df.write.save, format=file_format, partitionBy=list(partition_by), **options
    )
    safe_overwrite(spark, output_dir, name, write_fn, _TABLE_MARKER_GLOB)
    return spark.read.load(path, file_format, df.schema, **options).select(*df.columns)


def write_tables(
    spark: SparkSession, output_dir: str, **tables: DataFrame | Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return the written tables, keyed by name.

    If building a table's plan triggers Spark jobs, pass it as a callable so those jobs also run concurrently.
    """

    def build_and_write(name: str) -> DataFrame:
        table = tables[name]
        return write_table(
            table if isinstance(table, DataFrame) else table(), output_dir, name
        )

    return dict(
        zip(
            tables,
            run_in_parallel(spark, [partial(build_and_write, name) for name in tables]),
        )
    )


class TableFolder:
    """Writes tables to a single folder and cleans them up once they are superseded."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._written = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table to this folder using ``write_table``."""
        written_df = write_table(df, self._path, name)
        self._written.add(name)
        return written_df

    def retire(self, name: str) -> None:
        """Delete a table if this instance wrote it; otherwise archive it under ``_replaced`` for manual cleanup."""
        if name in self._written:
            files.remove_own(self._spark, files.join(self._path, name))
            self._written.remove(name)
        else:
            _archive_output(self._spark, self._path, name)


def safe_overwrite(
    spark: SparkSession,
    output_dir: str,
    name: str,
    write_fn: Callable[[str], None],
    marker_glob: str,
) -> None:
    """Write the folder ``name`` using ``write_fn``, replacing existing output only after the write succeeds.

    An existing folder must be empty or contain an entry that matches ``marker_glob``.
    """
    path = files.join(output_dir, name)
    if not files.exists(spark, path):
        write_fn(path)
        return
    if not files.glob_paths(spark, path, marker_glob) and files.size_in_bytes(
        spark, path
    ):
        raise StorageError(
            f"'{path}' holds something other than an earlier result; it is left as it is"
        )
    with files.TemporaryFolder(spark, output_dir, "_incoming") as staging_dir:
        write_fn(files.join(staging_dir, name))
        _archive_output(spark, output_dir, name)
        files.move(spark, files.join(staging_dir, name), path)


def _archive_output(spark: SparkSession, output_dir: str, name: str) -> None:
    """Move superseded output to the ``_replaced`` folder, which readers ignore."""
    archive_dir = files.join(output_dir, "_replaced")
    files.make_folder(spark, archive_dir)
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    files.move(
        spark,
        files.join(output_dir, name),
        files.join(archive_dir, f"{name}-{version}"),
    )
