"""Read raw CSV files as blocks of whole lines, from a folder or from a table with one file per row.

Lines end with LF or CRLF, and empty lines are ignored. In addition to the columns that identify its
file, each block has:

* ``header``: the file's first line, or '' if the file is empty;
* ``text``: consecutive lines from after the header;
* ``first_line``: the number of lines between the header and this block.

Every file yields at least one block, so that empty files can be reported.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
)

from seisframe.operators.ordering import with_running_total
from seisframe.operators.partitioning import spread
from seisframe.session import bind_to_session, create_local_df, clone_session
from seisframe.storage import files
from seisframe.storage.scratch import stage

logger = logging.getLogger(__name__)

CSV_GLOB = "*.{csv,CSV}{,.gz,.bz2}"

_MAX_UNCUT_BYTES = 1 << 18
_LINES_PER_BLOCK = 5_000
_LISTING_TASKS_PER_CORE = 4
_BLOCK_KEY = ["path", "split_start", "block_no"]
# With any lower limit, Spark checks the Arrow batch size after each row, which costs more than reading a short line.
_UNLIMITED_BATCH_BYTES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}
# With no byte limit, only this row cap bounds Python worker memory, so it applies even if the session allows more.
_LINES_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
_MAX_LINES_PER_BATCH = 10_000


def is_parquet_table(path: str) -> bool:
    """Return whether the path names a Parquet table rather than a CSV file or folder."""
    return str(path).rstrip("/").endswith(".parquet")


def split_into_blocks(files_df: DataFrame) -> DataFrame:
    """Split each row's ``content`` into blocks, keeping the other columns. Supports streaming DataFrames.

    For small tables, where a single file can cause skew, blocks are repartitioned across all cores.
    """
    file_cols = [name for name in files_df.columns if name != "content"]
    body = col("body")
    # Each match consumes the same number of non-empty lines, so a block's index determines its first line.
    body_blocks = regexp_extract_all(
        body, lit(rf"\G(?:(?:\r?\n)*+[^\n]*+\n?){{{_LINES_PER_BLOCK}}}+"), 0
    )
    blocks = (
        files_df.fillna("", "content")
        .withColumn("top", regexp_extract("content", r"\A(?:\r?\n)*+[^\n]*", 0))
        .select(
            *file_cols,
            regexp_replace("top", r"\r?\n|\r\z", "").alias("header"),
            expr("substr(content, length(top) + 2) AS body"),
        )
        .select(
            "*",
            posexplode(
                when(octet_length(body) > _MAX_UNCUT_BYTES, body_blocks).otherwise(
                    array(body)
                )
            ),
        )
        .selectExpr(
            *file_cols,
            "header",
            f"pos * {_LINES_PER_BLOCK}L AS first_line",
            "col AS text",
        )
    )
    return spread(blocks, ["file_id", "first_line"], source=files_df)


def read_folder_blocks(
    spark: SparkSession, path: str, only: Sequence[str] = ()
) -> DataFrame:
    """Read all ``*.csv`` files under a path, or those named in ``only``. Files may be compressed and of any size.

    Spark splits large files across tasks. Line numbers are derived from the split's byte offset and the
    line order within the split, so the lines themselves are never sorted. ``file_name`` is the
    file's path relative to the folder, and ``file_id`` is its hash.
    """
    staged_blocks, listing = _stage_blocks(
        spark,
        [files.escape_glob(files.join(path, name)) for name in only] or [str(path)],
    )
    offsets = with_running_total(
        staged_blocks.drop("text"),
        "before",
        col("n_lines"),
        order=_BLOCK_KEY[1:],
        keys=["path"],
    )
    headers = offsets.filter("before = 0").select(
        "path", regexp_replace("top", r"\r\z", "").alias("header")
    )
    block_metadata = stage(
        offsets.join(headers, "path").select(*_BLOCK_KEY, "before", "header")
    )
    blocks = staged_blocks.join(block_metadata, _BLOCK_KEY).selectExpr(
        "path",
        "header",
        "greatest(before - 1, 0) AS first_line",
        "if(before = 0, substr(text, length(top) + 2), text) AS text",
    )

    empty_file_blocks = (
        with_file_identity(listing, path)
        .join(
            with_file_identity(block_metadata.filter("before = 0"), path),
            "file_name",
            "left_anti",
        )
        .selectExpr("*", "'' AS header", "0L AS first_line", "'' AS text")
    )
    return with_file_identity(blocks, path).unionByName(empty_file_blocks)


def read_lines(
    spark: SparkSession, paths: Sequence[str], names: str = CSV_GLOB
) -> DataFrame:
    """Read one row per line from the files under ``paths`` that match the glob ``names``, keeping trailing CRs."""
    # Cap listing parallelism. By default Spark runs one task per subfolder, up to 10,000.
    n_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    reader = clone_session(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks)},
    ).read
    return bind_to_session(
        reader.text(
            list(paths), lineSep="\n", recursiveFileLookup=True, pathGlobFilter=names
        ),
        spark,
    )


def list_files(
    spark: SparkSession, paths: Sequence[str], names: str = CSV_GLOB
) -> DataFrame:
    """List the ``path`` of each file ``read_lines`` reads, including empty files, and warn about skipped ones."""
    matched = read_lines(spark, paths, names).inputFiles()
    if skipped := set(read_lines(spark, paths, "*").inputFiles()).difference(matched):
        logger.warning(
            "Passing over %d files that are not named like CSV files, such as %s",
            len(skipped),
            min(skipped),
        )
    return create_local_df(spark, [(uri,) for uri in matched], "path string")


def with_file_identity(df: DataFrame, folder: str) -> DataFrame:
    """Replace the URI in ``path`` with ``file_id`` and ``file_name``, which stay stable if the folder moves."""
    root = files.absolute_path(df.sparkSession, folder).rstrip("/")
    uri_path = regexp_replace("path", r"\A[^:/]+:(?://[^/]*)?", "")
    decoded = url_decode(replace(uri_path, lit("+"), lit("%2B")))
    relative_path = substr(decoded, lit(len(root) + 2))
    file_name = when(decoded == root, substring_index(decoded, "/", -1)).otherwise(
        relative_path
    )
    other_cols = [column for column in df.columns if column != "path"]
    return df.select(
        xxhash64(file_name).alias("file_id"), file_name.alias("file_name"), *other_cols
    )


def natural_sort_key(name: str) -> Column:
    """Build a sort key that compares digit sequences numerically, so 'part-9' sorts before 'part-10'."""

    def encode_token(token: Column) -> Column:
        digits = regexp_replace(token, r"\A0+", "")
        return when(
            token.rlike(r"\A[0-9]"), format_string("%03d%s", length(digits), digits)
        ).otherwise(token)

    tokens = regexp_extract_all(name, lit("[0-9]+|[^0-9]+"), 0)
    return concat(array_join(transform(tokens, encode_token), ""), lit(" "), col(name))


def _stage_blocks(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Stage the line blocks to pin the split boundaries, and list the input files, including empty ones."""
    session_limit = int(spark.conf.get(_LINES_PER_BATCH))
    batch_size = (
        session_limit
        if 0 < session_limit < _MAX_LINES_PER_BATCH
        else _MAX_LINES_PER_BATCH
    )
    lines = read_lines(
        clone_session(
            spark, {**_UNLIMITED_BATCH_BYTES_CONF, _LINES_PER_BATCH: str(batch_size)}
        ),
        paths,
    )
    blocks = (
        lines.selectExpr(
            "input_file_name() AS path",
            "input_file_block_start() AS split_start",
            "value",
        )
        .filter(~col("value").isin("", "\r"))
        .mapInArrow(
            _pack_lines,
            "path string, split_start long, block_no long, n_lines long, top string, text string",
        )
    )
    return stage(blocks, spark), list_files(spark, paths)


def _pack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines of each file split into blocks, numbered in read order."""
    for block_no, batch in enumerate(batches):
        path, split_start, line = batch.columns
        is_new_split = pc.or_(
            pc.not_equal(path[1:], path[:-1]),
            pc.not_equal(split_start[1:], split_start[:-1]),
        )
        block_starts = np.flatnonzero(
            np.append(True, is_new_split.to_numpy(zero_copy_only=False))
        )
        offsets = np.append(block_starts, len(line))
        yield pa.record_batch(
            {
                "path": path.take(block_starts),
                "split_start": split_start.take(block_starts),
                "block_no": np.full(len(block_starts), block_no, np.int64),
                "n_lines": np.diff(offsets),
                "top": line.take(block_starts),
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(offsets.astype(np.int32), line), "\n"
                ),
            }
        )
