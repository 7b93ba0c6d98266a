"""Read raw signal CSV files. They have two columns and no key, so line order determines the sample index."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from seisframe.columns import AMPLITUDE, CHUNK_KEY, LABEL
from seisframe.errors import InvalidFileError
from seisframe.functions.sample_text import parse_samples
from seisframe.operators.ordering import with_running_total
from seisframe.operators.partitioning import broadcast_if_small
from seisframe.session import bind_to_session, with_small_arrow_batches
from seisframe.sources import text_blocks
from seisframe.sources.tables import read_with_schema
from seisframe.storage import files
from seisframe.storage.scratch import materialize

logger = logging.getLogger(__name__)

_RUN_FOLDER_PATTERN = r"\A(?:run(?:_id)?[=_-]?)?(-?[0-9]+)\z"


def read_signal_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read a signal CSV file, a folder of CSV files or a ``.parquet`` table of files as line blocks.

    In a folder, each subfolder is one run. The ``run_id`` is parsed from names like ``17``, ``run-17`` or
    ``run_id=17``, and any other name is hashed. Top-level files belong to run 0. Two folders that map to
    the same ``run_id`` raise an error. Files within a run are ordered by name in natural sort order, and
    ``file_no`` holds the sort key.
    """
    files.require_exists(spark, path, "signal input")
    if text_blocks.is_parquet_table(path):
        return text_blocks.split_into_blocks(read_file_table(spark, path))
    return with_run_columns(text_blocks.read_folder_blocks(spark, path))


def read_file_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with one signal file per row, adding a ``file_name`` for log and error messages."""
    file_name = format_string(
        "run %d, file %d (file_id %d)", "run_id", "file_no", "file_id"
    )
    return read_with_schema(spark, path, "signal_files").withColumn(
        "file_name", file_name
    )


def with_run_columns(df: DataFrame) -> DataFrame:
    """Derive ``run_id`` and ``file_no`` from the relative ``file_name``, as described in ``read_signal_blocks``."""
    subfolder = regexp_extract("file_name", r"\A(.*)/", 1)
    parsed_run_id = regexp_extract(subfolder, _RUN_FOLDER_PATTERN, 1).try_cast("long")
    df = df.withColumns(
        {
            "run_id": when(subfolder == "", 0).otherwise(
                coalesce(parsed_run_id, xxhash64(subfolder))
            ),
            "file_no": text_blocks.natural_sort_key("file_name"),
        }
    )
    run_folders = df.groupBy("run_id").agg(
        F.min(subfolder).alias("one"), F.max(subfolder).alias("other")
    )
    if conflict := run_folders.filter("one != other").orderBy("run_id").first():
        raise InvalidFileError(
            f"The folders '{conflict.one or '.'}' and '{conflict.other}' both hold run {conflict.run_id}"
        )
    return df


def warn_invalid_header(file_name: str | None) -> None:
    """Warn that files with invalid headers are being skipped, if an example ``file_name`` is given."""
    if file_name:
        logger.warning(
            "Passing over signal files with a wrong or missing header, such as '%s'",
            file_name,
        )


def signal_chunks(
    blocks: DataFrame, keep: Sequence[str] = (), *, return_counts: bool = False
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Parse each block into a chunk whose ``first_idx`` is its sample offset across all files of its run.

    The text is read and parsed once. Only the block sizes are sorted, and the resulting offsets are joined
    back to the parsed blocks. An unparseable amplitude or label becomes null and keeps its index.
    Files with an invalid header yield no samples. The block columns in ``keep`` are passed through.

    With ``return_counts``, also return ``n_samples`` by ``run_id`` and ``file_no``, computed from the block sizes.
    """
    block_key = ["file_id", "first_line"]
    metadata_cols = ["run_id", "file_no", "file_name", "header_ok", *block_key]
    parsed = _materialize_parsed(
        _with_header_flags(blocks).select(
            *dict.fromkeys([*metadata_cols, *keep]), _parse_block_samples()
        )
    )
    sizes = materialize(
        parsed.select(*metadata_cols, size(f"samples.{AMPLITUDE}").alias("n_lines"))
    )
    n_blocks, invalid_file = sizes.selectExpr(
        "count(*)", "min(file_name) FILTER (WHERE NOT header_ok)"
    ).first()
    warn_invalid_header(invalid_file)

    sort_cols = ["file_no", "first_line"]
    offsets = with_running_total(
        sizes.filter("n_lines > 0"),
        "first_idx",
        col("n_lines"),
        order=sort_cols,
        keys=["run_id"],
    )
    indexed = parsed.join(
        broadcast_if_small(offsets.select(*block_key, "first_idx"), n_blocks), block_key
    )
    chunks = indexed.select(*CHUNK_KEY, "samples.*", *keep)
    return (
        (chunks, _count_samples_per_file(sizes, block_key)) if return_counts else chunks
    )


def check_signal_files(blocks: DataFrame, *, strict: bool = False) -> DataFrame:
    """Report each file's header validity, invalid amplitude and missing label counts, and first invalid sample.

    With ``strict``, raise ``InvalidFileError`` for the first file with an invalid header or amplitude.
    """
    file_cols = ["file_id", "file_name", "run_id", "header_ok"]
    report = (
        _with_header_flags(blocks)
        .select(*file_cols, "first_line", _parse_block_samples())
        .selectExpr(
            "* EXCEPT (samples)",
            f"transform(samples.{AMPLITUDE}, value -> value IS NULL) AS bad",
            f"size(filter(samples.{LABEL}, value -> value IS NULL)) AS n_missing",
        )
        .groupBy(*file_cols)
        .agg(
            expr("sum(size(bad)) AS n_samples"),
            expr("sum(size(array_remove(bad, false))) AS n_bad_amplitude"),
            expr("sum(n_missing) AS n_missing_label"),
            expr(
                "min(first_line + nullif(array_position(bad, true), 0) - 1) AS first_bad_sample"
            ),
        )
        .withColumn("is_valid", expr("header_ok AND n_bad_amplitude = 0"))
    )
    report = _materialize_parsed(report)
    if strict and (
        invalid := report.filter("NOT is_valid").orderBy("file_name").first()
    ):
        reason = (
            f"a bad amplitude at sample {invalid.first_bad_sample}"
            if invalid.header_ok
            else "a wrong header"
        )
        raise InvalidFileError(f"Signal file '{invalid.file_name}' has {reason}")
    return report


def _count_samples_per_file(sizes: DataFrame, block_key: Sequence[str]) -> DataFrame:
    # Duplicate file IDs produce duplicate block keys, which fan out in the offset join. Count every copy.
    n_copies = count("*").over(Window.partitionBy(*block_key))
    block_counts = sizes.filter("n_lines > 0").withColumn(
        "n_samples", col("n_lines") * n_copies
    )
    return block_counts.groupBy("run_id", "file_no").agg(
        F.sum("n_samples").alias("n_samples")
    )


def _materialize_parsed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that parses text, using small Arrow batches regardless of task input size."""
    return bind_to_session(materialize(with_small_arrow_batches(df)), df.sparkSession)


def _with_header_flags(blocks: DataFrame) -> DataFrame:
    """Add ``header_ok`` and ``label_first``, and clear ``text`` where the header is invalid."""
    label_first = col("header") == f"{LABEL},{AMPLITUDE}"
    header_ok = label_first | (col("header") == f"{AMPLITUDE},{LABEL}")
    text = when(header_ok, col("text")).otherwise("")
    return blocks.withColumns(
        {"header_ok": header_ok, "label_first": label_first, "text": text}
    )


def _parse_block_samples() -> Column:
    return parse_samples(col("text"), col("label_first")).alias("samples")
