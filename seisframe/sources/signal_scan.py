"""Read folders of signal CSV files as typed, indexed samples without Python UDFs or shuffling the lines.

Spark divides the files into splits, and a task reads a split's lines in order. The first scan counts the lines
in each split to compute its starting offset. The second scan parses each line and adds its index within the
split to that offset. Only the split metadata is sorted and joined.

Lines are parsed with string functions because Spark's CSV reader skips whitespace-only lines, which would
shift all later indices, and cannot handle a column order that differs between files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    raise_error,
    row_number,
    struct,
    substring,
    substring_index,
    trim,
    when,
    xxhash64,
)

from seisframe.columns import AMPLITUDE, LABEL
from seisframe.functions.evaluation import evaluate_once
from seisframe.functions.numbers import finite_or_null
from seisframe.operators.ordering import with_running_total
from seisframe.operators.partitioning import broadcast_if_small
from seisframe.session import clone_session
from seisframe.sources.signal_csv import warn_invalid_header, with_run_columns
from seisframe.sources.text_blocks import (
    CSV_GLOB,
    list_files,
    read_lines,
    with_file_identity,
)
from seisframe.storage import files
from seisframe.storage.scratch import stage


def scan_signal_folder(
    spark: SparkSession, folder: str, names: str = CSV_GLOB
) -> DataFrame:
    """Read samples from a signal CSV file or a folder of them, plain or compressed.

    Run assignment and file order match ``read_signal_blocks``, and parsed values match
    ``signal_chunks``. ``names`` is a glob pattern that filters the file names.
    """
    manifest = list_signal_folder(spark, folder, names).withColumn("run_start", lit(0))
    return scan_listed_files(folder, [files.escape_glob(folder)], manifest, names=names)


def list_signal_folder(
    spark: SparkSession, folder: str, names: str = CSV_GLOB
) -> DataFrame:
    """List each file's ``file_id``, ``file_name``, ``uri``, ``run_id`` and ``file_no`` without reading it."""
    files.require_exists(spark, folder, "signal input")
    listing = list_files(spark, [files.escape_glob(folder)], names).withColumn(
        "uri", col("path")
    )
    return with_run_columns(with_file_identity(listing, folder))


def scan_listed_files(
    folder: str,
    paths: Sequence[str],
    manifest: DataFrame,
    keep: Sequence[str] = (),
    names: str = CSV_GLOB,
    *,
    return_counts: bool = False,
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Read samples from the files under ``paths``. Each must be in ``folder`` and have one row in ``manifest``.

    Each run's indices start at its ``run_start`` in ``manifest``. The manifest columns in ``keep`` are passed through.
    With ``return_counts``, also return ``n_samples`` by ``run_id`` and ``keep``, computed from the first scan.
    """
    lines = _read_lines_with_ids(manifest.sparkSession, paths, names)
    splits = stage(_compute_split_offsets(lines, folder, manifest, keep))
    offset = col("line_id") - col("first_id")
    file_changed_error = raise_error(
        f"A signal file below '{folder}' changed while it was read"
    )
    first_field = substring_index("line", ",", 1)
    second_field = when(
        col("line") != first_field,
        substring_index(substring_index("line", ",", 2), ",", -1),
    )
    fields = (
        broadcast_if_small(splits, splits.count())
        .join(lines, "split")
        .filter(offset >= 0)
        .select(
            "run_id",
            when(offset < col("n_samples"), col("first_idx") + offset)
            .otherwise(file_changed_error)
            .alias("sample_idx"),
            trim(when(col("label_first"), second_field).otherwise(first_field)).alias(
                AMPLITUDE
            ),
            trim(when(col("label_first"), first_field).otherwise(second_field)).alias(
                LABEL
            ),
            *keep,
        )
    )
    parsed = fields.select(
        "*",
        evaluate_once(
            struct(_parse_number(AMPLITUDE, "smallint"), _parse_number(LABEL, "double"))
        ).alias("typed"),
    )
    label = finite_or_null(col(f"typed.{LABEL}")).alias(LABEL)
    samples = parsed.select("run_id", "sample_idx", f"typed.{AMPLITUDE}", label, *keep)
    if return_counts:
        return samples, splits.groupBy("run_id", *keep).agg(
            F.sum("n_samples").alias("n_samples")
        )
    return samples


def _read_lines_with_ids(
    spark: SparkSession, paths: Sequence[str], names: str
) -> DataFrame:
    """Read non-empty lines with IDs that are consecutive within a split and stable across scans.

    Split boundaries depend on the session config and the number of cores. A cloned session pins both, so
    a config change or a lost executor cannot shift the boundaries between scans.
    """
    min_partitions = (
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    pinned_session = clone_session(
        spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    )
    return (
        read_lines(pinned_session, paths, names)
        .filter(~col("value").isin("", "\r"))
        .selectExpr(
            "input_file_name() AS path",
            "input_file_block_start() AS split_start",
            "xxhash64(input_file_name(), input_file_block_start()) AS split",
            "monotonically_increasing_id() AS line_id",
            r"if(endswith(value, '\r'), substring_index(value || '\n', '\r\n', 1), value) AS line",
        )
    )


def _compute_split_offsets(
    lines: DataFrame, folder: str, manifest: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Compute each split's first data ``line_id``, sample offset and count, skipping files with invalid headers."""

    def starts_with_header(header: str) -> Column:
        return expr(f"min(line_id) <=> min(line_id) FILTER (WHERE line = '{header}')")

    label_first = when(starts_with_header(f"{LABEL},{AMPLITUDE}"), True).when(
        starts_with_header(f"{AMPLITUDE},{LABEL}"), False
    )
    line_counts = lines.groupBy("path", "split_start").agg(
        count("*").alias("n_lines"),
        F.min("line_id").alias("first_id"),
        label_first.alias("label_first"),
    )
    line_counts = with_file_identity(
        line_counts.withColumn("split", xxhash64("path", "split_start")), folder
    )
    file_window = Window.partitionBy("file_id").orderBy("split_start")
    n_headers = (row_number().over(file_window) == 1).cast("int")
    split_metadata = line_counts.drop("file_name").withColumns(
        {
            "label_first": first("label_first").over(file_window),
            "first_id": col("first_id") + n_headers,
            "n_samples": col("n_lines") - n_headers,
        }
    )
    splits = stage(manifest.join(split_metadata, "file_id", "left"))
    warn_invalid_header(
        splits.filter("label_first IS NULL").agg(F.min("file_name")).first()[0]
    )

    valid_splits = splits.filter("label_first IS NOT NULL")
    sort_cols = ["file_no", "split_start"]
    offsets = with_running_total(
        valid_splits, "before", col("n_samples"), order=sort_cols, keys=["run_id"]
    )
    return offsets.selectExpr(
        "split",
        "run_id",
        "label_first",
        "first_id",
        "run_start + before AS first_idx",
        "n_samples",
        *keep,
    )


def _parse_number(col_name: str, data_type: str) -> Column:
    """Parse a trimmed field as a decimal number. A cast alone would also accept tabs, '12d', 'inf' and '0x1p3'."""
    field = col(col_name)
    # Signs, the decimal point and digits all sort between '*' and ':' in ASCII.
    has_numeric_ends = field.between("*", ":") & substring(field, -1, 1).between(
        "*", ":"
    )
    is_decimal = has_numeric_ends & ~field.contains("x") & ~field.contains("X")
    return when(is_decimal, field.try_cast(data_type)).alias(col_name)
