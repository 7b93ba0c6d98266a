"""Export results as sorted CSV files with no key columns; rows are identified by position."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from seisframe.columns import EVENT_COLUMNS, LABEL, SEGMENT_FEATURES, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.errors import MissingInputError
from seisframe.functions.csv_text import split_non_empty_lines
from seisframe.jobs.catalog import load_catalog
from seisframe.jobs.signal import require_segments
from seisframe.operators.ordering import with_running_total
from seisframe.sources import text_blocks
from seisframe.sources.samples import read_features
from seisframe.storage import files
from seisframe.storage.scratch import briefly_staged
from seisframe.storage.tables import write_table

logger = logging.getLogger(__name__)

LOOSE_DATE_SETTINGS = Settings(loose_dates=True)

# Map each exported column to its CSV header name.
_CATALOG_HEADER = dict(
    zip(EVENT_COLUMNS, ("Timestamp", "Latitude", "Longitude", "Magnitude", "Depth"))
)
_FEATURE_HEADER = {name: name for name in (*SEGMENT_FEATURES, LABEL)}


def export_catalog(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = LOOSE_DATE_SETTINGS,
) -> DataFrame:
    """Load catalog files, parsing dates leniently by default, and write the events to ``catalog_csv`` in source order.

    Files are ordered by name for directory input and by ``file_id`` for table input. Also writes
    the ``load_catalog`` output tables. Returns the rows read back from the exported CSV.
    """
    events = load_catalog(spark, input_path, output_dir, settings)
    sort_column = "file_id"
    if not text_blocks.is_parquet_table(input_path):
        input_files = spark.read.parquet(files.join(output_dir, "input_files"))
        sort_column = "file_order"
        input_files = input_files.select(
            "file_id", text_blocks.natural_sort_key("file_name").alias(sort_column)
        )
        events = events.join(input_files, "file_id")
    _write_sorted_csv(
        events, [sort_column, "record_no"], _CATALOG_HEADER, output_dir, "catalog_csv"
    )
    return _read_ordered_csv(
        spark, files.join(output_dir, "catalog_csv"), list(_CATALOG_HEADER)
    )


def export_features(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write segment statistics and labels to ``features_csv`` in segment order, unless already exported.

    Each segment size has its own directory, and incomplete exports are not reused. Returns
    the rows read back from the exported CSV.
    """
    base_dir = files.join(output_dir, "features_csv")
    name = f"segment_size={settings.segment_size}"
    path = files.join(base_dir, name)
    if files.is_write_complete(spark, path):
        logger.info("Using the feature CSV at %s", path)
    elif not files.exists(spark, input_path):
        raise MissingInputError(
            f"No feature CSV at '{path}' and no signal input at '{input_path}'"
        )
    else:
        features = read_features(
            spark, input_path, settings.segment_size, strict=settings.strict
        )
        # Stage the features first: sorting samples its input, which would compute the statistics twice.
        with briefly_staged(features, spark) as staged_features:
            require_segments(staged_features, input_path, settings)
            _write_sorted_csv(
                staged_features, SEGMENT_KEY, _FEATURE_HEADER, base_dir, name
            )
    return _read_ordered_csv(spark, path, list(_FEATURE_HEADER))


def _write_sorted_csv(
    df: DataFrame,
    order_by: Sequence[str],
    header: Mapping[str, str],
    base_dir: str,
    name: str,
) -> None:
    """Write globally sorted CSV. Each task writes one range partition, and file names follow partition order."""
    columns = [col(column).alias(header_name) for column, header_name in header.items()]
    write_table(
        df.orderBy(*order_by).select(*columns), base_dir, name, file_format="csv"
    )


def _read_ordered_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read numeric CSV files, assigning each data row a zero-based ``line_no`` in file name order."""
    blocks = text_blocks.read_folder_blocks(spark, path)
    blocks = blocks.select(
        "file_name", "first_line", split_non_empty_lines(col("text")).alias("lines")
    )
    blocks = blocks.filter("size(lines) > 0").withColumn(
        "file_name", text_blocks.natural_sort_key("file_name")
    )
    blocks_with_offsets = with_running_total(
        blocks, "before", size("lines"), order=["file_name", "first_line"]
    )
    return (
        blocks_with_offsets.select(
            "before", posexplode("lines").alias("offset", "line")
        )
        .selectExpr("before + offset AS line_no", "split(line, ',') AS fields")
        .selectExpr(
            "line_no",
            *[
                f"double(nullif(fields[{i}], '')) AS `{name}`"
                for i, name in enumerate(columns)
            ],
        )
    )
