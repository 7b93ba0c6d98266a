"""Read and validate raw catalog CSV files. Each file has its own header, which must include six required columns."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    expr,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from seisframe.columns import EVENT_NUMERIC_COLUMNS, RECORD_KEY
from seisframe.errors import InvalidFileError
from seisframe.functions.csv_text import (
    split_non_empty_lines,
    split_fields,
    unquote,
    strip_byte_order_mark,
)
from seisframe.functions.evaluation import evaluate_once
from seisframe.functions.numbers import parse_decimal
from seisframe.sources import text_blocks
from seisframe.sources.tables import read_with_schema
from seisframe.storage import files

# Maps required CSV header names to output column names.
REQUIRED_COLUMNS = {
    "Date": "date_text",
    "Time": "time_text",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Magnitude": "magnitude",
    "Depth": "depth",
}


def read_catalog_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog CSV data as line blocks from a file, a directory or a ``.parquet`` table of file contents."""
    files.require_exists(spark, path, "catalog input")
    if text_blocks.is_parquet_table(path):
        return split_catalog_files(read_with_schema(spark, path, "catalog_files"))
    return text_blocks.read_folder_blocks(spark, path)


def split_catalog_files(files_df: DataFrame) -> DataFrame:
    """Split rows of ``file_id``, ``file_name`` and ``content`` into line blocks."""
    return text_blocks.split_into_blocks(
        files_df.withColumn("content", strip_byte_order_mark(col("content")))
    )


def check_headers(blocks: DataFrame, *, strict: bool = False) -> DataFrame:
    """Report the sorted missing columns and the record count for each file.

    With ``strict``, raise ``InvalidFileError`` for the first file, ordered by name, that lacks a required column.
    """
    required = array(*map(lit, sorted(REQUIRED_COLUMNS)))
    missing = array_join(array_except(required, _parse_header_names()), ",")
    report = (
        blocks.groupBy("file_id", "file_name", missing.alias("missing_columns"))
        .agg(F.sum(size(split_non_empty_lines(col("text")))).alias("n_records"))
        .selectExpr(
            "file_id",
            "file_name",
            "missing_columns",
            "missing_columns = '' AS is_valid",
            "n_records",
        )
    )
    if strict and (
        invalid_file := report.filter("NOT is_valid")
        .orderBy("file_name", "file_id")
        .first()
    ):
        raise InvalidFileError(
            f"Catalog file '{invalid_file.file_name}' lacks the columns {invalid_file.missing_columns}"
        )
    return report


def parse_catalog_records(blocks: DataFrame) -> DataFrame:
    """Parse the records of all files that have the required columns.

    ``record_no`` is 1-based within each file. Date and time remain strings; numeric values that are missing
    or not plain decimals become null. If a column name is duplicated, the first occurrence is used.
    """
    index_exprs = [
        f"int(array_position(names, '{name}') - 1) AS {column}_at"
        for name, column in REQUIRED_COLUMNS.items()
    ]
    return (
        blocks.select(
            "file_id",
            "first_line",
            "text",
            evaluate_once(_parse_header_names()).alias("names"),
        )
        .selectExpr("* EXCEPT (names)", *index_exprs)
        .filter(
            " AND ".join(f"{column}_at >= 0" for column in REQUIRED_COLUMNS.values())
        )
        .select(
            expr("* EXCEPT (text)"), posexplode(_split_lines()).alias("line_no", "line")
        )
        .withColumns(
            {
                "record_no": expr("first_line + line_no + 1"),
                "fields": split_fields(col("line")),
            }
        )
        .select(*RECORD_KEY, evaluate_once(_record()).alias("record"))
        .select(*RECORD_KEY, "record.*")
    )


@cache
def _parse_header_names() -> Column:
    return transform(split_fields(col("header")), unquote)


@cache
def _split_lines() -> Column:
    return split_non_empty_lines(col("text"))


@cache
def _record() -> Column:
    def parse_field(column: str) -> Column:
        text = unquote(get("fields", f"{column}_at"))
        return (parse_decimal(text) if column in EVENT_NUMERIC_COLUMNS else text).alias(
            column
        )

    return struct(*map(parse_field, REQUIRED_COLUMNS.values()))
