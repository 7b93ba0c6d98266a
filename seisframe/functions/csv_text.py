"""Column expressions for splitting CSV text into lines and fields.

Spark's CSV reader assumes the same column order for all files in a directory, but each raw file here
defines its own. These expressions split the text so that each file can be parsed with its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading UTF-8 byte order mark (BOM), if present."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_non_empty_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    terminated = concat(text, lit("\n"))
    return array_remove(split(replace(terminated, lit("\r\n"), lit("\n")), "\n"), "")


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes, preserving the quotes in each field."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_CSV_FIELD_PATTERN)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    return when(
        field.like('"%"'), regexp_replace(field, r'\A"|"(")|"\z', "$1")
    ).otherwise(field)
