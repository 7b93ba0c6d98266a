"""Split and parse text blocks of two-column sample lines using Arrow string kernels.

A signal has billions of eight-byte lines. Spark's string functions would allocate several objects
per line; Arrow's vectorized kernels process a whole block at once and are much faster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from seisframe.columns import AMPLITUDE, LABEL
from seisframe.functions.numbers import DECIMAL_PATTERN

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_INT16 = np.iinfo(np.int16)
# Parsing uses about 20x the input size in memory, so each batch is processed in slices.
_SLICE_BYTES = 1 << 19


def parse_samples(text: Column, label_first: Column) -> Column:
    """Parse a text block into a struct of amplitude and label arrays, with one element per non-empty line.

    Amplitudes that are not valid 16-bit integers become null; they are never wrapped or rounded.
    Labels that are not finite decimals become null. Surrounding spaces and extra fields are ignored.
    """

    def parse_batch(texts: pa.Array, is_label_first: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _parse_sample_blocks(texts[s], is_label_first[s])
                for s in _slice_by_bytes(texts)
            ]
        )

    return arrow_udf(
        parse_batch, f"{AMPLITUDE} array<smallint>, {LABEL} array<double>"
    )(text, label_first)


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty lines of all blocks and the line offsets of the block boundaries."""
    normalized = pc.replace_substring(
        pc.binary_join_element_wise(texts, "", "\n"), "\r\n", "\n"
    )
    block_lines = pc.split_pattern(normalized, "\n")
    non_empty = pc.binary_length(block_lines.values).to_numpy() > 0
    return block_lines.values.filter(non_empty), np.append(0, np.cumsum(non_empty))[
        block_lines.offsets
    ].astype(np.int32)


def _parse_sample_blocks(texts: pa.Array, is_label_first: pa.Array) -> pa.Array:
    lines, offsets = _split_lines(texts)
    fields = pc.split_pattern(
        pc.binary_join_element_wise(lines, "", ","), ",", max_splits=2
    )
    first_field_idx = fields.offsets.to_numpy()[:-1]
    label_first_mask = np.repeat(
        is_label_first.to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    amplitudes = _parse_numbers(
        fields.values.take(first_field_idx + label_first_mask), _INTEGER_PATTERN
    )
    labels = _parse_numbers(
        fields.values.take(first_field_idx + ~label_first_mask), DECIMAL_PATTERN
    )

    in_range = (amplitudes >= _INT16.min) & (amplitudes <= _INT16.max)
    columns = {
        AMPLITUDE: pa.array(
            np.where(in_range, amplitudes, 0).astype(np.int16), mask=~in_range
        ),
        LABEL: pa.array(labels, mask=~np.isfinite(labels)),
    }
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, c) for c in columns.values()], list(columns)
    )


def _parse_numbers(fields: pa.Array, pattern: str) -> np.ndarray:
    """Parse fields matching ``pattern`` as doubles, returning NaN for the rest."""
    sanitized = pc.if_else(
        pc.match_substring_regex(fields, pattern), pc.ascii_trim(fields, " "), "nan"
    )
    return sanitized.cast(pa.float64()).to_numpy()
