"""Adapters between Spark columns and the NumPy code that runs on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

_SLICE_VALUES = 16_384
_SUM_BLOCK = 16_384


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """View a non-empty batch of equal-length lists as a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def as_lists(values: np.ndarray) -> pa.Array:
    """Convert an ndarray to Arrow, with one list level per axis after the first and NaN mapped to null."""
    nested = pa.array(values.reshape(-1), from_pandas=True)
    for axis in range(values.ndim - 1, 0, -1):
        offsets = np.arange(np.prod(values.shape[:axis]) + 1) * values.shape[axis]
        nested = pa.ListArray.from_arrays(offsets.astype(np.int32), nested)
    return nested


def row_slices(n_rows: int, values_per_row: int) -> list[slice]:
    """Split a batch's rows into slices small enough for NumPy's temporaries to stay in the CPU cache."""
    step = max(1, _SLICE_VALUES // values_per_row)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def map_rows(
    func: Callable[[np.ndarray], np.ndarray],
    array_col: Column | str,
    return_type: str,
    fan_out: int = 1,
) -> Column:
    """Apply ``func``, which maps a matrix to one result per row, to a column of equal-length arrays.

    ``fan_out`` is the number of values ``func`` holds in memory per row, if that exceeds the input width.
    """

    @arrow_udf(return_type)
    def map_batch(list_array: pa.Array) -> pa.Array:
        matrix = as_matrix(list_array)
        slices = row_slices(len(matrix), max(fan_out, matrix.shape[1]))
        return as_lists(
            np.concatenate([func(matrix[row_slice]) for row_slice in slices])
        )

    return map_batch(array_col)


def sum_over_partitions(
    df: DataFrame,
    partial_sum: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
    dtype=np.float64,
) -> np.ndarray:
    """Sum one vector of ``length`` values per partition, serializing as ``dtype`` and accumulating as doubles.

    Spark sums the vectors block by block, so the driver collects just one regardless of the number of
    partitions, and the summation of long vectors is distributed across tasks.
    """

    def emit_partial_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = np.ravel(partial_sum(batches)).astype(dtype)
        for start in range(0, length, _SUM_BLOCK):
            yield pa.record_batch(
                {
                    "start": [start],
                    "values": [vector[start : start + _SUM_BLOCK].tobytes()],
                }
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for values in batch.column("values"):
                total = total + np.frombuffer(values.as_buffer(), dtype).astype(
                    np.float64
                )
        yield pa.record_batch(
            {"start": batch.column("start")[:1], "values": [total.tobytes()]}
        )

    schema = "start long, values binary"
    vector = np.zeros(length)
    for start, values in (
        df.mapInArrow(emit_partial_blocks, schema)
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
        .collect()
    ):
        vector[start : start + _SUM_BLOCK] = np.frombuffer(values)
    return vector
