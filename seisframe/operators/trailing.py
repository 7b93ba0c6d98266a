"""Per-sample trailing window sums that scale to runs of any length.

A window partitioned only by run would send the whole run to one task. Instead, runs are split into blocks by
sample index, and each block also gets a copy of the samples just before it. Spark recomputes a sliding frame for
every row, so a trailing sum is the difference of two running sums, whose cost is independent of the window length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from seisframe.columns import AMPLITUDE
from seisframe.functions.numbers import is_finite

BLOCK = "block"

# Bounds the overlap: at most 1 / ratio of a block's samples are copied to the next block.
_BLOCK_TO_LOOKBACK_RATIO = 16


def detrend(samples: DataFrame, window_length: int, segment_size: int = 1) -> DataFrame:
    """Subtract the run's moving average over the last ``window_length`` positions, including the current one.

    The resulting amplitude is a double. Samples without a finite amplitude are excluded from the average
    and dropped. The output is partitioned by ``run_id`` and the added ``block`` column, which is constant in
    each segment of ``segment_size``. Pass it as ``within`` to the segment operators to avoid another shuffle.
    """
    amplitude = col(AMPLITUDE)
    size = block_size(window_length - 1, segment_size)
    blocks = assign_overlapping_blocks(
        samples.filter(is_finite(amplitude.cast("double"))), size, window_length - 1
    )
    if (n_partitions := samples.rdd.getNumPartitions()) > int(
        samples.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        # Match the input partition count so each task sorts about one input partition's worth of rows at any scale.
        blocks = blocks.repartition(n_partitions, "run_id", BLOCK)
    baseline = trailing_sum(amplitude, window_length) / trailing_sum(
        lit(1), window_length
    )
    return blocks.withColumn(AMPLITUDE, (amplitude - baseline).cast("double")).filter(
        is_in_own_block(size)
    )


def block_size(lookback: int, multiple_of: int = 1) -> int:
    """Return a block size that keeps the ``lookback`` overlap to a small fraction of each block."""
    return multiple_of * math.ceil(
        _BLOCK_TO_LOOKBACK_RATIO * (lookback + 1) / multiple_of
    )


def assign_overlapping_blocks(
    samples: DataFrame, size: int, lookback: int
) -> DataFrame:
    """Assign each sample to its ``block`` and copy it to later blocks starting within ``lookback`` positions."""
    return samples.selectExpr(
        "*",
        f"explode(sequence(sample_idx div {size}, (sample_idx + {lookback}) div {size})) AS {BLOCK}",
    )


def is_in_own_block(size: int) -> Column:
    """Return a predicate that is true for a sample in its original block and false for an overlap copy."""
    return expr(f"sample_idx div {size} = {BLOCK}")


def block_window() -> WindowSpec:
    """Return a window partitioned by run and block and ordered by sample index."""
    return Window.partitionBy("run_id", BLOCK).orderBy("sample_idx")


def trailing_sum(value: Column, window_length: int) -> Column:
    """Sum ``value`` over the last ``window_length`` positions within a block; exact for integers."""
    running_sum = F.sum(value).over(
        block_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_before_window = F.sum(value).over(
        block_window().rangeBetween(Window.unboundedPreceding, -window_length)
    )
    return running_sum - coalesce(sum_before_window, lit(0))
