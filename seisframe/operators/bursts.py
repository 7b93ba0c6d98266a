"""Detect micro-fracture bursts with the short-term/long-term average (STA/LTA) ratio (Allen, 1978).

Moving averages and active intervals are computed per block. Only the interval summaries are then sorted, to merge
those that cross a block boundary, so neither a run nor a burst has to fit in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lag, lit, when

from seisframe.columns import AMPLITUDE, LABEL
from seisframe.config import BurstSettings
from seisframe.functions.numbers import finite_or_null
from seisframe.operators import trailing
from seisframe.operators.ordering import with_running_max
from seisframe.operators.segments import require_integer_amplitudes
from seisframe.storage.scratch import stage

_MAX_ENERGY = 32_768**2


def find_bursts(
    samples: DataFrame, settings: BurstSettings = BurstSettings()
) -> DataFrame:
    """Return one row per burst in a 16-bit signal, with its extent, ``energy``, ``peak`` and the label at its start.

    Samples with a null amplitude are ignored. A sample can only be active if at least half of its long
    window is populated. An interval ends at an inactive sample or at a gap wider than the short
    window. ``energy`` is the sum of squared amplitudes, and ``peak_idx`` is the first index of the
    maximum absolute amplitude.
    """
    overlap = settings.long_window - 1 + settings.short_window
    size = trailing.block_size(overlap)
    blocks = trailing.assign_overlapping_blocks(
        require_integer_amplitudes(samples).filter(isnotnull(AMPLITUDE)), size, overlap
    )
    intervals = _aggregate_bursts(
        _active_samples(_repartition_by_block(blocks, size), size, settings),
        trailing.BLOCK,
    )

    may_cross_boundary = expr(
        f"(last_idx + {settings.short_window}) div {size} > {trailing.BLOCK}"
    )
    intervals = stage(
        intervals.filter(col("strong") | isnull("first_idx") | may_cross_boundary)
    )
    intervals = with_running_max(
        intervals, "opened_at", col("first_idx"), order=["last_idx"], keys=["run_id"]
    )
    bursts = _aggregate_bursts(
        intervals.withColumn("first_idx", coalesce("first_idx", "opened_at"))
    ).filter("strong")
    return bursts.selectExpr(
        "run_id",
        "first_idx",
        "last_idx",
        "n_samples",
        "energy",
        "top.peak",
        "-top.earliness AS peak_idx",
        LABEL,
    )


def _repartition_by_block(blocks: DataFrame, size: int) -> DataFrame:
    """Repartition samples by block before adding derived columns, to minimize the shuffle size."""
    keys = ["run_id", trailing.BLOCK]
    # The key columns repeat across rows and compress best when adjacent.
    # Overlap rows only feed the moving averages and need no label.
    projected = blocks.select(
        *keys,
        when(trailing.is_in_own_block(size), col(LABEL)).alias(LABEL),
        AMPLITUDE,
        "sample_idx",
    )
    if (n_tasks := blocks.rdd.getNumPartitions()) > int(
        blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        # Each task then sorts about one input partition's worth of samples, regardless of the total size.
        return projected.repartition(n_tasks, *keys)
    return projected.repartition(*keys)


def _active_samples(blocks: DataFrame, size: int, settings: BurstSettings) -> DataFrame:
    """Return each active sample as a one-sample interval.

    ``first_idx`` is null if the enclosing interval started in an earlier block.
    """
    sample_idx = col("sample_idx")
    window = trailing.block_window()
    rolling_sums = {}
    for name, length in (
        ("short", settings.short_window),
        ("long", settings.long_window),
    ):
        rolling_sums[f"{name}_energy"] = trailing.trailing_sum(col("energy"), length)
        rolling_sums[f"{name}_count"] = trailing.trailing_sum(lit(1), length)
    is_active = (2 * col("long_count") >= settings.long_window) & _exceeds_ratio(
        settings.active_ratio, settings
    )
    is_continuation = (
        sample_idx - lag(when(is_active, sample_idx)).over(window)
        <= settings.short_window
    )
    start_idx = F.max(when(col("opens"), sample_idx)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.withColumn("energy", expr(f"bigint({AMPLITUDE}) * {AMPLITUDE}"))
        .withColumns(rolling_sums)
        .withColumn("opens", ~is_continuation.eqNullSafe(True))
        .filter(is_active & trailing.is_in_own_block(size))
        .withColumns(
            {
                "first_idx": start_idx,
                "last_idx": sample_idx,
                "n_samples": lit(1),
                "strong": _exceeds_ratio(settings.burst_ratio, settings),
                "top": expr(
                    f"(abs(int({AMPLITUDE})) AS peak, -sample_idx AS earliness)"
                ),
                LABEL: when(col("opens"), finite_or_null(col(LABEL))),
            }
        )
    )


def _exceeds_ratio(ratio: float, settings: BurstSettings) -> Column:
    """Check whether STA/LTA exceeds ``ratio``, using integer arithmetic wide enough to avoid overflow."""
    numerator, denominator = Fraction(str(ratio)).as_integer_ratio()
    max_product = (
        _MAX_ENERGY
        * settings.short_window
        * settings.long_window
        * max(numerator, denominator)
    )
    dtype = "long" if max_product < 2**63 else "decimal(38,0)"
    short_energy = col("short_energy").cast(dtype)
    long_energy = col("long_energy").cast(dtype)
    return (
        short_energy * col("long_count") * denominator
        > long_energy * col("short_count") * numerator
    )


def _aggregate_bursts(intervals: DataFrame, *within: str) -> DataFrame:
    sum_aggs = [F.sum(name).alias(name) for name in ("n_samples", "energy")]
    max_aggs = [
        F.max(name).alias(name) for name in ("last_idx", "strong", "top", LABEL)
    ]
    return intervals.groupBy("run_id", *within, "first_idx").agg(*sum_aggs, *max_aggs)
