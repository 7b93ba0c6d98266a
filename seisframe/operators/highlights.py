"""Select segments for individual inspection: the strongest spikes and example waveforms."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, posexplode

from seisframe.columns import AMPLITUDE, LABEL, SEGMENT_KEY
from seisframe.functions.numbers import finite_or_null
from seisframe.operators.ordering import rank_top_n
from seisframe.operators.segments import group_by_segment, last_label


def strongest_spikes(samples: DataFrame, size: int, limit: int) -> DataFrame:
    """Rank the top ``limit`` full segments by peak absolute amplitude and locate each peak's first occurrence."""
    # Pack amplitude and offset into one sort key (earliest sample wins ties) to keep this a plain hash aggregation.
    packed_peak = expr(
        f"max(abs(bigint({AMPLITUDE})) * {size} + ({size} - 1 - sample_idx % {size})) AS spike"
    )
    peaks = (
        group_by_segment(samples, size)
        .agg(
            packed_peak,
            count(AMPLITUDE).alias("n"),
            finite_or_null(last_label(size)).alias(LABEL),
        )
        .filter(col("n") == size)
        .selectExpr(
            *SEGMENT_KEY,
            f"int(spike div {size}) AS peak",
            f"segment_id * {size} + ({size} - 1 - spike % {size}) AS peak_idx",
            LABEL,
        )
    )
    return rank_top_n(peaks, "spike_rank", [-col("peak"), *SEGMENT_KEY], limit)


def example_keys(segments: DataFrame) -> list[tuple[int, int]]:
    """Return the keys of the first and sixth segments, or the first and last if there are fewer than six."""
    first_keys = [
        tuple(row)
        for row in segments.select(*SEGMENT_KEY).orderBy(*SEGMENT_KEY).take(6)
    ]
    return sorted({*first_keys[:1], *first_keys[-1:]})


def filter_samples_by_segment(
    samples: DataFrame, size: int, keys: Sequence[tuple[int, int]]
) -> DataFrame:
    """Filter samples to a small set of segment keys, using a predicate that is pushed down to the Parquet scan."""
    predicates = [
        (col("run_id") == run)
        & col("sample_idx").between(segment * size, (segment + 1) * size - 1)
        for run, segment in keys
    ]
    return samples.filter(reduce(operator.or_, predicates, lit(False)))


def explode_selected_waveforms(
    waveforms: DataFrame, keys: Sequence[tuple[int, int]]
) -> DataFrame:
    """Explode the waveforms for a small set of segment keys into one row per sample, with the segment's label."""
    predicates = [
        (col("run_id") == run) & (col("segment_id") == segment) for run, segment in keys
    ]
    return waveforms.filter(reduce(operator.or_, predicates, lit(False))).select(
        *SEGMENT_KEY, posexplode("wave").alias("sample_offset", "amplitude"), LABEL
    )
