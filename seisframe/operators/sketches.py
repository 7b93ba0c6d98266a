"""Approximate quantiles of real-valued signals from mergeable KLL sketches (Karnin, Lang and Liberty, 2016).

Exact quantiles of real numbers require all of a group's values in one task. A sketch retains a few thousand
values regardless of segment length, and sketches merge without losing accuracy. Stored sketches can answer
quantile queries for any grouping of segments without rescanning the samples.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
)

from seisframe.columns import AMPLITUDE, LABEL, SEGMENT_KEY
from seisframe.errors import InvalidSettingsError
from seisframe.operators.segments import QUANTILES, aggregate_segments

# Published empirical fit of the rank error at 99% confidence for a sketch of size k: 2.296 / k^0.9723.
_ERROR_SCALE, _ERROR_POWER = 2.296, 0.9723
_LEAST_SIZE, _GREATEST_SIZE = 8, 65_535


def sketch_size(rank_error: float) -> int:
    """Return the KLL size parameter k for the given rank error.

    Sketches are randomised, so estimates are nondeterministic. They are sized for half the requested error
    at 99% confidence, which puts the full error bound more than five standard deviations away.
    """
    size = (
        math.ceil((2 * _ERROR_SCALE / rank_error) ** (1 / _ERROR_POWER))
        if rank_error > 0
        else math.inf
    )
    if size > _GREATEST_SIZE:
        raise InvalidSettingsError(
            f"No sketch keeps a rank error of {rank_error}; ask for 0.0001 or more"
        )
    return max(size, _LEAST_SIZE)


def segment_sketches(
    samples: DataFrame, size: int, rank_error: float, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per complete segment with a KLL ``sketch`` of its amplitudes and the label."""
    sketch = kll_sketch_agg_double(AMPLITUDE, sketch_size(rank_error))
    return aggregate_segments(samples, size, {"sketch": sketch}, within)


def segment_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate each segment's ``median``, ``p01`` and ``p99`` from its sketch."""
    return sketches.select(
        *SEGMENT_KEY,
        *[_estimate_quantile(q).alias(name) for name, q in QUANTILES.items()],
        LABEL,
    )


def pooled_quantiles(
    sketches: DataFrame,
    group_by: Sequence[Column | str],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Merge sketches by group and return an ``estimate`` per ``percent`` over the group's ``n`` values.

    Sketches are merged on the map side first, so large groups do not cause skew. Each estimate is an
    observed value, and estimates are non-decreasing in ``percent``.
    """
    merged = sketches.groupBy(*group_by).agg(
        count("*").alias("n_segments"),
        kll_merge_agg_double("sketch", sketch_size(rank_error)).alias("sketch"),
    )
    estimates = [
        struct(lit(p).alias("percent"), _estimate_quantile(p / 100).alias("estimate"))
        for p in percentiles
    ]
    exploded = merged.filter("n_segments > 0").select("*", inline(array(*estimates)))
    n_values = kll_sketch_get_n_double("sketch").alias("n")
    return exploded.select(
        *merged.columns[: len(group_by)], "percent", "n_segments", n_values, "estimate"
    )


def _estimate_quantile(probability: float) -> Column:
    return kll_sketch_get_quantile_double("sketch", lit(float(probability)))
