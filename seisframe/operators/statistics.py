"""User-defined statistics per segment.

Statistics expressible as Spark aggregates are best passed to ``segment_features`` as ``extra``; see
``shape_aggregates`` for examples. Others need a segment's samples in order. Define these as functions that
take a float64 matrix with one waveform per row and return one value per row. They are independent of
segmentation, so they also apply to streaming waveforms::

    custom_statistics(waveforms, {"range": lambda waves: np.ptp(waves, axis=1)})
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, max_by, min_by, sqrt, try_divide

from seisframe.columns import AMPLITUDE, SEGMENT_KEY
from seisframe.functions.numbers import finite_or_null
from seisframe.operators.arrays import map_rows
from seisframe.operators.segments import QUANTILES

Statistic = Callable[[np.ndarray], np.ndarray]


def shape_aggregates() -> dict[str, Column]:
    """Return aggregates for a segment's signal level, impulsiveness, drift and number of clipped samples."""
    amplitude = col(AMPLITUDE)
    sample_idx = col("sample_idx")
    rms_amplitude = sqrt(avg(amplitude * amplitude))
    return {
        "mean_abs": avg(F.abs(amplitude)),
        "rms": rms_amplitude,
        "crest_factor": try_divide(F.max(F.abs(amplitude)), rms_amplitude),
        "skewness": F.skewness(amplitude),
        "kurtosis": F.kurtosis(amplitude),
        "net_change": max_by(amplitude, sample_idx) - min_by(amplitude, sample_idx),
        "n_overloaded": count_if((amplitude <= -32_768) | (amplitude >= 32_767)),
    }


def custom_statistics(
    waveforms: DataFrame, statistics: Mapping[str, Statistic]
) -> DataFrame:
    """Return the segment key and one column per statistic, with non-finite values replaced by null."""
    functions = list(statistics.values())

    def compute_stats(waves: np.ndarray) -> np.ndarray:
        waves = waves.astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.stack(
                [function(waves) for function in functions], axis=1, dtype=np.float64
            )

    results = waveforms.select(
        *SEGMENT_KEY, map_rows(compute_stats, "wave", "array<double>").alias("values")
    )
    stat_columns = [
        finite_or_null(col("values")[i]).alias(name)
        for i, name in enumerate(statistics)
    ]
    return results.select(*SEGMENT_KEY, *stat_columns)


def standard_features(wave: np.ndarray) -> tuple[float, ...]:
    """Compute the seven ``segment_features`` statistics for a single integer waveform."""
    values = np.sort(wave).astype(np.int64)
    n = len(wave)
    total = int(values.sum())
    sum_squares = int(values @ values)
    quantiles = np.interp(
        [(n - 1) * q for q in QUANTILES.values()], np.arange(n), values
    )
    return (
        total / n,
        math.sqrt(n * sum_squares - total**2) / n,
        float(values[-1]),
        float(values[0]),
        *quantiles,
    )


def skewness(waves: np.ndarray) -> np.ndarray:
    """Return the skewness of each waveform; undefined for a constant waveform."""
    deviations = waves - waves.mean(axis=1, keepdims=True)
    squared_deviations = np.square(deviations)
    return (squared_deviations * deviations).mean(axis=1) / squared_deviations.mean(
        axis=1
    ) ** 1.5


def kurtosis(waves: np.ndarray) -> np.ndarray:
    """Return the excess kurtosis of each waveform; undefined for a constant waveform."""
    squared_deviations = np.square(waves - waves.mean(axis=1, keepdims=True))
    return (
        np.square(squared_deviations).mean(axis=1)
        / np.square(squared_deviations.mean(axis=1))
        - 3
    )


def rms(waves: np.ndarray) -> np.ndarray:
    """Return the root mean square amplitude of each waveform."""
    return np.sqrt(np.square(waves).mean(axis=1))


def mean_abs_change(waves: np.ndarray) -> np.ndarray:
    """Return the mean absolute difference between consecutive samples, a measure of roughness."""
    return np.abs(np.diff(waves, axis=1)).mean(axis=1)


SPIKE_STATISTICS = {
    "skewness": skewness,
    "kurtosis": kurtosis,
    "rms": rms,
    "mean_abs_change": mean_abs_change,
}
