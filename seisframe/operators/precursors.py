"""Signal statistics by time to failure, computed from labelled segment features or waveforms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, posexplode, when

from seisframe.columns import LABEL
from seisframe.operators.arrays import as_lists, as_matrix, row_slices
from seisframe.operators.segments import filter_labelled

_PROFILE_FEATURES = ("std", "p01", "p99", "min", "max")
# Power below this threshold is FFT rounding noise.
_MIN_POWER = 1e-12


def volatility_grid(features: DataFrame) -> DataFrame:
    """Count segments by standard deviation and time to failure, both rounded down to integers."""
    cells = floor("std").alias("std_cell"), floor(LABEL).alias("label_cell")
    return filter_labelled(features).groupBy(*cells).agg(count("*").alias("n_segments"))


def profile_by_second(features: DataFrame) -> DataFrame:
    """Count segments and average their volatility and tail statistics per whole second of time to failure."""
    means = [avg(name).alias(f"mean_{name}") for name in _PROFILE_FEATURES]
    return (
        filter_labelled(features)
        .groupBy(floor(LABEL).alias("seconds_left"))
        .agg(count("*").alias("n_segments"), *means)
    )


def spectrum_by_second(
    waveforms: DataFrame, size: int, sample_rate: float
) -> DataFrame:
    """Compute the segments' mean one-sided power spectrum per whole second of time to failure.

    Waveforms are mean-centred but not tapered, so a segment's spectrum sums to its variance. Each
    batch is pre-aggregated by second before the shuffle.
    """

    def sum_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waves = as_matrix(batch["wave"])
            seconds, groups = np.unique(
                batch["seconds_left"].to_numpy(), return_inverse=True
            )
            sums = np.zeros((len(seconds), size // 2))
            for chunk in row_slices(len(waves), size):
                centred = waves[chunk] - waves[chunk].mean(axis=1, keepdims=True)
                np.add.at(
                    sums, groups[chunk], np.abs(np.fft.rfft(centred)[:, 1:] / size) ** 2
                )
            # Account for negative frequencies by doubling every bin except Nyquist (even sizes only).
            sums[:, : (size - 1) // 2] *= 2
            yield pa.record_batch(
                {
                    "seconds_left": seconds,
                    "n": np.bincount(groups),
                    "powers": as_lists(sums),
                }
            )

    mean_power = F.sum("power") / F.sum("n")
    return (
        filter_labelled(waveforms)
        .select(floor(LABEL).alias("seconds_left"), "wave")
        .mapInArrow(sum_spectra, "seconds_left long, n long, powers array<double>")
        .select("seconds_left", "n", posexplode("powers").alias("place", "power"))
        .withColumn("frequency_no", col("place") + 1)
        .groupBy("seconds_left", "frequency_no")
        .agg(
            (col("frequency_no") * float(sample_rate) / size).alias("frequency_hz"),
            F.sum("n").alias("n_segments"),
            when(mean_power < _MIN_POWER, 0.0)
            .otherwise(mean_power)
            .alias("mean_power"),
        )
    )
