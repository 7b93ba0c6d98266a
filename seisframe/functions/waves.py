"""Column expressions for waveforms, stored as arrays of amplitudes ordered by position."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    floor,
    lit,
    size,
    transform,
)


def max_pool(wave: Column, width: int) -> Column:
    """Return the maximum of each non-overlapping window of ``width`` samples, dropping any partial window."""
    windows = array_repeat(lit(0), floor(size(wave) / width).cast("int"))
    # Inside a lambda, ``slice`` would copy the whole waveform for every window.
    return transform(
        windows,
        lambda _, i: array_max(array(*[wave[i * width + j] for j in range(width)])),
    )


def standardize(wave: Column, mean: float | None, std: float | None) -> Column:
    """Compute ``(amplitude - mean) / std`` in doubles and cast to float32; return null if ``std`` is 0 or None."""
    if not std:
        return lit(None).cast("array<float>")
    return transform(wave, lambda amplitude: ((amplitude - mean) / std).cast("float"))
