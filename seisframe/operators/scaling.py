"""Global mean and standard deviation used to standardise all waveforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from seisframe.functions.numbers import population_std


def fit_scaler(train_df: DataFrame) -> DataFrame:
    """Return one row with the ``mean`` and population ``std`` of all amplitudes in the given segments.

    Aggregates the exact per-segment sums, so no waveform is read. Pass training segments only,
    or test set statistics will leak into the model.
    """
    n_samples = coalesce(F.sum("n_samples"), lit(0))
    total, sum_of_squares = (
        F.sum(col(name).cast("decimal(28,0)")) for name in ("total", "squares")
    )
    return train_df.agg(
        count("*").alias("n_segments"),
        n_samples.alias("n_samples"),
        try_divide(total.cast("double"), n_samples).alias("mean"),
        population_std(n_samples, total, sum_of_squares).alias("std"),
    )
