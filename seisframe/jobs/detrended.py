"""Compute statistics on detrended signals. Removing each sensor's baseline drift yields floating-point amplitudes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, when
from pyspark.sql.types import DoubleType

from seisframe.columns import AMPLITUDE, LABEL
from seisframe.config import Settings
from seisframe.functions.numbers import snap_to_zero
from seisframe.operators import sketches
from seisframe.operators.segments import filter_labelled, segment_features
from seisframe.operators.trailing import BLOCK, detrend
from seisframe.sources.samples import read_samples
from seisframe.storage.tables import write_table, write_tables


def extract_detrended_features(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write and return ``detrended_features``, the exact segment statistics of the detrended signal."""
    features = detrended_features(
        read_samples(spark, input_path, strict=settings.strict), settings
    )
    return write_table(features, output_dir, "detrended_features")


def sketch_signal(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build a mergeable quantile sketch per detrended segment and estimate how the tails widen before failure.

    Writes ``sketches``, then derives ``segment_quantiles`` and the returned ``failure_quantiles`` from that table only.
    """
    signal = _detrend_samples(
        read_samples(spark, input_path, strict=settings.strict), settings
    )
    segment_sketches = sketches.segment_sketches(
        signal, settings.segment_size, settings.rank_error, within=[BLOCK]
    )
    saved_sketches = write_table(segment_sketches, output_dir, "sketches")
    return write_tables(
        spark,
        output_dir,
        segment_quantiles=sketches.segment_quantiles(saved_sketches),
        failure_quantiles=quantiles_by_second(saved_sketches, settings.rank_error),
    )["failure_quantiles"]


def detrended_features(
    samples: DataFrame, settings: Settings, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute ``segment_features`` on the detrended samples; ``extra`` defaults to a ``mean_abs`` aggregate."""
    extra = {"mean_abs": avg(F.abs(AMPLITUDE))} if extra is None else extra
    features = segment_features(
        _detrend_samples(samples, settings),
        settings.segment_size,
        extra,
        within=[BLOCK],
    )
    stat_columns = [
        field.name
        for field in features.schema
        if field.dataType == DoubleType() and field.name != LABEL
    ]
    return features.withColumns(
        {name: snap_to_zero(f"`{name}`") for name in stat_columns}
    )


def quantiles_by_second(
    df: DataFrame, rank_error: float, percentiles: Sequence[int] = (1, 50, 99)
) -> DataFrame:
    """Merge the segment sketches in ``df`` by whole seconds to failure and estimate quantiles for each group."""
    return sketches.pooled_quantiles(
        filter_labelled(df),
        [floor(LABEL).alias("seconds_left")],
        percentiles,
        rank_error,
    )


def _detrend_samples(samples: DataFrame, settings: Settings) -> DataFrame:
    """Detrend the samples, shuffling only each segment's last label because labels dominate the row size."""
    size = settings.segment_size
    sparsely_labelled = samples.withColumn(
        LABEL, when(col("sample_idx") % size == size - 1, col(LABEL))
    )
    return detrend(sparsely_labelled, settings.baseline_samples, size)
