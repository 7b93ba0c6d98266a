"""Backtest saved models as an early-warning system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seisframe.columns import LABEL, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.models.boosting import boosting_prediction, load_boosting
from seisframe.models.network import load_network, network_prediction
from seisframe.operators.cycles import failure_cycles, warning_outcomes
from seisframe.operators.segments import (
    filter_labelled,
    segment_waveforms,
    with_wave_features,
)
from seisframe.sources.samples import read_samples
from seisframe.storage.tables import write_tables


def backtest_warnings(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings,
    boosting_path: str,
    network_path: str,
) -> DataFrame:
    """Report, per failure, whether each saved model would have warned in time, its lead time and its false alarms.

    The warning horizon is ``settings.warning_seconds``. Writes and returns ``outcomes``. Also writes ``cycles``,
    both models' ``predictions`` for the labelled segments, and the resulting ``alarms``.
    """
    predictions = {
        "boosting": boosting_prediction(load_boosting(spark, boosting_path)),
        "network": network_prediction(load_network(spark, network_path)),
    }
    samples = read_samples(spark, input_path, strict=settings.strict)
    model_names = list(predictions)
    segments = with_wave_features(
        filter_labelled(segment_waveforms(samples, settings.segment_size))
    )
    scored, cycles = write_tables(
        spark,
        output_dir,
        predictions=segments.withColumns(predictions).select(
            *SEGMENT_KEY, LABEL, *model_names
        ),
        cycles=lambda: failure_cycles(samples),
    ).values()
    scores_by_model = scored.unpivot(
        [*SEGMENT_KEY, LABEL], model_names, "model", "predicted"
    )
    return write_tables(
        spark,
        output_dir,
        alarms=scores_by_model.filter(col("predicted") <= settings.warning_seconds),
        outcomes=lambda: warning_outcomes(
            scored, cycles, model_names, settings.segment_size, settings.warning_seconds
        ),
    )["outcomes"]
