"""Apply a saved model to new raw input. Each job writes and returns ``predictions``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from seisframe.columns import LABEL, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.jobs.catalog import load_catalog
from seisframe.models.boosting import boosting_prediction, load_boosting
from seisframe.models.forest import load_forest, with_forest_predictions, with_residuals
from seisframe.models.network import load_network, network_prediction
from seisframe.sources.samples import read_features, read_waveforms
from seisframe.storage.tables import write_table


def score_catalog(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings,
    model_path: str,
) -> DataFrame:
    """Predict magnitude and depth of the events in catalog files with a saved forest."""
    forest = load_forest(spark, model_path)
    scored_df = with_forest_predictions(
        load_catalog(spark, input_path, output_dir, settings), forest
    )
    return write_table(with_residuals(scored_df), output_dir, "predictions")


def score_features(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings,
    model_path: str,
) -> DataFrame:
    """Predict the time to failure of a signal's full segments with a saved gradient-boosted model."""
    prediction = boosting_prediction(load_boosting(spark, model_path))
    features = read_features(
        spark, input_path, settings.segment_size, strict=settings.strict
    )
    return _write_predictions(features, prediction, output_dir)


def score_waveforms(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings,
    model_path: str,
) -> DataFrame:
    """Predict the time to failure of a signal's full segments with a saved neural network."""
    prediction = network_prediction(load_network(spark, model_path))
    waveforms = read_waveforms(
        spark, input_path, settings.segment_size, strict=settings.strict
    )
    return _write_predictions(waveforms, prediction, output_dir)


def _write_predictions(
    segments: DataFrame, prediction: Column, output_dir: str
) -> DataFrame:
    return write_table(
        segments.select(*SEGMENT_KEY, LABEL, prediction.alias("predicted")),
        output_dir,
        "predictions",
    )
