"""A saved pipeline on a live feed."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from seisframe.config import Settings
from seisframe.deployment.pipelines import get_extra_features, get_segment_size
from seisframe.streaming.extended import append_segment_features, pin_feature_settings
from seisframe.streaming.live_job import LiveJob, append_to_table


def live_pipeline_scores(
    feed: DataFrame, output_dir: str, model: PipelineModel
) -> LiveJob:
    """Score a stream with a fitted pipeline and append each output row to ``predictions`` exactly once.

    A job can restart with a different pipeline that has the same segment size and features; open segments are preserved.
    """
    if segment_size := get_segment_size(model):
        settings = Settings(
            segment_size=segment_size, extra_features=get_extra_features(model)
        )
        if settings.extra_features:
            return append_segment_features(
                feed, output_dir, "predictions", settings, model.transform
            )
        pin_feature_settings(feed, output_dir, "predictions", settings)
    return append_to_table(model.transform(feed), output_dir, "predictions")
