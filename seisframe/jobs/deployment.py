"""Turn models into saved pipelines, score with them, and try one on a recorded feed before it goes live."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, unix_micros

from seisframe.columns import LABEL, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.deployment.pipelines import (
    fit_boosting_pipeline,
    load_pipeline,
    save_pipeline,
    build_pipeline_from_saved_model,
)
from seisframe.jobs.extended_features import read_extended_features
from seisframe.models.boosting import boosting_prediction
from seisframe.models.trees import Trees
from seisframe.operators.metrics import error_metrics
from seisframe.operators.segments import filter_labelled
from seisframe.session import create_local_df
from seisframe.sources.samples import read_samples
from seisframe.sources.text_blocks import is_parquet_table
from seisframe.storage import files
from seisframe.storage.scratch import materialize, scratch_scope
from seisframe.storage.tables import write_table
from seisframe.streaming.feeds import replay_as_stream
from seisframe.streaming.scoring import live_pipeline_scores


def deploy_boosting(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit boosted trees on all labelled segments of a signal and save them as ``pipeline``.

    The artifact contains the trees, the feature order, any ``extra_features`` and the segment size.
    Writes and returns ``training``, a single row with the number of training segments.
    """
    with scratch_scope():
        train = materialize(
            filter_labelled(read_extended_features(spark, input_path, settings))
        )
        save_pipeline(
            spark, fit_boosting_pipeline(train, settings), output_dir, "pipeline"
        )
        return write_table(
            train.agg(count("*").alias("n_train")), output_dir, "training"
        )


def package_model(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Package a saved forest, boosted model or network with its preprocessing stages and save it as ``pipeline``."""
    pipeline = build_pipeline_from_saved_model(spark, input_path, settings)
    save_pipeline(spark, pipeline, output_dir, "pipeline")
    return create_local_df(
        spark, [(type(stage).__name__,) for stage in pipeline.stages], "stage string"
    )


def score_with_pipeline(
    spark: SparkSession, input_path: str, output_dir: str, _: Settings, model_path: str
) -> DataFrame:
    """Write and return the ``predictions`` of a saved pipeline, which brings its own settings.

    The input is a table of chunks or of catalog reports, or any input of the signal jobs.
    """
    pipeline = load_pipeline(spark, model_path)
    files.require_exists(spark, input_path, "input")
    if (
        not is_parquet_table(input_path)
        or "content" in (df := spark.read.parquet(str(input_path))).columns
    ):
        df = read_samples(spark, input_path)
    return write_table(pipeline.transform(df), output_dir, "predictions")


def run_shadow_scoring(
    chunks: DataFrame, pipeline: PipelineModel, baseline_model: Trees, output_dir: str
) -> DataFrame:
    """Score a recorded feed with a boosting pipeline in batch and streaming mode, alongside the model it would replace.

    Returns the label and all three predictions for each complete segment. Writes ``table_predictions``, the
    streaming job's ``predictions``, and ``feed_metrics`` with both models' errors on the labelled segments.
    """
    scored = pipeline.transform(chunks).select(
        *SEGMENT_KEY,
        LABEL,
        boosting_prediction(baseline_model).alias("stored_predicted"),
        col("predicted").alias("table_predicted"),
    )
    scored = write_table(scored, output_dir, "table_predictions")
    candidate_metrics, baseline_metrics = (
        filter_labelled(scored).agg(
            lit(model).alias("model"),
            count("*").alias("n_segments"),
            *error_metrics(LABEL, column),
        )
        for model, column in (
            ("new", "table_predicted"),
            ("stored", "stored_predicted"),
        )
    )
    write_table(candidate_metrics.union(baseline_metrics), output_dir, "feed_metrics")

    stream_scores = replay_as_stream(
        chunks,
        "signal_chunks",
        unix_micros("received_at"),
        files.join(output_dir, "replay"),
        lambda stream: live_pipeline_scores(stream, output_dir, pipeline),
    )
    return scored.join(
        stream_scores.selectExpr(*SEGMENT_KEY, "predicted AS stream_predicted"),
        list(SEGMENT_KEY),
        "full",
    )
