"""Time-to-failure queries: model training, scoring with stored models, fine-tuning and model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from seisframe.columns import LABEL, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.deployment.pipelines import load_pipeline
from seisframe.jobs import failure_time as jobs
from seisframe.jobs.deployment import deploy_boosting, run_shadow_scoring
from seisframe.jobs.early_warning import backtest_warnings
from seisframe.jobs.extended_features import try_features
from seisframe.models import boosting
from seisframe.models.network import network_prediction
from seisframe.models.network_training import fit_network
from seisframe.operators import metrics
from seisframe.operators.segments import filter_labelled, with_wave_features
from seisframe.operators.splits import training
from seisframe.plans.defaults import (
    EXTENDED_SETTINGS,
    TABLE_SETTINGS,
    resolve_output_dir,
    load_stored_boosting,
    load_stored_network,
    load_features,
    table_waveforms,
)
from seisframe.sources.tables import read_table, table_path
from seisframe.storage import files
from seisframe.storage.scratch import materialize
from seisframe.storage.tables import write_table


def signal_boosting_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Train and save a boosting model from the raw signal files, and score every labelled segment."""
    source_path = table_path(tables_dir, "signal_files")
    return jobs.train_boosting(
        spark, source_path, resolve_output_dir(spark, output_dir), settings
    )


def waveform_network_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Train and save a neural network from the raw signal files, and score every labelled segment."""
    source_path = table_path(tables_dir, "signal_files")
    return jobs.train_network(
        spark, source_path, resolve_output_dir(spark, output_dir), settings
    )


def model_comparison_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Train a boosting model and a network on the same segments and return their test metrics."""
    waveforms = table_waveforms(spark, tables_dir, settings)
    return jobs.compare_models(
        waveforms, resolve_output_dir(spark, output_dir), settings
    )


def model_deployment_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Deploy and reload a new pipeline, then shadow-score the chunk feed against the stored model.

    Returns both models' predictions per segment, including the streaming results.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    chunks = read_table(spark, tables_dir, "signal_chunks")
    n_train = (
        deploy_boosting(
            spark, table_path(tables_dir, "acoustic_samples"), job_dir, settings
        )
        .first()
        .n_train
    )
    pipeline = load_pipeline(spark, files.join(job_dir, "pipeline"))
    # Use a separate directory per pipeline so its stream does not resume from an earlier pipeline's checkpoint.
    shadow_dir = files.join(job_dir, "rehearsals", pipeline.uid)
    scored = run_shadow_scoring(
        chunks, pipeline, load_stored_boosting(spark, tables_dir), shadow_dir
    )
    return scored.selectExpr(
        *SEGMENT_KEY, f"{n_train}L AS n_train", f"* EXCEPT ({', '.join(SEGMENT_KEY)})"
    )


def feature_trial_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = EXTENDED_SETTINGS,
) -> DataFrame:
    """Compare boosting test metrics on the seven base features, with and without user-defined SQL aggregates."""
    return try_features(
        spark,
        table_path(tables_dir, "acoustic_samples"),
        resolve_output_dir(spark, output_dir),
        settings,
    )


def boosting_learning_curve(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Fit a boosting model and return its train and test RMSE after each round."""
    split_df = jobs.split_segments(
        _materialize_features(spark, tables_dir, settings), settings
    )
    curve = boosting.learning_curve(
        split_df, boosting.fit_boosting(training(split_df), settings).model
    )
    return curve.withColumn("round_no", col("round_no").cast("int"))


def boosting_importances(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Fit a boosting model and rank the seven base features by gain."""
    split_df = jobs.split_segments(
        _materialize_features(spark, tables_dir, settings), settings
    )
    fit_result = boosting.fit_boosting(training(split_df), settings)
    return metrics.ranked_importances(spark, fit_result.importances, fit_result.n_train)


def boosting_score_unlabelled(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Fit a model on the labelled segments, save and reload it, then score the unlabelled segments."""
    features = _materialize_features(spark, tables_dir, settings)
    return jobs.score_unlabelled(
        features, resolve_output_dir(spark, output_dir), settings
    )


def split_leakage_check(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Compare the boosting model's test errors under random and chronological splits."""
    return jobs.compare_splits(
        _materialize_features(spark, tables_dir, settings), settings
    ).drop("r2")


def network_learning_curve(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Train a network and return its train and test MAE per epoch."""
    _, curve = fit_network(
        jobs.split_waveforms(table_waveforms(spark, tables_dir, settings), settings),
        settings,
    )
    return curve


def random_kernel_regression(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Fit and save a random-kernel model and return its test predictions."""
    waveforms = table_waveforms(spark, tables_dir, settings)
    return jobs.train_kernel_model(
        waveforms, resolve_output_dir(spark, output_dir), settings
    )


def boosting_leaf_refit(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Refit the stored boosting model's leaf values and return the train and test RMSE after each round."""
    features = _materialize_features(spark, tables_dir, settings)
    model_path = table_path(tables_dir, "boosted_trees")
    curve = jobs.adapt_boosting(
        features, model_path, resolve_output_dir(spark, output_dir), settings
    )
    return curve.drop("n_train", "n_test")


def network_head_refit(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Fine-tune the stored network's output layer and return the train and test MAE per epoch."""
    waveforms = table_waveforms(spark, tables_dir, settings)
    model_path = table_path(tables_dir, "saved_network")
    return jobs.adapt_network(
        waveforms, model_path, resolve_output_dir(spark, output_dir), settings
    )


def saved_boosting_scores(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Write and return the stored boosting model's prediction and residual for every complete segment."""
    scored = _boosting_scores(spark, tables_dir, settings).withColumn(
        "residual", col(LABEL) - col("predicted")
    )
    return write_table(scored, resolve_output_dir(spark, output_dir), "predictions")


def saved_boosting_curve(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Return the stored boosting model's RMSE on all labelled segments after each round."""
    features = filter_labelled(load_features(spark, tables_dir, settings))
    return boosting.error_curve(
        features,
        load_stored_boosting(spark, tables_dir),
        {("n_segments", "rmse"): "true"},
    )


def saved_boosting_importances(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Write and return the stored boosting model's total and mean split gain per feature on all labelled segments."""
    features = filter_labelled(load_features(spark, tables_dir, settings))
    gains = boosting.measure_gains(features, load_stored_boosting(spark, tables_dir))
    return write_table(
        gains.coalesce(1), resolve_output_dir(spark, output_dir), "importances"
    )


def saved_boosting_grid(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Count labelled segments by actual and predicted time-to-failure bin, using the stored boosting model."""
    scored = materialize(filter_labelled(_boosting_scores(spark, tables_dir, settings)))
    return metrics.actual_vs_predicted_grid(
        scored, {LABEL: "predicted"}, "n_segments"
    ).drop("target")


def saved_network_scores(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Write and return the stored network's prediction for every complete segment."""
    prediction_col = network_prediction(load_stored_network(spark, tables_dir)).alias(
        "predicted"
    )
    scored = table_waveforms(spark, tables_dir, settings).select(
        *SEGMENT_KEY, prediction_col
    )
    return write_table(scored, resolve_output_dir(spark, output_dir), "predictions")


def saved_model_comparison(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Compare per-run error metrics of the stored boosting model and network on the same segments."""
    prediction_cols = {
        "boosting": boosting.boosting_prediction(
            load_stored_boosting(spark, tables_dir)
        ),
        "network": network_prediction(load_stored_network(spark, tables_dir)),
    }
    metric_cols = [
        metric
        for name in prediction_cols
        for metric in metrics.error_metrics(LABEL, name, f"{name}_")
    ]
    return (
        with_wave_features(
            filter_labelled(table_waveforms(spark, tables_dir, settings))
        )
        .withColumns(prediction_cols)
        .groupBy("run_id")
        .agg(count("*").alias("n_segments"), *metric_cols)
    )


def failure_warning_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Backtest failure warnings and return the outcome, lead time and false alarms per stored model and cycle."""
    source_path, *model_paths = (
        table_path(tables_dir, name)
        for name in ("acoustic_samples", "boosted_trees", "saved_network")
    )
    return backtest_warnings(
        spark,
        source_path,
        resolve_output_dir(spark, output_dir),
        settings,
        *model_paths,
    )


def _boosting_scores(
    spark: SparkSession, tables_dir: str, settings: Settings
) -> DataFrame:
    prediction_col = boosting.boosting_prediction(
        load_stored_boosting(spark, tables_dir)
    ).alias("predicted")
    return load_features(spark, tables_dir, settings).select(
        *SEGMENT_KEY, prediction_col, LABEL
    )


def _materialize_features(
    spark: SparkSession, tables_dir: str, settings: Settings
) -> DataFrame:
    return materialize(load_features(spark, tables_dir, settings))
