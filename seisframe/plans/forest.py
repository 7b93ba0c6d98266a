"""Magnitude and depth queries: random forest training, scoring with the stored forest, and a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from seisframe.columns import EVENT_TARGETS, REPORT_KEY
from seisframe.config import Settings
from seisframe.jobs import forest as jobs
from seisframe.models import forest
from seisframe.models.cell_means import with_cell_mean_predictions
from seisframe.models.forest_training import fit_forest
from seisframe.operators import metrics, splits
from seisframe.plans.defaults import (
    TABLE_SETTINGS,
    resolve_output_dir,
    load_stored_forest,
    load_events,
)
from seisframe.session import create_local_df
from seisframe.sources.tables import table_path
from seisframe.storage.scratch import stage
from seisframe.storage.tables import write_table


def catalog_forest_job(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Tune and save a random forest from the raw catalog files, and score every event."""
    source_path = table_path(tables_dir, "catalog_files")
    return jobs.train_tuned_forest(
        spark, source_path, resolve_output_dir(spark, output_dir), settings
    )


def forest_grid_search(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Return the cross-validation score for each forest size, and refit and save the best model."""
    events = stage(load_events(spark, tables_dir))
    split_df = splits.split_with_folds(
        events, REPORT_KEY, settings.forest.folds, settings.test_share, settings.seed
    )
    return jobs.search_forest_size(
        splits.training(split_df),
        REPORT_KEY,
        resolve_output_dir(spark, output_dir),
        settings,
    )[0]


def forest_test_metrics(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = TABLE_SETTINGS,
) -> DataFrame:
    """Fit and save a forest and return its test metrics, per target and overall."""
    events = stage(load_events(spark, tables_dir))
    return jobs.train_fixed_forest(
        events, REPORT_KEY, resolve_output_dir(spark, output_dir), settings
    )


def forest_importances(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Fit a forest and rank time, latitude and longitude by feature importance."""
    fit_result = fit_forest(
        splits.training(_split_events(spark, tables_dir, settings)),
        REPORT_KEY,
        settings,
    )
    return metrics.ranked_importances(spark, fit_result.importances, fit_result.n_train)


def cell_mean_baseline(
    spark: SparkSession, tables_dir: str, *, settings: Settings = TABLE_SETTINGS
) -> DataFrame:
    """Return test metrics for a baseline that predicts the training mean of each event's grid cell."""
    split_df = _split_events(spark, tables_dir, settings)
    scored = with_cell_mean_predictions(
        splits.held_out(split_df), splits.training(split_df)
    )
    metrics_df = metrics.target_metrics(
        scored, EVENT_TARGETS, n_test=count("*"), n_fallback=count_if("is_fallback")
    )
    return metrics_df.filter("target != 'overall'").drop("actual_variance")


def saved_forest_scores(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the stored forest's predictions and residuals for every event."""
    scored = forest.with_residuals(_scored_events(spark, tables_dir))
    columns = [
        *REPORT_KEY,
        *forest.PREDICTION_COLUMNS.values(),
        *(f"{target}_residual" for target in EVENT_TARGETS),
    ]
    return write_table(
        scored.select(*columns), resolve_output_dir(spark, output_dir), "predictions"
    )


def saved_forest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored forest's error metrics on all events, per target and overall."""
    scored = _scored_events(spark, tables_dir)
    return metrics.target_metrics(scored, EVENT_TARGETS, n_events=count("*")).drop(
        "actual_variance"
    )


def saved_forest_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the stored forest's normalized impurity-based feature importances on the current events."""
    importances = forest.split_importances(
        load_events(spark, tables_dir), load_stored_forest(spark, tables_dir)
    )
    return create_local_df(
        spark, importances.items(), "feature string, importance double"
    )


def actual_vs_predicted_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count events by actual and predicted bin for each target, using the stored forest."""
    scored = stage(
        _scored_events(spark, tables_dir).select(
            *EVENT_TARGETS, *forest.PREDICTION_COLUMNS.values()
        )
    )
    return metrics.actual_vs_predicted_grid(
        scored, forest.PREDICTION_COLUMNS, "n_events"
    )


def _scored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.with_forest_predictions(
        load_events(spark, tables_dir), load_stored_forest(spark, tables_dir)
    )


def _split_events(
    spark: SparkSession, tables_dir: str, settings: Settings
) -> DataFrame:
    events = stage(load_events(spark, tables_dir))
    return splits.random_split(events, REPORT_KEY, settings.test_share, settings.seed)
